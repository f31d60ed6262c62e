"""Column expressions for base and quality strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    octet_length,
    regexp_replace,
    reverse,
    translate,
    upper,
    when,
)

BASES = "ACGT"
QUALITY_OFFSET = 33


def reverse_complement(bases: Column | str) -> Column:
    """Return the reverse complement of an uppercase sequence. Only A, C, G and T are complemented."""
    return reverse(translate(bases, BASES, BASES[::-1]))


def upper_ascii(seq: Column | str) -> Column:
    """Uppercase the sequence and replace non-ASCII characters with '?', so that each base is one byte."""
    is_ascii = octet_length(seq) == length(seq)
    return when(is_ascii, upper(seq)).otherwise(
        upper(regexp_replace(seq, r"[^\x00-\x7F]", "?"))
    )
