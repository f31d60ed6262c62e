"""Column expressions for strings. Whitespace means space, tab, CR and LF; digits and letters are ASCII only."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    from_json,
    left,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    replace,
    rlike,
    url_decode,
    when,
)

WHITESPACE = " \t\r\n"
NON_WHITESPACE_PATTERN = r"[^ \t\r\n]"
NUMBER_PATTERN = "[0-9]{1,9}"


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array, passed to Spark as a single JSON literal regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def fields(text: Column | str) -> Column:
    """Split on whitespace. Leading and trailing whitespace produces no empty fields."""
    return regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def try_parse_int(text: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """Parse the string as an integer if it matches `pattern`, otherwise return null."""
    return when(matches(text, pattern), text.try_cast("int"))


def null_if(text: Column | str, placeholder: str) -> Column:
    """Replace values equal to `placeholder` with null."""
    return nullif(text, lit(placeholder))


def zero_pad(number: Column) -> Column:
    """Left-pad the number with zeros to at least four digits, without truncating longer numbers."""
    digits = number.cast("string")
    return when(number < 1000, lpad(digits, 4, "0")).otherwise(digits)


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def decode_uri(uri: Column | str) -> Column:
    """Percent-decode a file URI or partition directory name."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
