"""Column expressions for an alignment's `cigar` column.

Most reads have a single M operation, so each expression has a fast path for that case before falling back to arrays.
No expression raises on a malformed CIGAR, regardless of how the optimizer reorders it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, length, when

from readloom.functions.text import matches

# CIGAR operation codes, grouped by what they consume.
ALIGNED_OPS = "M=X"
REF_CONSUMING_OPS = "M=XDN"
READ_CONSUMING_OPS = "M=XIS"
CLIP_OPS = "SH"
INDEL_OPS = "ID"

_IS_GAPLESS = r"cigar RLIKE r'\A[0-9]{1,6}M\z'"
_GAPLESS_LENGTH = "try_cast(left(cigar, length(cigar) - 1) AS BIGINT)"


def is_well_formed() -> Column:
    """Return whether the CIGAR consists of one or more operations, each with a length from 1 to 999999."""
    return matches("cigar", "(?:[1-9][0-9]{0,5}[MIDNSHP=X])++")


def is_gapless() -> Column:
    """Return whether the CIGAR is a single M operation."""
    return expr(_IS_GAPLESS)


def uses(ops: str) -> Column:
    """Return whether the CIGAR contains any of the given operations."""
    return col("cigar").rlike(f"[{ops}]")


def _sum_op_lengths(cigar_sql: str, ops: str) -> Column:
    gapless_sql = _GAPLESS_LENGTH if "M" in ops else "0L"
    lengths_sql = f"regexp_extract_all({cigar_sql}, '([0-9]{{1,6}})[{ops}]')"
    return expr(
        f"if({_IS_GAPLESS}, {gapless_sql}, aggregate({lengths_sql}, 0L, (total, n) -> total + bigint(n)))"
    )


def total_length(ops: str) -> Column:
    """Return the total length of the given operations."""
    return _sum_op_lengths("cigar", ops)


def leading_clip_length(ops: str = CLIP_OPS) -> Column:
    """Return the total length of the clips before the first non-clip operation."""
    return _sum_op_lengths(r"regexp_extract(cigar, r'\A[0-9SH]*', 0)", ops)


def trailing_clip_length(ops: str = CLIP_OPS) -> Column:
    """Return the total length of the clips after the last non-clip operation."""
    return _sum_op_lengths(r"regexp_extract(cigar, r'[0-9SH]*\z', 0)", ops)


def _operations_sql() -> str:
    """Build SQL that parses the CIGAR into operations, each with the previous op and its reference and read offsets."""

    def build_offsets_sql(ops: str) -> str:
        return f"""aggregate(steps, array(0L), (sums, step) ->
            sums || array(element_at(sums, -1) + if(contains('{ops}', step.op), step.length, 0)))"""

    parsed_sql = """transform(regexp_extract_all(cigar, '[0-9]{1,6}[^0-9]', 0),
        token -> struct(right(token, 1) AS op, bigint(left(token, length(token) - 1)) AS length))"""
    fields_sql = f"steps.op, array('^') || steps.op, steps.length, {build_offsets_sql(REF_CONSUMING_OPS)}, {build_offsets_sql(READ_CONSUMING_OPS)}"
    schema = "struct<op: string, previous_op: string, length: bigint, ref_offset: bigint, read_offset: bigint>"
    zipped_sql = (
        f"cast(slice(arrays_zip({fields_sql}), 1, size(steps)) AS array<{schema}>)"
    )
    return f"transform(array({parsed_sql}), steps -> {zipped_sql})[0]"


def operations(ops: str) -> Column:
    """Return the given operations in order, as structs of op, previous_op, length, ref_offset and read_offset.

    The offsets count the reference positions and read bases consumed by preceding operations.
    """
    filtered_sql = f"filter({_operations_sql()}, step -> contains('{ops}', step.op))"
    gapless_sql = f"struct('M' AS op, '^' AS previous_op, {_GAPLESS_LENGTH} AS length, 0L AS ref_offset, 0L AS read_offset)"
    return expr(
        f"if({_IS_GAPLESS}, array({gapless_sql if 'M' in ops else ''}), {filtered_sql})"
    )


def rejection_reason() -> Column:
    """Return the reason the CIGAR and the row's `seq` are unusable for variant calling, or null if they are valid."""
    cigar = col("cigar")
    return (
        when(cigar.isNull() | ~is_well_formed(), "malformed")
        .when(cigar.rlike("[ID][0-9]+[ID]"), "adjacent_indels")
        .when(cigar.rlike(r"\A[0-9SH]*D|D[0-9SH]*\z"), "edge_deletion")
        .when(cigar.rlike("[^0-9SH][0-9]+[SH][0-9SH]*[^0-9SH]"), "inner_clip")
        .when(length("seq") != total_length(READ_CONSUMING_OPS), "length_mismatch")
    )
