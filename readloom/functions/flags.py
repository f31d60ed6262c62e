"""SAM flag bits and expressions for an alignment's `flag` column."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_IN_PAIR = 64
SECOND_IN_PAIR = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048

NOT_PRIMARY = SECONDARY | SUPPLEMENTARY
# Rows with any of these bits set are excluded from depth and pileup counts.
EXCLUDED_FROM_COUNTS = SECONDARY | QC_FAIL | DUPLICATE


def has(mask: int) -> Column:
    """Return whether all bits in `mask` are set."""
    return expr(f"(flag & {mask}) = {mask}")


def has_none(mask: int) -> Column:
    """Return whether all bits in `mask` are clear."""
    return expr(f"(flag & {mask}) = 0")


def compose(conditions: dict[int, Column], base_flag: Column | int = 0) -> Column:
    """Build a flag by adding each bit whose condition is true to `base_flag`."""
    return sum(
        (when(condition, bit).otherwise(0) for bit, condition in conditions.items()),
        base_flag,
    )


def with_bit(bit: int, is_set: Column) -> Column:
    """Return the flag with `bit` set or cleared according to `is_set`."""
    return compose({bit: is_set}, col("flag").bitwiseAND(~bit))


def mate_number() -> Column:
    """Return 1 or 2 if exactly one of the first-in-pair and second-in-pair bits is set, otherwise 0."""
    return expr(
        f"CASE flag & {FIRST_IN_PAIR | SECOND_IN_PAIR} WHEN {FIRST_IN_PAIR} THEN 1 WHEN {SECOND_IN_PAIR} THEN 2 ELSE 0 END"
    )
