"""Top-N rows, consecutive row numbers and running totals for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    monotonically_increasing_id,
    shiftright,
)

from readloom.functions.text import string_array_literal
from readloom.workspace import broadcast_if_small, materialize

SORT_KEY = "sort_key"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def first_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n_rows: int,
) -> DataFrame:
    """Return the first `n_rows` rows per group. Each task applies the limit locally, so skewed groups are safe."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= n_rows)
        .drop("_place")
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return first_rows_per_group(df, group_cols, order_by, 1)


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows globally across balanced range partitions."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def with_sort_key(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add a monotonically increasing `sort_key`, which is stable only once materialized."""
    return range_partition_and_sort(df, order_by).withColumn(
        SORT_KEY, monotonically_increasing_id()
    )


def number_stored_rows(
    materialized: DataFrame, group_cols: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Convert a materialized `sort_key` to consecutive row numbers within each group.

    The rows must be sorted by `group_cols` first, and those columns must not be null. The window function
    processes only one count per group and partition.
    """
    with_partition_id = materialized.withColumn(
        "_slice", shiftright(SORT_KEY, _ROW_BITS)
    )
    partition_stats = with_partition_id.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_rows"), F.min(SORT_KEY).alias("_first")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - col("_rows")
    offsets = partition_stats.select(
        *group_cols, "_slice", (rows_before - col("_first") + start).alias("_shift")
    )
    with_offsets = with_partition_id.join(
        broadcast_if_small(offsets), [*group_cols, "_slice"]
    )
    return with_offsets.withColumn(output_col, col(SORT_KEY) + col("_shift")).drop(
        SORT_KEY, "_slice", "_shift"
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Number rows like `row_number`, but distribute large groups across multiple tasks."""
    return number_stored_rows(
        materialize(with_sort_key(df, [*group_cols, *order_by])),
        group_cols,
        output_col,
        start,
    )


def with_running_total(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
    block_size: int = 100_000,
) -> DataFrame:
    """Add each group's cumulative count, up to and including the row's value, to a histogram of integers.

    Each task processes either one block of values or one total per block.
    """
    with_block_id = histogram.withColumn("_block", floor(col(value_col) / block_size))
    block_totals = with_block_id.groupBy(*group_cols, "_block").agg(
        F.sum(count_col).alias("_total")
    )
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    ) - col("_total")
    block_cumsum = F.sum(count_col).over(
        Window.partitionBy(*group_cols, "_block").orderBy(value_col)
    )
    return (
        with_block_id.join(
            block_totals.select(
                *group_cols, "_block", preceding_total.alias("_carried")
            ),
            [*group_cols, "_block"],
        )
        .withColumn(output_col, block_cumsum + col("_carried"))
        .drop("_block", "_carried")
    )


def collect_distinct_names(
    df: DataFrame, column: str, limit: int = 1_000_000
) -> list[str]:
    """Collect a column's distinct run or sample names in sorted order; raise ValueError if there are over `limit`."""
    rows = df.select(column).distinct().orderBy(column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} values; process them in several jobs."
        )
    return [row[0] for row in rows]


def explode_names(names: Sequence[str]) -> Column:
    """Return a generator column that explodes each row into one row per name."""
    return explode(string_array_literal(names))
