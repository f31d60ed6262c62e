"""Genomic range merges and overlap joins that never process a whole contig in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    when,
)

from readloom.functions.coordinates import bin_index, overlapping_bins
from readloom.workspace import with_join_hint, materialize_and_measure

MERGE_BLOCK = 250_000

SHORT_RANGES = (256,)
ANY_RANGES = (512, 1 << 20)
# A range uses the next larger bin width when it would fill more than this many bins.
_MAX_BINS = 128
# The prefilter index lists the fixed-width cells that ranges overlap, with one row per block of cells (a sheet).
_CELL_WIDTH = 16
_CELLS_PER_SHEET = 4096


def _merge_contiguous_ranges(
    ranges: DataFrame, group_keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Merge overlapping or adjacent ranges within each group. Start positions must be unique per group."""
    window_spec = Window.partitionBy(*group_keys).orderBy("start_pos")
    max_previous_end = F.max("end_pos").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = expr("if(_reach IS NULL OR start_pos > _reach + 1, start_pos, NULL)")
    return (
        ranges.withColumn("_reach", max_previous_end)
        .withColumn("_opening", F.max(merged_start).over(window_spec))
        .groupBy(*group_keys, "_opening")
        .agg(
            F.max("end_pos").alias("end_pos"),
            min_by(greatest("previous_end", "_reach"), "start_pos").alias(
                "previous_end"
            ),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .withColumnRenamed("_opening", "start_pos")
    )


def merge_ranges(
    ranges: DataFrame,
    group_keys: Sequence[str],
    sum_columns: Sequence[str] = (),
    block_size: int = MERGE_BLOCK,
) -> DataFrame:
    """Merge overlapping or adjacent [`start_pos`, `end_pos`] ranges within each group, summing `sum_columns`.

    `previous_end` is the end of the group's preceding merged range, or null for the first. Ranges are split at
    block boundaries and merged per block; only each block's first and last range are then merged across blocks.
    """
    start, end = col("start_pos"), col("end_pos")
    block_start = col("_block") * block_size + 1
    split_ranges = (
        ranges.withColumn("_block", explode(overlapping_bins(start, end, block_size)))
        .groupBy(*group_keys, "_block", greatest(start, block_start).alias("_start"))
        .agg(
            F.max(least(end, block_start + block_size - 1)).alias("end_pos"),
            *(
                F.sum(when(start >= block_start, col(name)).otherwise(0)).alias(name)
                for name in sum_columns
            ),
        )
        .withColumnRenamed("_start", "start_pos")
        .withColumn("previous_end", lit(None).cast("bigint"))
    )
    is_last = (
        lead("start_pos")
        .over(Window.partitionBy(*group_keys, "_block").orderBy("start_pos"))
        .isNull()
    )
    is_inner = col("previous_end").isNotNull() & ~is_last
    block_merged = _merge_contiguous_ranges(
        split_ranges, [*group_keys, "_block"], sum_columns
    ).withColumn("_inner", when(is_inner, col("_block")))
    return _merge_contiguous_ranges(
        block_merged, [*group_keys, "_inner"], sum_columns
    ).drop("_inner")


def bin_width(start: Column, end: Column, widths: Sequence[int] = ANY_RANGES) -> Column:
    """Return the first width at which the range is at most `_MAX_BINS` bins long, falling back to the last."""
    candidates = [when(end - start < width * _MAX_BINS, width) for width in widths[:-1]]
    return coalesce(*candidates, lit(widths[-1]))


def join_overlapping(
    df: DataFrame,
    row_span: tuple[str, str],
    ranges: DataFrame,
    range_span: tuple[str, str],
    on: Sequence[str] = ("contig",),
    widths: Sequence[int] = ANY_RANGES,
) -> DataFrame:
    """Join each row to every range it overlaps, returning each pair once.

    Both sides are binned and equi-joined, so the cost scales with the overlaps and adaptive query execution
    can split skewed bins. Each range is binned at the first of `widths` that suits its length; rows at all widths.
    To avoid duplicates, a pair is kept only in the bin where its overlap starts.
    """
    row_start, row_end = map(col, row_span)
    start, end = map(col, range_span)
    width = col("_width")
    binned_ranges = ranges.withColumn(
        "_width", bin_width(start, end, widths)
    ).withColumn("_bin", explode(overlapping_bins(start, end, width)))
    binned_rows = df.withColumn("_width", explode(lit(list(widths)))).withColumn(
        "_bin", explode(overlapping_bins(row_start, row_end, width))
    )
    return (
        binned_rows.join(binned_ranges, [*on, "_width", "_bin"])
        .filter(
            (row_start <= end)
            & (row_end >= start)
            & (bin_index(greatest(row_start, start), width) == col("_bin"))
        )
        .drop("_width", "_bin")
    )


def prefilter_by_ranges(
    df: DataFrame,
    row_span: tuple[str, str],
    ranges: DataFrame,
    range_span: tuple[str, str],
    on: Sequence[str],
) -> DataFrame:
    """Drop most non-overlapping rows using a coarse range index; keep all if the index is too large to broadcast."""
    sheet_width = _CELL_WIDTH * _CELLS_PER_SHEET
    range_index, _, is_small = materialize_and_measure(
        ranges.select(
            *on,
            explode(overlapping_bins(*map(col, range_span), _CELL_WIDTH)).alias("cell"),
        )
        .groupBy(*on, floor(col("cell") / _CELLS_PER_SHEET).alias("_sheet"))
        .agg(collect_set("cell").alias("_cells"))
    )
    if not is_small:
        return df
    start, end = map(col, row_span)
    crosses_boundary = bin_index(end, sheet_width) != col("_sheet")
    return (
        df.withColumn("_sheet", bin_index(start, sheet_width))
        .join(broadcast(range_index), [*on, "_sheet"], "left")
        .filter(
            crosses_boundary
            | arrays_overlap("_cells", overlapping_bins(start, end, _CELL_WIDTH))
        )
        .select(*df.columns)
    )


def join_short_ranges(
    df: DataFrame,
    row_span: tuple[str, str],
    ranges: DataFrame,
    range_span: tuple[str, str],
    on: Sequence[str],
) -> DataFrame:
    """Like `join_overlapping`, but for wide rows and short, sparse ranges: only rows near a range are shuffled."""
    materialized, _, is_small = materialize_and_measure(ranges)
    candidates = (
        df
        if is_small
        else prefilter_by_ranges(df, row_span, materialized, range_span, on)
    )
    return join_overlapping(
        candidates,
        row_span,
        with_join_hint(materialized, is_small),
        range_span,
        on,
        SHORT_RANGES,
    )
