"""Read depth and the coverage reports built on it.

Depth is run-length encoded and computed from the start and end positions of aligned blocks. Blocks are split at
fixed bin boundaries, so a running sum never spans more than one bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lead,
    lit,
    struct,
    when,
)

from readloom.functions import flags
from readloom.functions.coordinates import overlap_length
from readloom.operators.alignments import (
    aligned_segments,
    inward_pair_sizes,
    filter_placed,
)
from readloom.operators.filters import MAX_DEPTH, MIN_DEPTH
from readloom.operators.genome import contig_lengths, split_segments_by_window
from readloom.operators.intervals import join_overlapping, merge_ranges
from readloom.operators.placement import MAX_FRAGMENT
from readloom.operators.ranking import (
    collect_distinct_names,
    explode_names,
    with_running_total,
)
from readloom.workspace import broadcast_if_small, materialize

WELL_COVERED_MIN_DEPTH = 10
SAMPLE_CONTIG_KEY = ["sample_name", "contig"]

_BIN_WIDTH = 5_000


def filter_depth_reads(tagged: DataFrame) -> DataFrame:
    """Keep the placed alignments that contribute to depth, regardless of mapping or base quality."""
    return filter_placed(tagged.filter(flags.has_none(flags.EXCLUDED_FROM_COUNTS)))


def depth_runs(tagged: DataFrame) -> DataFrame:
    """Run-length encode each sample's coverage as intervals from `first` to `last`, with `width` and depth `dp`."""
    bin_keys = ["window_no", *SAMPLE_CONTIG_KEY]
    depth_deltas = (
        split_segments_by_window(
            aligned_segments(filter_depth_reads(tagged)), _BIN_WIDTH
        )
        .selectExpr(
            *bin_keys,
            "explode(map(ref_start, 1, ref_start + length, -1)) AS (first, change)",
        )
        .groupBy(*bin_keys, "first")
        .agg(F.sum("change").alias("change"))
    )
    position_window = Window.partitionBy(*bin_keys).orderBy("first")
    runs = depth_deltas.select(
        *SAMPLE_CONTIG_KEY,
        "first",
        (lead("first").over(position_window) - 1).alias("last"),
        F.sum("change").over(position_window).alias("dp"),
    )
    return runs.filter("dp > 0").withColumn("width", col("last") - col("first") + 1)


def position_depths(tagged: DataFrame) -> DataFrame:
    """Return each sample's depth at every covered position."""
    return depth_runs(tagged).selectExpr(
        *SAMPLE_CONTIG_KEY, "explode(sequence(int(first), int(last))) AS pos", "dp"
    )


def _count_well_covered_positions() -> Column:
    return F.sum(
        when(col("dp") >= WELL_COVERED_MIN_DEPTH, col("width")).otherwise(0)
    ).alias("positions_10x")


def coverage_by_contig(tagged: DataFrame, genome: DataFrame) -> DataFrame:
    """Compute breadth and depth of coverage per sample and contig."""
    extents = (
        filter_depth_reads(tagged)
        .groupBy(*SAMPLE_CONTIG_KEY)
        .agg(
            count("*").alias("n_reads"),
            F.min("pos").alias("first_pos"),
            F.max("end_pos").cast("int").alias("last_pos"),
        )
    )
    depths = (
        depth_runs(tagged)
        .groupBy(*SAMPLE_CONTIG_KEY)
        .agg(
            F.sum("width").alias("covered_positions"),
            _count_well_covered_positions(),
            F.max("dp").alias("max_depth"),
            expr("sum(dp * width) AS sum_depth"),
        )
    )
    return (
        extents.join(depths, SAMPLE_CONTIG_KEY)
        .join(contig_lengths(genome), "contig", "left")
        .withColumn("mean_depth", col("sum_depth") / col("contig_length"))
        .select(
            *extents.columns,
            "covered_positions",
            "positions_10x",
            "max_depth",
            "contig_length",
            "mean_depth",
        )
    )


def coverage_by_target(tagged: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute depth statistics per sample and distinct interval, filling in zeros where there are no reads."""
    target_keys = ["contig", "start_pos", "end_pos"]
    targets = intervals.select(*target_keys).distinct()
    covered = (
        join_overlapping(
            depth_runs(tagged), ("first", "last"), targets, ("start_pos", "end_pos")
        )
        .withColumn("width", overlap_length("first", "last", "start_pos", "end_pos"))
        .groupBy("sample_name", *target_keys)
        .agg(
            expr("sum(dp * width) / (end_pos - start_pos + 1) AS mean_depth"),
            expr("if(sum(width) > end_pos - start_pos, min(dp), 0) AS min_depth"),
            F.max("dp").alias("max_depth"),
            _count_well_covered_positions(),
        )
    )
    sample_targets = targets.withColumn(
        "sample_name", explode_names(collect_distinct_names(tagged, "sample_name"))
    )
    return sample_targets.join(covered, ["sample_name", *target_keys], "left").fillna(0)


def classify_depth_regions(tagged: DataFrame, genome: DataFrame) -> DataFrame:
    """Split each sample's genome into maximal intervals of zero, low, callable or excessive depth."""
    lengths = broadcast_if_small(contig_lengths(genome))
    depth_class = f"CASE WHEN dp < {MIN_DEPTH} THEN 'low' WHEN dp <= {MAX_DEPTH} THEN 'callable' ELSE 'excessive' END"
    runs = (
        depth_runs(tagged)
        .join(lengths, "contig")
        .filter("first <= contig_length")
        .selectExpr(
            *SAMPLE_CONTIG_KEY,
            "first AS start_pos",
            "least(last, contig_length) AS end_pos",
            "dp",
        )
        .selectExpr(
            "*",
            f"{depth_class} AS depth_class",
            "dp * (end_pos - start_pos + 1) AS sum_depth",
        )
    )
    covered = materialize(
        merge_ranges(runs, [*SAMPLE_CONTIG_KEY, "depth_class"], ["sum_depth"]).drop(
            "previous_end"
        )
    )

    # Add a sentinel just past each contig's end, so every coverage gap precedes a covered interval or a sentinel.
    sentinels = lengths.selectExpr(
        "contig", "contig_length + 1 AS start_pos", "contig_length + 1 AS end_pos"
    )
    sentinels = sentinels.withColumn(
        "sample_name", explode_names(collect_distinct_names(tagged, "sample_name"))
    )
    uncovered = merge_ranges(
        sentinels.unionByName(covered.select(*sentinels.columns)), SAMPLE_CONTIG_KEY
    ).selectExpr(
        *SAMPLE_CONTIG_KEY,
        "coalesce(previous_end, 0) + 1 AS start_pos",
        "start_pos - 1 AS end_pos",
        "'none' AS depth_class",
        "0L AS sum_depth",
    )
    return covered.unionByName(uncovered.filter("start_pos <= end_pos")).selectExpr(
        *SAMPLE_CONTIG_KEY,
        "int(start_pos) AS start_pos",
        "int(end_pos) AS end_pos",
        "depth_class",
        "sum_depth",
    )


def _percentile(value_column: str, percent: int) -> Column:
    """Return the nearest-rank percentile aggregate for a histogram with cumulative count `so_far` and `total`."""
    return F.min(when(col("so_far") * 100 >= col("total") * percent, col(value_column)))


def depth_quantiles(
    tagged: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute depth quantiles over the covered positions of each sample and contig.

    Uses a depth histogram, which is as compact as a quantile sketch but exact.
    """
    contig_window = Window.partitionBy(*SAMPLE_CONTIG_KEY)
    quantiles = [
        struct(lit(p).alias("percent_no"), _percentile("dp", p).alias("dp"))
        for p in percents
    ]
    return (
        depth_runs(tagged)
        .groupBy(*SAMPLE_CONTIG_KEY, "dp")
        .agg(F.sum("width").alias("width"))
        .withColumns(
            {
                "so_far": F.sum("width").over(contig_window.orderBy("dp")),
                "total": F.sum("width").over(contig_window),
            }
        )
        .groupBy(*SAMPLE_CONTIG_KEY)
        .agg(F.sum("width").alias("n_positions"), array(*quantiles).alias("quantiles"))
        .select("*", inline("quantiles"))
        .select(*SAMPLE_CONTIG_KEY, "percent_no", "n_positions", "dp")
    )


def fragment_length_profile(tagged: DataFrame) -> DataFrame:
    """Compute exact fragment length quartiles per library, and the mean and stddev of lengths up to `MAX_FRAGMENT`."""
    histogram = materialize(
        inward_pair_sizes(tagged)
        .groupBy("library_name", "size")
        .agg(count("*").alias("n"))
    )
    weight = f"if(size <= {MAX_FRAGMENT}, n, NULL)"
    totals = histogram.groupBy("library_name").agg(
        F.sum("n").alias("total"),
        expr(f"sum({weight} * size) / sum({weight}) AS mean_size"),
    )
    return (
        with_running_total(histogram, ["library_name"], "size", "n", "so_far")
        .join(broadcast_if_small(totals), "library_name")
        .groupBy("library_name")
        .agg(
            F.sum("n").alias("n_pairs"),
            *(
                _percentile("size", percent).cast("int").alias(f"p{percent}")
                for percent in (25, 50, 75)
            ),
            expr(f"sum(if(size > {MAX_FRAGMENT}, n, 0)) AS n_over_1000"),
            F.max("mean_size").alias("mean_size"),
            expr(
                f"sqrt(sum({weight} * pow(size - mean_size, 2)) / sum({weight})) AS stddev_size"
            ),
        )
    )
