"""Queries on read depth and fragment length."""

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import depth
from readloom.sources.intervals import CAPTURE_LIST, parse_intervals
from readloom.sources.tables import read_table, read_tagged_alignments


def base_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's read depth at each covered position."""
    return depth.position_depths(read_tagged_alignments(spark, data_dir))


def contig_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the breadth and depth of coverage for each sample and contig."""
    genome = read_table(spark, data_dir, "genome_tiles")
    return depth.coverage_by_contig(read_tagged_alignments(spark, data_dir), genome)


def capture_target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's depth on each capture target, including targets with zero coverage."""
    targets = parse_intervals(
        read_table(spark, data_dir, "interval_lists"), CAPTURE_LIST
    )
    return depth.coverage_by_target(read_tagged_alignments(spark, data_dir), targets)


def callable_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sample's genome into intervals, classified by whether a variant could pass the depth filter."""
    return depth.classify_depth_regions(
        read_tagged_alignments(spark, data_dir),
        read_table(spark, data_dir, "genome_tiles"),
    )


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five depth quantiles per sample and contig, for choosing depth filter thresholds."""
    return depth.depth_quantiles(read_tagged_alignments(spark, data_dir))


def insert_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each library's fragment length distribution."""
    return depth.fragment_length_profile(read_tagged_alignments(spark, data_dir))
