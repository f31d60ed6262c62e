"""Queries for duplicate marking and duplication metrics."""

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import duplicates, optical
from readloom.plans import cleaning
from readloom.sources.tables import read_tagged_alignments
from readloom.workspace import new_temp_path


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark duplicates per library and return each alignment's library, duplicate status and updated SAM flag."""
    alignments_df = read_tagged_alignments(spark, data_dir)
    marked_df = duplicates.mark_duplicates(
        alignments_df, duplicates.find_survivors(alignments_df)
    )
    return marked_df.select("aln_id", "library_name", "is_duplicate", "flag")


def duplicate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each library's duplication metrics."""
    return cleaning.report_duplicates(
        read_tagged_alignments(spark, data_dir), new_temp_path(spark, "metrics")
    )


def estimate_library_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of unique molecules per library, which indicates whether more sequencing is worthwhile."""
    return duplicates.estimate_library_sizes(read_tagged_alignments(spark, data_dir))


def optical_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster optical duplicates by their proximity on the flow cell."""
    return optical.find_optical_clusters(read_tagged_alignments(spark, data_dir))


def approx_duplication_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast estimate of each library's duplication rate using only read end positions."""
    return duplicates.sketch_duplication(read_tagged_alignments(spark, data_dir))
