"""Queries that compute and apply base quality score recalibration (BQSR)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from readloom.models.base_errors import train_and_score_base_errors
from readloom.operators import covariates, recalibration
from readloom.plans import cleaning
from readloom.sources.intervals import KNOWN_INDELS_LIST, parse_intervals
from readloom.sources.tables import read_table, read_tables
from readloom.workspace import new_temp_path


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariates.count_covariates(
        *read_tables(spark, data_dir, "alignments", "genome_tiles", "known_variants")
    )


def count_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base and mismatch counts and empirical quality by read group, reported quality, cycle and dinucleotide."""
    return _counts(spark, data_dir).select(
        "*", recalibration.empirical_quality(col("n_mismatch"), col("n_obs"))
    )


def count_region_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark duplicates, realign reads and write each region's covariate table.

    Return one row per region, read group and quality.
    """
    alignments, read_groups, lines, variants, genome = read_tables(
        spark,
        data_dir,
        "alignments",
        "read_groups",
        "interval_lists",
        "known_variants",
        "genome_tiles",
    )
    intervals = parse_intervals(lines, KNOWN_INDELS_LIST)
    return cleaning.count_regions(
        alignments,
        read_groups,
        intervals,
        variants,
        genome,
        new_temp_path(spark, "covariates"),
    )


def merge_recal_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's merged, sorted recalibration table."""
    return cleaning.merge_recal_tables(
        read_table(spark, data_dir, "recal_counts"), new_temp_path(spark, "recal")
    )


def recal_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute empirical quality at each of the four aggregation levels used for recalibration."""
    return recalibration.quality_levels(
        recalibration.filter_valid_counts(read_table(spark, data_dir, "recal_counts"))
    )


def apply_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recalibrated base qualities for each alignment."""
    alignments = read_table(spark, data_dir, "alignments")
    recalibrated = recalibration.recalibrate(alignments, recal_levels(spark, data_dir))
    return recalibrated.selectExpr("aln_id", "qual AS new_qual", "n_changed")


def recalibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and observed quality for each read group, before and after recalibration."""
    return recalibration.calibration_report(
        _counts(spark, data_dir), recal_levels(spark, data_dir)
    )


def learn_base_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a base error model and return the error probability for each covariate combination."""
    return train_and_score_base_errors(
        read_table(spark, data_dir, "recal_counts"), new_temp_path(spark, "error-model")
    )
