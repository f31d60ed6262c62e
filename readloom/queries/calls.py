"""Queries that filter, annotate and compare stored variant calls."""

from pyspark.sql import DataFrame, SparkSession

from readloom.models import call_quality
from readloom.operators import calls, filters
from readloom.operators.genotypes import filter_variant_sites
from readloom.operators.known import SITE
from readloom.plans.calling import concat_and_filter
from readloom.sources.intervals import CAPTURE_LIST, parse_intervals
from readloom.sources.tables import read_table, read_tables
from readloom.workspace import new_temp_path


def _load_final_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.filter_final_variants(read_table(spark, data_dir, "raw_calls"))


def strand_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strand bias p-value (Fisher's exact test) for each final variant."""
    return _load_final_variants(spark, data_dir).select(
        "call_id", filters.strand_p_value().alias("p_value")
    )


def flag_variant_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hard filters that each final variant fails."""
    return filters.flag_failed_filters(_load_final_variants(spark, data_dir)).select(
        "call_id", "filter_status"
    )


def concat_filter_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's final VCF from its region files and return each passing call with its line number."""
    passing_calls = concat_and_filter(
        read_table(spark, data_dir, "raw_calls"), new_temp_path(spark, "filtered")
    )
    return passing_calls.select(
        "call_id", "run_name", "sample_name", *SITE, "gt", "qual", "dp", "line_no"
    )


def annotate_known_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each current variant as known or novel, and flag whether it lies within a capture target."""
    raw_calls, known_variants, interval_lines = read_tables(
        spark, data_dir, "raw_calls", "known_variants", "interval_lists"
    )
    annotated = calls.annotate(
        filter_variant_sites(calls.current_calls(raw_calls)),
        known_variants,
        parse_intervals(interval_lines, CAPTURE_LIST),
    )
    return annotated.select(
        "call_id",
        "sample_name",
        "contig",
        "pos",
        "novelty",
        "variant_name",
        "is_on_target",
    )


def callset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute QC metrics for each sample's passing and failing calls."""
    flagged = filters.flag_failed_filters(_load_final_variants(spark, data_dir))
    return calls.summarise_call_sets(
        flagged, read_table(spark, data_dir, "known_variants")
    )


def run_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's genotype concordance between pairs of runs, over regions called in both."""
    return calls.compare_runs(read_table(spark, data_dir, "raw_calls"))


def estimate_allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's cohort allele frequency from likelihoods, which retain uncertainty that hard calls lose."""
    return calls.allele_frequencies(read_table(spark, data_dir, "raw_calls"))


def learn_variant_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a filter model on lab results, and return each final variant's true-positive probability."""
    scored = call_quality.train_and_score_from_lab_results(
        read_table(spark, data_dir, "raw_calls"), new_temp_path(spark, "filter")
    )
    return scored.select("call_id", "is_held_out", "p_real")


def learn_call_scores_from_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ranking model on known alleles, and return each final variant's score."""
    raw_calls, known_variants = read_tables(
        spark, data_dir, "raw_calls", "known_variants"
    )
    scored = call_quality.train_and_score_from_known_alleles(
        raw_calls, known_variants, new_temp_path(spark, "ranking")
    )
    return scored.select("call_id", "is_known", "score")
