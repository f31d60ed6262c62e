"""Queries for indel detection and local realignment."""

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import known, realignment
from readloom.operators.alignments import mate_fields
from readloom.operators.consensus import realign_to_consensus
from readloom.operators.intervals import merge_ranges
from readloom.plans import cleaning
from readloom.sources.intervals import parse_intervals
from readloom.sources.tables import read_table, read_tables, read_tagged_alignments
from readloom.workspace import new_temp_path

_BOUNDS = ["int(start_pos) AS start_pos", "int(end_pos) AS end_pos"]


def _realign_around_known_indels(spark: SparkSession, data_dir: str) -> DataFrame:
    alignments, variants, genome = read_tables(
        spark, data_dir, "alignments", "known_variants", "genome_tiles"
    )
    return realignment.realign_around_known(
        alignments, realignment.find_targets(alignments, variants), variants, genome
    )


def merge_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each interval list into disjoint intervals, counting the source lines in each."""
    intervals = parse_intervals(
        read_table(spark, data_dir, "interval_lists")
    ).selectExpr("*", "1 AS n_intervals")
    merged = merge_ranges(intervals, ["list_name", "contig"], ["n_intervals"])
    return merged.selectExpr("list_name", "contig", *_BOUNDS, "n_intervals")


def indel_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indels observed in reads or listed in the catalog, with their support counts."""
    return realignment.indel_evidence(
        *read_tables(spark, data_dir, "alignments", "known_variants")
    )


def left_align_known_indels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-align known indels so that equivalent representations normalize to the same variant."""
    variants, genome = read_tables(spark, data_dir, "known_variants", "genome_tiles")
    return known.left_align(known.known_indels(variants), genome)


def realign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the target intervals where each run's reads may be misaligned around an indel."""
    alignments, variants = read_tables(spark, data_dir, "alignments", "known_variants")
    targets = cleaning.list_targets(
        alignments, variants, new_temp_path(spark, "targets")
    )
    return targets.selectExpr("run_name", "contig", *_BOUNDS, "n_observed", "n_known")


def realign_known_indels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign ungapped reads that score better with a known indel and return the new alignments and both scores."""
    return _realign_around_known_indels(spark, data_dir).drop("run_name")


def realign_read_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reads, including clipped and gapped ones, that align better to a consensus built from observed indels."""
    return realign_to_consensus(
        *read_tables(spark, data_dir, "alignments", "known_variants", "genome_tiles")
    )


def repair_mate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each paired record's mate position and template length after realignment around known indels."""
    updates = _realign_around_known_indels(spark, data_dir)
    realigned = realignment.apply_realignment(
        read_tagged_alignments(spark, data_dir), updates
    )
    return mate_fields(realigned).drop("run_name")


def dedup_realign_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and realign all sorted buckets (stage 2) and return one row per written alignment."""
    tables = read_tables(
        spark,
        data_dir,
        "alignments",
        "stage_keys",
        "read_groups",
        "known_variants",
        "genome_tiles",
    )
    cleaned = cleaning.clean_runs(*tables, new_temp_path(spark, "cleaned"))
    return cleaned.select(
        "aln_id",
        "run_name",
        "chr_bucket",
        "contig",
        "flag",
        "pos",
        "cigar",
        "is_realigned",
    )
