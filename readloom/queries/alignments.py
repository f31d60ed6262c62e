"""Queries that store, look up and analyse alignments."""

from pyspark.sql import DataFrame, SparkSession

from readloom.functions import cigar, flags
from readloom.operators import alignments, progress
from readloom.plans import aligning, stores
from readloom.sources.intervals import REQUESTS_LIST, parse_intervals
from readloom.sources.tables import read_table, read_tables
from readloom.workspace import new_temp_path


def audit_chunk_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with chunk outputs to find failed, rerun and unlisted chunks."""
    return progress.audit_chunks(
        *read_tables(spark, data_dir, "chunk_manifest", "alignments")
    )


def fan_out_chromosome_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 23 merge tasks with their input chunk and alignment counts."""
    return progress.merge_tasks(
        *read_tables(spark, data_dir, "chunk_manifest", "alignments")
    )


def partition_by_chromosome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write confidently mapped alignments by chromosome bucket, tagged with sample and library, and return them."""
    tables = read_tables(spark, data_dir, "alignments", "read_groups")
    stored_df = aligning.partition_by_chromosome(
        *tables, new_temp_path(spark, "buckets")
    )
    read_group_cols = ["rg", "sample_name", "library_name", "platform"]
    return stored_df.select(
        "aln_id",
        "run_name",
        "sample_chunk",
        "chr_bucket",
        "contig",
        "pos",
        "mapq",
        *read_group_cols
    )


def merge_sort_chromosomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all chunks into sorted buckets and return each mapped alignment with its row number in its bucket."""
    merged = aligning.merge_chunks(
        read_table(spark, data_dir, "alignments"), new_temp_path(spark, "sorted")
    )
    return merged.select("aln_id", "run_name", "chr_bucket", "contig", "pos", "sort_no")


def partition_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alignments by 1000-base region and return one row per non-empty region."""
    return aligning.partition_regions(
        read_table(spark, data_dir, "alignments"), new_temp_path(spark, "regions")
    )


def replace_retried_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all attempts into a chunk store and return the rows from each chunk's latest attempt."""
    stored_df = stores.load_attempts(
        read_table(spark, data_dir, "alignments"), new_temp_path(spark, "chunks")
    )
    return stored_df.select(
        "aln_id", "run_name", "sample_chunk", "written_at", "attempt_no"
    )


def query_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alignments that overlap each requested region."""
    alignments_df, interval_lines = read_tables(
        spark, data_dir, "alignments", "interval_lists"
    )
    return alignments.query_intervals(
        alignments_df, parse_intervals(interval_lines, REQUESTS_LIST)
    )


def flag_bad_cigars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapped alignment's CIGAR with the variant caller's rejection reason, if any."""
    mapped = read_table(spark, data_dir, "alignments").filter(
        flags.has_none(flags.UNMAPPED)
    )
    return mapped.select("aln_id", "cigar", cigar.rejection_reason().alias("reason"))


def aligned_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned blocks of each placed alignment, in read and reference coordinates."""
    return alignments.aligned_blocks(read_table(spark, data_dir, "alignments"))


def read_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid alignment's mismatch count and edit distance against the reference."""
    alignments_df, genome = read_tables(spark, data_dir, "alignments", "genome_tiles")
    return alignments.count_mismatches(alignments_df, genome).drop("run_name")


def alignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mapped, properly paired and confidently mapped reads in each lane."""
    return alignments.summarise_lanes(read_table(spark, data_dir, "alignments"))
