"""Queries that import raw text files or export stored data."""

from pyspark.sql import DataFrame, SparkSession

from readloom.plans import exporting, importing
from readloom.plans.stores import VariantCatalog
from readloom.sources.lines import files_ending
from readloom.sources.tables import read_table, read_tables
from readloom.workspace import new_temp_path


def _load_inbox_lines(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    return files_ending(read_table(spark, data_dir, "inbox_lines"), suffix)


def import_fastq_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import FASTQ records from the inbox with their validation status."""
    return importing.import_fastq(
        _load_inbox_lines(spark, data_dir, ".fastq"), new_temp_path(spark, "fastq")
    )


def import_fasta_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import FASTA contigs from the inbox as 60-base tiles."""
    return importing.import_fasta(
        _load_inbox_lines(spark, data_dir, ".fa"), new_temp_path(spark, "fasta")
    )


def import_known_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import VCF lines from the inbox and return one row per alternate allele."""
    return importing.import_vcf(
        _load_inbox_lines(spark, data_dir, ".vcf"), new_temp_path(spark, "vcf")
    )


def import_sam_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import SAM lines from the inbox as typed records."""
    return importing.import_sam(
        _load_inbox_lines(spark, data_dir, ".sam"), new_temp_path(spark, "sam")
    )


def import_interval_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate interval list lines and validate them against the reference genome."""
    lines, genome = read_tables(spark, data_dir, "interval_lists", "genome_tiles")
    return importing.import_intervals(lines, genome, new_temp_path(spark, "intervals"))


def upsert_known_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert inbox VCF records into the known-sites catalog and return it with each allele's change type."""
    catalog = VariantCatalog(spark, new_temp_path(spark, "catalog"))
    catalog.start_from(read_table(spark, data_dir, "known_variants"))
    catalog.merge(_load_inbox_lines(spark, data_dir, ".vcf"))
    return catalog.read()


def export_sam_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run as sorted SAM text and return one row per record with its SAM line."""
    tables = read_tables(spark, data_dir, "alignments", "read_groups", "genome_tiles")
    return exporting.export_sam(*tables, new_temp_path(spark, "sam"))


def export_cohort_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all samples to a single VCF and return one row per variant site with its VCF line."""
    return exporting.export_cohort_vcf(
        read_table(spark, data_dir, "raw_calls"), new_temp_path(spark, "cohort")
    )


def alignments_to_fastq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's reads to FASTQ so they can be remapped, and return one row per read."""
    return exporting.export_fastq(
        read_table(spark, data_dir, "alignments"), new_temp_path(spark, "recovered")
    )
