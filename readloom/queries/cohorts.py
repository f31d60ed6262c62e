"""Cohort-level queries across all samples."""

from pyspark.sql import DataFrame, SparkSession

from readloom.plans import cohorts
from readloom.sources.tables import read_table, read_tables, read_tagged_alignments
from readloom.workspace import new_temp_path


def joint_genotype_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cohort VCF and return one row per sample and variant site, distinguishing hom-ref from missing data."""
    alignments_df = read_tagged_alignments(spark, data_dir)
    genome = read_table(spark, data_dir, "genome_tiles")
    return cohorts.genotype_cohort(
        alignments_df, genome, new_temp_path(spark, "cohort")
    ).drop("pl")


def check_lane_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lane against each sample at known SNPs to detect swapped or mislabelled lanes before pooling."""
    tables = read_tables(
        spark, data_dir, "alignments", "read_groups", "known_variants", "genome_tiles"
    )
    return cohorts.verify_lane_identity(*tables, new_temp_path(spark, "identity"))


def build_sample_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sample's consensus FASTA, with its passing SNPs and indels applied, and return one row per line."""
    calls, genome = read_tables(spark, data_dir, "raw_calls", "genome_tiles")
    return cohorts.build_genomes(calls, genome, new_temp_path(spark, "genomes"))
