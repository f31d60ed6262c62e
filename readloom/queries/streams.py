"""Streaming queries that process all available data in a table and return the contents of the sink."""

from pyspark.sql import DataFrame, SparkSession

from readloom.plans.aligning import build_index
from readloom.sources.tables import read_table, stream_table
from readloom.streaming.alignments import (
    ChromosomeIngest,
    HourlyProgress,
    RegionCoverage,
)
from readloom.streaming.reads import MatePairing, ReadPlacement
from readloom.streaming.results import CallUpsert, RecalibrationMerge
from readloom.workspace import new_temp_path


def stream_pair_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read pairs for which both mates have arrived."""
    return MatePairing(spark, new_temp_path(spark, "pairing")).catch_up(
        stream_table(spark, data_dir, "fastq_records")
    )


def stream_place_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map incoming reads and return running counts per lane and contig."""
    genome = read_table(spark, data_dir, "genome_tiles")
    work_dir = new_temp_path(spark, "placing")
    job = ReadPlacement(build_index(genome, f"{work_dir}/index"), work_dir)
    return job.catch_up(stream_table(spark, data_dir, "fastq_records"))


def stream_chromosome_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest alignments into chromosome buckets and return the deduplicated records."""
    ingested = ChromosomeIngest(spark, new_temp_path(spark, "ingest")).catch_up(
        stream_table(spark, data_dir, "alignments")
    )
    return ingested.select(*ChromosomeIngest.IDENTITY, "chr_bucket")


def stream_hourly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly throughput and mapping rate for each run."""
    return HourlyProgress(spark, new_temp_path(spark, "progress")).catch_up(
        stream_table(spark, data_dir, "alignments")
    )


def stream_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative coverage per sample and region to show when sequencing depth is sufficient."""
    job = RegionCoverage(
        read_table(spark, data_dir, "read_groups"), new_temp_path(spark, "coverage")
    )
    return job.catch_up(stream_table(spark, data_dir, "alignments"))


def stream_recal_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recalibration table merged across all completed regions."""
    return RecalibrationMerge(spark, new_temp_path(spark, "recal")).catch_up(
        stream_table(spark, data_dir, "recal_counts")
    )


def stream_call_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert variant calls and return the latest call per sample and site."""
    return CallUpsert(spark, new_temp_path(spark, "calls")).catch_up(
        stream_table(spark, data_dir, "raw_calls")
    )
