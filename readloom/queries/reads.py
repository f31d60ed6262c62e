"""Queries on sample sheets and raw reads."""

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import kmers, reads, sheets
from readloom.plans import splitting
from readloom.sources.tables import read_table, read_tables
from readloom.workspace import new_temp_path

LANE_CHUNK_SIZE = 1000


def _load_valid_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.valid_reads(read_table(spark, data_dir, "fastq_records"))


def validate_sample_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet entry's status against the delivered files, to be looked at before a run starts."""
    sheet, records = read_tables(spark, data_dir, "sample_sheet", "fastq_records")
    return sheets.check_sheet(sheet, sheets.count_records(records))


def split_run_fastq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sample sheet's lanes into gzip chunks of 10,000 reads and return one row per manifest line."""
    sheet, records = read_tables(spark, data_dir, "sample_sheet", "fastq_records")
    return splitting.split_runs(sheet, records, new_temp_path(spark, "split"))


def split_lane_fastq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every lane into gzip chunks of 1,000 reads and return one row per record as written."""
    records = read_table(spark, data_dir, "fastq_records")
    return splitting.split_lanes(
        records, new_temp_path(spark, "lanes"), LANE_CHUNK_SIZE
    )


def pair_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair mates by read name, flagging orphans and pairs whose files are out of sync."""
    return splitting.pair_mates(
        read_table(spark, data_dir, "fastq_records"), new_temp_path(spark, "mates")
    )


def rechunk_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resynchronize mate files and return one row per complete pair with its new pair number and chunk."""
    return splitting.rechunk_pairs(
        read_table(spark, data_dir, "fastq_records"), new_temp_path(spark, "pairs")
    )


def fastq_cycle_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cycle quality and base composition to detect bad lanes before alignment."""
    return reads.cycle_profile(_load_valid_reads(spark, data_dir))


def approx_distinct_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct 16-mers per lane; unusually low or high counts indicate a quality problem."""
    return kmers.sketch_variety(_load_valid_reads(spark, data_dir))


def approx_frequent_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overrepresented 16-mers in the reads, such as those from adapters and repeats."""
    return kmers.frequent_kmers(_load_valid_reads(spark, data_dir))
