"""Batch and streaming readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from readloom.operators.alignments import with_read_group
from readloom.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<name>.parquet` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tagged_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read alignments enriched with the sample, library and platform of their read group."""
    return with_read_group(*read_tables(spark, data_dir, "alignments", "read_groups"))


def stream_files(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int = 1 << 36
) -> DataFrame:
    """Stream the Parquet files arriving at a path in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the same table as `read_table`, but as a stream."""
    # The file stream source accepts a single file only as a glob pattern.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name])
