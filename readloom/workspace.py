"""Shared storage for intermediate results, and common execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 128 << 20
FINISHED = "_FINISHED"

# Force skew join optimization in any session, and clean up shuffle files as soon as the output is written.
WHILE_STORING = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only a local session may go without `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="readloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether the path exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a success marker to indicate that the folder's contents are complete."""
    file_system, marker_path = _locate(spark, f"{folder}/{FINISHED}")
    file_system.createNewFile(marker_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Check whether the folder was marked as complete."""
    return exists(spark, f"{folder}/{FINISHED}")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings for the actions inside the block."""
    previous_values = {name: spark.conf.get(name) for name in values}
    changed_names = [name for name in values if previous_values[name] != values[name]]
    for name in changed_names:
        spark.conf.set(name, values[name])
    try:
        yield
    finally:
        for name in changed_names:
            spark.conf.set(name, previous_values[name])


def _store(frame: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet folder and read it back."""
    with settings(frame.sparkSession, WHILE_STORING):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize as Parquet so Spark knows the actual size; a `materialize` checkpoint keeps the old estimate."""
    return _store(frame, new_temp_path(frame.sparkSession, "table"))


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_as_parquet`, but delete the files on exit. No lazy result may depend on them afterwards."""
    path = new_temp_path(frame.sparkSession, "temporary")
    try:
        yield _store(frame, path)
    finally:
        file_system, hadoop_path = _locate(frame.sparkSession, path)
        file_system.delete(hadoop_path, True)


def _estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate a row's size in memory: 8 bytes per field, plus the contents of variable-length fields."""
    varlen_cols = [
        name
        for name, dtype in frame.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    byte_lengths = (
        coalesce(octet_length(frame[name].cast("string")), lit(0))
        for name in varlen_cols
    )
    return sum(byte_lengths, lit(8 * len(frame.columns) + 8).cast("long"))


def _size(frame: DataFrame) -> list[Column]:
    return [
        count("*").alias("rows"),
        coalesce(F.sum(_estimate_row_bytes(frame)), lit(0)).alias("size"),
    ]


def _fits_broadcast(rows: int, size: int, max_rows: int | None = None) -> bool:
    return (
        rows <= (MAX_BROADCAST_ROWS if max_rows is None else max_rows)
        and size <= MAX_BROADCAST_BYTES
    )


def materialize_and_measure(
    frame: DataFrame, max_rows: int | None = None
) -> tuple[DataFrame, int, bool]:
    """Materialize the DataFrame and return it with its row count and whether it is small enough to broadcast."""
    observation = Observation()
    materialized_df = materialize_as_parquet(frame.observe(observation, *_size(frame)))
    metrics = observation.get
    return (
        materialized_df,
        metrics["rows"],
        _fits_broadcast(**metrics, max_rows=max_rows),
    )


def with_join_hint(materialized_df: DataFrame, is_small: bool) -> DataFrame:
    """Add a broadcast hint if the table is small, otherwise a sort-merge join hint."""
    return broadcast(materialized_df) if is_small else materialized_df.hint("merge")


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize a join input and hint a broadcast join if its measured size allows, otherwise a sort-merge join."""
    materialized_df, _, is_small = materialize_and_measure(frame)
    return with_join_hint(materialized_df, is_small)


def broadcast_table_if_small(table: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, for a table that is already materialized and only needs to be measured."""
    return with_join_hint(table, _fits_broadcast(*table.agg(*_size(table)).first()))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results, re-raising the first failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
