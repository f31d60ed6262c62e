"""Base class for streaming jobs, covering the checkpoint and table folder layout and query startup."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State is never evicted, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Unlike Spark's default timestamp encoding, this one supports predicate pushdown.
_FILE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_MIN_STATE_PARTITIONS = 8
_START_LOCK = threading.Lock()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    with _START_LOCK:
        previous_values = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class StreamJob(ABC):
    """Streaming queries that store their progress, state and results in one folder, so they resume after a restart.

    No job sets a watermark: chunks and regions are reprocessed days later, and late rows must not be dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's stream writers, keyed by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result as of the last committed batch."""

    def files(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a writer that appends each row exactly once to a Parquet dataset in the job's folder."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start the streaming queries with a trigger such as `processingTime="1 minute"`.

        `state_partitions` cannot change after the first start. Each partition adds overhead to every batch, so the
        default is one per core rather than the session's shuffle partitions, which are sized for full tables.
        """
        n_partitions = state_partitions or max(
            _MIN_STATE_PARTITIONS, self.spark.sparkContext.defaultParallelism
        )
        writers = self.writers(stream_df)
        settings = (
            _STATE_SETTINGS
            | _FILE_SETTINGS
            | {"spark.sql.shuffle.partitions": str(n_partitions)}
        )
        with _temporary_settings(self.spark, settings):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all data available since the last checkpoint, stop the queries and return the stored result."""
        queries = self.start(stream_df, state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()
