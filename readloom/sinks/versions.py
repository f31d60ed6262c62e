"""Versioned tables. Each write adds a numbered folder, so an interrupted write never affects readers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from readloom.operators.ranking import first_per_group
from readloom.sinks.output import replace
from readloom.workspace import FINISHED, find_paths, has_success_marker, mark_finished


class VersionedFolders:
    """Parquet folders `version=0`, `version=1` and so on, each visible only once committed with a success marker."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        markers = find_paths(self.spark, f"{self.folder}/version=*/{FINISHED}")
        return sorted(int(marker.rsplit("=", 1)[1].split("/")[0]) for marker in markers)

    def write(self, df: DataFrame, version: int) -> None:
        """Write a version unless it is already committed, which makes batch replays idempotent."""
        if has_success_marker(self.spark, self._path(version)):
            # Streaming state only advances when the batch is evaluated.
            df.write.save(format="noop", mode="append")
            return
        replace(df, self._path(version))
        mark_finished(self.spark, self._path(version))

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (by default, all committed ones), including the `version` column."""
        versions = self.versions() if versions is None else versions
        schema = StructType(list(self.schema)).add("version", "long")
        if not versions:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*map(self._path, versions))
        )


class UpsertTable:
    """A merge-on-read table that exposes the latest row for each key.

    Each batch writes only a delta, so its cost doesn't grow with the table. Every `snapshot_every`-th batch
    writes a full snapshot instead, which bounds the number of versions a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        newest_first: Sequence[Column] = (),
        snapshot_every: int = 50,
    ):
        self._folders = VersionedFolders(spark, folder, schema)
        self._keys = keys
        self._order = [*newest_first, desc("version")]
        self._snapshot_every = snapshot_every

    def _since_snapshot(self) -> DataFrame:
        versions = self._folders.versions()
        snapshot_version = max(
            (version for version in versions if version % self._snapshot_every == 0),
            default=0,
        )
        return self._folders.read(
            [version for version in versions if version >= snapshot_version]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self._keys, self._order).drop("version")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Intended as a `foreachBatch` callback."""
        df = batch_df.select(*self._folders.schema.names)
        if batch_id and batch_id % self._snapshot_every == 0:
            df = self._newest(
                df.withColumn("version", lit(batch_id)).unionByName(
                    self._since_snapshot()
                )
            )
        self._folders.write(df, batch_id)

    def written_by(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given batch."""
        return self._folders.read([batch_id]).drop("version")

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self._newest(self._since_snapshot())
