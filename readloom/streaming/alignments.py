"""Streaming jobs that process alignment chunks as they arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from readloom.functions import cigar, flags
from readloom.functions.coordinates import REGION_WIDTH
from readloom.operators.alignments import (
    CONFIDENT_MAPQ,
    filter_mapped_with_bucket,
    with_read_group,
    with_regions,
)
from readloom.operators.progress import TASK
from readloom.schemas import BUCKETED_ALIGNMENTS
from readloom.sinks.versions import UpsertTable
from readloom.sources.files import read_stored
from readloom.streaming.job import StreamJob


class ChromosomeIngest(StreamJob):
    """Appends mapped records to `alignments`, partitioned by run and bucket and deduplicated across deliveries.

    Each task deduplicates locally before the shuffle. Records are then distributed evenly by the deduplication key
    and written without repartitioning, so a high-coverage bucket's write parallelism scales with its share of rows.
    """

    IDENTITY = ["run_name", "sample_chunk", "read_name", "flag", "contig", "pos"]

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        dedup_keys = self.IDENTITY

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indexed_keys = pa.table(batch.select(dedup_keys)).append_column(
                    "row", pa.array(np.arange(len(batch)))
                )
                first_indices = indexed_keys.group_by(
                    dedup_keys, use_threads=False
                ).aggregate([("row", "min")])
                yield batch.take(first_indices["row_min"].to_numpy())

        mapped_df = filter_mapped_with_bucket(stream_df)
        deduplicated_df = mapped_df.mapInArrow(
            deduplicate_batches, mapped_df.schema
        ).dropDuplicates(dedup_keys)
        return {
            "alignments": self.files(deduplicated_df, "alignments").partitionBy(*TASK)
        }

    def result(self) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/alignments", BUCKETED_ALIGNMENTS)


class HourlyProgress(StreamJob):
    """Maintains the `hours` table of output counts per run and hour written. Late rows update their original hour.

    Streaming aggregations don't support distinct counts, so the job first aggregates by chunk into the `chunks`
    table, then re-aggregates the hours that each batch changed.
    """

    KEYS = ["run_name", "hour_start"]
    COUNTS = {
        "n_rows": "count(*)",
        "n_mapped": f"count_if(flag & {flags.UNMAPPED} = 0)",
        "n_mapq10": f"count_if(flag & {flags.UNMAPPED} = 0 AND mapq >= {CONFIDENT_MAPQ})",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        base_schema = ", ".join(
            [
                "run_name string, hour_start timestamp",
                *(f"{name} bigint" for name in self.COUNTS),
            ]
        )
        chunk_keys = [*self.KEYS, "sample_chunk"]
        self._chunks = UpsertTable(
            spark, f"{folder}/chunks", f"{base_schema}, sample_chunk string", chunk_keys
        )
        self._hours = UpsertTable(
            spark, f"{folder}/hours", f"{base_schema}, n_chunks bigint", self.KEYS
        )

    def chunks_of_changed_hours(self, batch_id: int) -> DataFrame:
        """Read all chunks for the hours a batch changed. The scan skips data outside that time range."""
        changed_hours = self._chunks.written_by(batch_id).select(*self.KEYS)
        epoch_seconds = unix_seconds("hour_start")
        bounds = changed_hours.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
        in_bounds = col("hour_start").between(
            *(timestamp_seconds(lit(bound).cast("long")) for bound in bounds)
        )
        return (
            self._chunks.read()
            .filter(in_bounds)
            .join(changed_hours.distinct(), self.KEYS, "left_semi")
        )

    def _store(self, changed_chunks: DataFrame, batch_id: int) -> None:
        self._chunks.upsert(changed_chunks, batch_id)
        aggregates = [
            *(F.sum(name).alias(name) for name in self.COUNTS),
            count("*").alias("n_chunks"),
        ]
        self._hours.upsert(
            self.chunks_of_changed_hours(batch_id).groupBy(*self.KEYS).agg(*aggregates),
            batch_id,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        chunk_counts = (
            stream_df.groupBy(
                "run_name", window("written_at", "1 hour"), "sample_chunk"
            )
            .agg(*(expr(sql).alias(name) for name, sql in self.COUNTS.items()))
            .withColumn("hour_start", col("window.start"))
        )
        return {
            "hours": chunk_counts.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def result(self) -> DataFrame:
        return self._hours.read()


class RegionCoverage(StreamJob):
    """Maintains the `coverage` table of read counts, aligned bases and mean depth per sample and region."""

    SCHEMA = "sample_name string, contig string, region_no int, n_reads bigint, aligned_bases bigint, mean_depth double"
    KEYS = ["sample_name", "contig", "region_no"]

    def __init__(self, read_groups: DataFrame, folder: str):
        super().__init__(read_groups.sparkSession, folder)
        self._read_groups = read_groups
        self._coverage = UpsertTable(
            self.spark, f"{folder}/coverage", self.SCHEMA, self.KEYS
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        overlap_sql = f"""aggregate(blocks, 0L, (total, block) -> total + greatest(0,
            least(pos + block.ref_offset + block.length - 1, (region_no + 1) * {REGION_WIDTH})
            - greatest(pos + block.ref_offset - 1, region_no * {REGION_WIDTH})))"""
        tagged_df = with_read_group(
            stream_df.filter(flags.has_none(flags.EXCLUDED_FROM_COUNTS)),
            self._read_groups,
        )
        coverage = (
            with_regions(
                tagged_df.withColumn("blocks", cigar.operations(cigar.ALIGNED_OPS))
            )
            .withColumn("n_bases", expr(overlap_sql))
            .filter("n_bases > 0")
            .groupBy(*self.KEYS)
            .agg(count("*").alias("n_reads"), F.sum("n_bases").alias("aligned_bases"))
            .withColumn("mean_depth", col("aligned_bases") / REGION_WIDTH)
        )
        return {
            "coverage": coverage.writeStream.outputMode("update").foreachBatch(
                self._coverage.upsert
            )
        }

    def result(self) -> DataFrame:
        return self._coverage.read()
