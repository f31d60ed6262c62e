"""Streaming jobs that process FASTQ records as they come off the sequencer."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from readloom.operators.alignments import CONFIDENT_MAPQ
from readloom.operators.placement import place_singly
from readloom.operators.reads import (
    RECORD_KEY,
    get_first_mate_records,
    invalid_records,
    mate_columns,
    valid_reads,
)
from readloom.sinks.index import GenomeIndex
from readloom.sinks.versions import VersionedFolders, UpsertTable
from readloom.streaming.job import StreamJob
from readloom.workspace import settings, temporary_table

# Candidate placements are much larger than the genome windows and spill if sorted; hash join if windows fit a task.
_PLACEMENT_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


class MatePairing(StreamJob):
    """Maintains the `pairs` table of reads whose mates have both arrived. Unmatched mates stay in the state store."""

    SCHEMA = "lane string, read_name string, r1_read_no bigint, r2_read_no bigint, r1_seq string, r2_seq string"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pairs = UpsertTable(
            spark, f"{folder}/pairs", self.SCHEMA, ["read_name", "lane"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        pairs = (
            get_first_mate_records(valid_reads(stream_df), "seq")
            .dropna()
            .select("lane", "read_name", *mate_columns())
        )
        return {
            "pairs": pairs.writeStream.outputMode("update").foreachBatch(
                self._pairs.upsert
            ),
            "quarantine": self.files(invalid_records(stream_df), "quarantine"),
        }

    def result(self) -> DataFrame:
        return self._pairs.read()


class ReadPlacement(StreamJob):
    """Appends each read's placement to `placements`, and each batch's totals per lane and contig to `counts`."""

    PLACEMENTS = (
        "file_name string, read_no bigint, lane string, n_bases int, "
        "contig string, pos int, is_reverse boolean, votes int, mismatches int, mapq int"
    )
    MEASURES = {
        "n_reads": "count(*)",
        "n_mapq10": f"count_if(mapq >= {CONFIDENT_MAPQ})",
        "n_bases": "sum(n_bases)",
        "n_mismatches": "sum(nvl(mismatches, 0))",
    }

    def __init__(self, index: GenomeIndex, folder: str):
        super().__init__(index.windows.sparkSession, folder)
        self._index = index
        self.placements = VersionedFolders(
            self.spark, f"{folder}/placements", self.PLACEMENTS
        )
        counts_schema = ", ".join(
            [
                "lane string, contig string",
                *(f"{name} bigint" for name in self.MEASURES),
            ]
        )
        self._counts = VersionedFolders(self.spark, f"{folder}/counts", counts_schema)

    def _place(self, batch_df: DataFrame, batch_id: int) -> None:
        reads = valid_reads(batch_df).select(
            *RECORD_KEY, "lane", "seq", length("seq").alias("n_bases")
        )
        with settings(batch_df.sparkSession, _PLACEMENT_SETTINGS), ExitStack() as stack:
            placements = place_singly(
                reads,
                *self._index,
                store=lambda df: stack.enter_context(temporary_table(df)),
            )
            self.placements.write(
                placements.select(*self.placements.schema.names), batch_id
            )
        by_contig = (
            self.placements.read([batch_id])
            .fillna("*", ["contig"])
            .groupBy("lane", "contig")
        )
        self._counts.write(
            by_contig.agg(
                *(expr(sql).alias(name) for name, sql in self.MEASURES.items())
            ),
            batch_id,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"placements": stream_df.writeStream.foreachBatch(self._place)}

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start this stateless job, defaulting to the session's shuffle partitions so large batches don't spill."""
        n_partitions = state_partitions or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return super().start(stream_df, n_partitions, **trigger)

    def result(self) -> DataFrame:
        return (
            self._counts.read()
            .groupBy("lane", "contig")
            .agg(*(F.sum(name).alias(name) for name in self.MEASURES))
        )
