"""Streaming jobs that process covariate counts and genotype calls from completed regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from readloom.operators.calls import latest_first_order, upper_alleles
from readloom.operators.covariates import COVARIATES
from readloom.operators.known import SITE
from readloom.operators.recalibration import (
    is_usable,
    count_aggregates,
    filter_valid_counts,
)
from readloom.schemas import COVARIATE_COUNTS
from readloom.sinks.versions import UpsertTable
from readloom.streaming.job import StreamJob


class RecalibrationMerge(StreamJob):
    """Aggregates covariate counts into `recal_table`, counting redelivered rows only once."""

    SCHEMA = f"{COVARIATE_COUNTS}, n_rows bigint, q_empirical int"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = UpsertTable(
            spark, f"{folder}/recal_table", self.SCHEMA, COVARIATES
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        totals = (
            filter_valid_counts(stream_df)
            .groupBy(*COVARIATES)
            .agg(*count_aggregates(), count("*").alias("n_rows"))
        )
        return {
            "recal_table": totals.writeStream.outputMode("update").foreachBatch(
                self._table.upsert
            ),
            "quarantine": self.files(
                stream_df.filter(~is_usable(stream_df)), "quarantine"
            ),
        }

    def result(self) -> DataFrame:
        return self._table.read()


class CallUpsert(StreamJob):
    """Maintains the `calls` table with the latest call per sample and site, regardless of arrival order."""

    SCHEMA = (
        "sample_name string, contig string, pos int, ref_allele string, alt_allele string, "
        "call_id bigint, run_name string, gt string, qual double, dp int, called_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._calls = UpsertTable(
            spark,
            f"{folder}/calls",
            self.SCHEMA,
            [*SITE, "sample_name"],
            latest_first_order(),
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "calls": upper_alleles(stream_df).writeStream.foreachBatch(
                self._calls.upsert
            )
        }

    def result(self) -> DataFrame:
        return self._calls.read()
