"""Versioned tables that support incremental updates: chunk alignments and the catalog of known variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from readloom.operators.known import (
    SITES_CATALOG,
    filter_by_catalog,
    known_alleles,
    merge_catalog,
)
from readloom.operators.progress import CHUNK
from readloom.schemas import ALIGNMENTS, column_names
from readloom.sinks.output import replace
from readloom.sinks.versions import VersionedFolders
from readloom.sources.vcf import bad_vcf_lines, parse_vcf, split_alleles
from readloom.workspace import broadcast_if_small, materialize, run_concurrently

ATTEMPT_KEY = [*CHUNK, "written_at"]


class ChunkStore:
    """Alignment store keyed by chunk, where a chunk's latest attempt replaces all of its earlier rows.

    Each batch appends a version to `records`, then commits by appending a version to the `attempts` log. Readers
    look up each chunk's current version in the log, so stored files are never rewritten.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._records = VersionedFolders(spark, f"{base_dir}/records", ALIGNMENTS)
        log_schema = "run_name string, sample_chunk string, written_at timestamp, stored_in bigint"
        self._attempts = VersionedFolders(spark, f"{base_dir}/attempts", log_schema)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert each chunk's latest attempt in the batch, unless the same or a newer attempt is already stored.

        An interrupted batch is not visible to readers and is safe to retry.
        """
        attempts = materialize(batch_df.select(*ATTEMPT_KEY).distinct())
        committed = (
            self._attempts.read()
            .groupBy(*CHUNK)
            .agg(F.max("written_at").alias("stored_at"))
        )
        latest = (
            attempts.groupBy(*CHUNK)
            .agg(F.max("written_at").alias("written_at"))
            .join(committed, CHUNK, "left")
        )
        upsert_keys = broadcast_if_small(
            latest.filter("stored_at IS NULL OR written_at > stored_at").select(
                *ATTEMPT_KEY
            )
        )
        version = len(self._records.versions())
        self._records.write(
            batch_df.join(upsert_keys, ATTEMPT_KEY, "left_semi").select(
                *column_names(ALIGNMENTS)
            ),
            version,
        )
        log_entries = attempts.join(
            upsert_keys.withColumn("stored_in", lit(version).cast("bigint")),
            ATTEMPT_KEY,
            "left",
        )
        self._attempts.write(log_entries, len(self._attempts.versions()))

    def read(self) -> DataFrame:
        """Return each chunk's current rows, with the chunk's attempt count as `attempt_no`."""
        attempt_no = expr("int(count(DISTINCT written_at)) AS attempt_no")
        current_versions = (
            self._attempts.read()
            .groupBy(*CHUNK)
            .agg(F.max("stored_in").alias("version"), attempt_no)
        )
        return (
            self._records.read()
            .join(broadcast_if_small(current_versions), [*CHUNK, "version"])
            .drop("version")
        )


def load_attempts(alignments: DataFrame, output_dir: str) -> DataFrame:
    """Load each chunk's first attempt into a `ChunkStore`, upsert the retries, and return the current rows."""
    store = ChunkStore(alignments.sparkSession, output_dir)
    first_attempts = broadcast_if_small(
        alignments.groupBy(*CHUNK).agg(F.min("written_at").alias("written_at"))
    )
    store.apply(alignments.join(first_attempts, ATTEMPT_KEY, "left_semi"))
    store.apply(alignments.join(first_attempts, ATTEMPT_KEY, "left_anti"))
    return store.read()


class VariantCatalog:
    """Table of known alleles. Each merge writes a new version; readers see the previous one until it completes."""

    SCHEMA = "contig string, pos int, ref_allele string, alt_allele string, variant_name string, change_kind string"

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._versions = VersionedFolders(spark, f"{base_dir}/alleles", self.SCHEMA)

    def start_from(self, known_variants: DataFrame) -> None:
        """Write the site catalog's alleles as the initial version, unless a version already exists."""
        if not self._versions.versions():
            self._versions.write(
                known_alleles(filter_by_catalog(known_variants, SITES_CATALOG)), 0
            )

    def merge(self, vcf_lines: DataFrame) -> None:
        """Merge an incoming VCF into the catalog and write its invalid lines to `quarantine`."""
        version = len(self._versions.versions())
        merged = merge_catalog(
            self.read().drop("change_kind"), split_alleles(parse_vcf(vcf_lines))
        )
        run_concurrently(
            vcf_lines.sparkSession,
            lambda: replace(
                bad_vcf_lines(vcf_lines), f"{self._folder}/quarantine/version={version}"
            ),
            lambda: self._versions.write(merged, version),
        )

    def read(self) -> DataFrame:
        """Return the latest complete version, where `change_kind` records how its merge affected each allele."""
        return self._versions.read(self._versions.versions()[-1:]).drop("version")
