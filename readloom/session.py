"""Recommended Spark configuration for these jobs. Results never depend on it."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # High-coverage contigs and duplicate reads skew joins; split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The stored genome index is sorted within its buckets; let joins reuse that ordering.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Bases are ASCII, and the ICU case mappings take seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A pipeline compiles on the order of a hundred stages; cache the generated code and skip column call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("readloom").config(
        map=SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
