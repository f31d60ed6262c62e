"""Output paths and writers for job results.

A job's folder contains named datasets, most of them partitioned by run. Rewriting a run overwrites only that
run's partition.
"""

from collections.abc import Sequence
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, to_csv
from pyspark.sql.types import StructType

from readloom.functions.coordinates import contig_rank
from readloom.operators.progress import TASK, stage_key
from readloom.operators.ranking import collect_distinct_names, with_sort_key
from readloom.schemas import BUCKETED_ALIGNMENTS, column_names
from readloom.workspace import exists, find_paths

PARQUET = {"format": "parquet", "compression": "zstd"}
TEXT = {"format": "text"}
GZIP_TEXT = {"format": "text", "compression": "gzip"}
_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV = {"format": "csv"} | _NO_TRIM_OPTIONS
TSV = CSV | {"sep": "\t"}
TSV_WITH_HEADER = TSV | {"header": True}

# Spark uses this folder name for an empty or null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_csv_fields(*columns: Column | str) -> Column:
    """Format the columns as a CSV line, consistent with the `CSV` write options."""
    return to_csv(struct(*columns), _NO_TRIM_OPTIONS)


def list_run_folders(
    spark: SparkSession, path: str, run_column: str = "run_name"
) -> dict[str, str]:
    """Map each run name in a dataset to its partition folder."""
    folders = {
        folder.rsplit("=", 1)[1]: folder
        for folder in find_paths(spark, f"{path}/{run_column}=*")
    }
    return {
        "" if name == _HIVE_DEFAULT_PARTITION else unquote(name): folder
        for name, folder in folders.items()
    }


def resolve_run_folder(spark: SparkSession, path: str, run_name: str | None) -> str:
    """Return the run's partition folder, or `path` if no run is given or the dataset is not partitioned by run."""
    run_folders = {} if run_name is None else list_run_folders(spark, path)
    if run_folders and run_name not in run_folders:
        raise FileNotFoundError(f"{path} holds no run {run_name}.")
    return run_folders.get(run_name, path)


def report_path(folder: str, name: str, run_name: str | None) -> str:
    """Return the path of a report with no run column. Single-run jobs get separate paths to avoid overwrites."""
    if run_name is None:
        return f"{folder}/{name}"
    return f"{folder}/{name}_by_run/run_name={quote(run_name, safe='') or _HIVE_DEFAULT_PARTITION}"


def replace(
    df: DataFrame, path: str, options: dict = PARQUET, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite an entire dataset."""
    df.write.partitionBy(*partition_by).save(
        path, mode="overwrite", partitionOverwriteMode="static", **options
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], options: dict = PARQUET
) -> None:
    """Overwrite only the partitions present in `df`."""
    df.write.partitionBy(*partition_by).save(
        path, mode="overwrite", partitionOverwriteMode="dynamic", **options
    )


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    replace(df, path, PARQUET, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class JobOutput:
    """A job's output folder, scoped to the runs listed in the `run_column` of `source`."""

    def __init__(self, folder: str, source: DataFrame, run_column: str = "run_name"):
        self.spark = source.sparkSession
        self.folder = folder
        self._source = source
        self._unit = run_column
        self._run = coalesce(run_column, lit(""))
        self._is_new = not exists(self.spark, folder)

    @cached_property
    def runs(self) -> list[str]:
        """The names of the runs that the job writes."""
        return collect_distinct_names(
            self._source.withColumn(self._unit, self._run), self._unit
        )

    def path(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.folder}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        options: dict = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the job's run partitions in a single pass, also clearing runs that no longer have rows."""
        self._empty(name)
        df.write.partitionBy(self._unit, *partition_by).save(
            self.path(name), mode="append", **options
        )

    def _empty(self, name: str) -> None:
        """Truncate the job's run partitions by overwriting them with an empty DataFrame, leaving no part files."""
        empty_df = self.spark.range(0).selectExpr("id", "id AS part")
        for run, folder in list_run_folders(
            self.spark, self.path(name), self._unit
        ).items():
            if run in self.runs:
                replace(empty_df, folder, partition_by=["part"])

    def withdraw(self, name: str) -> None:
        """Clear the job's runs from a text manifest of completed work before they are reprocessed."""
        self._empty(name)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet dataset, filtered to the job's runs."""
        df = self.spark.read.schema(schema).parquet(self.path(name))
        filtered_df = df if self._is_new else df.filter(self._run.isin(self.runs))
        return filtered_df.withColumn(self._unit, self._run).select(*schema.names)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet dataset and read back the job's rows."""
        self.write(name, df, PARQUET, partition_by)
        return self.read(name, df.schema)


class StageOutput(JobOutput):
    """The output of a stage that processes `tasks`, each one a (run, chromosome bucket) pair.

    As a context manager, it clears the runs' completion keys on entry and writes new ones only on success. With
    `keep_finished`, the runs' other buckets and their completion keys are preserved.
    """

    def __init__(self, folder: str, tasks: DataFrame, keep_finished: bool = False):
        super().__init__(folder, tasks)
        self.tasks = tasks.select(*TASK)
        self.keep_finished = keep_finished

    def __enter__(self) -> "StageOutput":
        if not self.keep_finished:
            self.withdraw("keys")
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None:
            self.add_keys(self.tasks)

    def add_keys(self, completed_tasks: DataFrame) -> None:
        """Append the completion keys of the given tasks to the `keys` dataset."""
        keys_df = completed_tasks.repartition("run_name").select(
            "run_name", stage_key()
        )
        keys_df.write.partitionBy("run_name").save(
            self.path("keys"), mode="append", **TEXT
        )

    def own_runs(self, df: DataFrame) -> DataFrame:
        """Filter to runs with a task in this stage. A restart also reads completed runs and must not modify them."""
        return df.filter(self._run.isin(self.runs)) if self.keep_finished else df

    def write(
        self,
        name: str,
        df: DataFrame,
        options: dict = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().write(name, self.own_runs(df), options, partition_by)

    def own_rows(self, bucketed_df: DataFrame) -> DataFrame:
        """Filter to the rows this stage may write, excluding buckets that must be preserved."""
        return (
            bucketed_df.join(self.tasks, TASK, "left_semi")
            if self.keep_finished
            else bucketed_df
        )

    def write_buckets(self, name: str, df: DataFrame, options: dict = PARQUET) -> None:
        """Write a dataset partitioned by run and bucket."""
        if self.keep_finished:
            overwrite_partitions(df, self.path(name), TASK, options)
        else:
            self.write(name, df, options, ["chr_bucket"])

    def store_alignments(
        self, bucketed_df: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Write full records with their `sort_key`, coordinate-sorted within and across each bucket's files.

        Files are range-partitioned on the full sort order, so neither a long chromosome nor a high-coverage
        position ends up in a single task.
        """
        records = self.own_rows(bucketed_df).select(
            *column_names(BUCKETED_ALIGNMENTS), *extra_columns
        )
        # Precompute the rank as a column so it is evaluated once per row rather than in every comparison.
        ranked_df = records.withColumn("_rank", contig_rank())
        sorted_df = with_sort_key(
            ranked_df, [*TASK, "_rank", "pos", "read_name", "aln_id"]
        ).drop("_rank")
        self.write_buckets("alignments", sorted_df)
        return self.read("alignments", sorted_df.schema)
