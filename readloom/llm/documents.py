"""Shared helpers for corpus operators: table readers, row identity, and Arrow UDFs over full texts."""

from collections.abc import Callable, Iterable, Iterator
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    from_json,
    inline,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_SLICE = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table of test items (item_id, text)."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty().cast("binary")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the row is in `fold`, based on the CRC32 of `doc_id` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array from one JSON string, since a regular array literal costs a JVM call per element."""
    return from_json(lit(str([int(value) for value in values])), "array<long>")


def pack_row(docs: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except `excluded_cols` into a `row` struct to avoid name collisions with temporary columns."""
    names = docs.drop(*excluded_cols).columns
    return struct(
        *(col("`{}`".format(name.replace("`", "``"))) for name in names)
    ).alias("row")


def with_packed_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct that keeps operator output from overwriting the input columns."""
    return docs.select("doc_id", "text", pack_row(docs))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one slice at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_SLICE).columns
                )
            )


def iter_batches[T](
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each batch as soon as its total size reaches `limit`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. The JVM and Python workers each hold several copies."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def with_udf_columns(
    df: DataFrame, func: Callable[..., tuple], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each row's `input_cols`. Only those columns leave the JVM."""
    return with_batch_udf_columns(
        df, lambda rows: starmap(func, rows), schema, *input_cols
    )


def with_batch_udf_columns(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Like `with_udf_columns`, but `func` takes a batch of rows and yields one result per row, in order."""
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = iter_rows([pa.record_batch(list(columns), names=[""] * len(columns))])
        batches = iter_batches(func(rows), lambda _: 1, _ROWS_PER_SLICE)
        return pa.concat_arrays(
            [
                pa.array([], arrow_type),
                *(pa.array(batch, arrow_type) for batch in batches),
            ]
        )

    # Wrap the UDF in a generator so it is evaluated once, even if several filters reference its output.
    results = inline(array(arrow_udf(apply, output_schema)(*input_cols)))
    return df.select(pack_row(df, *output_schema.names), results).select(
        "row.*", *output_schema.names
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Apply `func` to each partition's row iterator, producing rows that match `schema`."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in iter_batches(
            func(iter_rows(batches)), lambda _: 1, batch_rows
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return df.mapInArrow(apply, schema)
