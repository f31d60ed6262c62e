"""Aggregations over all aligned bases, computed per genome window.

Reads are split into segments and shuffled once by window; individual bases are never shuffled. An initial count
detects skewed windows that are too large for one task, and these are split into shards. A sample stays in a single
shard unless it exceeds the shard size by itself. Only then are its results partial and merged in a second shuffle.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readloom.functions.arrays import (
    OTHER_BASE,
    base_codes,
    flatten,
    group_indices_by_label,
)
from readloom.operators.alignments import aligned_segments, has_valid_bases
from readloom.operators.genome import split_segments_by_window, build_genome_windows
from readloom.workspace import (
    with_join_hint,
    materialize_as_parquet,
    materialize_and_measure,
)

# A multiple of both the tile and region widths; at 30x coverage a sample has about 450,000 bases per window.
WIDE_WINDOW = 15_000
BASES_PER_SHARD = 2_000_000

_WINDOW_KEY = ["window_no", "contig"]


class GenomeWindow(NamedTuple):
    """The reference window that a summary is computed over."""

    start: int
    base_codes: np.ndarray
    has_all_pieces: bool


class WindowSummary(NamedTuple):
    """Specification for aggregating a window's read segments, grouped by the `by` columns.

    `compute` takes a group's segments, with `window_offset` and `columns`, and returns the columns declared in
    the DDL schema `fields`. `merge` combines partial results, which also include the `by` and `contig` columns.
    """

    by: Sequence[str]
    columns: Sequence[Column | str]
    compute: Callable[[pa.Table, GenomeWindow], dict[str, np.ndarray | pa.Array]]
    fields: str
    merge: Callable[[DataFrame], DataFrame]


class Shards(NamedTuple):
    """Read segments with their `shard` and their group's `is_split` flag, plus the windows replicated per shard."""

    pieces: DataFrame
    windows: DataFrame
    has_split_groups: bool


def _find_skewed_windows(
    reads: DataFrame, group_hash: Column, bases_per_shard: int
) -> DataFrame:
    """Return the windows that need multiple shards, with `n_shards` and the `split_groups` too large for one shard."""
    return (
        split_segments_by_window(aligned_segments(reads), WIDE_WINDOW)
        .groupBy(*_WINDOW_KEY, group_hash.alias("group"))
        .agg((F.sum("length") / bases_per_shard).alias("load"))
        .groupBy(*_WINDOW_KEY)
        .agg(
            expr("ceil(sum(load)) AS n_shards"),
            expr("collect_list(if(load > 1, group, NULL)) AS split_groups"),
        )
        .where("n_shards > 1")
    )


def partition_into_shards(
    reads: DataFrame, genome: DataFrame, group_cols: Sequence[str], bases_per_shard: int
) -> Shards:
    """Split the placed reads that have valid bases at window boundaries, and shard any skewed windows."""
    group_hash = xxhash64(*group_cols)
    windows = build_genome_windows(genome, WIDE_WINDOW)
    segments = split_segments_by_window(
        aligned_segments(reads.where(has_valid_bases())), WIDE_WINDOW
    )
    skewed_windows, n_skewed, can_broadcast = materialize_and_measure(
        _find_skewed_windows(reads, group_hash, bases_per_shard)
    )
    if not n_skewed:
        single_shard_cols = {"shard": lit(0), "is_split": lit(False)}
        return Shards(
            segments.withColumns(single_shard_cols),
            windows.withColumns(single_shard_cols),
            has_split_groups=False,
        )
    is_split = coalesce(array_contains("split_groups", group_hash), lit(False))
    shard = pmod(
        when(is_split, xxhash64("aln_id")).otherwise(group_hash),
        expr("nvl(n_shards, 1)"),
    )
    segments, windows = (
        df.join(with_join_hint(skewed_windows, can_broadcast), _WINDOW_KEY, "left")
        for df in (segments, windows)
    )
    return Shards(
        segments.withColumns({"shard": shard, "is_split": is_split}),
        windows.selectExpr("*", "explode(sequence(0L, nvl(n_shards, 1) - 1)) AS shard"),
        has_split_groups=not skewed_windows.where("size(split_groups) > 0").isEmpty(),
    )


def _summarise_shards(shards: Shards, summary: WindowSummary) -> DataFrame:
    """Compute the summary for each group in each shard, flagging partial results with `is_partial`."""
    group_cols = list(summary.by)
    compute = summary.compute
    label_fields = [
        "is_partial boolean",
        *(f"{name} string" for name in [*group_cols, "contig"]),
    ]
    schema = StructType.fromDDL(", ".join([*label_fields, summary.fields]))
    arrow_schema = to_arrow_schema(schema)

    def summarise_shard(shard: pa.Table, ref_window: pa.Table) -> pa.Table:
        if not len(shard) or not len(ref_window):
            return arrow_schema.empty_table()
        ref_codes = base_codes(flatten(ref_window["window_bases"])[0])
        ref_codes = np.pad(
            ref_codes, (0, WIDE_WINDOW - len(ref_codes)), constant_values=OTHER_BASE
        )
        start = ref_window["window_no"][0].as_py() * WIDE_WINDOW + 1
        tables = []
        shard = shard.combine_chunks()
        for label, rows in group_indices_by_label(
            shard.select(["is_split", *group_cols])
        ):
            result = pa.table(
                compute(
                    shard.take(rows),
                    GenomeWindow(start, ref_codes, has_all_pieces=not label[0]),
                )
            )
            label_cols = [
                pa.repeat(value, len(result))
                for value in (*label, ref_window["contig"][0])
            ]
            tables.append(pa.table([*label_cols, *result.columns], schema=arrow_schema))
        return pa.concat_tables(tables).combine_chunks()

    shard_key = [*_WINDOW_KEY, "shard"]
    segments = shards.pieces.select(
        *shard_key, "is_split", *group_cols, "window_offset", *summary.columns
    ).groupBy(*shard_key)
    return segments.cogroup(
        shards.windows.select(*shard_key, "window_bases").groupBy(*shard_key)
    ).applyInArrow(summarise_shard, schema)


def summarise_windows(
    reads: DataFrame,
    genome: DataFrame,
    summary: WindowSummary,
    bases_per_shard: int = BASES_PER_SHARD,
) -> DataFrame:
    """Summarise the aligned bases of placed `reads`, skipping reads with invalid bases. Bases are scanned only once."""
    shards = partition_into_shards(reads, genome, summary.by, bases_per_shard)
    results = _summarise_shards(shards, summary)
    if not shards.has_split_groups:
        return results.drop("is_partial")
    results = materialize_as_parquet(results)
    complete, partial = (
        results.where(col("is_partial") == is_partial).drop("is_partial")
        for is_partial in (False, True)
    )
    return complete.unionByName(summary.merge(partial))
