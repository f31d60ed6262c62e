"""Shards of nearly equal bytes, by sampled splitters. Only DataFrame functions touch the rows.

Rows are ordered by a key that starts with a hash of the text, which mixes the sources and keeps equal texts side by
side. Quantiles of a size-weighted sample cut the keys into many more ranges than shards; the ranges are then weighed
exactly, the overfull ones are sampled and cut again, and runs of ranges make the shards. Only a few numbers per range
are collected, so their size follows the number of shards and not the data.
"""

from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from readloom.llm.documents import long_array_literal, pack_row, text_or_empty
from readloom.operators.ranking import range_partition_and_sort
from readloom.workspace import materialize_as_parquet, temporary_table

RECORD_OVERHEAD = 16

_ROW_BITS = 24
_BLOCK_BITS = 16
_SAMPLES_PER_RANGE = 8


def _key_and_size() -> tuple[Column, Column]:
    """A non-negative key, with the text's hash in the high bits and the id's in the low ones, and the row's bytes."""
    text_part = shiftleft(
        shiftrightunsigned(xxhash64(text_or_empty()), _ROW_BITS + 1), _ROW_BITS
    )
    key = text_part + pmod(xxhash64("doc_id"), lit(1 << _ROW_BITS))
    return key.alias("key"), (
        octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    ).alias("size")


def _min_key_for_text(key: int) -> int:
    """The least key that a row with the same text can have."""
    return key >> _ROW_BITS << _ROW_BITS


def _with_range(keyed: DataFrame, splitters: list[int]) -> DataFrame:
    """Add `range_no`, the number of the last splitter that isn't above the key, by binary search."""
    bounds = long_array_literal(splitters)
    steps = long_array_literal(
        1 << bit for bit in reversed(range(len(splitters).bit_length()))
    ).cast("array<int>")

    def narrow(low: Column, step: Column) -> Column:
        return when(get(bounds, low + step) <= col("key"), low + step).otherwise(low)

    return keyed.withColumn("range_no", aggregate(steps, lit(0), narrow))


def _collect_range_stats(ranged: DataFrame) -> list[Row]:
    """The exact extent of every range that has rows, in key order."""
    measures = F.sum("size"), count("*"), F.min("key"), F.max("key"), F.max("size")
    weighed = ranged.groupBy("range_no").agg(*measures)
    return sorted(
        weighed.toDF("range_no", "size", "rows", "low", "high", "largest").collect()
    )


def _split_oversized_ranges(
    ranged: DataFrame, overfull: list[Row], target: float, seed: int
) -> set[int]:
    """Splitters about every `target` bytes in the given ranges. Only a range of one text is cut within that text."""
    stride = target / _SAMPLES_PER_RANGE
    draw = xxhash64("key", lit(seed)) / 2.0**64 + 0.5
    chosen = array_contains(
        long_array_literal(extent.range_no for extent in overfull), col("range_no")
    )
    sample = ranged.filter((draw * stride < col("size")) & chosen).groupBy(
        "range_no", "key"
    )
    # The middle of each range is cut too, so that it shrinks even if its sample is empty.
    cuts = {
        extent.range_no: [(extent.low + extent.high + 1) // 2] for extent in overfull
    }
    filled = 0.0
    for range_no, key, weight in sorted(
        sample.agg(F.sum(greatest("size", lit(stride)))).collect()
    ):
        if filled + weight > target:
            cuts[range_no].append(key)
            filled = 0.0
        filled += weight
    splitters = set()
    for extent in overfull:
        if _min_key_for_text(extent.low) == _min_key_for_text(extent.high):
            splitters.update(cuts[extent.range_no])
            continue
        starts = [_min_key_for_text(key) for key in sorted(cuts[extent.range_no])]
        heavy_ends = (
            start + (1 << _ROW_BITS)
            for start, following in zip(starts, starts[1:])
            if start == following
        )
        splitters.update(starts, heavy_ends, [_min_key_for_text(extent.high)])
    return splitters


def _balanced_ranges(
    keyed: DataFrame, n_ranges: int
) -> tuple[list[int], list[Row], dict[int, int]]:
    """Splitters, the extents between them, and the floods: overfull ranges of one key, with the rows for a piece."""
    splitters = [0]
    extents = _collect_range_stats(_with_range(keyed, splitters))
    target = sum(extent.size for extent in extents) / n_ranges
    largest_row = max((extent.largest for extent in extents), default=0)

    def is_overfull(extent: Row) -> bool:
        is_mixed = _min_key_for_text(extent.low) != _min_key_for_text(extent.high)
        return extent.size > 3 * target and (is_mixed or extent.size > largest_row)

    while overfull := [
        extent for extent in extents if is_overfull(extent) and extent.low < extent.high
    ]:
        splitters = sorted(
            {
                *splitters,
                *_split_oversized_ranges(
                    _with_range(keyed, splitters), overfull, target, len(splitters)
                ),
            }
        )
        extents = _collect_range_stats(_with_range(keyed, splitters))
    floods = {
        extent.range_no: max(1, int(target // extent.largest))
        for extent in filter(is_overfull, extents)
    }
    return splitters, extents, floods


def _with_index_in_range(ranged: DataFrame, floods: Collection[int]) -> DataFrame:
    """Add each row's `place` in its range, from 0.

    No key divides a flood, so its rows are numbered in blocks as they are read. The blocks are stored, because a task
    that runs again need not form the same ones.
    """

    def place_in(*group: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*group).orderBy("key", "doc_id", "size")
            )
            - 1
        )

    if not floods:
        return ranged.withColumn("place", place_in("range_no"))
    in_flood = array_contains(long_array_literal(floods), col("range_no"))
    block = ["range_no", "block_no"]
    block_no = shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    copies = materialize_as_parquet(
        ranged.filter(in_flood).withColumn("block_no", block_no)
    )
    before = F.sum("count").over(
        Window.partitionBy("range_no").orderBy("block_no")
    ) - col("count")
    offsets = copies.groupBy(*block).count().select(*block, before.alias("before"))
    placed = copies.join(offsets, block).select(
        *ranged.columns, (col("before") + place_in(*block)).alias("place")
    )
    return _with_index_in_range(ranged.filter(~in_flood), ()).unionByName(placed)


def _allocate_to_shards(
    pieces: list[tuple[int, int]], n_shards: int
) -> tuple[list[int], list[int]]:
    """The shard and the first slot of consecutive pieces, each given by its size and rows."""
    ends = list(accumulate(size for size, _ in pieces))
    shards, first_slots = [], []
    shard = slot = 0
    for (size, rows), end in zip(pieces, ends):
        if slot and (2 * end - size) * n_shards >= 2 * ends[-1] * (shard + 1):
            shard, slot = shard + 1, 0
        shards.append(shard)
        first_slots.append(slot)
        slot += rows
    return shards, first_slots


def assign_shards(
    docs: DataFrame, n_shards: int, ranges_per_shard: int = 64
) -> DataFrame:
    """Add `size` (UTF-8 bytes and 16 more; a null text has only those), `shard` from 0, and a gapless `slot` in it.

    No shard exceeds the mean by more than the largest row or 3 / `ranges_per_shard` of the mean, whichever is more.
    Equal texts share a shard unless together they outweigh both; then they are divided by id, and those with equal or
    null ids by count. The order and partitioning of the input decide only which of such equal rows takes which of
    their places. A task numbers one range or block, never a whole shard.
    """
    if n_shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard, and one range per shard.")
    packed = docs.select(
        pack_row(docs, "size", "shard", "slot"), "doc_id", *_key_and_size()
    )
    # A struct would cross the shuffle whole. Of numbered columns, only those that the caller goes on to use do.
    own = {
        f"column_{number}": name
        for number, name in enumerate(packed.schema["row"].dataType.names)
    }
    keyed = packed.withColumns(
        {alias: col("row")[name] for alias, name in own.items()}
    ).drop("row")
    with temporary_table(keyed.select("key", "size")) as keys:
        splitters, extents, floods = _balanced_ranges(keys, n_shards * ranges_per_shard)
    pieces = []
    first_pieces = [0] * len(splitters)
    piece_rows = [1] * len(splitters)
    for extent in extents:
        step = floods.get(extent.range_no, extent.rows)
        first_pieces[extent.range_no], piece_rows[extent.range_no] = len(pieces), step
        counts = (
            min(step, extent.rows - start) for start in range(0, extent.rows, step)
        )
        pieces += [(extent.size * rows // extent.rows, rows) for rows in counts]
    shards, first_slots = _allocate_to_shards(pieces, n_shards)
    placed = _with_index_in_range(_with_range(keyed, splitters), floods)
    piece = (
        long_array_literal(first_pieces)[col("range_no")] + expr("place DIV piece_rows")
    ).cast("int")
    return placed.withColumn(
        "piece_rows", long_array_literal(piece_rows)[col("range_no")]
    ).select(
        *(col(alias).alias(name) for alias, name in own.items()),
        "size",
        long_array_literal(shards)[piece].cast("int").alias("shard"),
        (
            long_array_literal(first_slots)[piece] + col("place") % col("piece_rows")
        ).alias("slot"),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new folder: a subfolder per shard, with its files in slot order."""
    range_partition_and_sort(assigned, ["shard", "slot"]).write.partitionBy(
        "shard"
    ).parquet(path)
