"""Exact substring deduplication: remove every long repeated substring using a distributed suffix array.

A suffix's anchor (its minimizer) is the minimum hash of the short n-grams in its first `length` bytes. Suffixes with
the same prefix have the same anchor, so sharding by anchor co-locates them. Consecutive suffixes usually share an anchor
and are shuffled together as one text fragment. Each shard sorts its suffixes with the difference-cover algorithm and
compares adjacent prefixes.

Anchors are counted first. A suffix with a unique anchor cannot have a duplicate and is not shuffled. A skewed anchor
would overload its shard, so its distinct fragments are resharded by a hash of the full prefix.
Hashes are used only for partitioning. Duplicates are identified by comparing bytes.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from readloom.functions.arrays import flattened_positions
from readloom.llm.arrays import rolling_hashes, run_starts, sliding_minimum
from readloom.llm.documents import (
    iter_batches,
    map_rows,
    pack_row,
    iter_rows,
    text_bytes,
    with_udf_columns,
)
from readloom.llm.suffix_array import shares_prefix, suffix_array
from readloom.workspace import (
    with_join_hint,
    materialize_as_parquet,
    materialize_and_measure,
)

MAX_FRAGMENTS_PER_ANCHOR = 1024

_SOURCE_KEY = ["source", "checksum"]
_FOUND, _ASSUMED, _WITHDRAWN = _STATUSES = range(3)
_POSITION_BITS = 16
_MAX_SUFFIXES_PER_FRAGMENT = 256
_BYTES_PER_SHARD = 1 << 18
_RESULT_COLUMNS = ("n_bytes", "spans", "kept", "kept_text")


def split_into_fragments(data: bytes, length: int, ngram_size: int) -> np.ndarray:
    """Return runs of suffixes sharing an anchor as four rows: anchor, start offset, suffix count, and weight.

    The weight is 2 if the anchor's n-gram occurs more than once in the run, as in periodic text, and 1 otherwise.
    """
    parts = [np.zeros((4, 0), np.int64)]
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    stride = (1 << _POSITION_BITS) - length
    for offset in range(0, len(data) - length + 1, stride):
        hashes = rolling_hashes(data[offset : offset + stride + length - 1], ngram_size)
        indexed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        positions = (
            sliding_minimum(indexed_hashes, length - ngram_size + 1) & position_mask
        ).view(np.int64)
        anchors = hashes.view(np.int64)[positions]
        boundaries = np.append(run_starts(anchors), len(anchors))
        for run in np.flatnonzero(
            boundaries[1:] - boundaries[:-1] > _MAX_SUFFIXES_PER_FRAGMENT
        )[::-1]:
            split_points = np.arange(
                boundaries[run], boundaries[run + 1], _MAX_SUFFIXES_PER_FRAGMENT
            )
            boundaries = np.insert(boundaries, run + 1, split_points[1:])
        starts, stops = boundaries[:-1], boundaries[1:]
        parts.append(
            [
                anchors[starts],
                offset + starts,
                stops - starts,
                1 + (positions[starts] != positions[stops - 1]),
            ]
        )
    return np.concatenate(parts, axis=1)


def _count_anchors(
    texts: DataFrame, length: int, ngram_size: int, anchor_limit: int
) -> DataFrame:
    """Return a row per source with its unique-anchor fragment offsets (`alone`) and one per skewed anchor (`crowded`)."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_batches(iter_rows(batches), lambda row: len(row[2]), 1 << 20):
            sources, checksums, contents = zip(*rows)
            fragments = [
                split_into_fragments(data, length, ngram_size) for data in contents
            ]
            source_keys = np.repeat(
                [sources, checksums], [part.shape[1] for part in fragments], axis=1
            )
            anchor, start, _, weight = np.concatenate(fragments, axis=1)
            yield pa.record_batch(
                [*source_keys, start, anchor, weight],
                [*_SOURCE_KEY, "start", "anchor", "weight"],
            )

    anchors = texts.mapInArrow(
        extract_anchors,
        "source long, checksum long, start long, anchor long, weight long",
    )
    is_unique = F.sum("weight") == 1
    unique_location = [
        when(is_unique, F.min(name)).alias(name) for name in (*_SOURCE_KEY, "start")
    ]
    anchor_stats = anchors.groupBy("anchor").agg(
        *unique_location,
        when(count("*") > anchor_limit, col("anchor")).alias("crowded"),
    )
    unique_or_skewed = anchor_stats.filter("start IS NOT NULL OR crowded IS NOT NULL")
    return unique_or_skewed.groupBy(*_SOURCE_KEY, "crowded").agg(
        collect_list("start").alias("alone")
    )


def _shared_fragments(
    texts: DataFrame, anchor_stats: DataFrame, length: int, ngram_size: int
) -> DataFrame:
    """Return fragments with a non-unique anchor, each with the data covering its suffixes' `length`-byte prefixes."""

    def extract_fragments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for source, checksum, data, unique_starts in rows:
            unique_starts = set(unique_starts or ())
            for anchor, start, n_suffixes, _ in split_into_fragments(
                data, length, ngram_size
            ).T.tolist():
                if start not in unique_starts:
                    yield anchor, data[
                        start : start + n_suffixes + length - 1
                    ], source, checksum, start

    joined = texts.join(
        anchor_stats.filter("crowded IS NULL").drop("crowded"), _SOURCE_KEY, "left"
    )
    return map_rows(
        joined,
        extract_fragments,
        "anchor long, data binary, source long, checksum long, start long",
    )


def find_repeated_suffixes(
    fragments: Counter[bytes], length: int
) -> dict[bytes, list[list[int]]]:
    """Map each fragment to the half-open ranges of its suffixes whose first `length` bytes are duplicated.

    Identical fragments are sorted only once. All suffixes of a fragment with multiple copies count as duplicates.
    """
    sizes = np.array([len(fragment) for fragment in fragments])
    ends = np.cumsum(sizes + 1) - 1
    data = np.frombuffer(b"\0".join([*fragments, b""]), np.uint8)
    symbols = data + np.int64(1)
    symbols[ends] = 257 + np.arange(len(ends))
    counts = np.zeros(len(data), np.int32)
    counts[flattened_positions(ends - sizes, sizes - length + 1)] = np.repeat(
        list(fragments.values()), sizes - length + 1
    )
    suffixes = suffix_array(symbols)
    suffixes = suffixes[counts[suffixes] > 0]
    counts[suffixes] += shares_prefix(data, suffixes, length)
    ranges = np.flatnonzero(np.diff(counts > 1, prepend=False)).reshape(-1, 2)
    fragment_indices = np.searchsorted(ends, ranges[:, 0])
    repeated_ranges = [[] for _ in fragments]
    for index, bounds in zip(
        fragment_indices.tolist(),
        (ranges - (ends - sizes)[fragment_indices, None]).tolist(),
    ):
        repeated_ranges[index].append(bounds)
    return dict(zip(fragments, repeated_ranges))


def _search_shards(fragments: DataFrame, length: int) -> DataFrame:
    """Repartition fragments by anchor and find repeats. Tasks stream one shard at a time and never split an anchor."""

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        by_anchor = (list(group) for _, group in groupby(rows, itemgetter(0)))
        for groups in iter_batches(
            by_anchor, lambda group: sum(len(row[1]) for row in group), _BYTES_PER_SHARD
        ):
            shard = list(chain(*groups))
            repeated_ranges = find_repeated_suffixes(
                Counter(map(itemgetter(1), shard)), length
            )
            for _, data, source, checksum, start in shard:
                for first, stop in repeated_ranges[data]:
                    yield source, checksum, start + first, start + stop

    partitioned = (
        fragments.select("anchor", "data", *_SOURCE_KEY, "start")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    ranges = map_rows(
        partitioned,
        search_partition,
        "source long, checksum long, first long, stop long",
    )
    return ranges.withColumn("status", lit(_FOUND))


def _source(*columns: Column | str) -> list[Column]:
    """Return a 96-bit content hash as `source` and `checksum` columns."""
    return [
        xxhash64(*columns).alias("source"),
        F.hash(*columns).cast("long").alias("checksum"),
    ]


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each source's sorted `ranges`, merging adjacent ones. `_ASSUMED` ranges are kept unless `_WITHDRAWN`."""

    def collect_endpoints(name: str) -> Column:
        found, assumed, withdrawn = (
            collect_set(when(col("status") == status, col(name)))
            for status in _STATUSES
        )
        return concat(found, array_except(assumed, withdrawn)).alias(f"{name}s")

    starts = array_except("firsts", "stops")
    stops = array_except("stops", "firsts")
    merged = arrays_zip(
        sort_array(starts).alias("first"), sort_array(stops).alias("stop")
    )
    return (
        ranges.groupBy(*_SOURCE_KEY)
        .agg(collect_endpoints("first"), collect_endpoints("stop"))
        .select(*_SOURCE_KEY, merged.alias("ranges"))
    )


def _search_skewed_anchors(
    fragments: DataFrame, length: int, ngram_size: int, anchor_limit: int
) -> DataFrame:
    """Find repeats as `_search_shards` does, but for skewed anchors. Fragments are deduplicated before the shuffle.

    Every fragment is first assumed to be a duplicate. For the few unique ones, that assumption is withdrawn and the
    search supplies their repeated ranges. This avoids joining results back to every occurrence of a hot fragment.
    """
    location = struct(*_SOURCE_KEY, "start")
    distinct = fragments.groupBy("anchor", "data").agg(
        when(count("*") == 1, F.min(location)).alias("only_place")
    )
    distinct = materialize_as_parquet(
        distinct.select("*", *_source("data"), lit(0).alias("start"))
    )
    # When the anchor hashes the full prefix, its distinct fragments differ only in length, so there are few of them.
    ranges = (
        _search_shards(distinct, length)
        if ngram_size == length
        else _find_repeated_ranges(distinct, length, length, anchor_limit)
    )
    singletons = distinct.filter("only_place IS NOT NULL")
    singleton_ranges = singletons.join(_merge_ranges(ranges), _SOURCE_KEY).select(
        "only_place.*", inline("ranges")
    )
    full_range_exprs = [
        *_SOURCE_KEY,
        "start AS first",
        f"start + length(data) - {length - 1} AS stop",
    ]
    return (
        singleton_ranges.selectExpr(
            *_SOURCE_KEY,
            "start + first AS first",
            "start + stop AS stop",
            f"{_FOUND} AS status",
        )
        .unionByName(fragments.selectExpr(*full_range_exprs, f"{_ASSUMED} AS status"))
        .unionByName(
            singletons.select("only_place.*", "data").selectExpr(
                *full_range_exprs, f"{_WITHDRAWN} AS status"
            )
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, length: int, ngram_size: int, anchor_limit: int
) -> DataFrame:
    """Return each source's [`first`, `stop`) ranges of suffixes whose first `length` bytes are duplicated."""
    texts = texts.select(*_SOURCE_KEY, "data")
    anchor_stats = materialize_as_parquet(
        _count_anchors(texts, length, ngram_size, anchor_limit)
    )
    skewed_anchors, n_skewed, is_small = materialize_and_measure(
        anchor_stats.selectExpr("crowded AS anchor", "crowded").dropna()
    )
    fragments = _shared_fragments(texts, anchor_stats, length, ngram_size)
    fragments = materialize_as_parquet(
        fragments.join(with_join_hint(skewed_anchors, is_small), "anchor", "left")
    )
    ranges = _search_shards(fragments.filter("crowded IS NULL"), length)
    if not n_skewed:
        return ranges
    return ranges.unionByName(
        _search_skewed_anchors(
            fragments.filter("crowded IS NOT NULL"), length, ngram_size, anchor_limit
        )
    )


def remove_repeats(
    docs: DataFrame, length: int = 200, anchor_limit: int = MAX_FRAGMENTS_PER_ANCHOR
) -> DataFrame:
    """Remove every `length`-byte substring that occurs more than once in the corpus. No occurrence is retained.

    Adds `n_bytes`, the maximal removed `spans` (half-open byte offsets), the `kept` bytes, and `kept_text`, which also
    drops partial characters at span boundaries. Matches may overlap but never cross documents. Null text has zero bytes
    and stays null in `kept_text`. Duplicate rows count as repeats, so the text is removed from all of them.
    """
    if not 1 <= length <= 1 << (_POSITION_BITS - 1):
        raise ValueError(f"length must be from 1 to {1 << (_POSITION_BITS - 1)}.")

    def remove_spans(data: bytes | None, ranges: list[dict] | None) -> tuple:
        if ranges is None:
            return [], None, None
        boundaries = [0]
        for first, stop in map(dict.values, ranges):
            if len(boundaries) > 1 and first <= boundaries[-1]:
                boundaries[-1] = stop + length - 1
            else:
                boundaries += [first, stop + length - 1]
        segments = [
            data[start:stop]
            for start, stop in zip(boundaries[::2], [*boundaries[1::2], len(data)])
        ]
        text = "".join(segment.decode(errors="ignore") for segment in segments)
        return list(zip(boundaries[1::2], boundaries[2::2])), b"".join(segments), text

    source_key = _source("doc_id", "text")
    texts = docs.filter(octet_length("text") >= length).select(
        *source_key, text_bytes().alias("data")
    )
    ranges = materialize_as_parquet(
        _merge_ranges(
            _find_repeated_ranges(texts, length, (length + 2) // 3, anchor_limit)
        )
    )
    joined = docs.select(pack_row(docs, *_RESULT_COLUMNS), *source_key).join(
        ranges, _SOURCE_KEY, "left"
    )
    data = coalesce("row.text", lit("")).cast("binary")
    result_schema = (
        "spans array<struct<start: long, stop: long>>, kept binary, kept_text string"
    )
    return with_udf_columns(
        joined,
        remove_spans,
        result_schema,
        when(col("ranges").isNotNull(), data),
        "ranges",
    ).select(
        "row.*",
        F.length(data).cast("long").alias("n_bytes"),
        "spans",
        coalesce("kept", data).alias("kept"),
        coalesce("kept_text", "row.text").alias("kept_text"),
    )
