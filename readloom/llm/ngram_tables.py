"""N-gram tables hash-partitioned on the full n-gram, with batched lookups.

One row per token would make every shuffle many times larger than the text. Instead, each corpus part sends each shard
one row (a message) holding its distinct n-grams for that shard as a compressed matrix, one column per n-gram. A frequent
n-gram therefore costs one entry per part, and the n-grams of a frequent word are spread across all shards.

The `kind` column identifies the table: n for n-grams, -n for n-word contexts, and 0 for the vocabulary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from readloom.llm.arrays import (
    HASH_BASE,
    dense_ranks,
    search_sorted,
    run_starts,
    sorted_runs,
    encode_sort_keys,
)
from readloom.llm.documents import iter_batches, map_rows

VOCABULARY = 0
TABLE = "kind int, shard int, cells binary"
MESSAGES = f"{TABLE}, part long"

_BYTES_AT_ONCE = 1 << 21
_MESSAGES_PER_BATCH = 64


@dataclass(frozen=True)
class Ngrams:
    """Dictionary-encoded n-grams, including duplicates.

    `words` holds the sorted, distinct word ids, and `places` holds one row of indices into it per n-gram position.
    The indices stay small regardless of vocabulary size, so they sort quickly. Unigrams need no sorting at all.
    """

    words: np.ndarray
    places: Sequence[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray) -> "Ngrams":
        """Build an instance from a matrix of word ids with one column per n-gram."""
        first_indices, word_indices = dense_ranks(ids.ravel())
        return cls(ids.ravel()[first_indices], word_indices.reshape(ids.shape))

    def __getitem__(self, positions: slice) -> "Ngrams":
        return Ngrams(self.words, self.places[positions])

    def _codes(self) -> np.ndarray:
        return encode_sort_keys([self.places[0].astype(np.int64), *self.places[1:]])

    def _ids(self, columns: np.ndarray) -> list[np.ndarray]:
        return [self.words[row[columns]] for row in self.places]

    def counted(self) -> list[np.ndarray]:
        """Return the distinct n-grams in key order, with their counts as the last row."""
        if len(self.places) == 1:
            counts = np.bincount(self.places[0], minlength=len(self.words))
            return [self.words[counts > 0], counts[counts > 0]]
        order, starts = sorted_runs(self._codes())
        return [*self._ids(order[starts]), np.diff(starts, append=len(order))]

    def keys(self) -> list[np.ndarray]:
        """Return the distinct n-grams in key order, or all of `words` for unigrams."""
        if len(self.places) == 1:
            return [self.words]
        return self._ids(np.take(*sorted_runs(self._codes())))

    def ranked(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the `keys` and each n-gram's index into them."""
        if len(self.places) == 1:
            return [self.words], self.places[0]
        first_indices, ranks = dense_ranks(self._codes())
        return self._ids(first_indices), ranks


def key_width(kind: int) -> int:
    """Return the number of key rows in a matrix of the given kind."""
    return max(abs(kind), 1)


def _pack_runs(
    matrix: Sequence[np.ndarray], starts: np.ndarray, is_sorted: bool = False
) -> Iterator[bytes]:
    """Compress each run of columns as `pack` would, in a single pass over all runs."""
    n_columns = len(matrix[0])
    if is_sorted and n_columns:
        deltas = np.ediff1d(matrix[0], to_begin=matrix[0][:1])
        deltas[starts] = matrix[0][starts]
        matrix = [deltas, *matrix[1:]]
    n_planes = max(
        1, *((int(row.max(initial=0)).bit_length() + 7) // 8 for row in matrix)
    )
    planes = np.empty((len(matrix), n_planes, n_columns), np.uint8)
    for row, plane in np.ndindex(len(matrix), n_planes):
        np.right_shift(matrix[row], 8 * plane, out=planes[row, plane], casting="unsafe")
    header = bytes([len(matrix), n_planes, is_sorted])
    compressor = zstandard.ZstdCompressor(level=1)
    for start, stop in pairwise([*starts.tolist(), n_columns]):
        yield header + compressor.compress(planes[..., start:stop].tobytes())


def pack(matrix: np.ndarray, is_sorted: bool = False) -> bytes:
    """Compress an integer matrix by byte plane, delta-encoding the first row if `is_sorted`."""
    return next(_pack_runs(matrix, np.zeros(1, int), is_sorted))


def unpack(cells: bytes) -> np.ndarray:
    """Decompress a matrix serialized by `pack`."""
    height, n_planes, is_sorted = cells[:3]
    planes = np.frombuffer(zstandard.decompress(cells[3:]), np.uint8).reshape(
        height, n_planes, -1
    )
    matrix = planes[:, -1].astype(np.int64)
    for plane in reversed(range(n_planes - 1)):
        matrix <<= 8
        matrix |= planes[:, plane]
    if is_sorted:
        np.cumsum(matrix[0], out=matrix[0])
    return matrix


def sum_by_key(matrix: np.ndarray, width: int) -> np.ndarray:
    """Sum the value rows by key, returning one column per distinct key in key order."""
    order, starts = sorted_runs(encode_sort_keys(matrix[:width]))
    sums = np.empty((len(matrix), len(starts)), np.int64)
    first_indices = order[starts]
    for row_index, row in enumerate(matrix):
        sums[row_index] = (
            row[first_indices]
            if row_index < width
            else np.add.reduceat(row[order], starts)
        )
    return sums


def _shard_ids(keys: Sequence[np.ndarray], n_shards: int) -> np.ndarray:
    hashes = np.zeros(len(keys[0]), np.uint64)
    for row in keys:
        np.add(hashes, row, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= np.uint64(HASH_BASE)
    hashes >>= 32
    hashes *= np.uint64(n_shards)
    hashes >>= 32
    return hashes.astype(np.min_scalar_type(n_shards))


def partition_distinct_keys(
    kind: int, matrix: Sequence[np.ndarray], n_shards: int, part: int | None = None
) -> Iterator[tuple]:
    """Hash-partition a matrix into per-shard messages. Its keys must be distinct and sorted."""
    shards = _shard_ids(matrix[: key_width(kind)], n_shards)
    order = np.argsort(shards, kind="stable")
    starts = run_starts(shards[order])
    packed = _pack_runs([row[order] for row in matrix], starts, is_sorted=True)
    return (
        (kind, shard, cells, part)
        for shard, cells in zip(shards[order[starts]].tolist(), packed)
    )


def deal(
    kind: int, matrix: np.ndarray, n_shards: int, part: int | None = None
) -> Iterator[tuple]:
    """Sum a matrix by key, then hash-partition it into per-shard messages."""
    return partition_distinct_keys(
        kind, sum_by_key(matrix, key_width(kind)), n_shards, part
    )


def emit_messages(df: DataFrame, message_fn) -> DataFrame:
    """Apply `message_fn` to the rows of each partition and return the resulting messages."""
    return map_rows(df, message_fn, MESSAGES, _MESSAGES_PER_BATCH)


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    return df.repartition("kind", "shard").sortWithinPartitions("kind", "shard", "part")


def total(messages: DataFrame, finalize=lambda shard, matrix: matrix) -> DataFrame:
    """Sum messages by key into a table with one row per kind and shard. `finalize` may replace the summed values."""

    def merge_messages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (kind, shard), group in groupby(rows, itemgetter(0, 1)):
            sums = []
            for batch in iter_batches((row[2] for row in group), len, _BYTES_AT_ONCE):
                sums = [
                    sum_by_key(np.hstack([*sums, *map(unpack, batch)]), key_width(kind))
                ]
            yield kind, shard, pack(finalize(shard, sums[0]), is_sorted=True)

    return map_rows(
        _repartition_by_shard(messages), merge_messages, TABLE, batch_rows=1
    )


def look_up(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one response per request with the values of its keys. Keys missing from the table get zeros."""

    def process_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (kind, shard), group in groupby(rows, itemgetter(0, 1)):
            width, shard_matrix = key_width(kind), None
            for batch in iter_batches(group, lambda row: len(row[2]), _BYTES_AT_ONCE):
                if batch[0][3] is None:
                    shard_matrix = unpack(batch.pop(0)[2])
                if not batch:
                    continue
                request_keys = [unpack(row[2]) for row in batch]
                entries = (
                    np.zeros((width + 1, 1), np.int64)
                    if shard_matrix is None
                    else shard_matrix
                )
                starts = np.cumsum([0, *(keys.shape[1] for keys in request_keys[:-1])])
                table_codes, request_codes = np.split(
                    encode_sort_keys(np.hstack([entries[:width], *request_keys])),
                    [entries.shape[1]],
                )
                indices = search_sorted(table_codes[:-1], request_codes)
                values = entries[width:].take(indices, axis=1)
                values *= table_codes[indices] == request_codes
                yield from (
                    (kind, shard, cells, row[3])
                    for row, cells in zip(batch, _pack_runs(values, starts))
                )

    return emit_messages(
        _repartition_by_shard(requests.unionByName(table, allowMissingColumns=True)),
        process_requests,
    )


def align_responses(
    keys: Sequence[np.ndarray], responses: list[bytes], n_shards: int, height: int = 1
) -> np.ndarray:
    """Return lookup values aligned with a part's distinct, sorted keys. `responses` must be in shard order."""
    order = np.argsort(_shard_ids(keys, n_shards), kind="stable")
    values = np.empty((height, len(order)), np.int64)
    start = 0
    for response in map(unpack, responses):
        columns = order[start : start + response.shape[1]]
        for row, response_row in zip(
            values, np.broadcast_to(response, (height, len(columns)))
        ):
            row[columns] = response_row
        start += len(columns)
    if start != len(order):
        raise ValueError("Some keys have no answer.")
    return values


def map_with_responses(
    parts: DataFrame, responses: DataFrame, map_fn, schema: str, batch_rows: int
) -> DataFrame:
    """Flat-map `map_fn` over each part's row and its responses grouped by kind. `part` must be the first column."""
    width = len(parts.columns)

    def process_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, (part_row, *response_rows) in groupby(rows, itemgetter(0)):
            by_kind = {
                kind: [row[-1] for row in group]
                for kind, group in groupby(response_rows, itemgetter(width))
            }
            yield from map_fn(part_row[:width], by_kind)

    combined = parts.unionByName(
        responses.toDF("from_kind", "from_shard", "answer", "part"),
        allowMissingColumns=True,
    )
    partitioned = combined.repartition("part").sortWithinPartitions(
        "part", "from_kind", "from_shard"
    )
    return map_rows(partitioned, process_parts, schema, batch_rows)
