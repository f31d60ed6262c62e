"""NumPy helpers for the work inside tasks."""

from collections.abc import Sequence

import numpy as np

# The base of the polynomial hash: the odd integer nearest to 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """The Rabin-Karp hash of every `width` consecutive bytes. Only its high bits are well mixed.

    Windows are doubled rather than slid, which gives the same values in a few passes over the whole array.
    """
    if len(data) < width:
        return np.zeros(0, np.uint64)
    base = np.uint64(HASH_BASE)
    hashes = single = np.frombuffer(data, np.uint8) * base
    covered = 1
    for digit in bin(width)[3:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(HASH_BASE, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
        if digit == "1":
            hashes = hashes[:-1] * base + single[covered:]
            covered += 1
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def encode_sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One integer per tuple of non-negative integers, such that the codes compare as the tuples do."""
    codes = columns[0]
    for column in columns[1:]:
        span = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * span >= 1 << 63:
            codes = np.unique_inverse(codes).inverse_indices
        codes = codes * span + column
    return codes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return np.flatnonzero(changes)


def _sort_with_indices(values: np.ndarray, n_bits: int) -> np.ndarray:
    """The sorted values, each with its old place in `n_bits` added low bits; several times faster than `argsort`."""
    marked = np.left_shift(values, n_bits, dtype=np.int64)
    marked |= np.arange(len(values), dtype=np.min_scalar_type(len(values)))
    marked.sort()
    return marked


def sorted_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts non-negative integers, and where each run of equal ones begins in it."""
    n_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + n_bits > 63:
        order = np.argsort(values)
        return order, run_starts(values[order])
    order = _sort_with_indices(values, n_bits)
    starts = run_starts(order >> n_bits)
    order &= (1 << n_bits) - 1
    return order, starts


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct non-negative integer, from the least one up, and every value's rank among these."""
    order, starts = sorted_runs(values)
    steps = np.zeros(len(values), np.int32)
    ranks = np.empty(len(values), np.int32)
    steps[starts[1:]] = 1
    ranks[order] = np.cumsum(steps, out=steps)
    return order[starts], ranks


def search_sorted(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """`searchsorted` for non-negative integers. Seeking them in rising order keeps the search in the cache."""
    n_bits = len(wanted).bit_length()
    order = _sort_with_indices(
        wanted >> max(0, int(wanted.max(initial=0)).bit_length() + n_bits - 63), n_bits
    )
    order &= (1 << n_bits) - 1
    places = wanted[order]
    places[order] = np.searchsorted(known, places)
    return places
