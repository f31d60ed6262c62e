"""Vectorized suffix array construction with DC3, the difference cover algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from readloom.llm.arrays import encode_sort_keys

_COMPARE_BATCH_BYTES = 1 << 22


def _sort_sample_suffixes(padded: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Sort the sample suffixes by their first three symbols, recursing on the ranks of those triples if any tie."""
    triples = encode_sort_keys([padded[sample], padded[sample + 1], padded[sample + 2]])
    order = np.argsort(triples)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    return sample[suffix_array(ranks) if ranks.max(initial=0) < len(ranks) else order]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of positive integers, in lexicographic suffix order."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    # When size % 3 == 1, the empty suffix acts as a sentinel between the ranks of residue classes 1 and 2.
    sample = _sort_sample_suffixes(
        padded, np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    )
    sample = sample[sample < size]
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # After skipping one or two symbols, a non-sample and a sample suffix are both in the sample and compare by rank.
    mod1_keys = encode_sort_keys([padded[:size], ranks[1 : size + 1]])
    mod2_keys = encode_sort_keys(
        [padded[:size], padded[1 : size + 1], ranks[2 : size + 2]]
    )
    non_sample = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(mod1_keys[sample[is_mod1]], mod1_keys[non_sample])
        + np.searchsorted(mod2_keys[sample[~is_mod1]], mod2_keys[non_sample])
    )
    merged = np.full(size, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def shares_prefix(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the sorted suffixes that share their first `length` bytes with an adjacent suffix."""
    prefixes = sliding_window_view(data, length)
    matches_previous = np.zeros(len(suffixes) + 1, bool)
    batch_size = 1 + _COMPARE_BATCH_BYTES // length
    for start in range(0, len(suffixes), batch_size):
        batch = prefixes[suffixes[start : start + batch_size + 1]]
        matches_previous[start + 1 : start + len(batch)] = (
            batch[1:] == batch[:-1]
        ).all(axis=1)
    return matches_previous[1:] | matches_previous[:-1]
