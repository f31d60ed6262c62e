"""Test how much sorting the Katz model does, and the optimisations that reduce it."""

from collections import Counter

import numpy as np
import pytest

from readloom.llm import arrays, katz, ngram_tables
from readloom.llm.documents import map_rows
from tests.llm.corpus import documents


def test_tokens_are_never_argsorted(spark, monkeypatch):
    n_sorted = spark.sparkContext.accumulator(0)

    def instrumented_map_rows(df, func, *args, **kwargs):
        def run_with_argsort_spy(rows):
            original_argsort = np.argsort
            np.argsort = lambda values, **sort_kwargs: n_sorted.add(
                len(values)
            ) or original_argsort(values, **sort_kwargs)
            try:
                return list(func(rows))
            finally:
                np.argsort = original_argsort

        return map_rows(df, run_with_argsort_spy, *args, **kwargs)

    for module in (katz, ngram_tables):
        monkeypatch.setattr(module, "map_rows", instrumented_map_rows)
    docs_df = documents(spark, ["one two three two " * 5000])
    assert (
        katz.score_texts(docs_df, katz.fit_katz(docs_df)).collect()[0].n_tokens
        == 20_001
    )
    assert 0 < n_sorted.value < 1000


@pytest.mark.parametrize("limit", [5, 1 << 53, 1 << 54, 1 << 63])
@pytest.mark.parametrize("size", [0, 1, 1000])
def test_dense_ranks_and_search_sorted_match_numpy_for_any_bit_width(limit, size):
    rng = np.random.default_rng(size)
    values = rng.choice(rng.integers(0, limit, 300), size)
    distinct, expected = np.unique_inverse(values)
    first_indices, ranks = arrays.dense_ranks(values)
    assert (values[first_indices].tolist(), ranks.tolist()) == (
        distinct.tolist(),
        expected.tolist(),
    )
    assert (
        arrays.search_sorted(distinct[::2], values).tolist()
        == np.searchsorted(distinct[::2], values).tolist()
    )


@pytest.mark.parametrize("width", [1, 2, 9])
def test_ngrams_of_large_ids_are_counted_in_key_order(width):
    rng = np.random.default_rng(width)
    ids = np.tile(rng.choice(rng.integers(0, 1 << 62, 400), (width, 900)), 2)[:, :1500]
    expected = sorted(
        (*key, count) for key, count in Counter(zip(*ids.tolist())).items()
    )
    assert list(zip(*ngram_tables.Ngrams.of(ids).counted())) == expected
