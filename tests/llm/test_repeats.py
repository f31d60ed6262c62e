"""Test suffix sorting, and check substring deduplication against a brute-force count of all windows."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readloom.llm import queries
from readloom.llm.arrays import HASH_BASE, rolling_hashes, encode_sort_keys
from readloom.llm.repeats import split_into_fragments, remove_repeats
from readloom.llm.suffix_array import suffix_array
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    write_corpus,
)


def removed_spans(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], kept_bytes


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 3, 1 << 40]), max_size=60))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_sort_keys_preserve_order_of_tuples_wider_than_int64():
    columns = np.random.default_rng(0).choice([0, 1, 1 << 40], (3, 50))
    assert columns.T[np.argsort(encode_sort_keys(columns))].tolist() == sorted(
        columns.T.tolist()
    )


@pytest.mark.parametrize("width", [1, 2, 7, 16, 67])
def test_rolling_hashes_match_polynomial_hash_of_each_window(width):
    data = random_text(30).encode()
    windows = (data[start : start + width] for start in range(len(data) - width + 1))
    expected = [
        sum(byte * HASH_BASE ** (width - n) for n, byte in enumerate(window)) % 2**64
        for window in windows
    ]
    assert rolling_hashes(data, width).tolist() == expected


@pytest.mark.parametrize("text", [random_text(25_000), "ab" * 70_000])
def test_fragments_have_bounded_size_and_cover_each_suffix_once(text):
    _, starts, sizes, _ = split_into_fragments(text.encode(), 200, 67)
    assert sizes.max() <= 256 and sizes.sum() == len(text) - 199
    assert (starts == np.cumsum(sizes) - sizes).all()


def test_report_matches_brute_force(spark, tmp_path):
    passage = random_text(90, seed=1, lang="cc")
    long_text = random_text(30_000, seed=2)
    at_threshold = random_text(80, seed=3)[:200]
    below_threshold = random_text(80, seed=4)[:199]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[65_000:66_000],
        "abc" * 68,
        "xyz" * 67,
        passage,
        passage,
    ]
    texts += [
        f"{random_text(n * 7, seed=10 + n)}{passage}{random_text(40, seed=30 + n)}"
        for n in range(6)
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        at_threshold[:100],
        at_threshold[100:],
    ]
    expected = [
        (
            doc_id,
            len(kept_bytes) + (n_removed := sum(b - a for a, b in spans)),
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in enumerate(removed_spans(texts, 200))
    ]
    assert_same_rows(
        collect_tuples(
            queries.suffix_array_dedup(spark, write_corpus(tmp_path, texts))
        ),
        expected,
    )


@pytest.mark.parametrize(("length", "anchor_limit"), [(14, 1), (14, 8), (1, 2)])
def test_spans_match_brute_force_with_skewed_anchors(spark, length, anchor_limit):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 90))) for _ in range(40)
    ] + ["b" * 600, "c"]
    actual = collect_by_id(
        remove_repeats(documents(spark, texts), length, anchor_limit)
    )
    for doc_id, (spans, kept_bytes) in enumerate(removed_spans(texts, length)):
        assert (list(map(tuple, actual[doc_id].spans)), actual[doc_id].kept) == (
            spans,
            kept_bytes,
        )


def test_partial_utf8_characters_are_dropped_from_text(spark):
    actual = collect_by_id(
        remove_repeats(documents(spark, ["1sharedä1", "2sharedö2", None]), length=6)
    )
    assert (actual[0].kept, actual[0].kept_text, actual[2].kept_text) == (
        b"1\xa41",
        "11",
        None,
    )


def test_rows_with_duplicate_or_null_ids_are_processed_separately(spark):
    rows = [
        (1, "repeated row"),
        (1, "repeated row"),
        (1, "another text"),
        (None, "without an id"),
        (None, "nor this"),
    ]
    result_df = remove_repeats(documents(spark, rows), length=8).select(
        "doc_id", "kept_text"
    )
    assert_same_rows(collect_tuples(result_df), [(1, ""), (1, ""), *rows[2:]])
