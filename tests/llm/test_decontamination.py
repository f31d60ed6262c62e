"""Test containment search against a brute-force comparison of every document with every benchmark item."""

import random
import re

import pytest

from readloom import workspace
from readloom.llm import queries
from readloom.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    write_corpus,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize(("percent", "max_broadcast_rows"), [(80, 10_000), (50, 0)])
def test_contamination_matches_brute_force(
    spark, monkeypatch, percent, max_broadcast_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(1)
    items = [
        random_text(size, seed=size) for size in (5, 6, 9, 14, 20, 21, 36, 37, 60, 300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(30_000, seed=1000)} {items[3].upper()} {items[5]}",
    ]
    for words in (item.split() for item in items for _ in range(15)):
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "changed"
        texts.append(
            random_text(rng.randint(0, 50), 999)
            + ",\n".join(words[rng.randint(0, len(words) // 3) :])
        )
    benchmark_df = spark.createDataFrame(enumerate(items), ITEMS_SCHEMA)
    n_matches = 0
    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark_df, 5, percent / 100)
    )
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        overlaps = [
            (n, len(doc_shingles & item), len(item))
            for n, item in enumerate(map(shingles, items))
        ]
        expected = [
            (n, n_shared / size)
            for n, n_shared, size in overlaps
            if 100 * n_shared >= percent * size
        ]
        assert (
            list(map(tuple, actual[doc_id].matches)),
            actual[doc_id].contaminated,
        ) == (expected, bool(expected))
        n_matches += len(expected)
    assert 30 < n_matches < 140


def test_handles_null_duplicate_and_short_inputs(spark):
    item = random_text(20)
    benchmark_df = spark.createDataFrame(
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too few words")],
        ITEMS_SCHEMA,
    )
    rows = [
        (7, item),
        (7, item),
        (7, "too few words are here in this text"),
        (None, item),
    ]
    actual = find_contamination(documents(spark, rows), benchmark_df).collect()
    assert sorted(
        ([match.item_id for match in row.matches] for row in actual), key=len
    ) == [[], *[[None, 1]] * 3]


def test_report_avoids_python_udfs_and_empty_benchmark_has_no_matches(
    spark, tmp_path, capsys
):
    result_df = queries.benchmark_contamination(
        spark, write_corpus(tmp_path, [random_text(30)])
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)
    assert list(map(tuple, result_df.collect())) == [(0, False, 0, "", 0.0)]
