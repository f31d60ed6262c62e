"""Test the invariants of byte-balanced sharding."""

import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from readloom.llm import queries
from readloom.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, part_files, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, write_corpus


def assert_balanced(rows, n_shards):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    mean_size = sum(row.size for row in rows) / n_shards
    assert sorted(shards) == list(range(n_shards))
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= max(
            mean_size * 3 / 64, *(row.size for row in rows)
        )


def test_report_has_balanced_shards_and_document_metadata(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed % 70, seed) for seed in range(3000))]
    rows = queries.balanced_shards(spark, write_corpus(tmp_path, texts)).collect()
    assert_balanced(rows, 40)
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (n, len(data) + 16, crc32(data), "bytes", None)
        for n, data in enumerate(encoded_texts)
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)


def test_only_large_duplicate_groups_are_split_across_shards(spark):
    texts = [random_text(20, seed=-1)] * 3000 + [
        random_text(20, seed) for seed in range(2, 2002)
    ] * 3
    rows = assign_shards(documents(spark, texts), 9).collect()
    assert_balanced(rows, 9)
    assert len({(row.text, row.shard) for row in rows if row.text != texts[0]}) == 2000


def test_large_groups_with_same_id_and_text_are_split_across_shards(spark):
    rows = (
        [(None, None)] * 3000
        + [(7, random_text(20))] * 3000
        + [(seed, random_text(20, seed)) for seed in range(10, 2010)]
    )
    assigned_rows = assign_shards(documents(spark, rows, 1), 9).collect()
    assert len(assigned_rows) == len(rows)
    assert_balanced(assigned_rows, 9)
    assert Counter(assigned_rows) == Counter(
        assign_shards(documents(spark, rows[::-1], 3), 9).collect()
    )


def test_assignment_is_independent_of_input_order_and_partitioning(spark):
    rows = [(seed, random_text(seed % 9, seed % 150)) for seed in range(400)]
    first_df = assign_shards(documents(spark, rows, 1), 5)
    second_df = assign_shards(documents(spark, rows[::-1], 3), 5)
    assert_same_rows(collect_tuples(first_df), collect_tuples(second_df))


def test_identical_rows_are_colocated_and_oversized_row_keeps_shard_ids_contiguous(
    spark,
):
    rows = assign_shards(
        documents(spark, [(1, "same")] * 500 + [(2, "x" * 90_000), (3, "a"), (4, "b")]),
        3,
    ).collect()
    assert len({row.shard for row in rows if row.doc_id == 1}) == 1
    assert len({(row.shard, row.slot) for row in rows}) == 503
    assert {row.shard for row in rows} in ({0, 1}, {0, 1, 2})


def test_shards_are_written_in_slot_order_without_python_udfs(spark, tmp_path, capsys):
    assigned_df = assign_shards(
        documents(spark, [random_text(9, seed) for seed in range(200)]), 4
    )
    assigned_df.explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)
    write_shards(assigned_df, str(tmp_path / "shards"))
    slots = [
        pq.read_table(part)["slot"].to_pylist()
        for part in part_files(tmp_path / "shards" / "shard=2")
    ]
    assert sum(slots, []) == list(range(assigned_df.filter("shard = 2").count()))


def test_unselected_columns_are_pruned(spark, tmp_path):
    documents(spark, [random_text(9, seed) for seed in range(20)]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs").selectExpr(
        "*", "if(doc_id < 0, text, raise_error(text)) AS costly"
    )
    assert (
        len(assign_shards(docs_df, 2).select("doc_id", "shard", "slot").collect()) == 20
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(documents(spark, ["text"]), 0)
