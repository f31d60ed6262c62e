"""Test SimHash connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from readloom.llm import queries
from readloom.llm.salting import Salting
from readloom.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, write_corpus


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[n : n + 4]), 42)
        for n in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def test_report_matches_brute_force(spark, tmp_path):
    base_words = random_text(600).split()
    edited_texts = [
        " ".join(random_text(n, seed=5).split()[:-1] + base_words[n:])
        for n in range(1, 200, 4)
    ]
    texts = [
        *edited_texts,
        *EDGE_CASE_TEXTS,
        "one TWO\nthree",
        *(random_text(40, seed) for seed in range(20)),
        random_text(70_000, 9),
    ]
    texts += [random_text(30, seed=50)] * 600
    fingerprints = list(
        map({text: reference_simhash(text) for text in set(texts)}.get, texts)
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = reference_components(range(len(texts)), edges)
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 4
        for node, root in roots.items()
    )
    expected = [
        (node, f"{fingerprints[node]:016x}", root) for node, root in roots.items()
    ]
    assert_same_rows(
        collect_tuples(
            queries.simhash_components(spark, write_corpus(tmp_path, texts))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(4, 500), (4, 3), (1, 500), (5, 500)]
)
def test_fingerprint_edges_give_same_components_as_brute_force(
    spark, max_distance, tile_size
):
    rng, fingerprints = random.Random(max_distance), set()
    for n_neighbours in [1] * 400 + [150]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(max_distance - 1, max_distance + 1))
            for _ in range(n_neighbours)
        )
        fingerprints |= {
            value - (1 << 63)
            for value in [
                centre,
                *(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips),
            ]
        }
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = collect_tuples(build_fingerprint_edges(df, max_distance, tile_size))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = random_text(50)
    other_text = random_text(50, seed=1)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (None, text),
        (8, other_text),
        (9, None),
        (7, ""),
    ]
    unique_rows = [(8, random_text(50, seed=2)), (None, random_text(50, seed=3))]
    deduplicated_df = drop_near_duplicates(documents(spark, rows + unique_rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        collect_tuples(deduplicated_df),
        [(3, text.upper()), (8, other_text), (7, ""), *unique_rows],
    )


def test_salting_spreads_hot_key_without_duplicating_joined_rows(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    salting = Salting(df, "key", limit=100)
    assert (
        max(
            size
            for *_, size in collect_tuples(
                salting.deal(df).groupBy("key", "salt").count()
            )
        )
        < 150
    )
    assert salting.join(df, df.select("key").distinct()).count() == 3000
