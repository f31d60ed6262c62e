"""Test the Katz backoff model against a dict-based reference implementation and check its invariants."""

import random
from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pytest

from readloom.llm import queries
from readloom.llm.katz import KatzModel, fit_katz, score_texts
from readloom.llm.ngram_tables import deal, pack, unpack
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, write_corpus

END_TOKEN = b""


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def zipf_texts(count, seed):
    rng = random.Random(seed)
    words = [f"W{rank}" for rank in range(3000)]
    weights = [1 / (rank + 1) ** 1.1 for rank in range(3000)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 80)))
        for _ in range(count)
    ]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (pair for text in texts for pair in self.pairs(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        self.frequencies = defaultdict(Counter)
        for context, counts in self.after.items():
            self.frequencies[len(context)].update(counts.values())

    def pairs(self, text):
        padded = [END_TOKEN] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[n - self.order + 1 : n]), padded[n])
            for n in range(self.order - 1, len(padded))
        ]

    def discount(self, context, count):
        n = self.frequencies[len(context)]
        if count > 5 or n[1] <= 6 * n[6]:
            return 1
        ratio = ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return ratio if 0 < ratio < 1 else 1

    def probability(self, context, word):
        counts = self.after.get(context)
        if not counts:
            return self.probability(context[1:], word) if context else 1
        if not hasattr(counts, "seen"):
            discounted = {
                token: count * self.discount(context, count)
                for token, count in counts.items()
            }
            total = counts.total() + (discounted == counts)
            counts.seen = {token: count / total for token, count in discounted.items()}
            lower_order_mass = (
                sum(self.probability(context[1:], token) for token in counts)
                if context
                else 0
            )
            counts.weight = (1 - sum(counts.seen.values())) / (1 - lower_order_mass)
        return counts.seen.get(word) or counts.weight * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(log10(self.probability(*pair)) for pair in self.pairs(text))


def test_reference_model_discounts_and_is_normalised():
    reference = ReferenceKatzModel(zipf_texts(300, seed=1), 3)
    assert all(
        reference.discount(context, 1) < 1
        for context in [(), (END_TOKEN,), (END_TOKEN, END_TOKEN)]
    )
    for context in [
        (END_TOKEN, END_TOKEN),
        (b"w0", b"w1"),
        (b"w7", b"w0"),
        (b"new", b"w3"),
        (b"new", b"new"),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.after[()], b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model_across_many_partitions(spark, order):
    train_texts = zipf_texts(300, seed=1)
    texts = zipf_texts(20, seed=1) + zipf_texts(30, seed=2) + EDGE_CASE_TEXTS
    model = fit_katz(documents(spark, train_texts), order, part_bytes=4000)
    reference = ReferenceKatzModel(train_texts, order)
    actual = collect_by_id(score_texts(documents(spark, texts), model, part_bytes=1000))
    assert [actual[n].score for n in range(len(texts))] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-4
    )


def test_saved_model_conditional_probabilities_sum_to_one(spark, tmp_path):
    train_texts = zipf_texts(200, seed=3) + ["anchor"]
    words = sorted({word for text in train_texts for word in text.split()}) + [
        "unknown"
    ]
    fit_katz(documents(spark, train_texts)).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatzModel(train_texts, 2)
    actual = collect_by_id(score_texts(documents(spark, [*words, ""]), model))
    first_word_probs = [
        10 ** actual[n].score
        / reference.probability((word.lower().encode(),), END_TOKEN)
        for n, word in enumerate(words)
    ]
    assert sum(first_word_probs) + 10 ** actual[len(words)].score == pytest.approx(
        1, abs=1e-5
    )


def test_report_matches_brute_force(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 2 + zipf_texts(200, seed=4) + ["the end " * 50_000]
    held_out = [crc32(b"%d" % n) % 10 == 0 for n in range(len(texts))]
    reference = ReferenceKatzModel(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], 2
    )
    counts = reference.after[()]
    actual = collect_by_id(queries.katz_scores(spark, write_corpus(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert actual[doc_id][1:5] == (
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert actual[doc_id][5:] == (
            pytest.approx(base_score),
            pytest.approx(reference.score(text), rel=1e-4),
        )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, medium_dir):
    base_score, score = (
        queries.katz_scores(spark, medium_dir)
        .filter("held_out")
        .groupBy()
        .sum("base_score", "score")
        .first()
    )
    assert base_score < score < 0


def test_pack_unpack_round_trip():
    matrix = np.array([[0, 5, 5, 1 << 62], [9, 0, (1 << 63) - 1, 3]])
    assert all(
        (unpack(pack(matrix, is_sorted)) == matrix).all() for is_sorted in (False, True)
    )


def test_hot_key_ngrams_are_aggregated_and_spread_across_shards():
    next_word_ids = np.concatenate([np.arange(8000), np.zeros(90_000, np.int64)])
    messages = deal(
        2,
        np.stack(
            [np.full_like(next_word_ids, 7), next_word_ids, np.ones_like(next_word_ids)]
        ),
        n_shards=8,
    )
    assert all(900 < unpack(payload).shape[1] < 1100 for _, _, payload, _ in messages)
