"""A distributed word n-gram language model with Katz backoff (Katz, 1987), never collected to a single node.

Counts up to 5 get Good-Turing discounting. The discounted mass of a context is redistributed to its unseen words, in
proportion to their lower-order probability. Both sums used for a backoff weight are computed over integers, so every
distribution sums to 1 regardless of partitioning. A context with no discounted mass gets one pseudocount for unseen
words. The discounted unigram mass is the probability of an unknown word. No n-gram is pruned.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from readloom.llm import ngram_tables as tables
from readloom.llm.documents import iter_batches, map_rows, text_bytes
from readloom.llm.ngram_tables import (
    MESSAGES,
    VOCABULARY,
    Ngrams,
    deal,
    partition_distinct_keys,
    align_responses,
    pack,
    unpack,
)
from readloom.workspace import materialize_as_parquet, temporary_table

MAX_DISCOUNTED = 5
PART_BYTES = 6 << 20

# The end-of-text token, also used as start padding, is hashed as the empty word. ID 0 is reserved for unknown words.
_END, _END_HASH = 1, xxh3_64_intdigest(b"") >> 1
_TOKENS_PER_SHARD = 1 << 21
_TOKENS_IN_CACHE = 1 << 14
_COUNT_UNIT, _PROBABILITY_UNIT = 1 << 16, 1 << 55
_PARAMETERS = "order int, n_shards int, n_tokens long, n_words long, freed map<int, array<long>>, freed_by_words long"
_PARTS = (
    "part long, doc_ids array<long>, lengths array<long>, tokens binary, words binary"
)


@dataclass(frozen=True)
class KatzParameters:
    """Model parameters. `freed[n][c]` is the discount for an n-gram with count c, scaled by `_COUNT_UNIT`."""

    order: int
    n_shards: int
    n_tokens: int
    n_words: int
    freed: dict[int, np.ndarray]
    freed_by_words: int

    def discounted(self, ngram_order: int, counts: np.ndarray) -> np.ndarray:
        """Return the Good-Turing discounted counts for n-grams of the given order."""
        return counts - self.freed[ngram_order].take(counts, mode="clip") / _COUNT_UNIT


@dataclass(frozen=True)
class KatzModel:
    """A fitted model's lookup tables: word IDs by hash, counts by n-gram, and totals and backoff weights by context."""

    parameters: KatzParameters
    vocabulary: DataFrame
    ngrams: DataFrame

    def save(self, folder: str) -> None:
        """Write the model to a new folder as Parquet, with its tables partitioned by `kind`."""
        self.vocabulary.unionByName(self.ngrams).write.partitionBy("kind").parquet(
            f"{folder}/tables"
        )
        params = vars(self.parameters) | {
            "freed": {n: units.tolist() for n, units in self.parameters.freed.items()}
        }
        self.ngrams.sparkSession.createDataFrame([params], _PARAMETERS).write.parquet(
            f"{folder}/parameters"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a saved model from a folder."""
        params = spark.read.parquet(f"{folder}/parameters").first().asDict()
        params["freed"] = {n: np.array(units) for n, units in params["freed"].items()}
        tables_df = (
            spark.read.schema(tables.TABLE)
            .parquet(f"{folder}/tables")
            .select("kind", "shard", "cells")
        )
        is_vocabulary = col("kind") == VOCABULARY
        return cls(
            KatzParameters(**params),
            tables_df.filter(is_vocabulary),
            tables_df.filter(~is_vocabulary),
        )


def good_turing_discounts(frequencies: Counter[int]) -> np.ndarray:
    """Compute each count's discount from the counts of counts. A discount ratio outside (0, 1) gives no discount."""
    discounts = np.zeros(MAX_DISCOUNTED + 2, np.int64)
    cutoff_mass = (MAX_DISCOUNTED + 1) * frequencies[MAX_DISCOUNTED + 1]
    for count in range(1, MAX_DISCOUNTED + 1):
        if frequencies[count] and frequencies[1] > cutoff_mass:
            adjusted_count = (count + 1) * frequencies[count + 1] / frequencies[count]
            units = round(
                (count - adjusted_count)
                / (1 - cutoff_mass / frequencies[1])
                * _COUNT_UNIT
            )
            discounts[count] = units if 0 < units < count * _COUNT_UNIT else 0
    return discounts


def _tokenize_corpus(docs: DataFrame, part_bytes: int) -> DataFrame:
    """Tokenize the corpus into parts. `words` holds a part's distinct word hashes, and `tokens` indexes into them."""

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in iter_batches(rows, lambda row: len(row[1]) + 8, part_bytes):
            doc_ids, texts = zip(*batch)
            terminated_texts = pa.array(
                [(text.lower() + b" ").lstrip() for text in texts], pa.large_binary()
            )
            words = pc.ascii_split_whitespace(terminated_texts.view(pa.large_string()))
            encoded = words.flatten().view(pa.large_binary()).dictionary_encode()
            hashes = (
                np.fromiter(
                    map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)),
                    np.uint64,
                )
                >> 1
            )
            lengths = pc.list_value_length(words).to_pylist()
            yield None, doc_ids, lengths, pack(
                encoded.indices.to_numpy()[None]
            ), hashes.tobytes()

    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    parts = map_rows(texts, tokenize, _PARTS, batch_rows=1)
    return parts.withColumn("part", monotonically_increasing_id())


def _unpack_hashes(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.int64)[None]


def _build_vocabulary(parts: DataFrame, n_shards: int) -> DataFrame:
    """Build the vocabulary. Each shard assigns IDs by descending count, so frequent words get small IDs."""

    def count_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tokens, words in rows:
            yield from deal(
                VOCABULARY,
                np.vstack([_unpack_hashes(words), np.bincount(unpack(tokens)[0])]),
                n_shards,
            )

    def assign_ids(shard: int, hash_counts: np.ndarray) -> np.ndarray:
        ids = (
            np.argsort(np.argsort(-hash_counts[1], kind="stable")) * n_shards
            + shard
            + _END
            + 1
        )
        return np.vstack(
            [hash_counts[0], np.where(hash_counts[0] == _END_HASH, _END, ids)]
        )

    return tables.total(
        tables.emit_messages(parts.select("tokens", "words"), count_words), assign_ids
    )


def _map_with_word_ids(
    parts: DataFrame, vocabulary: DataFrame, n_shards: int, map_fn: Callable, **output
) -> DataFrame:
    """Replace the hashes in each part's `words` with vocabulary IDs, then flat-map `map_fn` over the parts."""

    def emit_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, words in rows:
            yield from deal(VOCABULARY, _unpack_hashes(words), n_shards, part)

    def encode_part(row: tuple, responses: dict) -> Iterator[tuple]:
        *rest, words = row
        hashes, indices = Ngrams.of(_unpack_hashes(words)).ranked()
        return map_fn(
            (
                *rest,
                pack(
                    align_responses(hashes, responses[VOCABULARY], n_shards).take(
                        indices, axis=1
                    )
                ),
            )
        )

    responses = tables.look_up(
        vocabulary, tables.emit_messages(parts.select("part", "words"), emit_requests)
    )
    return tables.map_with_responses(parts, responses, encode_part, **output)


def _extract_ngrams(row: tuple, order: int) -> Ngrams:
    """Return the n-gram ending at each token of a part, without crossing document boundaries."""
    _, _, lengths, tokens, words = row
    ids = np.append(unpack(words), _END)
    (ids,), ranks = Ngrams.of(
        ids.astype(np.int32 if ids.max() < 1 << 31 else np.int64)[None]
    ).ranked()
    indices = [ranks[unpack(tokens)[0]]]
    starts = np.cumsum(lengths) - lengths
    while len(indices) < order:
        indices.insert(0, np.roll(indices[0], 1))
        indices[0][starts] = ranks[-1]
    return Ngrams(ids, indices)


def _probability(
    parameters: KatzParameters, ngrams: Ngrams, responses: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the conditional probability and the unigram count of each n-gram's last word."""

    def get_values(
        kind: int, queries: Ngrams, height: int = 1
    ) -> tuple[np.ndarray, ...]:
        keys, indices = queries.ranked()
        return (
            *align_responses(keys, responses[kind], parameters.n_shards, height),
            indices,
        )

    def estimate(
        n: int, counts: np.ndarray, totals: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        return np.where(
            counts > 0,
            parameters.discounted(n, counts) / np.maximum(totals, 1),
            backoff_probs,
        )

    word_counts, word_indices = get_values(1, ngrams[-1:])
    total = parameters.n_tokens + (parameters.freed_by_words == 0)
    probabilities = estimate(
        1, word_counts, total, (parameters.freed_by_words / _COUNT_UNIT or 1) / total
    )[word_indices]
    for n in range(2, parameters.order + 1):
        counts, indices = get_values(n, ngrams[-n:])
        totals, weights, context_indices = get_values(1 - n, ngrams[-n:-1], height=2)
        weights = np.where(totals > 0, weights.view(np.float64), 1.0)
        for start in range(0, len(word_indices), _TOKENS_IN_CACHE):
            chunk = slice(start, start + _TOKENS_IN_CACHE)
            backoff_probs = weights.take(context_indices[chunk]) * probabilities[chunk]
            probabilities[chunk] = estimate(
                n,
                counts.take(indices[chunk]),
                totals.take(context_indices[chunk]),
                backoff_probs,
            )
    return probabilities, word_counts[word_indices]


def _evaluate(
    model: KatzModel,
    parts: DataFrame,
    get_ngrams: Callable,
    map_fn: Callable,
    schema: str,
) -> DataFrame:
    """Evaluate the model on each part's n-grams, then call `map_fn` with the part, probabilities and unigram counts."""
    parameters = model.parameters

    def emit_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            ngrams = get_ngrams(row)
            for n in range(1, parameters.order + 1):
                yield from partition_distinct_keys(
                    n, ngrams[-n:].keys(), parameters.n_shards, row[0]
                )
            for n in range(1, parameters.order):
                yield from partition_distinct_keys(
                    -n, ngrams[-n - 1 : -1].keys(), parameters.n_shards, row[0]
                )

    def evaluate_part(row: tuple, responses: dict) -> Iterator[tuple]:
        return map_fn(row, *_probability(parameters, get_ngrams(row), responses))

    responses = tables.look_up(
        model.ngrams.filter(col("kind") <= parameters.order),
        tables.emit_messages(parts, emit_requests),
    )
    return tables.map_with_responses(
        parts, responses, evaluate_part, schema, batch_rows=256
    )


def _fit_next_order(model: KatzModel) -> KatzModel:
    """Extend the model by one order, deriving the new backoff weights from its current probabilities."""
    parameters = model.parameters
    next_order = model.parameters.order + 1

    def emit_context_stats(
        row: tuple, lower_order_probs: np.ndarray, _: np.ndarray
    ) -> Iterator[tuple]:
        *context, _, counts = unpack(row[1])
        discounts = parameters.freed[next_order].take(counts, mode="clip")
        seen_mass = np.rint(lower_order_probs * _PROBABILITY_UNIT).astype(np.int64)
        return deal(
            1 - next_order,
            np.stack([*context, counts, discounts, seen_mass]),
            parameters.n_shards,
        )

    def compute_backoff_weights(_: int, context_stats: np.ndarray) -> np.ndarray:
        *context, counts, discounts, seen_mass = context_stats
        totals = counts + (discounts == 0)
        backoff_mass = np.where(discounts > 0, discounts / _COUNT_UNIT, 1) / totals
        weights = backoff_mass * _PROBABILITY_UNIT / (_PROBABILITY_UNIT - seen_mass)
        return np.stack([*context, totals, weights.view(np.int64)])

    shards = model.ngrams.filter(col("kind") == next_order).selectExpr(
        "bigint(shard) AS part", "cells"
    )
    context_stats = _evaluate(
        model,
        shards,
        lambda row: Ngrams.of(unpack(row[1])[1:-1]),
        emit_context_stats,
        MESSAGES,
    )
    ngrams = model.ngrams.unionByName(
        materialize_as_parquet(tables.total(context_stats, compute_backoff_weights))
    )
    return KatzModel(replace(parameters, order=next_order), model.vocabulary, ngrams)


def _unigram_parameters(
    counts: DataFrame, order: int, n_shards: int, n_tokens: int
) -> KatzParameters:
    """Compute the unigram model's parameters, including the discounts for all orders."""

    def count_frequencies(rows: Iterator[tuple]) -> Iterator[tuple]:
        for kind, _, cells in rows:
            frequencies = np.bincount(
                unpack(cells)[-1].clip(max=MAX_DISCOUNTED + 2)
            ).tolist()
            yield from (
                (kind, count, frequency) for count, frequency in enumerate(frequencies)
            )

    rows = (
        map_rows(counts, count_frequencies, "kind int, count int, n long")
        .groupBy("kind", "count")
        .sum("n")
        .collect()
    )
    frequencies_by_order = {
        n: Counter({c: freq for kind, c, freq in rows if kind == n})
        for n in range(1, order + 1)
    }
    discounts = {
        n: good_turing_discounts(frequencies)
        for n, frequencies in frequencies_by_order.items()
    }
    total_unigram_discount = sum(
        units * frequencies_by_order[1][count]
        for count, units in enumerate(discounts[1].tolist())
    )
    return KatzParameters(
        1,
        n_shards,
        n_tokens,
        frequencies_by_order[1].total(),
        discounts,
        total_unigram_discount,
    )


def fit_katz(
    docs: DataFrame, order: int = 2, part_bytes: int = PART_BYTES
) -> KatzModel:
    """Fit a Katz backoff model. Tokens are the ASCII-lowercased words plus one end-of-text token per document.

    Null text yields only the end-of-text token. Duplicate rows are counted each time. With empty input, the model
    treats every word as unknown.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")

    def count_ngrams(row: tuple) -> Iterator[tuple]:
        ngrams = _extract_ngrams(row, order)
        for n in range(1, order + 1):
            yield from partition_distinct_keys(n, ngrams[-n:].counted(), n_shards)

    with temporary_table(_tokenize_corpus(docs, part_bytes)) as parts:
        n_tokens = (
            parts.select(explode("lengths").alias("n")).groupBy().sum("n").first()[0]
            or 0
        )
        n_shards = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            n_tokens // _TOKENS_PER_SHARD,
        )
        vocabulary = materialize_as_parquet(_build_vocabulary(parts, n_shards))
        counts = materialize_as_parquet(
            tables.total(
                _map_with_word_ids(
                    parts,
                    vocabulary,
                    n_shards,
                    count_ngrams,
                    schema=MESSAGES,
                    batch_rows=64,
                )
            )
        )
    model = KatzModel(
        _unigram_parameters(counts, order, n_shards, n_tokens), vocabulary, counts
    )
    while model.parameters.order < order:
        model = _fit_next_order(model)
    return model


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    smoothing: float = 0.1,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Score each row, returning only `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score`.

    `score` is the text's log10 probability, which is always finite; null text is scored as a single end-of-text token.
    `base_score` is the log10 probability under a unigram baseline with additive `smoothing`.
    """
    parameters = model.parameters
    smoothed_total = parameters.n_tokens + smoothing * (parameters.n_words + 1)

    def aggregate_by_document(
        row: tuple, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple]:
        _, doc_ids, lengths, *_ = row
        baseline_probs = (word_counts + smoothing) / smoothed_total
        transforms = (
            (np.sign, word_counts),
            (np.log10, baseline_probs),
            (np.log10, probabilities),
        )
        terms = (ufunc(values, out=values) for ufunc, values in transforms)
        starts = np.cumsum(lengths) - lengths
        return zip(
            doc_ids,
            lengths,
            *(np.add.reduceat(term, starts).tolist() for term in terms),
        )

    with temporary_table(_tokenize_corpus(docs, part_bytes)) as parts:
        encoded = _map_with_word_ids(
            parts,
            model.vocabulary,
            parameters.n_shards,
            lambda row: [row],
            schema=_PARTS,
            batch_rows=1,
        )
        parts = materialize_as_parquet(encoded)
    output_schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return _evaluate(
        model,
        parts,
        lambda row: _extract_ngrams(row, parameters.order),
        aggregate_by_document,
        output_schema,
    )
