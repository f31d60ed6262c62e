"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit is predicted by a logistic classifier on hashed byte n-grams. Loss-weighted
decoding (Escalera, Pujol and Radeva, 2010) selects the nearest codeword, weighting each classifier by its training
accuracy on that language.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, when, xxhash64

from readloom.llm.documents import with_udf_columns
from readloom.operators.ranking import first_rows_per_group

UNDETERMINED = "und"

_FEATURE_BITS = 12
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_STEPS, _STEP_SIZE, _MOMENTUM = 100, 4.0, 0.9


def ngram_features(text: str) -> np.ndarray:
    """Return a unit vector of square-root relative frequencies of hashed byte 2- to 4-grams in the lowercased words."""
    normalized = b" %b   " % b" ".join(
        text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    )
    ngrams = (
        np.ndarray(len(normalized) - 3, "<u4", normalized, strides=1) & _NGRAM_MASKS
    )
    buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
    return np.sqrt(
        np.bincount(buckets.ravel(), minlength=1 << _FEATURE_BITS).astype(np.float32)
        / buckets.size
    )


def codewords(n_languages: int) -> np.ndarray:
    """Build the +1/-1 code matrix with one row per language: exhaustive for a few languages, Hadamard otherwise."""
    rows = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 1 << max(n_languages - 1, 0)) >> rows
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & rows
        )
    return np.where(bits & 1, 1, -1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `code` and `trust` have shape (n_languages, n_bits); `weights` is (n_features, n_bits)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to language probabilities using each codeword's weighted loss."""
        losses = (self.trust * np.logaddexp(0, -self.code * margins)).sum(
            axis=1, dtype=np.float64
        )
        odds = np.exp(losses.min() - losses)
        return odds / odds.sum()


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _training_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Take a hash-based stratified sample of distinct texts, with up to an equal share of `max_rows` per language."""
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    labelled = labelled.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    lang_stats = (
        labelled.groupBy("lang")
        .agg(count("*"), F.min("draw"))
        .limit(max_rows + 1)
        .collect()
    )
    if len(lang_stats) > max_rows:
        raise ValueError(
            f"There are more languages than the {max_rows} training rows allowed."
        )
    quota = max_rows // max(len(lang_stats), 1)
    cutoffs = (
        lit(value)
        for lang, n_rows, min_draw in lang_stats
        for value in (lang, max(2 * quota / n_rows, min_draw))
    )
    sampled = labelled.filter(
        col("draw") <= create_map(*cutoffs).cast("map<string,double>")[col("lang")]
    )
    return first_rows_per_group(sampled.distinct(), ["lang"], ["draw", "text"], quota)


def _fit_bit_classifiers(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per column of `targets` using gradient descent with momentum."""
    weights = velocity = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    for _ in range(_STEPS):
        errors = (
            targets
            * sample_weights[:, None]
            / (1 + np.exp(targets * (features @ weights)))
        )
        velocity = _MOMENTUM * velocity + _STEP_SIZE * (errors.T @ features).T
        weights = weights + velocity
    return weights


def fit_language_model(docs: DataFrame, max_training_rows: int = 2000) -> LanguageModel:
    """Fit on `text` and `lang` of up to `max_training_rows` rows, collecting features to the driver (16 KB per row).

    Rows with a null language or no letters are skipped. If no rows remain, the model has no languages.
    """
    sample = _training_sample(docs, max_training_rows)
    sample = with_udf_columns(
        sample,
        lambda text: (ngram_features(text).tobytes(),),
        "features binary",
        "text",
    )
    rows = sorted(sample.select("lang", "draw", "features").collect())
    languages, labels, counts = np.unique(
        [row.lang for row in rows], return_inverse=True, return_counts=True
    )
    features = np.frombuffer(
        b"".join(row.features for row in rows), np.float32
    ).reshape(-1, 1 << _FEATURE_BITS)
    code = codewords(len(languages))
    weights = _fit_bit_classifiers(
        features,
        code[labels],
        (1 / (counts[labels] * len(languages))).astype(np.float32),
    )
    n_correct = np.ones(code.shape)
    np.add.at(n_correct, labels, code[labels] * (features @ weights) > 0)
    return LanguageModel(
        languages.tolist(),
        code,
        weights,
        n_correct * code.shape[1] / n_correct.sum(axis=1, keepdims=True),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_odds: float = 2.0
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `is_ambiguous`, using the full text and no other column.

    A prediction is ambiguous if the top language is less than `min_odds` times as likely as the runner-up. Ties are
    broken alphabetically. Texts that are null or have no letters are labelled `und`, marked ambiguous and scored 0,
    as are all texts if the model has no languages.
    """

    def predict(text: str | None) -> tuple[str, float, bool]:
        if text is None or not model.languages:
            return UNDETERMINED, 0.0, True
        probs = model.decode(ngram_features(text) @ model.weights)
        best = probs.argmax()
        return (
            model.languages[best],
            float(probs[best]),
            bool((probs * min_odds > probs[best]).sum() > 1),
        )

    output_schema = "lang_pred string, score double, is_ambiguous boolean"
    return with_udf_columns(
        docs, predict, output_schema, when(_has_letter(), col("text"))
    )
