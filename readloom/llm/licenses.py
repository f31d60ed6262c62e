"""Licence detection using a positional index of rare words.

For each template, the index stores the offsets of the words that are rarest in the corpus. Each occurrence of one of
these words in a document votes for a candidate start position. Similarity and key phrases are checked only where two
votes agree. The index size depends only on the templates.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from readloom.llm.documents import iter_rows, text_bytes, with_udf_columns
from readloom.llm.license_templates import MENTIONS, NOTICES, Template

_WORD_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_DOC_COUNT_KEY = b""
_RARE_PER_NOTICE, _RARE_PER_PHRASE = 4, 2
_SLACK = 4


def tokenize_words(data: bytes) -> list[bytes]:
    """Split into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only ASCII letters."""
    return data.translate(_WORD_TRANSLATION_TABLE).split()


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: frozenset[bytes]
) -> dict[bytes, float]:
    """Compute the IDF of each vocabulary word over all documents. Each task emits one partial count per word."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter({_DOC_COUNT_KEY: 0})
        for (data,) in iter_rows(batches):
            counts.update(
                [_DOC_COUNT_KEY, *vocabulary.intersection(tokenize_words(data))]
            )
        yield pa.record_batch({"word": list(counts), "n": list(counts.values())})

    totals = (
        docs.select(text_bytes())
        .mapInArrow(count_doc_freqs, "word binary, n long")
        .groupBy("word")
        .sum("n")
    )
    doc_freqs = Counter({bytes(word): n for word, n in totals.collect()})
    return {
        word: 1 + math.log((doc_freqs[_DOC_COUNT_KEY] + 1) / (doc_freqs[word] + 1))
        for word in vocabulary
    }


class _Pattern:
    """A tokenized template with the offsets of its indexed words."""

    def __init__(self, template: Template, idf: Mapping[bytes, float]):
        self.label = template.label
        self.is_mention = not template.key_phrases
        self.words = tokenize_words(template.notice.encode())
        self.weights = [idf[word] for word in self.words]
        self.slack = 0 if self.is_mention else _SLACK
        phrases = [
            tokenize_words(phrase.encode()) for phrase in template.key_phrases
        ] or [self.words]
        self.phrases = [b" %b " % b" ".join(phrase) for phrase in phrases]
        # Every match contains the key phrases, so indexing their rarest words causes no false negatives.
        required_offsets = {
            offset
            for phrase in phrases
            for offset in self._rarest(self._find(phrase), _RARE_PER_PHRASE)
        }
        self.indexed = required_offsets | set(
            self._rarest(range(len(self.words)), _RARE_PER_NOTICE)
        )
        self.required = {self.words[offset] for offset in required_offsets}
        self.min_votes = min(_RARE_PER_PHRASE, max(map(len, phrases)))

    def _find(self, phrase: list[bytes]) -> range:
        for start in range(len(self.words)):
            if phrase and self.words[start : start + len(phrase)] == phrase:
                return range(start, start + len(phrase))
        raise ValueError(
            f"A key phrase of {self.label} is empty or not part of its notice."
        )

    def _rarest(self, offsets: range, limit: int) -> list[int]:
        return sorted(offsets, key=lambda offset: -self.weights[offset])[:limit]

    def similarity(self, words: list[bytes], start: int) -> float:
        """Return the IDF-weighted fraction of template words near their expected positions; 0 if a key phrase is missing."""

        def get_window(position: int, length: int) -> list[bytes]:
            return words[
                max(position - self.slack, 0) : max(position + length + self.slack, 0)
            ]

        passage = b" %b " % b" ".join(get_window(start, len(self.words)))
        if not all(phrase in passage for phrase in self.phrases):
            return 0.0
        word_matches = (
            word in get_window(start + offset, 1)
            for offset, word in enumerate(self.words)
        )
        return sum(
            weight for weight, is_match in zip(self.weights, word_matches) if is_match
        ) / sum(self.weights)


class RareWordIndex:
    """An inverted index from each template's rarest required word to the template and its rare-word offsets."""

    def __init__(self, templates: Sequence[Template], idf: Mapping[bytes, float]):
        patterns = [_Pattern(template, idf) for template in templates]
        self.words = frozenset(
            pattern.words[offset] for pattern in patterns for offset in pattern.indexed
        )
        self.postings = defaultdict(list)
        for pattern in patterns:
            self.postings[max(sorted(pattern.required), key=idf.get)].append(pattern)

    def search(
        self, words: list[bytes], min_similarity: float
    ) -> Iterator[tuple[int, str, bool, float]]:
        """Yield (start word index, label, is_mention, similarity) for each match."""
        matched_words = self.words.intersection(words)
        patterns = [
            pattern
            for word in matched_words
            for pattern in self.postings.get(word, ())
            if pattern.required <= matched_words
        ]
        positions = defaultdict(list)
        for position, word in enumerate(words if patterns else ()):
            if word in matched_words:
                positions[word].append(position)
        for pattern in patterns:
            votes = Counter(
                position - offset
                for offset in pattern.indexed
                for position in positions[pattern.words[offset]]
            )
            scores = {
                start: pattern.similarity(words, start)
                for start, n in votes.items()
                if n >= pattern.min_votes
            }
            for start, score in scores.items():
                nearby_starts = (
                    other
                    for other in range(start - pattern.slack, start + pattern.slack + 1)
                    if other in scores
                )
                if score >= min_similarity and start == max(
                    nearby_starts, key=scores.get
                ):
                    yield max(start, 0), pattern.label, pattern.is_mention, score


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = MENTIONS + NOTICES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Add `n_words` and `matches`, an array of (zero-based word index, label, is_mention, similarity) in text order.

    If a notice scores equally at positions a few words apart, the earliest is kept. Null or empty texts have no words
    and no matches. Texts are read twice, once for the IDF and once for the scan, and are never shuffled.
    """
    vocabulary = frozenset(
        word
        for template in templates
        for word in tokenize_words(template.notice.encode())
    )
    index = RareWordIndex(templates, inverse_document_frequencies(docs, vocabulary))

    def scan(data: bytes) -> tuple[int, list]:
        words = tokenize_words(data)
        return len(words), sorted(index.search(words, min_similarity))

    output_schema = "n_words long, matches array<struct<word: long, label: string, is_mention: boolean, similarity: double>>"
    return with_udf_columns(docs, scan, output_schema, text_bytes())
