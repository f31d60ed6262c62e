"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    size,
    split,
    transform,
    try_divide,
    when,
)

from readloom.functions.evaluation import evaluate_once
from readloom.llm.documents import pack_row, text_bytes, text_or_empty, with_udf_columns

# Sentence-ending punctuation: Latin, Arabic and Devanagari marks before a space or closing quote, and CJK marks.
SENTENCE_END = r"""[.!?…؟।](?:[\s"'”’»)\]]|$)|[。！？]"""
# Two or more consecutive punctuation marks, typical of emphasis and decoration.
PUNCTUATION_RUN = r"[!?#*$%&<>~^=]{2,}"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR = r"[|•·]| [>»›] "
# Link and button labels, matched only when they make up the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "read more",
    "skip to content",
    "log in",
    "login",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "share",
    "print",
)
# Phrases found in legal footers, consent banners, prompts and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "follow us on",
    "lorem ipsum",
)

RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 8

_MAX_WORDS_PER_MENU_ENTRY = 4
_MAX_BOILERPLATE_BYTES = 200
_MAX_PUNCTUATION_RUNS_PER_WORD = 0.3
_SPACES, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = _SPACES + bytes(range(0x80, 0xC0))
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def failed_rule(line: Column) -> Column:
    """Return the first rule in `RULES` that the line fails, or null if it passes. Blank lines always pass."""
    n_words = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
    n_separators = regexp_count(line, lit(MENU_SEPARATOR))
    is_label = line.rlike(rf"(?i)^\s*(?:{'|'.join(MENU_LABELS)})\W*$")
    is_menu = is_label | (n_separators * (_MAX_WORDS_PER_MENU_ENTRY + 1) >= n_words)
    is_boilerplate = (octet_length(line) <= _MAX_BOILERPLATE_BYTES) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )
    is_noisy = (
        regexp_count(line, lit(PUNCTUATION_RUN))
        > _MAX_PUNCTUATION_RUNS_PER_WORD * n_words
    )
    return (
        when(~line.rlike(r"\S"), None)
        .when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def _count_words_in_repeats(words: list[bytes]) -> int:
    """Count the words covered by a `REPEAT_WINDOW`-word window that occurs more than once in the text."""
    windows = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(windows)
    n_covered = covered_end = 0
    if len(counts) < len(windows):
        for start, window in enumerate(windows):
            if counts[window] > 1:
                n_covered += start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
    return n_covered


def _compute_metrics(data: bytes) -> tuple[int, ...]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(data.translate(None, _SPACES_AND_CONTINUATIONS))
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_words_in_repeats(words),
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add counts of words, word characters, symbols, duplicate lines, and words in repeated 8-word windows."""
    return with_udf_columns(
        docs,
        _compute_metrics,
        ", ".join(f"{name} long" for name in _METRIC_COLUMNS),
        text_bytes(),
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """Add `clean_text` (failing lines removed), `lost_share` (fraction of characters removed) and `n_<rule>_lines`.

    Null text produces an empty `clean_text` and a `lost_share` of 0.
    """
    counts = {
        f"n_{rule}_lines": size("failures") - size(array_remove("failures", rule))
        for rule in RULES
    }
    lines = split("text", "\n")
    valid_lines = F.filter(lines, lambda _, index: col("failures")[index].isNull())
    lost_share = coalesce(
        1 - try_divide(length("clean_text"), length("text")), lit(0.0)
    )
    return (
        docs.select(
            pack_row(docs, "clean_text", "lost_share", *counts),
            text_or_empty().alias("text"),
        )
        .select("*", evaluate_once(failures=transform(lines, failed_rule)))
        .select("*", evaluate_once(clean_text=array_join(valid_lines, "\n")))
        .select(
            "row.*",
            "clean_text",
            lost_share.alias("lost_share"),
            *(counts[name].alias(name) for name in counts),
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    max_lost_share: float = 0.3,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the `with_text_metrics` and `clean_lines` columns, plus `base_failed` and `kept` flags, without a shuffle.

    `base_failed` marks text that is too short or too repetitive before cleaning, including null and empty text. Other
    documents are `kept` unless cleaning removes more than `max_lost_share` of the text. Values at a threshold pass.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.round("lost_share", 12) <= max_lost_share),
    }
    return clean_lines(with_text_metrics(docs)).withColumns(flags)
