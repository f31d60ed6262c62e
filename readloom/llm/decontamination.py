"""Benchmark decontamination using size-partitioned MinHash containment search, with DataFrame functions only.

A short item has near-zero Jaccard similarity with a long document, so fixed-length signatures don't work. Instead,
items are partitioned by size, and each partition uses bottom-k MinHash sketches with its own k: slightly more than the
number of shingles its largest item can miss and still meet the threshold. A document's sketch contains all its hashes
up to the maximum in any item sketch, so it grows with document length. Sketch overlap gives an upper bound on
containment, so there are no false negatives. Candidates are then verified against the actual shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    get,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from readloom.functions.evaluation import evaluate_once
from readloom.llm.documents import pack_row, text_or_empty
from readloom.workspace import materialize_as_parquet, broadcast_if_small

_EXTRA_HASHES = 2
_ROW_KEY = ["row_hash", "row_check"]


def _tokenize() -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle(start: Column, shingle_words: int) -> Column:
    return concat_ws(
        " ", *(get("words", start + offset) for offset in range(shingle_words))
    )


def _with_words(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `text` with `words` and the shingle offsets `starts`, dropping rows shorter than one shingle."""
    tokenized = df.select(*df.drop("text").columns, evaluate_once(words=_tokenize()))
    return tokenized.filter(F.size("words") >= shingle_words).withColumn(
        "starts", sequence(lit(0), F.size("words") - shingle_words)
    )


def _with_shingles(df: DataFrame, shingle_words: int, output_col: str) -> DataFrame:
    """Replace `text` with its distinct shingles, dropping rows shorter than one shingle."""
    shingles = array_distinct(
        transform("starts", lambda start: _shingle(start, shingle_words))
    )
    return _with_words(df, shingle_words).select(
        *df.drop("text").columns, evaluate_once(**{output_col: shingles})
    )


def _sketch_items(
    items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Deduplicate the items and compute their shingles, size partition, sketch and match thresholds."""

    def min_overlap(size: Column) -> Column:
        return ceil(F.round(size * min_containment, 9)).cast("int")

    size = F.size("item_shingles")
    max_size = F.pow(2, "partition")
    sketch_length = (max_size - min_overlap(max_size)).cast("int") + _EXTRA_HASHES
    hashes = array_sort(transform("item_shingles", lambda shingle: xxhash64(shingle)))
    distinct_items = (
        items.select("item_id", "text")
        .distinct()
        .withColumn("item", xxhash64("item_id", "text"))
    )
    return (
        _with_shingles(distinct_items, shingle_words, "item_shingles")
        .withColumn("partition", ceil(log2(size)))
        .withColumns(
            {
                "sketch": F.slice(hashes, 1, sketch_length),
                "min_shared": min_overlap(size),
            }
        )
        .withColumn(
            "min_hits", F.size(array_distinct("sketch")) - (size - col("min_shared"))
        )
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (row, item) pairs whose sketches share at least `min_hits` hashes."""
    max_hash = items.select(F.max(array_max("sketch"))).first()[0]
    index = broadcast_if_small(
        items.select(explode("sketch").alias("hash"), "item", "min_shared", "min_hits")
    )
    sketches = (
        _with_words(texts, shingle_words)
        .select(
            *_ROW_KEY,
            "words",
            F.size("starts").alias("n_shingles"),
            explode("starts").alias("start")
        )
        .select(
            *_ROW_KEY,
            "n_shingles",
            evaluate_once(hash=xxhash64(_shingle(col("start"), shingle_words)))
        )
        .filter(col("hash") <= lit(max_hash))
    )
    hits = sketches.join(index, "hash").filter("n_shingles >= min_shared")
    hit_counts = hits.groupBy(*_ROW_KEY, "item", "min_hits").agg(
        count_distinct("hash").alias("hits")
    )
    return hit_counts.filter("hits >= min_hits").select(*_ROW_KEY, "item")


def _verify_candidates(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return `matches` for rows with a verified candidate. Each text is shingled once for all its candidates."""
    candidates_by_row = broadcast_if_small(
        candidates.groupBy(*_ROW_KEY).agg(collect_list("item").alias("items"))
    )
    pairs = _with_shingles(
        texts.join(candidates_by_row, _ROW_KEY), shingle_words, "shingles"
    ).withColumn("item", explode("items"))
    pairs = pairs.join(
        broadcast_if_small(
            items.select("item", "item_id", "item_shingles", "min_shared")
        ),
        "item",
    )
    match = struct(
        "item_id", (col("shared") / F.size("item_shingles")).alias("containment")
    )
    return (
        pairs.select(
            "*",
            evaluate_once(shared=F.size(array_intersect("shingles", "item_shingles"))),
        )
        .filter("shared >= min_shared")
        .groupBy(*_ROW_KEY)
        .agg(array_sort(collect_set(match)).alias("matches"))
    )


def _with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` plus a 96-bit join key that distinguishes rows even when ids are null or duplicated."""
    row_hash = xxhash64("doc_id", "text")
    row_check = F.hash("doc_id", "text")
    return docs.select(
        row_hash.alias("row_hash"), row_check.alias("row_check"), *columns
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    texts = _with_row_key(docs, "text")
    items = materialize_as_parquet(_sketch_items(items, shingle_words, min_containment))
    return broadcast_if_small(
        _verify_candidates(
            texts, items, _find_candidates(texts, items, shingle_words), shingle_words
        )
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Add `matches` (the item_id and containment of each item found in the text) and a `contaminated` flag.

    An item matches if the text contains at least `min_containment` of its distinct shingles, ignoring case and
    punctuation. Texts and items that are null or shorter than one shingle never match. Duplicate items count once,
    and items with a null `item_id` are reported with a null id.
    """
    keyed_docs = _with_row_key(docs, pack_row(docs, "matches", "contaminated"))
    return keyed_docs.join(
        _find_matches(docs, items, shingle_words, min_containment), _ROW_KEY, "left"
    ).select(
        "row.*",
        coalesce("matches", array()).alias("matches"),
        col("matches").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving the input columns."""
    matches = _find_matches(docs, items, shingle_words, min_containment)
    return (
        _with_row_key(docs, pack_row(docs))
        .join(matches, _ROW_KEY, "left_anti")
        .select("row.*")
    )
