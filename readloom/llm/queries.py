"""Predefined reports that run the corpus operators on a directory's full `documents` table, one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from readloom.llm.bpe import encode_documents
from readloom.llm.decontamination import find_contamination
from readloom.llm.documents import in_fold, read_benchmark, read_documents, text_bytes
from readloom.llm.katz import fit_katz, score_texts
from readloom.llm.language import fit_language_model, identify_language
from readloom.llm.licenses import scan_licenses
from readloom.llm.quality import apply_quality_rules
from readloom.llm.repeats import remove_repeats
from readloom.llm.sharding import assign_shards
from readloom.llm.simhash import find_near_duplicates
from readloom.llm.vocabularies import vocabulary_path

WORD_TOKENIZER = "word_bpe_49k.json"
N_SHARDS = 40


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 200-byte substring deduplication removes from each document, with a digest of the remainder."""
    n_removed = col("n_bytes") - length("kept")
    report_columns = {
        "n_removed": n_removed,
        "n_spans": size("spans").cast("long"),
        "kept_sha256": sha2("kept", 256),
    }
    deduplicated = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumns(report_columns).select(
        "doc_id", "n_bytes", *report_columns
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` quarter of the documents."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a model trained without the `held_out` tenth of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 10)
    model = fit_katz(docs.filter(~held_out))
    train_tokens = lit(model.parameters.n_tokens).cast("long").alias("train_tokens")
    report_columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return score_texts(docs, model).select(*report_columns)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mention positions (`base`), all matched labels, and the highest similarity."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    mentions = F.filter("matches", lambda match: match["is_mention"])
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["word"]).alias("first_word"),
        array_max(mentions["word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, quality flags, and line-cleaning statistics."""
    flagged = apply_quality_rules(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged.select(
        *leading_columns, *flagged.drop(*leading_columns, "text", "clean_text").columns
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 size-balanced shards. `grown_shard` is null, as adding a shard moves every boundary."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", crc32(text_bytes()).alias("text_crc32")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_documents(
        docs, vocabulary_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_shared_bytes",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains `benchmark` items, with their count, ids, and maximum containment."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
    )
