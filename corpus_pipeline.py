"""Corpus preprocessing pipeline: language ID, near-duplicate and substring removal, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from readloom.llm.bpe import encode_documents
from readloom.llm.decontamination import drop_contaminated
from readloom.llm.documents import with_packed_row, read_benchmark, read_documents
from readloom.llm.language import fit_language_model, identify_language
from readloom.llm.queries import WORD_TOKENIZER
from readloom.llm.repeats import remove_repeats
from readloom.llm.simhash import drop_near_duplicates
from readloom.llm.vocabularies import vocabulary_path
from readloom.workspace import materialize_as_parquet


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the document labels and keep the documents it classifies unambiguously."""
    identified_df = identify_language(with_packed_row(docs), fit_language_model(docs))
    return identified_df.filter("NOT is_ambiguous").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and drop documents that become empty as a result."""
    cleaned_df = remove_repeats(with_packed_row(docs)).filter(
        "size(spans) = 0 OR kept_text != ''"
    )
    row = (
        col("row")
        .withField("text", col("kept_text"))
        .withField("n_chars", length("kept_text").cast("long"))
    )
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing its text with token ids and a token count."""
    encoded_df = encode_documents(docs, vocabulary_path(WORD_TOKENIZER))
    return encoded_df.drop("n_shared_bytes").withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
