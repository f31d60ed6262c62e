"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "ka ki ku ma mi mu ta ti tu na".split(),
    "bb": "sch ber ung ein lich keit ver zu ö ß".split(),
    "cc": "ра но ве ли ст ко да жи пу ть".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "One two THREE",
    "  leading and trailing  \n\n",
    "no\xa0break\u2003em\x85next\x1cfile\x00nul",
    "İSTANBUL ΟΔΟΣ ǅ e\u0301 \u0301mark 😀😀 漢字かな ½",
    "it's 'twas we'll <|endoftext|>x<|startoftext|> 1234 ...!!!",
    "a" * 700,
]


def random_text(n_words: int, seed: int = 0, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words) + "."


def make_documents_table(rows) -> pa.Table:
    """Build a documents table from texts or from (doc_id, text[, lang]) tuples."""
    rows = [
        (doc_id, row) if not isinstance(row, tuple) else row
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [(*(*row, "aa")[:3], None, row[1] and len(row[1]) or 0) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def documents(spark, rows, n_partitions: int = 2):
    return spark.createDataFrame(make_documents_table(rows)).repartition(n_partitions)


def write_corpus(folder, rows, items=()) -> str:
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")
    return str(folder)


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}
