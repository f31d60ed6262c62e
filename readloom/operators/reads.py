"""Validation, pairing, chunking and profiling of raw FASTQ records."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    upper,
    when,
)

from readloom.functions.arrays import (
    OTHER_BASE,
    base_codes,
    flattened_positions,
    flatten,
)
from readloom.functions.sequences import BASES, QUALITY_OFFSET
from readloom.functions.text import NON_WHITESPACE_PATTERN, matches, zero_pad
from readloom.operators.counting import count_codes
from readloom.operators.ranking import number_rows

RECORD_KEY = ["read_no", "file_name"]
RECORD_LINES = ["header_line", "seq", "plus_line", "qual"]
CHUNK_SIZE = 10_000
HIGH_QUALITY = 30


def read_name() -> Column:
    """Extract the header's first token, stripping the '@' and one trailing '/1' or '/2'."""
    first_token = regexp_extract("header_line", rf"\A@({NON_WHITESPACE_PATTERN}*+)", 1)
    return regexp_replace(first_token, r"/[12]\z", "")


def is_valid() -> Column:
    """Check that a record has a name, a plus line, only ACGTN bases and one printable quality character per base."""
    checks = (
        col("header_line").rlike(
            rf"\A@(?!/[12](?!{NON_WHITESPACE_PATTERN})){NON_WHITESPACE_PATTERN}"
        )
        & col("plus_line").startswith("+")
        & (octet_length("seq") == octet_length("qual"))
        & matches("seq", "[ACGTNacgtn]+")
        & matches("qual", "[!-~]+")
    )
    return coalesce(checks, lit(False))


def valid_reads(records: DataFrame) -> DataFrame:
    """Return the valid records, with `read_name` added and `seq` in upper case."""
    return records.filter(is_valid()).withColumns(
        {"read_name": read_name(), "seq": upper("seq")}
    )


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that `valid_reads` filters out."""
    return records.filter(~is_valid())


def sample_chunk(read_number: Column | str, chunk_size: int) -> Column:
    """Return the name of the lane chunk that contains the given read number."""
    return concat(
        "lane", lit("_"), zero_pad(call_function("div", read_number, lit(chunk_size)))
    )


def chunk_file(chunk: Column | str, mate: Column | int) -> Column:
    """Return the FASTQ file name listed in the manifest for a chunk and mate."""
    return concat(chunk, lit("_R"), lit(mate).cast("string"), lit(".fastq"))


def summarise_chunks(chunked_records: DataFrame) -> DataFrame:
    """Return one manifest row per run and `sample_chunk`; the file name is null for a mate with no records."""
    counts = chunked_records.groupBy("run_name", "sample_chunk").agg(
        *(count_if(col("mate") == mate).alias(f"r{mate}_records") for mate in (1, 2)),
        count_if(~is_valid()).alias("invalid_records"),
    )
    file_cols = (
        when(col(f"r{mate}_records") > 0, chunk_file("sample_chunk", mate)).alias(
            f"r{mate}_file"
        )
        for mate in (1, 2)
    )
    return counts.select(
        "run_name",
        "sample_chunk",
        *file_cols,
        "r1_records",
        "r2_records",
        "invalid_records",
    )


def split_lanes_into_chunks(records: DataFrame, chunk_size: int) -> DataFrame:
    """Chunk the records of each lane and mate across all its files, adding `chunk_no`, `chunk_file` and `place_no`."""
    numbered = number_rows(
        records.fillna("", RECORD_LINES),
        ["lane", "mate"],
        ["file_name", "read_no"],
        "number",
        0,
    )
    return (
        numbered.withColumn("chunk_no", expr(f"number div {chunk_size}"))
        .withColumn(
            "chunk_file",
            concat(
                expr("concat(lane, '_R', mate, '.fastq.')"), zero_pad(col("chunk_no"))
            ),
        )
        .withColumn("place_no", (col("number") % chunk_size).cast("int"))
        .drop("number")
    )


def get_first_mate_records(reads: DataFrame, *columns: str) -> DataFrame:
    """Group valid reads by lane and read name, and return each mate's record count and first record.

    The structs `r1` and `r2` hold that record's file_name, read_no and `columns`. Supports streaming DataFrames.
    """
    record_struct = f"struct({', '.join(['file_name', 'read_no', *columns])})"
    return (
        reads.filter(col("mate").isin(1, 2))
        .groupBy("lane", "read_name")
        .agg(
            *(expr(f"count_if(mate = {mate}) AS n_r{mate}") for mate in (1, 2)),
            *(
                expr(f"min(if(mate = {mate}, {record_struct}, NULL)) AS r{mate}")
                for mate in (1, 2)
            ),
        )
    )


def mate_columns() -> list[Column]:
    """Flatten the read numbers and sequences from `get_first_mate_records` into top-level columns."""
    return [
        col(f"r{mate}.{name}").alias(f"r{mate}_{name}")
        for name in ("read_no", "seq")
        for mate in (1, 2)
    ]


def pair_by_name(reads: DataFrame) -> DataFrame:
    """Pair mates by read name, with a `status` that flags orphans and mates at different positions in their files."""
    status = """CASE WHEN r2 IS NULL THEN 'only_r1' WHEN r1 IS NULL THEN 'only_r2'
        WHEN r1.read_no != r2.read_no THEN 'out_of_step' ELSE 'paired' END AS status"""
    return get_first_mate_records(reads, "seq").select(
        "lane", "read_name", "n_r1", "n_r2", *mate_columns(), expr(status)
    )


def number_complete_pairs(records: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each lane's complete pairs a consecutive `pair_no` and a chunk, keeping the raw lines in `r1` and `r2`."""
    reads = records.filter(is_valid()).withColumn("read_name", read_name())
    pairs = get_first_mate_records(reads, *RECORD_LINES).dropna()
    numbered = number_rows(
        pairs, ["lane"], ["r1.file_name", "r1.read_no"], "pair_no", start=0
    )
    return numbered.withColumn("sample_chunk", sample_chunk("pair_no", chunk_size))


def find_unpaired_records(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the records that are not part of a complete pair, with the `cause`: invalid, repeat or orphan."""
    paired_keys = pairs.selectExpr(
        "lane",
        "read_name",
        "transform(array(r1, r2), r -> (r.read_no, r.file_name)) AS keys",
    )
    unpaired = (
        records.filter(is_valid())
        .withColumn("read_name", read_name())
        .join(paired_keys, ["lane", "read_name"], "left")
        .filter(col("keys").isNull() | ~array_contains("keys", struct(*RECORD_KEY)))
        .select(
            *records.columns,
            expr("if(keys IS NULL OR mate NOT IN (1, 2), 'orphan', 'repeat') AS cause"),
        )
    )
    return unpaired.unionByName(
        invalid_records(records).withColumn("cause", lit("invalid"))
    )


def _encode_cycles(reads: pa.Table) -> np.ndarray:
    """Bit-pack each base: cycle in the high bits, quality and base code in the low ten bits."""
    base_bytes, lengths = flatten(reads["seq"])
    quality = flatten(reads["qual"])[0].astype(np.int16) - QUALITY_OFFSET
    return (flattened_positions(1, lengths) << 10) + (
        (quality << 3) + base_codes(base_bytes)
    )


def cycle_profile(reads: DataFrame) -> DataFrame:
    """Compute quality and base composition per lane, mate and cycle from a quality histogram."""
    cycle_key = ["lane", "mate", "cycle_no"]
    unpack_exprs = [
        "int(code >> 10) AS cycle_no",
        "int((code & 1023) >> 3) AS quality",
        "code & 7 AS base",
    ]
    histogram = (
        count_codes(
            reads.select("lane", "mate", "seq", "qual"),
            ["lane", "mate"],
            _encode_cycles,
        )
        .groupBy("lane", "mate", *map(expr, unpack_exprs))
        .agg(F.sum("count").alias("count"))
    )
    cycle_window = Window.partitionBy(*cycle_key)
    reaches_median = F.sum("count").over(cycle_window.orderBy("quality")) * 2 >= F.sum(
        "count"
    ).over(cycle_window)
    measures = {
        "n_bases": "sum(count)",
        "mean_quality": "sum(count * quality) / sum(count)",
        "median_quality": "min(if(reaches_half, quality, NULL))",
        "n_q30": f"sum(if(quality >= {HIGH_QUALITY}, count, 0))",
        "n_gc": f"sum(if(base IN ({BASES.index('G')}, {BASES.index('C')}), count, 0))",
        "n_unknown": f"sum(if(base = {OTHER_BASE}, count, 0))",
    }
    return (
        histogram.withColumn("reaches_half", reaches_median)
        .groupBy(*cycle_key)
        .agg(*(expr(measure).alias(name) for name, measure in measures.items()))
    )
