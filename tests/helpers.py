"""Test helpers for building, reading and comparing rows."""

import gzip
import importlib
import math
import pkgutil
import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from readloom.schemas import TABLES, column_names
from tests.awkward import START
from tests.brute_force.terms import Row, reverse_complement

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def import_submodules(package) -> list:
    modules = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    return [importlib.import_module(module.name) for module in modules]


def make_alignment(aln_id, pos, cigar, seq, qual=None, **overrides) -> tuple:
    """Build a row of the alignments table, using defaults for unspecified columns."""
    defaults = {
        "run_name": "run",
        "sample_chunk": "c_0000",
        "read_name": f"read{aln_id}",
        "flag": 0,
        "contig": "chr1",
    }
    defaults |= {
        "mapq": 60,
        "mate_contig": None,
        "mate_pos": 0,
        "tlen": 0,
        "rg": "L1",
        "written_at": START,
    }
    values = {
        "aln_id": aln_id,
        "pos": pos,
        "cigar": cigar,
        "seq": seq,
        "qual": qual or "I" * len(seq),
    }
    return tuple(
        (defaults | values | overrides)[name]
        for name in column_names(TABLES["alignments"])
    )


def tiles(**contigs: str) -> list[tuple]:
    return [
        (name, n // 60, bases[n : n + 60])
        for name, bases in contigs.items()
        for n in range(0, len(bases), 60)
    ]


def random_bases(length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices("ACGT", k=length))


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (field.split()[0], ARROW_TYPES[field.split()[1]])
            for field in schema.split(", ")
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_names(schema), row, strict=True)) for row in rows],
        arrow_schema,
    )


def make_df(spark, rows, schema: str):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every table to a folder as Parquet. Tables with no rows provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
            row_group_size=1000,
        )
    return str(folder)


@cache
def load_tables(folder: str) -> Row:
    rows_by_table = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES
    }
    return Row(
        **{name: [Row(**row) for row in rows] for name, rows in rows_by_table.items()}
    )


def collect_tuples(result) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(df) -> list[Row]:
    return [Row(**row) for row in df.toArrow().to_pylist()]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-305) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def sort_key(row):
        return [
            repr(value) if not hasattr(value, "tzinfo") else str(value.timestamp())
            for value in drop_floats(row)
        ]

    def drop_floats(row):
        return [value for value in row if not isinstance(value, float)]

    actual = sorted(actual, key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def part_files(folder) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def text_lines(folder) -> list[str]:
    """Return the lines of a folder's part files, concatenated in part number order."""
    contents = [
        gzip.decompress(p.read_bytes()) if p.suffix == ".gz" else p.read_bytes()
        for p in part_files(folder)
    ]
    return b"".join(contents).decode().split("\n")[:-1]


def snapshot_mtimes(folder) -> dict[str, int]:
    """Map every file under a folder to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def make_read_pairs(genome: str, starts) -> list[tuple]:
    """Build synthetic FASTQ records: an error-free read pair from a 300-base fragment at each start position."""
    return [
        (
            f"R{mate}",
            pair_index,
            "L1",
            mate,
            f"@read{pair_index}",
            seq,
            "+",
            "I" * len(seq),
        )
        for pair_index, start in enumerate(starts)
        for mate, seq in enumerate(
            [
                genome[start : start + 100],
                reverse_complement(genome[start + 200 : start + 300]),
            ],
            1,
        )
    ]


def shuffled_columns(df, capsys) -> list[set[str]]:
    """Return the input column names of each shuffle in a DataFrame's physical plan."""
    df.explain("formatted")
    inputs = re.findall(r"\(\d+\) Exchange\nInput.*", capsys.readouterr().out)
    return [set(re.findall(r"(\w+)#", line)) for line in inputs]
