"""Check which columns are shuffled during read placement."""

import pyarrow as pa
import pytest
from readloom.queries.placement import place_reads
from readloom.sinks.output import replace
from tests.brute_force.terms import reverse_complement
from tests.helpers import (
    random_bases,
    make_read_pairs,
    collect_tuples,
    shuffled_columns,
    tiles,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

GENOME = random_bases(3000)


def test_candidate_genome_join_does_not_shuffle_read_sequence_text(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path,
        fastq_records=make_read_pairs(GENOME, [1250, 1450]),
        genome_tiles=tiles(chr1=GENOME),
    )
    placed_df = place_reads(spark, data_dir)
    shuffles = shuffled_columns(placed_df, capsys)
    assert shuffles and not any(
        columns & {"seq", "bases"} for columns in shuffles if "read_no" in columns
    )
    assert sorted(collect_tuples(placed_df.select("pos", "mismatches"))) == [
        (1251, 0),
        (1451, 0),
        (1451, 0),
        (1651, 0),
    ]
