"""Tests for shuffles and Arrow batching in the gapped aligner."""

from readloom.queries.placement import align_reads_gapped
from tests.helpers import (
    assert_same_rows,
    random_bases,
    make_read_pairs,
    collect_tuples,
    shuffled_columns,
    tiles,
    write_tables,
)


def test_qualities_are_shuffled_once_and_results_are_independent_of_batch_size(
    spark, tmp_path, capsys, configure
):
    configure({"autoBroadcastJoinThreshold": "-1"})
    genome = random_bases(1000)
    records = make_read_pairs(genome[:300] + genome[330:], [50, 245, 250, 255])
    data_dir = write_tables(
        tmp_path, fastq_records=records, genome_tiles=tiles(chr1=genome)
    )
    aligned_df = align_reads_gapped(spark, data_dir)
    assert (
        sum("qual" in columns for columns in shuffled_columns(aligned_df, capsys)) == 1
    )
    expected = collect_tuples(aligned_df)
    assert sum("30D" in row[aligned_df.columns.index("cigar")] for row in expected) == 4
    configure({"execution.arrow.maxRecordsPerBatch": "1"})
    assert_same_rows(collect_tuples(align_reads_gapped(spark, data_dir)), expected)
