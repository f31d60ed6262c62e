"""Check that reference slices for short alignment bands are fetched in a single join at any position."""

import pytest
from pyspark.sql.functions import col

from readloom import workspace
from readloom.operators.genome import (
    NO_BASE,
    WINDOW_WIDTH,
    build_genome_windows,
    with_short_slice,
)
from readloom.queries.placement import align_reads_gapped
from readloom.schemas import GENOME_TILES
from tests.helpers import (
    make_df,
    random_bases,
    make_read_pairs,
    collect_tuples,
    tiles,
    write_tables,
)


@pytest.mark.parametrize("longest", [140, WINDOW_WIDTH])
def test_slices_span_window_boundaries_missing_tiles_and_contig_ends(
    spark, longest, like_a_cluster
):
    sparse_tiles = [
        tile
        for tile in tiles(chr1=random_bases(6130))
        if tile[1] not in (3, 49, *range(50, 76))
    ]
    bases = {
        (contig, 60 * tile_no + offset): base
        for contig, tile_no, seq in sparse_tiles
        for offset, base in enumerate(seq, 1)
    }
    starts = [
        boundary + offset
        for boundary in range(-3000, 7501, WINDOW_WIDTH)
        for offset in (-139, -70, -1, 0, 1, 2, 100)
    ]
    rows = [
        (contig, start, size)
        for contig in ("chr1", "chr2")
        for start in starts
        for size in (1, 77, longest)
    ]
    windows_df = build_genome_windows(make_df(spark, sparse_tiles, GENOME_TILES))
    requests_df = make_df(spark, rows, "contig string, start int, size int")
    assert sorted(
        collect_tuples(
            with_short_slice(
                requests_df, windows_df, col("start"), col("size"), longest
            )
        )
    ) == [
        (
            contig,
            start,
            size,
            "".join(
                bases.get((contig, pos), NO_BASE) for pos in range(start, start + size)
            ),
        )
        for contig, start, size in sorted(rows)
    ]


def test_short_read_loci_are_not_materialized(spark, tmp_path, monkeypatch):
    stored_dfs, original_store = [], workspace._store
    monkeypatch.setattr(
        workspace,
        "_store",
        lambda df, path: stored_dfs.append(original_store(df, path)) or stored_dfs[-1],
    )
    genome = random_bases(2 * WINDOW_WIDTH)
    records = make_read_pairs(genome, [0, WINDOW_WIDTH - 50])
    aligned_df = align_reads_gapped(
        spark,
        write_tables(tmp_path, fastq_records=records, genome_tiles=tiles(chr1=genome)),
    )
    assert sorted(collect_tuples(aligned_df.select("pos", "cigar"))) == [
        (pos, "100M") for pos in (1, 201, 1451, 1651)
    ]
    assert not any(df.count() for df in stored_dfs if "low" in df.columns)


def test_aligns_read_spanning_multiple_windows(spark, tmp_path):
    genome = random_bases(3 * WINDOW_WIDTH)
    records = [("R1", 0, "L1", 1, "@long", genome[1400:3100], "+", "I" * 1700)]
    aligned_df = align_reads_gapped(
        spark,
        write_tables(tmp_path, fastq_records=records, genome_tiles=tiles(chr1=genome)),
    )
    assert collect_tuples(aligned_df.select("pos", "cigar")) == [(1401, "1700M")]


@pytest.mark.parametrize("half", [50, 300])
def test_detects_long_deletion_across_window_boundary(spark, tmp_path, half):
    genome = random_bases(2 * WINDOW_WIDTH)
    gap_start = WINDOW_WIDTH - 10
    seq = (
        genome[gap_start - half : gap_start]
        + genome[gap_start + 30 : gap_start + 30 + half]
    )
    records = [("R1", 0, "L1", 1, "@gapped", seq, "+", "I" * len(seq))]
    aligned_df = align_reads_gapped(
        spark,
        write_tables(tmp_path, fastq_records=records, genome_tiles=tiles(chr1=genome)),
    )
    actual_df = aligned_df.select("pos", col("cigar").contains("M30D"), "score")
    assert collect_tuples(actual_df) == [(gap_start - half + 1, True, 2 * half - 36)]
