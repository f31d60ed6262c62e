"""Tests for gapped alignment, consensus realignment and base alignment quality (BAQ) on reads of known origin."""

import math
import random
import re
from collections import defaultdict

import pytest
from readloom.queries.calling import (
    base_alignment_quality,
    call_genotypes,
    call_well_aligned_variants,
)
from readloom.queries.placement import align_reads_gapped, align_run_gapped
from readloom.queries.realignment import realign_read_consensus
from tests.brute_force import terms
from tests.brute_force.alignments import get_rejection_reason
from tests.brute_force.reads import with_candidates
from tests.brute_force.terms import Row, reverse_complement
from tests.helpers import (
    make_alignment,
    load_tables,
    random_bases,
    collect_records,
    collect_tuples,
    tiles,
    write_tables,
)

# Bases 1001-1003 and their flanks are chosen so that a gap there cannot shift and has only one representation.
CHR1 = random_bases(998, 1) + "TACGCTA" + random_bases(2995, 2)
CHR2 = random_bases(500, 3) + CHR1[3000:3100] + random_bases(1500, 4)


def slice_contig(start, end, contig=CHR1):
    return contig[start - 1 : end]


def score_alignment(row, genome):
    """Compute the alignment score from the CIGAR, excluding clipping penalties."""
    pairs = [
        (row.seq[index], genome.get((row.contig, pos)))
        for pos, index in terms.aligned(row)
    ]
    gap_penalties = [
        6 + length for op, length in terms.parse_cigar(row.cigar) if op in "ID"
    ]
    return sum(
        1 if read_base == ref_base != "N" else -4 for read_base, ref_base in pairs
    ) - sum(gap_penalties)


def test_aligner_handles_indels_clips_split_reads_and_mate_rescue(spark, tmp_path):
    unseedable = "".join(
        reverse_complement(base) if n % 14 == 8 else base
        for n, base in enumerate(slice_contig(2301, 2400))
    )
    pairs = {
        "deletion": (
            slice_contig(951, 1000) + slice_contig(1004, 1053),
            reverse_complement(slice_contig(1201, 1300)),
        ),
        "insertion": (
            reverse_complement(
                slice_contig(961, 1000) + "GG" + slice_contig(1001, 1058)
            ),
            slice_contig(701, 800),
        ),
        "adapter": (
            slice_contig(101, 180) + "N" * 20,
            reverse_complement(slice_contig(301, 400)),
        ),
        "split": (
            slice_contig(1501, 1560) + "NNNN" + slice_contig(1001, 1040, CHR2),
            reverse_complement(slice_contig(1701, 1800)),
        ),
        "rescued": (slice_contig(2001, 2100), reverse_complement(unseedable)),
        "repeat": (
            slice_contig(501, 600, CHR2),
            reverse_complement(slice_contig(801, 900, CHR2)),
        ),
        "long_deletion": (
            slice_contig(2501, 2550) + slice_contig(2591, 2640),
            reverse_complement(slice_contig(2801, 2900)),
        ),
        "long_insertion": (
            slice_contig(3201, 3260) + random_bases(30, 8) + slice_contig(3261, 3320),
            reverse_complement(slice_contig(3501, 3600)),
        ),
        "foreign": (slice_contig(3001, 3100), random_bases(100, 9)),
    }
    records = [
        (f"R{mate}", read_no, "L1", mate, f"@{name}", seq, "+", "I" * len(seq))
        for read_no, (name, seqs) in enumerate(pairs.items())
        for mate, seq in enumerate(seqs, 1)
    ]
    sample_sheet = [("L1", "R1", "R2", "run")]
    data_dir = write_tables(
        tmp_path,
        sample_sheet=sample_sheet,
        fastq_records=records,
        genome_tiles=tiles(chr1=CHR1, chr2=CHR2),
    )
    actual = {
        row["read_name file_name part_no"]: row
        for row in collect_records(align_reads_gapped(spark, data_dir))
    }
    placement_cols = "flag contig pos cigar"
    assert len(actual) == len(records) + 1
    assert actual["deletion", "R1", 0][f"{placement_cols} mapq mate_pos tlen"] == (
        99,
        "chr1",
        951,
        "50M3D50M",
        60,
        1201,
        350,
    )
    assert actual["insertion", "R1", 0][f"{placement_cols} tlen"] == (
        83,
        "chr1",
        961,
        "40M2I58M",
        -358,
    )
    assert re.fullmatch("[0-9]+M40D[0-9]+M", actual["long_deletion", "R1", 0].cigar)
    assert re.fullmatch("[0-9]+M30I[0-9]+M", actual["long_insertion", "R1", 0].cigar)
    assert actual["adapter", "R1", 0][placement_cols] == (99, "chr1", 101, "80M20S")
    assert actual["split", "R1", 0][placement_cols] == (99, "chr1", 1501, "60M44S")
    assert actual["split", "R1", 1][placement_cols] == (
        2048 + 97,
        "chr2",
        1001,
        "64S40M",
    )
    assert actual["rescued", "R2", 0][placement_cols] == (147, "chr1", 2301, "100M")
    assert (
        actual["repeat", "R1", 0][placement_cols] == (99, "chr2", 501, "100M")
        and actual["repeat", "R1", 0].mapq >= 20
    )
    assert actual["foreign", "R1", 0]["flag mapq"] == (73, 0)
    assert actual["foreign", "R2", 0][f"{placement_cols} mapq"] == (
        133,
        None,
        0,
        None,
        0,
    )
    run_alignments = collect_records(align_run_gapped(spark, data_dir))
    actual["split", "R1", 1].flag = 256 + 97
    assert sorted(row[placement_cols] for row in run_alignments) == sorted(
        row[placement_cols] for row in actual.values() if row.contig
    )


def test_every_valid_read_gets_one_consistent_primary_record(spark, awkward_dir):
    tables = load_tables(awkward_dir)
    genome = terms.genome_bases(tables)
    reads = {
        read["file_name read_no"]: read
        for read in with_candidates(tables, tables.fastq_records)
    }
    rows = collect_records(align_reads_gapped(spark, awkward_dir))
    assert sorted(
        row["file_name read_no"] for row in rows if terms.is_primary(row)
    ) == sorted(reads)
    mapped = [row for row in rows if not row.flag & 4]
    ungapped_read_keys = {
        key
        for key, read in reads.items()
        if any(
            len(read.seq) - 5 * candidate.mismatches >= min(30, len(read.seq))
            for candidate in read.found
        )
    }
    assert ungapped_read_keys < {row["file_name read_no"] for row in mapped}
    for row in mapped:
        assert (
            terms.is_sound(row)
            and get_rejection_reason(row) is None
            and row.score == score_alignment(row, genome)
        )
        assert (reverse_complement(row.seq) if row.flag & 16 else row.seq) == reads[
            row["file_name read_no"]
        ].seq


def test_single_gapped_read_drives_realignment_among_many_reference_reads(
    spark, tmp_path
):
    def slice_with_deletion(start, end):
        return slice_contig(start, 1000) + slice_contig(1004, end)

    rows = [
        make_alignment(1, 971, "30M3D30M", slice_with_deletion(971, 1033)),
        make_alignment(2, 951, "60M", slice_with_deletion(951, 1013)),
        make_alignment(3, 951, "5H50M10S", slice_with_deletion(951, 1013)),
        make_alignment(4, 994, "60M", slice_with_deletion(991, 1053)),
        make_alignment(5, 971, "27M3D33M", slice_with_deletion(971, 1033)),
        make_alignment(6, 951, "8S60M", "N" * 8 + slice_with_deletion(951, 1013)),
        make_alignment(7, 971, "60M", slice_contig(971, 1030)),
        make_alignment(8, 951, "60M", slice_with_deletion(951, 1013), flag=1024),
        make_alignment(9, 951, "60M", slice_with_deletion(951, 1013), run_name="other"),
        make_alignment(10, 951, "60M", slice_with_deletion(951, 1013)),
        make_alignment(
            11,
            501,
            "20M450N40M",
            slice_contig(501, 520) + slice_with_deletion(971, 1013),
        ),
        make_alignment(
            12,
            921,
            "20M2I70M",
            slice_contig(921, 940) + "NN" + slice_with_deletion(941, 1013),
        ),
        make_alignment(
            13,
            994,
            "47M5D20M",
            slice_with_deletion(991, 1040) + slice_contig(1046, 1065),
        ),
        make_alignment(
            14,
            971,
            "30M3D37M5D20M",
            slice_with_deletion(971, 1040) + slice_contig(1046, 1065),
            run_name="two gaps",
        ),
        make_alignment(
            15, 951, "60M", slice_with_deletion(951, 1013), run_name="two gaps"
        ),
        *(
            make_alignment(
                100 + n,
                901 + n % 30,
                "60M",
                slice_contig(901 + n % 30, 960 + n % 30),
                rg="L2",
            )
            for n in range(500)
        ),
    ]
    data_dir = write_tables(tmp_path, alignments=rows, genome_tiles=tiles(chr1=CHR1))
    changes = {
        row["aln_id new_pos new_cigar"]
        for row in collect_records(realign_read_consensus(spark, data_dir))
    }
    assert changes == {
        (2, 951, "50M3D10M"),
        (3, 951, "5H50M3D10M"),
        (4, 991, "10M3D50M"),
        (5, 971, "30M3D30M"),
        (6, 951, "8S50M3D10M"),
        (10, 951, "50M3D10M"),
        (11, 501, "20M450N30M3D10M"),
        (12, 921, "20M2I60M3D10M"),
        (13, 991, "10M3D37M5D20M"),
        (15, 951, "50M3D10M"),
    }


def consensus_score(row, genome, change):
    """Sum a read's penalties against a consensus: mismatches (including in its insertion), clips and other gaps."""
    expected = {
        index: genome.get((row.contig, pos)) for pos, index in terms.aligned(row)
    }
    for op, _, pos, index in terms.walk_cigar(row):
        expected |= (
            enumerate(change.inserted, index)
            if (op, pos - 1) == ("I", change.anchor_pos)
            else {}
        )
    mismatch_penalty = sum(
        ord(row.qual[index]) - 33
        for index, base in expected.items()
        if row.seq[index].upper() != base
    )
    return (
        mismatch_penalty
        + 30 * row.cigar.count("S")
        + 40 * (len(re.findall("[ID]", row.cigar)) - 1)
    )


def test_consensus_realignments_are_valid_and_improve_score(spark, awkward_dir):
    tables = load_tables(awkward_dir)
    genome = terms.genome_bases(tables)
    originals = {row.aln_id: row for row in tables.alignments}
    changes = collect_records(realign_read_consensus(spark, awkward_dir))
    assert len({change.aln_id for change in changes}) == len(changes) > 100
    for change in changes:
        realigned = originals[change.aln_id].but(
            pos=change.new_pos, cigar=change.new_cigar
        )
        assert (
            terms.is_sound(realigned)
            and get_rejection_reason(realigned) is None
            and change.score_after < change.score_before
        )
        assert change.score_after == consensus_score(realigned, genome, change)


def alignment_qualities(row, genome):
    """Compute BAQ with profile HMM forward passes: one over all paths and one per base with its position fixed."""
    ref_positions = {index: pos for pos, index in terms.aligned(row)}
    band = range(
        min(pos - i for i, pos in ref_positions.items()) - 7,
        max(pos - i for i, pos in ref_positions.items()) + 8,
    )

    def compute_likelihood(fixed_index):
        match, insertion, deletion = (defaultdict(float) for _ in range(3))
        for i, base in enumerate(row.seq):
            p_error = 10 ** ((33 - ord(row.qual[i])) / 10)
            for j in (i + diagonal for diagonal in band):
                to_match = 0.998 * match[i - 1, j - 1] + 0.9 * (
                    insertion[i - 1, j - 1] + deletion[i - 1, j - 1]
                )
                to_insertion = (
                    0.001 * match[i - 1, j] + 0.1 * insertion[i - 1, j]
                    if i
                    else 0.001 * (j < band[-1])
                )
                if i != fixed_index or j == ref_positions[i]:
                    match[i, j] = (to_match if i else 1) * (
                        1 - p_error if base == genome[j - 1] else p_error / 3
                    )
                insertion[i, j] = 0.25 * to_insertion * (i != fixed_index)
                deletion[i, j] = 0.001 * match[i, j - 1] + 0.1 * deletion[i, j - 1]
        return sum(
            match[i, i + diagonal] + insertion[i, i + diagonal] for diagonal in band
        )

    total_likelihood = compute_likelihood(None)
    return {
        index: -10
        * math.log10(max(1e-10, 1 - compute_likelihood(index) / total_likelihood))
        for index in ref_positions
    }


def test_baq_caps_qualities_at_alignment_posterior(spark, tmp_path):
    snp = (
        slice_contig(101, 115)
        + reverse_complement(slice_contig(116, 116))
        + slice_contig(117, 130)
    )
    modelled = [
        make_alignment(1, 101, "30M", snp),
        make_alignment(
            2, 976, "31M", slice_contig(976, 1000) + slice_contig(1004, 1009)
        ),
        make_alignment(
            3,
            986,
            "15M3D25M",
            slice_contig(986, 1000) + slice_contig(1004, 1028),
            qual="5I" * 20,
        ),
        make_alignment(
            4,
            991,
            "10M2I10M",
            slice_contig(991, 1000) + "GG" + slice_contig(1001, 1010),
        ),
    ]
    edge_cases = [
        make_alignment(5, 101, "2H3S30M1S", "NNN" + snp + "N"),
        make_alignment(7, 101, "29M", snp),
        make_alignment(8, 0, None, snp, flag=4, contig=None),
    ]
    data_dir = write_tables(
        tmp_path, alignments=modelled + edge_cases, genome_tiles=tiles(chr1=CHR1)
    )
    actual = {
        aln_id: (qual, n_lowered)
        for aln_id, qual, n_lowered in collect_tuples(
            base_alignment_quality(spark, data_dir)
        )
    }
    for row in load_tables(data_dir).alignments[: len(modelled)]:
        baq_caps, (qual, n_lowered) = alignment_qualities(row, CHR1), actual[row.aln_id]
        expected = [
            min(ord(char) - 33, baq_caps.get(index, 99))
            for index, char in enumerate(row.qual)
        ]
        assert [ord(char) - 33 for char in qual] == pytest.approx(expected, abs=0.501)
        assert n_lowered == sum(old != new for old, new in zip(row.qual, qual))
    assert actual[1][0][15] == "I" and max(actual[2][0][-6:]) < chr(33 + 13)
    assert actual[5][0] == f"III{actual[1][0]}I"
    assert actual[7] == actual[8] == ("I" * 30, 0)


def test_baq_lowers_misaligned_tail_after_skip_or_gap(spark, tmp_path):
    gaps = [(size, op) for size in (28, 99, 100, 900) for op in "DN"]
    rows = [
        make_alignment(
            n,
            941 - size,
            f"30M{size}{op}36M",
            slice_contig(941 - size, 970 - size)
            + slice_contig(971, 1000)
            + slice_contig(1004, 1009),
        )
        for n, (size, op) in enumerate(gaps)
    ]
    rows.append(
        make_alignment(
            9,
            671,
            "150M100I186M",
            slice_contig(671, 820)
            + "A" * 100
            + slice_contig(821, 1000)
            + slice_contig(1004, 1009),
        )
    )
    data_dir = write_tables(tmp_path, alignments=rows, genome_tiles=tiles(chr1=CHR1))
    actual = collect_records(base_alignment_quality(spark, data_dir))
    assert len(actual) == len(rows)
    assert all(
        max(row.new_qual[-6:]) < chr(33 + 13)
        and row.new_qual[15] == row.new_qual[-21] == "I"
        for row in actual
    )


def test_baq_never_increases_base_quality(spark, awkward_dir):
    original_quals = {
        row.aln_id: row.qual for row in load_tables(awkward_dir).alignments
    }
    actual = collect_tuples(base_alignment_quality(spark, awkward_dir))
    assert sorted(row[0] for row in actual) == sorted(original_quals)
    for aln_id, qual, _ in actual:
        assert qual == original_quals[aln_id] or all(
            "!" <= new <= old
            for new, old in zip(qual, original_quals[aln_id], strict=True)
        )


def test_baq_suppresses_false_snps_from_undetected_deletion(spark, tmp_path):
    haplotype = (
        CHR1[:969] + reverse_complement(CHR1[969]) + CHR1[970:1000] + CHR1[1003:]
    )
    rows = [
        make_alignment(n, 950 + n, "56M", slice_contig(950 + n, 1005 + n, haplotype))
        for n in range(5)
    ]
    data_dir = write_tables(tmp_path, alignments=rows, genome_tiles=tiles(chr1=CHR1))
    assert (
        sum(
            site.gt == "1/1"
            for site in collect_records(call_genotypes(spark, data_dir))
        )
        > 3
    )
    assert [
        site["pos gt"]
        for site in collect_records(call_well_aligned_variants(spark, data_dir))
    ] == [(970, "1/1")]
