"""Check sketches, sampling and genotype models against exact counts."""

import math
from collections import Counter

import pytest
from readloom.queries import calling, coverage, duplicates, reads
from tests.brute_force import terms
from tests.brute_force.alignments import read_end
from tests.brute_force.calling import indel_depths, build_pileups
from tests.brute_force.coverage import compute_depths
from tests.brute_force.reads import get_valid_reads, extract_kmers
from tests.helpers import assert_same_rows, load_tables, collect_tuples


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_kmers_is_within_five_percent(spark, data_dir):
    reads_by_lane = terms.group_by(
        get_valid_reads(load_tables(data_dir).fastq_records), lambda read: read.lane
    )
    actual = collect_tuples(reads.approx_distinct_kmers(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(reads_by_lane)
    for lane, n_kmers, estimate in actual:
        kmers = [
            min(kmer, terms.reverse_complement(kmer))
            for read in reads_by_lane[lane]
            for kmer in extract_kmers(read.seq)
        ]
        assert n_kmers == len(kmers)
        assert estimate == pytest.approx(len(set(kmers)), rel=0.05, abs=2)


def test_approx_frequent_kmers_includes_frequent_and_excludes_rare(spark, data_dir):
    counts = Counter(
        kmer
        for read in get_valid_reads(load_tables(data_dir).fastq_records)
        for kmer in extract_kmers(read.seq)
    )
    total = counts.total()
    actual = collect_tuples(reads.approx_frequent_kmers(spark, data_dir))
    assert {kmer for kmer, count in counts.items() if count >= total / 5000} <= {
        row[0] for row in actual
    }
    for kmer, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[kmer] >= total / 10000 >= abs(estimate - counts[kmer])


def test_approx_depth_quantiles_match_nearest_rank(spark, data_dir):
    expected = [
        (
            *track,
            percentile,
            len(depths),
            sorted(depths.values())[math.ceil(percentile * len(depths) / 100) - 1],
        )
        for track, depths in compute_depths(load_tables(data_dir)).items()
        for percentile in (5, 25, 50, 75, 95)
    ]
    assert_same_rows(
        collect_tuples(coverage.approx_depth_quantiles(spark, data_dir)), expected
    )


def test_approx_distinct_read_ends_are_within_three_percent(spark, data_dir):
    rows = [
        row
        for row in terms.tagged(load_tables(data_dir))
        if terms.is_placed(row) and terms.is_primary(row)
    ]
    rows_by_library = terms.group_by(rows, lambda row: row.library)
    actual = collect_tuples(duplicates.approx_duplication_rate(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (name, len(library_rows)) for name, library_rows in rows_by_library.items()
    }
    for library, n_reads, estimate, rate in actual:
        assert estimate == pytest.approx(
            len(set(map(read_end, rows_by_library[library]))), rel=0.03, abs=2
        )
        assert rate == 1 - estimate / n_reads


def test_pileup_downsampling_is_unbiased_and_deterministic(spark, awkward_dir):
    actual = collect_tuples(calling.cap_pileup_depth(spark, awkward_dir))
    tables = load_tables(awkward_dir)
    expected = [
        (
            *site,
            len(pileup),
            sum(base.letter != ref for base in pileup),
            len(pileup) > 25,
            min(len(pileup), 25),
        )
        for (*site, ref), pileup in build_pileups(tables, terms.tagged(tables)).items()
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    for *_, dp, n_nonref, _, sampled_dp, sampled_nonref in actual:
        assert (
            max(0, n_nonref - (dp - sampled_dp))
            <= sampled_nonref
            <= min(n_nonref, sampled_dp)
        )
    expected_nonref = sum(25 * row[4] / row[3] for row in actual if row[5])
    assert expected_nonref > 100
    assert sum(row[7] for row in actual if row[5]) == pytest.approx(
        expected_nonref, abs=3 * math.sqrt(expected_nonref)
    )
    assert_same_rows(
        collect_tuples(calling.cap_pileup_depth(spark, awkward_dir)), actual
    )


def test_indel_genotypes_match_alt_allele_fraction(spark, data_dir):
    actual = collect_tuples(calling.genotype_indels(spark, data_dir))
    assert_same_rows([row[:-2] for row in actual], indel_depths(load_tables(data_dir)))
    for *_, ad_ref, ad_alt, gt, qual in actual:
        assert qual >= 0
        alt_fraction = ad_alt / (ad_ref + ad_alt)
        in_range = {
            "0/0": alt_fraction < 0.02,
            "0/1": 0.35 <= alt_fraction <= 0.65,
            "1/1": alt_fraction > 0.98,
        }
        assert in_range[gt] or not any(in_range.values()) or ad_ref + ad_alt < 10
