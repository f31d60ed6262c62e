"""Test cohort job outputs and the indel calling pipeline on simulated variants."""

import random

import pytest
from readloom.__main__ import main
from readloom.operators.calls import allele_frequencies
from readloom.operators.sample_genomes import build_consensus_lines, validate_edits
from readloom.schemas import GENOME_TILES
from tests.brute_force.terms import reverse_complement
from tests.helpers import (
    make_alignment,
    make_df,
    random_bases,
    collect_tuples,
    text_lines,
    tiles,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("many_small_stages")

GENOME = random_bases(600, seed=11)
SNPS = (130, 150, 170)
CARRIER_GENOME = "".join(
    reverse_complement(base) if pos in SNPS else base
    for pos, base in enumerate(GENOME, 1)
)


def parse_vcf_output(folder):
    lines = text_lines(folder)
    header, *sites = [line.split("\t") for line in lines if not line.startswith("##")]
    return [line for line in lines if line.startswith("##")], [
        dict(zip(header, site, strict=True)) for site in sites
    ]


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    """Write a three-sample cohort and return its table paths.

    Ann carries three SNPs and Bo none. Cy has no coverage at those sites. Lane A3 is Bo's but mislabelled as Ann's.
    """
    lanes = {
        "A1": (CARRIER_GENOME, 101, 30),
        "A2": (CARRIER_GENOME, 101, 30),
        "A3": (GENOME, 101, 2),
    }
    lanes |= {"B1": (GENOME, 101, 10), "B2": (GENOME, 101, 10), "C1": (GENOME, 401, 5)}
    reads = [
        (rg, bases, pos + n % 20)
        for rg, (bases, pos, depth) in lanes.items()
        for n in range(depth)
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("cohort"),
        genome_tiles=tiles(chr1=GENOME, chrM="ACGT"),
        read_groups=[
            (rg, {"A": "Ann", "B": "Bo", "C": "Cy"}[rg[0]], rg, None) for rg in lanes
        ],
        alignments=[
            make_alignment(
                n, pos, "80M", bases[pos - 1 : pos + 79], rg=rg, flag=16 * (n % 2)
            )
            for n, (rg, bases, pos) in enumerate(reads)
        ],
        known_variants=[
            ("chr1", pos, None, GENOME[pos - 1], CARRIER_GENOME[pos - 1], None, "sites")
            for pos in SNPS
        ],
    )
    return [
        f"{folder}/{name}.parquet"
        for name in ("alignments", "genome_tiles", "known_variants", "read_groups")
    ]


def test_cli_thresholds_move_calls_from_vcf_to_rejected_output(spark, paths, tmp_path):
    command = f"filter-biased --alignments {paths[0]} --genome {paths[1]} --read-groups {paths[3]} --output {tmp_path}"
    main(f"{command} --min-end-distance-p 0.3".split())
    _, sites = parse_vcf_output(tmp_path / "vcf/sample_name=Ann")
    assert [site["POS"] for site in sites] == ["150", "170"] and parse_vcf_output(
        tmp_path / "vcf/sample_name=Bo"
    )[1] == []
    assert sites[0]["FORMAT"].endswith(":PV4") and sites[0]["Ann"].endswith(
        ":PASS:1.000,1.000,1.000,1.000"
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/rejected").select("pos", "filter_status")
    ) == [(130, "end_bias")]


def test_edits_can_span_and_delete_entire_blocks(spark):
    genome_df = make_df(
        spark, [tile for tile in tiles(chr1=GENOME[:500]) if tile[1] != 6], GENOME_TILES
    )
    edits = [
        (50, GENOME[49:200], "G"),
        (190, GENOME[189:210], "T"),
        (205, GENOME[204], "N"),
    ]
    edits += [
        (240, GENOME[239], "A" * 130),
        (300, reverse_complement(GENOME[299]), "N"),
    ]
    edits += [(310, GENOME[309], "<DEL>"), (370, "N", "A")]
    schema = "call_id bigint, sample_name string, contig string, pos int, ref_allele string, alt_allele string"
    validated_df = validate_edits(
        make_df(
            spark, [(n, "Ann", "chr1", *edit) for n, edit in enumerate(edits)], schema
        ),
        genome_df,
        60,
    )
    expected_reasons = [
        None,
        "overlap",
        "overlap",
        None,
        "reference_mismatch",
        "not_plain",
        "reference_mismatch",
    ]
    assert [row[-1] for row in sorted(collect_tuples(validated_df))] == expected_reasons
    lines = sorted(
        collect_tuples(
            build_consensus_lines(
                validated_df.filter("reason IS NULL"), genome_df, ["Ann"], block=60
            )
        )
    )
    expected = (
        GENOME[:49]
        + "G"
        + GENOME[200:239]
        + "A" * 130
        + GENOME[240:360]
        + "N" * 60
        + GENOME[420:500]
    )
    assert [line[1:] for line in lines] == tiles(chr1=expected)


def simulate_variants(genome, rng):
    """Yield left-aligned SNPs, insertions and deletions 150 bases apart, each with its alt allele count."""
    for index, pos in enumerate(range(400, len(genome) - 400, 150)):
        anchor, size = genome[pos - 1], index % 12 + 1
        insertion = (anchor, anchor + random_bases(size, pos))
        deletion = (genome[pos - 1 : pos + size], anchor)
        ref, alt = rng.choice(
            [(anchor, reverse_complement(anchor)), insertion, deletion]
        )
        while len(ref) != len(alt) and ref[-1] == alt[-1]:
            pos, ref, alt = (
                pos - 1,
                genome[pos - 2] + ref[:-1],
                genome[pos - 2] + alt[:-1],
            )
        yield pos, ref, alt, rng.randint(1, 2)
