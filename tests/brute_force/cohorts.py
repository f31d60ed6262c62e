"""Brute-force reference implementations of joint genotyping, lane identity checks and per-sample consensus genomes."""

import math
from collections import defaultdict
from fractions import Fraction

from tests.brute_force import terms
from tests.brute_force.alignments import with_duplicate_flags, get_rejection_reason
from tests.brute_force.calling import (
    build_site_call,
    compute_genotypes,
    millionths,
    build_pileups,
)
from tests.brute_force.calls import (
    GENOTYPES,
    SITE_COLUMNS,
    latest_calls_per_sample,
    estimate_allele_frequencies,
    latest_calls_per_run,
    apply_variant_filters,
    variants,
)
from tests.brute_force.terms import UNAMBIGUOUS_BASES, group_by, tagged


def compute_likelihoods(pileup, ref, alt):
    return [
        sum(millionths(b.quality, gt.count(b.letter)) for b in pileup)
        for gt in (ref * 2, ref + alt, alt * 2)
    ]


def genotype_sample(sample, site, pileup):
    likelihoods, (ref_bases, alt_bases) = compute_likelihoods(pileup, *site[2:]), (
        [b for b in pileup if b.letter == allele] for allele in site[2:]
    )
    pl = [
        math.floor(Fraction(max(likelihoods) - likelihood, 100_000) + Fraction(1, 2))
        for likelihood in likelihoods
    ]
    return build_site_call(
        (sample, *site), pileup, ref_bases, alt_bases, [n / 1e6 for n in likelihoods]
    ).but(pl=pl, called_at=0, call_id=0)


def joint_genotype_cohort(tables):
    rows = [
        row
        for row in with_duplicate_flags(tagged(tables))
        if not get_rejection_reason(row)
    ]
    samples = {row.sample for row in tagged(tables)}
    pileups = build_pileups(tables, rows)
    for site in {
        call[SITE_COLUMNS] for call in variants(compute_genotypes(tables, rows))
    }:
        calls = {
            sample: genotype_sample(sample, site, pileup)
            for sample in samples
            if (pileup := pileups.get((sample, *site[:3])))
        }
        ((*_, frequency),) = estimate_allele_frequencies(
            tables.but(raw_calls=list(calls.values()))
        )
        allele_stats = (
            sum(GENOTYPES.index(call.gt) for call in calls.values()),
            2 * len(calls),
            frequency,
        )
        yield from (
            (*site, sample, 0, 0, 0, *[None] * 3, "./.", *[None] * 3, *allele_stats)
            for sample in samples - set(calls)
        )
        for sample, call in calls.items():
            status = "LowQual" if call.gt != "0/0" and call.qual < 30 else "PASS"
            genotype_fields = (
                call.gt,
                call.qual + 0.0,
                min(99, sorted(call.pl)[1]),
                status,
            )
            yield *site, sample, *call[
                "dp ad_ref ad_alt"
            ], *call.pl, *genotype_fields, *allele_stats


def marker_log_ratio(pileup_a, pileup_b, alleles):
    log_likelihoods = [
        compute_likelihoods(pileup, *alleles) for pileup in (pileup_a, pileup_b)
    ]
    a, b = (
        [10 ** ((value - max(values)) / 1e6) for value in values]
        for values in log_likelihoods
    )
    joint, marginal_a, marginal_b = (
        math.sumprod((0.25, 0.5, 0.25), values)
        for values in ([x * y for x, y in zip(a, b)], a, b)
    )
    return math.log10(max(0.001, joint / marginal_a / marginal_b))


def check_lane_identity(tables):
    markers = [
        site
        for site in terms.known_alleles(tables, "sites")
        if site[3] in UNAMBIGUOUS_BASES - {site[2]}
    ]
    pileups_by_lane = {
        lane: build_pileups(tables, rows)
        for lane, rows in group_by(tagged(tables), "rg sample").items()
    }
    for (rg, declared_sample), lane_pileups in pileups_by_lane.items():
        log_ratios = defaultdict(list)
        for sample in {name for _, name in pileups_by_lane if rg is not None} - {
            "unknown"
        }:
            other_pileups = [
                pileups
                for lane, pileups in pileups_by_lane.items()
                if lane[1] == sample and lane[0] != rg
            ]
            for site in markers:
                pooled_bases = [
                    base
                    for pileups in other_pileups
                    for base in pileups.get((sample, *site[:3]), [])
                ]
                if pooled_bases and lane_pileups.get((declared_sample, *site[:3])):
                    log_ratios[sample].append(
                        marker_log_ratio(
                            lane_pileups[declared_sample, *site[:3]],
                            pooled_bases,
                            site[2:],
                        )
                    )
        log_odds = {
            sample: terms.round_value(sum(values), 6)
            for sample, values in sorted(log_ratios.items())
        }
        yield from (
            (
                rg,
                s,
                len(log_ratios[s]),
                log_odds[s],
                s == declared_sample,
                s == max(log_odds, key=log_odds.get),
            )
            for s in log_odds
        )


def classify_edits(tables):
    genome = terms.genome_bases(tables)
    latest_call_ids = {call.call_id for call in latest_calls_per_sample(tables)}
    passing_calls = [
        call
        for call in apply_variant_filters(variants(latest_calls_per_run(tables)))
        if call.status == "PASS" and call.call_id in latest_call_ids
    ]
    seen_loci = set()
    for call in sorted(passing_calls, key=lambda call: call["pos call_id"]):
        ref_loci = [(call.contig, call.pos + n) for n in range(len(call.ref_allele))]
        if not (
            terms.is_sequence_allele(call.ref_allele)
            and terms.is_sequence_allele(call.alt_allele)
        ):
            yield call.but(reason="not_plain")
        elif "".join(genome.get(locus, "-") for locus in ref_loci) != call.ref_allele:
            yield call.but(reason="reference_mismatch")
        else:
            sample_loci = {(call.sample_name, locus) for locus in ref_loci}
            yield call.but(reason="overlap" if sample_loci & seen_loci else None)
            seen_loci |= sample_loci


def build_sample_genomes(tables):
    genome = terms.genome_bases(tables)
    edits = group_by(classify_edits(tables), "sample_name contig reason")
    for sample in {call.sample_name for call in tables.raw_calls}:
        for contig, length in terms.contig_lengths(tables).items():
            bases = [genome.get((contig, pos), "N") for pos in range(1, length + 1)]
            for edit in reversed(edits.get((sample, contig, None), [])):
                bases[edit.pos - 1 : edit.pos - 1 + len(edit.ref_allele)] = (
                    edit.alt_allele
                )
            yield from (
                (sample, contig, n // 60, "".join(bases[n : n + 60]))
                for n in range(0, len(bases), 60)
            )
