"""Reference implementations for pileups, genotyping and end-to-end variant calling pipelines."""

import math
import statistics
from collections import defaultdict, namedtuple
from fractions import Fraction
from functools import cache
from itertools import groupby

from tests.brute_force import terms
from tests.brute_force.alignments import (
    with_duplicate_flags,
    get_rejection_reason,
    filter_by_stage_keys,
)
from tests.brute_force.calls import (
    GENOTYPES,
    fisher_exact_p_value,
    apply_variant_filters,
    variants,
)
from tests.brute_force.reads import build_run_alignments
from tests.brute_force.realignment import cleaned
from tests.brute_force.recalibration import (
    mark_and_realign,
    observations,
    recalibrate_rows,
    usable,
)
from tests.brute_force.terms import UNAMBIGUOUS_BASES, Row, group_by, tagged

Base = namedtuple("Base", "letter is_reverse quality mapq end_distance")
VARIANT_COLUMNS = (
    "sample_name contig pos ref_allele alt_allele dp ad_ref ad_alt gt qual"
)
RAW_CALL_COLUMNS = (
    "run_name sample_name contig pos region ref_allele alt_allele gt qual dp"
)
RAW_CALL_COLUMNS += " ref_fwd ref_rev alt_fwd alt_rev rms_mapq"


def filter_callable_reads(rows):
    return [
        row
        for row in rows
        if terms.is_sound(row) and not row.flag & (256 | 512 | 1024) and row.mapq >= 1
    ]


def build_pileups(tables, rows):
    genome = terms.genome_bases(tables)
    pileups = defaultdict(list)
    for row in filter_callable_reads(rows):
        for pos, index in terms.aligned(row):
            read_base = row.seq[index].upper()
            ref_base = genome.get((row.contig, pos))
            quality = ord(row.qual[index]) - 33
            if (
                read_base in UNAMBIGUOUS_BASES
                and ref_base in UNAMBIGUOUS_BASES
                and quality >= 13
            ):
                base = Base(
                    read_base,
                    bool(row.flag & 16),
                    quality,
                    row.mapq,
                    min(index, len(row.seq) - 1 - index),
                )
                pileups[row.sample, row.contig, pos, ref_base].append(base)
    return pileups


def count_by_strand(bases):
    return sum(not base.is_reverse for base in bases), sum(
        base.is_reverse for base in bases
    )


def pileup(tables):
    for (*site_key, ref), site_bases in build_pileups(tables, tagged(tables)).items():
        for allele, bases in group_by(site_bases, lambda base: base.letter).items():
            sums = sum(base.quality for base in bases), sum(
                base.mapq**2 for base in bases
            )
            yield *site_key, allele, ref, *count_by_strand(bases), *sums


@cache
def millionths(quality, copies):
    error_prob = 10 ** (-quality / 10)
    return terms.round_value(
        1e6
        * math.log10(
            [error_prob / 3, (1 - error_prob) / 2 + error_prob / 6, 1 - error_prob][
                copies
            ]
        )
    )


def build_site_call(site, bases, refs, alts, log_likelihoods):
    log_joint = [
        value + math.log10(prior)
        for value, prior in zip(log_likelihoods, (0.9985, 0.001, 0.0005))
    ]
    log_p_hom_ref = (
        log_joint[0]
        - max(log_joint)
        - math.log10(sum(10 ** (value - max(log_joint)) for value in log_joint))
    )
    return Row(
        **dict(zip(VARIANT_COLUMNS.split(), (*site, len(bases), len(refs), len(alts)))),
        **dict(
            zip(
                ("ref_fwd", "ref_rev", "alt_fwd", "alt_rev"),
                count_by_strand(refs) + count_by_strand(alts),
            )
        ),
        gt=GENOTYPES[log_joint.index(max(log_joint))],
        qual=terms.round_value(-10 * log_p_hom_ref, 2),
        rms_mapq=math.sqrt(statistics.fmean(base.mapq**2 for base in bases)),
        region=terms.region(site[2]),
        refs=refs,
        alts=alts,
    )


def compute_genotypes(tables, rows):
    for (*site_key, ref), bases in build_pileups(tables, rows).items():
        by_allele = group_by(bases, lambda base: base.letter)
        alt = min(
            set(by_allele) - {ref},
            key=lambda allele: (-len(by_allele[allele]), allele),
            default=None,
        )
        if alt is None:
            continue
        sums = [
            sum(millionths(b.quality, gt.count(b.letter)) for b in bases)
            for gt in (ref * 2, ref + alt, alt * 2)
        ]
        site = build_site_call(
            (*site_key, ref, alt),
            bases,
            by_allele.get(ref, []),
            by_allele[alt],
            [n / 1e6 for n in sums],
        )
        yield site.but(
            pl=[
                math.floor(Fraction(max(sums) - total, 100_000) + Fraction(1, 2))
                for total in sums
            ]
        )


def call_genotypes(tables):
    return [
        (*site[VARIANT_COLUMNS][:-2], *site.pl, site.gt, site.qual)
        for site in compute_genotypes(tables, tagged(tables))
    ]


def t_statistic(group_a, group_b):
    if not group_a or not group_b:
        return None
    sum_squares = sum(
        statistics.pvariance(group) * len(group) for group in (group_a, group_b)
    )
    if not sum_squares:
        return None
    std_error = math.sqrt(
        sum_squares
        / (len(group_a) + len(group_b) - 2)
        * (1 / len(group_a) + 1 / len(group_b))
    )
    return terms.round_value(
        (statistics.fmean(group_a) - statistics.fmean(group_b)) / std_error, 6
    )


def read_bias_tests(tables):
    for site in variants(compute_genotypes(tables, tagged(tables))):
        t_stats = (
            t_statistic(
                [base[n] for base in site.refs], [base[n] for base in site.alts]
            )
            for n in (2, 3, 4)
        )
        yield *site["sample_name contig pos ad_ref ad_alt"], *t_stats


def t_tail_probability(t, dof):
    """Return the one-sided t-test p-value, or 1.0 if t is missing or not positive.

    This is half the regularized incomplete beta function, evaluated as a power series
    in either its argument or the complement, chosen for fast convergence.
    """
    if t is None or t <= 0:
        return 1.0
    denominator = dof + t * t
    a, b, x = (
        (dof / 2, 0.5, dof / denominator)
        if t > 2
        else (0.5, dof / 2, t * t / denominator)
    )
    series = [1.0]
    while series[-1] > 1e-19:
        series.append(series[-1] * x * (a + b + len(series) - 1) / (a + len(series)))
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    incomplete_beta = (
        math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta)
        / a
        * math.fsum(series)
    )
    return max(1e-300, (incomplete_beta if t > 2 else 1 - incomplete_beta) / 2)


def filter_biased_calls(tables):
    sites = [
        site.but(run_name="", call_id=0)
        for site in variants(compute_genotypes(tables, tagged(tables)))
    ]
    t_stats_by_site = {row[:3]: row[5:] for row in read_bias_tests(tables)}
    for site in apply_variant_filters(sites):
        p_values = [
            t_tail_probability(t, site.ad_ref + site.ad_alt - 2)
            for t in t_stats_by_site[site[VARIANT_COLUMNS][:3]]
        ]
        failed_filters = [site.status] * (site.status != "PASS")
        failed_filters += ["quality_bias"] * (p_values[0] < 1e-100) + ["end_bias"] * (
            p_values[2] < 0.0001
        )
        p_strand = fisher_exact_p_value(*site["ref_fwd ref_rev alt_fwd alt_rev"])
        yield *site[VARIANT_COLUMNS][:5], site.gt, p_strand, *p_values, ";".join(
            failed_filters
        ) or "PASS"


def indel_support(rows):
    """Yield the read support for each indel observed at least twice.

    Each tuple is (sample, contig, anchor, inserted bases, deleted length, reference reads, alternate reads).
    Reference reads span the site without a gap; alternate reads contain the indel.
    """
    for key, reads in group_by(filter_callable_reads(rows), "sample contig").items():
        reads_by_indel, ungapped_spans = defaultdict(list), []
        for row in reads:
            elements = list(terms.walk_cigar(row))
            for (previous_op, *_), (op, length, pos, index) in zip(
                elements, elements[1:]
            ):
                if previous_op in "M=X" and op in "ID":
                    indel = (
                        (row.seq[index : index + length].upper(), 0)
                        if op == "I"
                        else ("", length)
                    )
                    reads_by_indel[pos - 1, *indel].append(row)
            blocks = [
                list(group)
                for is_aligned, group in groupby(
                    elements, lambda element: element[0] in "M=X"
                )
                if is_aligned
            ]
            ungapped_spans += [
                (block[0][2], block[-1][2] + block[-1][1] - 1, row) for block in blocks
            ]
        for (anchor, inserted, n_deleted), alt_reads in reads_by_indel.items():
            if len(alt_reads) >= 2:
                ref_reads = [
                    row
                    for start, end, row in ungapped_spans
                    if start <= anchor and anchor + n_deleted + 1 <= end
                ]
                yield *key, anchor, inserted, n_deleted, ref_reads, alt_reads


def indel_depths(tables):
    return [
        (*indel, len(ref_reads), len(alt_reads))
        for *indel, ref_reads, alt_reads in indel_support(tagged(tables))
    ]


def indel_calls(tables, rows):
    genome = terms.genome_bases(tables)
    for sample, contig, pos, inserted, n_deleted, refs, alts in indel_support(rows):
        ref = "".join(genome.get((contig, pos + n), "-") for n in range(n_deleted + 1))
        log_likelihoods = [
            len(alts) * math.log10(p_alt) + len(refs) * math.log10(1 - p_alt)
            for p_alt in (0.01, 0.5, 0.99)
        ]
        refs, alts = (
            [Row(is_reverse=bool(row.flag & 16), mapq=row.mapq) for row in reads]
            for reads in (refs, alts)
        )
        if set(ref + inserted) <= UNAMBIGUOUS_BASES:
            yield build_site_call(
                (sample, contig, pos, ref, ref[0] + inserted),
                refs + alts,
                refs,
                alts,
                log_likelihoods,
            )


def call_snps_and_indels(tables):
    for (run,), rows in group_by(tagged(tables), "run_name").items():
        sites = sorted(
            variants([*compute_genotypes(tables, rows), *indel_calls(tables, rows)]),
            key=lambda site: site[VARIANT_COLUMNS],
        )
        calls = [
            site.but(run_name=run, call_id=call_id)
            for call_id, site in enumerate(sites)
        ]
        yield from (
            site[f"{RAW_CALL_COLUMNS} status"] for site in apply_variant_filters(calls)
        )


def with_filter_status(site):
    return *site[VARIANT_COLUMNS], "LowQual" if site.qual < 30 else "PASS"


def call_deduplicated_variants(tables):
    return [
        with_filter_status(site)
        for site in variants(
            compute_genotypes(tables, with_duplicate_flags(tagged(tables)))
        )
    ]


def variants_by_run(tables, rows):
    for (run,), run_rows in group_by(rows, "run_name").items():
        yield from (
            site.but(run_name=run)
            for site in variants(compute_genotypes(tables, run_rows))
        )


def detect_variant_rows(tables, rows):
    sites = variants_by_run(
        tables, [row for row in rows if not get_rejection_reason(row)]
    )
    return [
        (site.run_name, terms.contig_bucket(site.contig), *with_filter_status(site))
        for site in sites
    ]


def detect_variants_run(tables):
    return detect_variant_rows(tables, filter_by_stage_keys(tables, "recalibrate"))


def fastq_to_vcf(tables):
    return detect_variant_rows(
        tables, cleaned(tables, tagged(tables, build_run_alignments(tables)))
    )


def recalibrate_and_call_regions(tables):
    return [
        site[RAW_CALL_COLUMNS]
        for site in variants_by_run(
            tables, recalibrate_rows(tagged(tables), usable(tables))
        )
    ]


def alignments_to_filtered_vcf(tables):
    rows = mark_and_realign(tables)
    sites = apply_variant_filters(
        variants_by_run(tables, recalibrate_rows(rows, observations(tables, rows)))
    )
    columns = (
        "run_name sample_name contig pos ref_allele alt_allele gt qual dp rms_mapq"
    )
    return [site[columns] for site in sites if site.status == "PASS"]
