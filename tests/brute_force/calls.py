"""Reference implementations for filtering, annotating and comparing stored variant calls."""

import math
from collections import Counter
from itertools import combinations

from tests.brute_force import terms
from tests.brute_force.terms import UNAMBIGUOUS_BASES, group_by

SITE_COLUMNS = "contig pos ref_allele alt_allele"
GENOTYPES = ["0/0", "0/1", "1/1"]


def get_latest_calls(tables, key):
    calls = [
        raw.but(ref_allele=raw.ref_allele.upper(), alt_allele=raw.alt_allele.upper())
        for raw in tables.raw_calls
    ]
    return [
        max(group, key=lambda call: call["called_at call_id"])
        for group in group_by(calls, key).values()
    ]


def latest_calls_per_run(tables):
    return get_latest_calls(tables, f"run_name sample_name {SITE_COLUMNS}")


def latest_calls_per_sample(tables):
    return get_latest_calls(tables, f"sample_name {SITE_COLUMNS}")


def variants(calls):
    return [call for call in calls if call.gt in GENOTYPES[1:]]


def fisher_exact_p_value(a, b, c, d):
    if any(count is None or count < 0 for count in (a, b, c, d)):
        return None
    min_a = max(0, a - d)
    weights = {min_a: math.comb(a + b, min_a) * math.comb(c + d, a + c - min_a)}
    for n in range(min_a, a + min(b, c)):
        weights[n + 1] = (
            weights[n] * (a + b - n) * (a + c - n) // ((n + 1) * (d - a + n + 1))
        )
    tail_weight = sum(
        weight
        for weight in weights.values()
        if weight * 10**7 <= weights[a] * (10**7 + 1)
    )
    return max(1e-300, tail_weight / sum(weights.values()))


def strand_bias(tables):
    return [
        (call.call_id, fisher_exact_p_value(*call["ref_fwd ref_rev alt_fwd alt_rev"]))
        for call in variants(latest_calls_per_run(tables))
    ]


def is_gap(call):
    return len(call.ref_allele) != len(call.alt_allele)


def standing(call):
    has_qual = call.qual is not None and not math.isnan(call.qual)
    return has_qual, call.qual if has_qual else 0, -call.call_id


def apply_variant_filters(calls):
    for contig_calls in group_by(calls, "run_name sample_name contig").values():
        indels = list(filter(is_gap, contig_calls))
        indel_positions = {
            indel.pos + n for indel in indels for n in range(len(indel.ref_allele))
        }
        for call in contig_calls:
            nearby_indels = [
                indel
                for indel in indels
                if is_gap(call) and abs(indel.pos - call.pos) <= 10
            ]
            failures = {
                "low_mapq": call.rms_mapq is None or call.rms_mapq < 10,
                "bad_depth": call.dp is None or not 2 <= call.dp <= 10_000_000,
                "few_alt_reads": None in call["alt_fwd alt_rev"]
                or call.alt_fwd + call.alt_rev < 2,
                "near_gap": not is_gap(call)
                and any(call.pos + n in indel_positions for n in range(-3, 4)),
                "gap_cluster": any(
                    standing(indel) > standing(call) for indel in nearby_indels
                ),
                "strand_bias": (
                    fisher_exact_p_value(*call["ref_fwd ref_rev alt_fwd alt_rev"]) or 1
                )
                < 0.0001,
            }
            yield call.but(
                status=";".join(name for name, failed in failures.items() if failed)
                or "PASS"
            )


def flag_variant_filters(tables):
    return [
        call["call_id status"]
        for call in apply_variant_filters(variants(latest_calls_per_run(tables)))
    ]


def concat_filter_variants(tables):
    passing_calls = [
        call
        for call in apply_variant_filters(variants(latest_calls_per_run(tables)))
        if call.status == "PASS"
    ]
    for calls in group_by(passing_calls, "run_name").values():
        sites = sorted(
            {call[SITE_COLUMNS] for call in calls},
            key=lambda site: (terms.contig_order(site[0]), site),
        )
        line_numbers = {site: number for number, site in enumerate(sites, 1)}
        yield from (
            (
                *call[f"call_id run_name sample_name {SITE_COLUMNS} gt qual dp"],
                line_numbers[call[SITE_COLUMNS]],
            )
            for call in calls
        )


def format_sample_field(call):
    return f"{call.gt if call.gt in GENOTYPES else './.'}:{'.' if call.dp is None else call.dp}"


def export_cohort_vcf(tables):
    samples = sorted({call.sample_name for call in tables.raw_calls})
    for site, calls in group_by(latest_calls_per_sample(tables), SITE_COLUMNS).items():
        alt_counts = [
            GENOTYPES.index(call.gt) for call in calls if call.gt in GENOTYPES
        ]
        sample_fields = {call.sample_name: format_sample_field(call) for call in calls}
        fixed_fields = [
            site[0],
            str(site[1]),
            ".",
            *site[2:],
            ".",
            ".",
            f"AC={sum(alt_counts)};AN={2 * len(alt_counts)}",
            "GT:DP",
        ]
        if any(alt_counts):
            yield *site, "\t".join(
                fixed_fields
                + [sample_fields.get(sample, "./.:.") for sample in samples]
            )


def annotate_known_calls(tables):
    alleles = terms.known_alleles(tables)
    sites = terms.known_sites(tables)
    targets = terms.intervals(tables, "capture")
    for call in variants(latest_calls_per_sample(tables)):
        novelty = (
            "known_allele"
            if call[SITE_COLUMNS] in alleles
            else "known_site" if call["contig pos"] in sites else "novel"
        )
        on_target = any(
            contig == call.contig and start <= call.pos <= end
            for contig, start, end in targets
        )
        yield *call["call_id sample_name contig pos"], novelty, alleles.get(
            call[SITE_COLUMNS]
        ), on_target


def callset_summary(tables):
    alleles = terms.known_alleles(tables)
    flagged_calls = apply_variant_filters(variants(latest_calls_per_run(tables)))
    callsets = group_by(
        flagged_calls,
        lambda call: (*call["run_name sample_name"], call.status == "PASS"),
    )
    for key, calls in callsets.items():
        allele_pairs = [set(call["ref_allele alt_allele"]) for call in calls]
        is_transition = [
            pair in ({"A", "G"}, {"C", "T"})
            for pair in allele_pairs
            if len(pair) == 2 and pair <= UNAMBIGUOUS_BASES
        ]
        length_diffs = [len(call.alt_allele) - len(call.ref_allele) for call in calls]
        type_counts = (
            len(is_transition),
            sum(n > 0 for n in length_diffs),
            sum(n < 0 for n in length_diffs),
        )
        het_and_known_counts = sum(call.gt == "0/1" for call in calls), sum(
            call[SITE_COLUMNS] in alleles for call in calls
        )
        yield *key, len(calls), *type_counts, *het_and_known_counts, (
            sum(is_transition) / is_transition.count(False)
            if False in is_transition
            else None
        )


def run_concordance(tables):
    counts = Counter()
    calls_by_region = group_by(
        latest_calls_per_run(tables),
        lambda call: (call.sample_name, call.contig, terms.region(call.pos)),
    )
    for key, calls in calls_by_region.items():
        calls_by_run = group_by(calls, lambda call: call.run_name)
        genotypes = {
            run: {
                c[SITE_COLUMNS]: c.gt if c.gt in GENOTYPES else "no_call"
                for c in calls_by_run[run]
            }
            for run in calls_by_run
        }
        for run_a, run_b in combinations(sorted(calls_by_run), 2):
            for site in genotypes[run_a] | genotypes[run_b]:
                counts[
                    key[0],
                    run_a,
                    run_b,
                    genotypes[run_a].get(site, "absent"),
                    genotypes[run_b].get(site, "absent"),
                ] += 1
    return [(*key, count) for key, count in counts.items()]


def estimate_allele_frequencies(tables):
    valid_calls = [
        c
        for c in latest_calls_per_sample(tables)
        if c.pl and len(c.pl) == 3 and None not in c.pl and min(c.pl) >= 0
    ]
    for site, calls in group_by(valid_calls, SITE_COLUMNS).items():
        freq = 0.5
        for _ in range(50):
            priors = (1 - freq) ** 2, 2 * freq * (1 - freq), freq**2
            weights = [
                [
                    prior * 10 ** ((min(c.pl) - pl) / 10)
                    for prior, pl in zip(priors, c.pl)
                ]
                for c in calls
            ]
            previous_freq = freq
            freq = sum((w[1] + 2 * w[2]) / sum(w) for w in weights) / len(calls) / 2
            if abs(freq - previous_freq) < 0.00001:
                break
        yield *site, len(calls), terms.round_value(freq, 6)


def stream_call_upsert(tables):
    return [
        call[f"sample_name {SITE_COLUMNS} call_id run_name gt qual dp called_at"]
        for call in latest_calls_per_sample(tables)
    ]
