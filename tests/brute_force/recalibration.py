"""Brute-force reference implementations of covariate counting and base quality score recalibration (BQSR)."""

from collections import defaultdict

from tests.brute_force import terms
from tests.brute_force.alignments import with_duplicate_flags
from tests.brute_force.realignment import realign_rows
from tests.brute_force.terms import (
    UNAMBIGUOUS_BASES,
    Row,
    group_by,
    with_empirical_quality,
)

COVARIATE_COLUMNS = "rg quality cycle_no dinuc"


def get_base_contexts(row):
    """Return the (cycle, dinucleotide) covariates of each base, in the same order as row.seq."""
    original_seq = (
        terms.reverse_complement(row.seq) if row.flag & 16 else row.seq.upper()
    )
    dinucs = [
        previous + current
        for previous, current in zip("N" + original_seq, original_seq)
    ]
    contexts = [
        (
            -cycle if row.flag & 128 else cycle,
            dinuc if set(dinuc) <= UNAMBIGUOUS_BASES else "NN",
        )
        for cycle, dinuc in enumerate(dinucs, 1)
    ]
    return contexts[::-1] if row.flag & 16 else contexts


def observations(tables, rows):
    genome = terms.genome_bases(tables)
    masked_sites = terms.known_sites(tables)
    for row in rows:
        if (
            terms.is_sound(row)
            and not row.flag & (256 | 1024)
            and row.mapq > 0
            and row.rg is not None
        ):
            contexts = get_base_contexts(row)
            for pos, index in terms.aligned(row):
                read_base = row.seq[index].upper()
                ref_base = genome.get((row.contig, pos))
                quality = ord(row.qual[index]) - 33
                if (
                    read_base in UNAMBIGUOUS_BASES
                    and ref_base in UNAMBIGUOUS_BASES
                    and quality > 0
                    and (row.contig, pos) not in masked_sites
                ):
                    covariates = dict(
                        zip(
                            COVARIATE_COLUMNS.split(),
                            (row.rg, quality, *contexts[index]),
                        )
                    )
                    region_fields = {
                        "run_name": row.run_name,
                        "contig": row.contig,
                        "region": terms.region(pos),
                    }
                    yield Row(
                        n_obs=1,
                        n_mismatch=int(read_base != ref_base),
                        **covariates,
                        **region_fields,
                    )


def sum_counts(counts):
    return sum(row.n_obs for row in counts), sum(row.n_mismatch for row in counts)


def aggregate_counts(counts, key):
    return [
        (*values, *with_empirical_quality(*sum_counts(group)))
        for values, group in group_by(counts, key).items()
    ]


def usable(tables):
    distinct_rows = {tuple(vars(row).values()): row for row in tables.recal_counts}
    non_null_rows = [row for values, row in distinct_rows.items() if None not in values]
    return [
        row
        for row in non_null_rows
        if row.n_obs >= 1 and 0 <= row.n_mismatch <= row.n_obs
    ]


def count_covariates(tables):
    return aggregate_counts(observations(tables, tables.alignments), COVARIATE_COLUMNS)


def mark_and_realign(tables):
    targets = terms.merge_ranges(terms.intervals(tables, "known_indels"))
    return realign_rows(
        tables,
        with_duplicate_flags(terms.tagged(tables)),
        {row.run_name: targets for row in tables.alignments},
    )


def count_region_covariates(tables):
    bases = observations(tables, mark_and_realign(tables))
    for key, group in group_by(bases, "run_name contig region rg quality").items():
        yield *key, *sum_counts(group), len({base["cycle_no dinuc"] for base in group})


def merge_recal_tables(tables):
    for rows in group_by(
        aggregate_counts(usable(tables), f"run_name {COVARIATE_COLUMNS}"),
        lambda row: row[0],
    ).values():
        rows.sort(key=lambda row: (*row[2:5], row[1]))
        yield from ((*row, row_no) for row_no, row in enumerate(rows, 1))


def stream_recal_merge(tables):
    for key, group in group_by(usable(tables), COVARIATE_COLUMNS).items():
        yield *key, *sum_counts(group), len(group), with_empirical_quality(
            *sum_counts(group)
        )[2]


def aggregate_by_level(counts):
    groups = defaultdict(list)
    for row in counts:
        rg, quality, cycle, dinuc = row[COVARIATE_COLUMNS]
        groups["rg", rg, None, None, None].append(row)
        groups["quality", rg, quality, None, None].append(row)
        groups["cycle", rg, quality, cycle, None].append(row)
        groups["dinuc", rg, quality, None, dinuc].append(row)
    return [
        (*key, *with_empirical_quality(*sum_counts(group)))
        for key, group in groups.items()
    ]


def recal_levels(tables):
    return aggregate_by_level(usable(tables))


def build_recalibrator(counts):
    empirical_quals = {level[1:5]: level[-1] for level in aggregate_by_level(counts)}

    def recalibrate(rg, quality, cycle, dinuc):
        if quality < 5 or (rg, None, None, None) not in empirical_quals:
            return quality
        baseline = empirical_quals.get(
            (rg, quality, None, None), empirical_quals[rg, None, None, None]
        )
        covariate_sum = empirical_quals.get(
            (rg, quality, cycle, None), baseline
        ) + empirical_quals.get((rg, quality, None, dinuc), baseline)
        return max(1, min(40, covariate_sum - baseline))

    return recalibrate


def recalibrate_rows(rows, counts):
    recalibrate = build_recalibrator(counts)
    for row in rows:
        if row.seq is None or row.qual is None or len(row.seq) != len(row.qual):
            yield row
        else:
            new_quals = (
                recalibrate(row.rg, ord(qual_char) - 33, *context)
                for qual_char, context in zip(row.qual, get_base_contexts(row))
            )
            yield row.but(qual="".join(chr(quality + 33) for quality in new_quals))


def apply_recalibration(tables):
    for original, recalibrated in zip(
        tables.alignments, recalibrate_rows(tables.alignments, usable(tables))
    ):
        yield original.aln_id, recalibrated.qual, sum(
            a != b for a, b in zip(original.qual or "", recalibrated.qual or "")
        )


def recalibration_report(tables):
    recalibrate = build_recalibrator(usable(tables))
    bases = list(observations(tables, tables.alignments))
    groups = group_by(bases, lambda base: (base.rg, "before", base.quality))
    groups |= group_by(
        bases, lambda base: (base.rg, "after", recalibrate(*base[COVARIATE_COLUMNS]))
    )
    return [
        (*key, *sum_counts(group), terms.phred(*sum_counts(group)))
        for key, group in groups.items()
    ]
