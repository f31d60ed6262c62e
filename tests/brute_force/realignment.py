"""Brute-force reference implementations of indel evidence collection, target creation and indel realignment."""

from collections import Counter

from tests.brute_force import terms
from tests.brute_force.alignments import (
    fragment_size,
    with_duplicate_flags,
    filter_by_stage_keys,
)
from tests.brute_force.terms import (
    UNAMBIGUOUS_BASES,
    group_by,
    merge_ranges,
    known_indels,
    tagged,
)


def merge_intervals(tables):
    for list_name in {line.list_name for line in tables.interval_lists}:
        yield from (
            (list_name, *bounds, len(members))
            for *bounds, members in merge_ranges(terms.intervals(tables, list_name))
        )


def is_trusted(row):
    return (
        terms.is_placed(row)
        and terms.is_primary(row)
        and not row.flag & (512 | 1024)
        and row.mapq > 0
    )


def collect_indel_events(tables, rows):
    """Yield (contig, anchor, type, length, run) for each observed or known indel. The run is None for known indels."""
    indel_types = {"I": "insertion", "D": "deletion"}
    for row in filter(is_trusted, rows):
        for op, length, pos, _ in terms.walk_cigar(row):
            if op in indel_types:
                yield row.contig, pos - 1, indel_types[op], length, row.run_name
    for contig, pos, ref, alt in known_indels(tables):
        yield contig, pos, "insertion" if len(alt) > len(ref) else "deletion", abs(
            len(alt) - len(ref)
        ), None


def indel_evidence(tables):
    for key, events in group_by(
        collect_indel_events(tables, tables.alignments), lambda event: event[:4]
    ).items():
        runs = [event[4] for event in events if event[4] is not None]
        yield *key, len(runs), len(set(runs)), len(events) - len(runs)


def build_targets_by_run(tables, rows):
    events = list(collect_indel_events(tables, rows))
    return {
        run: merge_ranges(
            (
                contig,
                anchor,
                anchor + length * (indel_type == "deletion"),
                event_run is None,
            )
            for contig, anchor, indel_type, length, event_run in events
            if event_run in (None, run)
        )
        for run in {row.run_name for row in rows}
    }


def realign_targets(tables):
    for run, targets in build_targets_by_run(tables, tables.alignments).items():
        for *bounds, members in targets:
            n_known = sum(member[3] for member in members)
            yield run, *bounds, len(members) - n_known, n_known


def mismatch_penalty(row, genome, inserted_bases=""):
    expected = {
        index: genome.get((row.contig, pos)) for pos, index in terms.aligned(row)
    }
    expected |= dict(
        zip(
            [index for index in range(len(row.seq)) if index not in expected],
            inserted_bases,
        )
    )
    return sum(
        ord(row.qual[index]) - 33
        for index, base in expected.items()
        if row.seq[index].upper() != base
    )


def candidate_alignments(row, indel):
    _, anchor, ref, alt = indel
    n_deleted, n_inserted = len(ref) - 1, len(alt) - 1
    n_matched = len(row.seq) - n_inserted
    for left_length in (
        anchor - row.pos + 1,
        n_matched - (terms.end_pos(row) - anchor - n_deleted),
    ):
        if 0 < left_length < n_matched and anchor - left_length >= 0:
            gap = f"{n_deleted}D" if n_deleted else f"{n_inserted}I"
            yield row.but(
                pos=anchor - left_length + 1,
                cigar=f"{left_length}M{gap}{n_matched - left_length}M",
            )


def changes(tables, rows, targets):
    genome = terms.genome_bases(tables)
    indels = known_indels(tables)

    def find_target(row):
        end = terms.end_pos(row)
        overlapping = [
            tuple(t[:3])
            for t in targets[row.run_name]
            if t[0] == row.contig and t[1] <= end and t[2] >= row.pos
        ]
        return (row.run_name, *min(overlapping)) if overlapping else None

    def find_improved_alignments(reads, indel):
        for row in reads:
            scored_candidates = [
                (mismatch_penalty(candidate, genome, indel[3][1:]), candidate)
                for candidate in candidate_alignments(row, indel)
            ]
            new_penalty, best_candidate = min(
                scored_candidates, key=lambda scored: scored[0], default=(None, None)
            )
            if best_candidate and new_penalty < mismatch_penalty(row, genome):
                yield row.aln_id, best_candidate.pos, best_candidate.cigar, mismatch_penalty(
                    row, genome
                ), new_penalty

    def sum_penalty_reduction(realignments):
        return sum(
            old_penalty - new_penalty for *_, old_penalty, new_penalty in realignments
        )

    ungapped_reads = [
        row
        for row in rows
        if is_trusted(row) and terms.is_sound(row) and row.cigar == f"{len(row.seq)}M"
    ]
    for target, reads in group_by(ungapped_reads, find_target).items():
        target_indels = [
            indel
            for indel in indels
            if target and indel[0] == target[1] and target[2] <= indel[1] <= target[3]
        ]
        best_realignments = max(
            [list(find_improved_alignments(reads, indel)) for indel in target_indels],
            key=sum_penalty_reduction,
            default=[],
        )
        if sum_penalty_reduction(best_realignments) >= 4:
            yield from best_realignments


def realign_rows(tables, rows, targets=None):
    changes_by_id = {
        change[0]: change
        for change in changes(
            tables, rows, targets or build_targets_by_run(tables, rows)
        )
    }
    return [
        (
            row.but(
                pos=changes_by_id[row.aln_id][1],
                cigar=changes_by_id[row.aln_id][2],
                moved=True,
            )
            if row.aln_id in changes_by_id
            else row.but(moved=False)
        )
        for row in rows
    ]


def realign_known_indels(tables):
    return changes(
        tables, tables.alignments, build_targets_by_run(tables, tables.alignments)
    )


def repair_mate_fields(tables):
    for r1, r2 in terms.pairs(realign_rows(tables, tagged(tables))):
        r1_tlen = (
            fragment_size((r1, r2))
            * (r1.contig == r2.contig)
            * (1 if r1.pos <= r2.pos else -1)
        )
        for read, mate, tlen in ((r1, r2, r1_tlen), (r2, r1, -r1_tlen)):
            mate_fields = mate.contig, mate.pos, tlen
            yield read.aln_id, read.pos, *mate_fields, mate_fields != read[
                "mate_contig mate_pos tlen"
            ]


def cleaned(tables, rows):
    return realign_rows(
        tables,
        [
            row
            for row in with_duplicate_flags(list(filter(terms.is_placed, rows)))
            if not row.flag & 1024
        ],
    )


def dedup_realign_run(tables):
    for row in cleaned(tables, filter_by_stage_keys(tables, "compare")):
        yield row.aln_id, row.run_name, terms.contig_bucket(row.contig), *row[
            "contig flag pos cigar moved"
        ]


def left_align_known_indels(tables):
    genome = terms.genome_bases(tables)
    left_aligned = {}
    for indel in known_indels(tables):
        contig, pos, ref, alt = indel
        if all(genome.get((contig, pos + n)) == base for n, base in enumerate(ref)):
            while (
                max(ref, alt, key=len)[-1] == ref[0]
                and genome.get((contig, pos - 1)) in UNAMBIGUOUS_BASES
            ):
                pos -= 1
                ref, alt = (
                    genome[contig, pos] + ref[:-1],
                    genome[contig, pos] + alt[:-1],
                )
            left_aligned[indel] = contig, pos, ref, alt
        else:
            yield *indel, False, None, None, None, None
    representation_counts = Counter(left_aligned.values())
    yield from (
        (*indel, True, *normalized[1:], representation_counts[normalized])
        for indel, normalized in left_aligned.items()
    )
