"""Reference implementations for alignment storage, quality control and duplicate marking."""

import math
import re
import statistics
from collections import Counter, defaultdict

from tests.brute_force import terms
from tests.brute_force.terms import (
    BUCKETS,
    UNAMBIGUOUS_BASES,
    contig_bucket,
    end_pos,
    group_by,
    is_placed,
    is_primary,
    region,
    tagged,
)


def assign_buckets(rows):
    return [
        row.but(bucket=contig_bucket(row.contig))
        for row in rows
        if not row.flag & 4 and contig_bucket(row.contig)
    ]


def parse_manifest_lines(tables):
    lines = [
        (line.run_name, *terms.words(line.line_text)) for line in tables.chunk_manifest
    ]
    return [line for line in lines if len(line) > 1]


def audit_chunk_outputs(tables):
    lines_by_chunk = group_by(parse_manifest_lines(tables), lambda line: line[:2])
    rows_by_chunk = group_by(tables.alignments, "run_name sample_chunk")
    for run, chunk in lines_by_chunk | rows_by_chunk:
        lines, rows = lines_by_chunk.get((run, chunk), []), rows_by_chunk.get(
            (run, chunk), []
        )
        n_invalid = sum(
            line[2:] != (f"{chunk}_R1.fastq", f"{chunk}_R2.fastq") for line in lines
        )
        n_attempts = len({row.written_at for row in rows})
        checks = {
            "unlisted": not lines,
            "bad_line": n_invalid,
            "no_output": not rows,
            "rewritten": n_attempts > 1,
        }
        status = next((name for name, failed in checks.items() if failed), "ok")
        yield run, chunk, len(lines), n_invalid, len(rows), n_attempts, status


def fan_out_chromosome_keys(tables):
    rows_by_bucket = group_by(assign_buckets(tables.alignments), "run_name bucket")
    complete_lines = [line for line in parse_manifest_lines(tables) if len(line) == 4]
    for run, lines in group_by(complete_lines, lambda line: line[0]).items():
        chunks = {line[1] for line in lines}
        for bucket in BUCKETS:
            matched_chunks = [
                row.sample_chunk
                for row in rows_by_bucket.get((run, bucket), [])
                if row.sample_chunk in chunks
            ]
            yield run, bucket, f"{bucket};{run}", len(chunks), len(matched_chunks), len(
                set(matched_chunks)
            )


def get_stage_keys(tables, stage):
    return {
        key
        for line in tables.stage_keys
        if line.stage_name == stage
        for key in terms.words(line.line_text)[:1]
    }


def filter_by_stage_keys(tables, stage):
    keys = get_stage_keys(tables, stage)
    return [
        row
        for row in tagged(tables)
        if contig_bucket(row.contig)
        and f"{contig_bucket(row.contig)};{row.run_name}" in keys
    ]


def resume_stopped_runs(tables):
    stages = ["compare", "recalibrate", "detect"]
    row_counts = Counter(
        row["run_name bucket"] for row in assign_buckets(tables.alignments)
    )
    for run in {line.run_name for line in tables.chunk_manifest}:
        for bucket in BUCKETS:
            completed = [
                f"{bucket};{run}" in get_stage_keys(tables, stage) for stage in stages
            ]
            resume_index = [*completed, False].index(False)
            yield run, bucket, [*stages, None][resume_index], 3 - resume_index, sum(
                completed[resume_index:]
            ), row_counts[run, bucket]


def partition_by_chromosome(tables):
    columns = (
        "aln_id run_name sample_chunk bucket contig pos mapq rg sample library platform"
    )
    return [row[columns] for row in assign_buckets(tagged(tables)) if row.mapq >= 10]


def merge_sort_chromosomes(tables):
    for rows in group_by(assign_buckets(tables.alignments), "run_name bucket").values():
        rows.sort(
            key=lambda row: (
                terms.contig_order(row.contig),
                *row["pos read_name aln_id"],
            )
        )
        yield from (
            (*row["aln_id run_name bucket contig pos"], row_number)
            for row_number, row in enumerate(rows, 1)
        )


def partition_regions(tables):
    for key, rows in group_by(
        filter(is_placed, tables.alignments), "run_name contig"
    ).items():
        read_counts = Counter(
            index
            for row in rows
            for index in range(region(row.pos), region(end_pos(row)) + 1)
        )
        start_counts = Counter(region(row.pos) for row in rows)
        for n, count in read_counts.items():
            yield *key, f"{n:04d}", n * 1000 + 1, (
                None if n == max(read_counts) else n * 1000 + 1000
            ), count, start_counts[n]


def replace_retried_chunks(tables):
    for rows in group_by(tables.alignments, "run_name sample_chunk").values():
        write_times = {row.written_at for row in rows}
        latest_rows = [row for row in rows if row.written_at == max(write_times)]
        yield from (
            (*row["aln_id run_name sample_chunk written_at"], len(write_times))
            for row in latest_rows
        )


def query_regions(tables):
    requests = {
        line.line_text for line in tables.interval_lists if line.list_name == "requests"
    }
    rows_by_contig = group_by(
        [row.but(end=end_pos(row)) for row in tables.alignments if is_placed(row)],
        lambda row: row.contig,
    )
    for interval in {
        line.strip(terms.WHITESPACE) for line in requests if terms.parse_interval(line)
    }:
        contig, start, end, _ = terms.parse_interval(interval)
        for row in rows_by_contig.get(contig, []):
            overlap = min(end, row.end) - max(start, row.pos) + 1
            if overlap > 0:
                yield interval, row.aln_id, row.run_name, overlap, start <= row.pos and row.end <= end


def get_rejection_reason(row):
    if not terms.parse_cigar(row.cigar):
        return "malformed"
    ops = "".join(op for op, _ in terms.parse_cigar(row.cigar))
    inner_ops = ops.strip("SH")
    if any(a in "ID" and b in "ID" for a, b in zip(ops, ops[1:])):
        return "adjacent_indels"
    if inner_ops.startswith("D") or inner_ops.endswith("D"):
        return "edge_deletion"
    if "S" in inner_ops or "H" in inner_ops:
        return "inner_clip"
    return (
        "length_mismatch"
        if row.seq is not None and len(row.seq) != terms.consumed_length(row, "MIS=X")
        else None
    )


def flag_bad_cigars(tables):
    return [
        (row.aln_id, row.cigar, get_rejection_reason(row))
        for row in tables.alignments
        if not row.flag & 4
    ]


def aligned_blocks(tables):
    for row in filter(is_placed, tables.alignments):
        for block_number, (_, length, pos, index) in enumerate(
            [op for op in terms.walk_cigar(row) if op[0] in "M=X"], 1
        ):
            yield row.aln_id, block_number, row.contig, pos, pos + length - 1, index + 1, *terms.unclipped_bounds(
                row
            )


def read_mismatches(tables):
    genome = terms.genome_bases(tables)
    for row in filter(terms.is_sound, tables.alignments):
        bases = [
            (row.seq[i].upper(), genome.get((row.contig, pos)), row.qual[i])
            for pos, i in terms.aligned(row)
        ]
        compared = [
            base
            for base in bases
            if base[0] in UNAMBIGUOUS_BASES and base[1] in UNAMBIGUOUS_BASES
        ]
        mismatch_quals = [
            ord(qual_char) - 33
            for read_base, ref_base, qual_char in compared
            if read_base != ref_base
        ]
        yield row.aln_id, len(compared), len(mismatch_quals), sum(mismatch_quals), len(
            mismatch_quals
        ) + terms.consumed_length(row, "ID")


def alignment_summary(tables):
    for key, rows in group_by(
        tables.alignments, lambda r: (r.run_name, "unknown" if r.rg is None else r.rg)
    ).items():
        primary = list(filter(is_primary, rows))
        mapped = [row for row in primary if not row.flag & 4]
        cross_contig = [
            row
            for row in mapped
            if None not in row["contig mate_contig"] and row.contig != row.mate_contig
        ]

        def count_flagged(reads, mask):
            return sum(row.flag & mask == mask for row in reads)

        read_counts = (
            len(rows),
            count_flagged(rows, 256),
            count_flagged(rows, 2048),
            len(primary),
            count_flagged(primary, 512),
            len(mapped),
        )
        mate_counts = (
            count_flagged(mapped, 3),
            count_flagged(mapped, 9),
            count_flagged(cross_contig, 1) - count_flagged(cross_contig, 9),
        )
        yield *key, *read_counts, sum(row.mapq >= 10 for row in mapped), *mate_counts


def stream_chromosome_ingest(tables):
    return {
        row["run_name sample_chunk read_name flag contig pos bucket"]
        for row in assign_buckets(tables.alignments)
    }


def stream_hourly_progress(tables):
    rows_by_hour = group_by(
        tables.alignments,
        lambda r: (r.run_name, r.written_at.replace(minute=0, second=0, microsecond=0)),
    )
    for key, rows in rows_by_hour.items():
        mapqs = [row.mapq for row in rows if not row.flag & 4]
        yield *key, len(rows), len(mapqs), sum(mapq >= 10 for mapq in mapqs), len(
            {row.sample_chunk for row in rows}
        )


def read_end(row):
    return (
        row.contig,
        bool(row.flag & 16),
        terms.unclipped_bounds(row)[bool(row.flag & 16)],
    )


def score(*rows):
    return sum(
        ord(qual_char) - 33
        for row in rows
        for qual_char in row.qual or ""
        if ord(qual_char) - 33 >= 15
    )


def group_duplicate_pairs(rows):
    return group_by(
        terms.pairs(rows), lambda pair: (pair[0].library, *sorted(map(read_end, pair)))
    )


def get_unpaired_reads(rows):
    paired_ids = {row.aln_id for pair in terms.pairs(rows) for row in pair}
    return [
        row
        for row in rows
        if is_placed(row) and is_primary(row) and row.aln_id not in paired_ids
    ]


def with_duplicate_flags(rows):
    duplicate_ids, paired_ends = set(), set()
    for (library, *ends), group in group_duplicate_pairs(rows).items():
        group.sort(key=lambda pair: (-score(*pair), pair[0].read_name))
        duplicate_ids.update(row.aln_id for pair in group[1:] for row in pair)
        paired_ends.update((library, end) for end in ends)
    for key, group in group_by(
        get_unpaired_reads(rows), lambda row: (row.library, read_end(row))
    ).items():
        group.sort(key=lambda row: (-score(row), row.read_name, row.aln_id))
        duplicate_ids.update(row.aln_id for row in group[key not in paired_ends :])
    return [
        row.but(flag=row.flag & ~1024 | 1024 * (row.aln_id in duplicate_ids))
        for row in rows
    ]


def mark_duplicates(tables):
    return [
        (row.aln_id, row.library, bool(row.flag & 1024), row.flag)
        for row in with_duplicate_flags(tagged(tables))
    ]


def duplicate_metrics(tables):
    for (library,), rows in group_by(
        with_duplicate_flags(tagged(tables)), "library"
    ).items():
        unpaired_flags = [bool(row.flag & 1024) for row in get_unpaired_reads(rows)]
        pair_flags = [bool(first.flag & 1024) for first, _ in terms.pairs(rows)]
        duplicate_rate = (
            statistics.fmean(unpaired_flags + 2 * pair_flags)
            if unpaired_flags or pair_flags
            else None
        )
        n_unmapped = sum(is_primary(row) and bool(row.flag & 4) for row in rows)
        yield library, len(unpaired_flags), len(pair_flags), n_unmapped, sum(
            unpaired_flags
        ), sum(pair_flags), duplicate_rate


def estimate_library_size(tables):
    for library, duplicate_sets in group_by(
        group_duplicate_pairs(tagged(tables)).items(), lambda item: item[0][0]
    ).items():
        n_pairs = sum(len(pairs) for _, pairs in duplicate_sets)
        n_distinct = len(duplicate_sets)
        low, high = n_distinct, 1e18
        for _ in range(300):
            size = math.sqrt(low * high)
            low, high = (
                (size, high)
                if -size * math.expm1(-n_pairs / size) < n_distinct
                else (low, size)
            )
        yield library, n_pairs, n_distinct, *(
            (size, -size * math.expm1(-2 * n_pairs / size))
            if n_distinct < n_pairs
            else (None, None)
        )


def optical_duplicate_clusters(tables):
    def are_neighbours(a, b):
        a, b = a.split(":"), b.split(":")
        return a[:5] == b[:5] and all(abs(int(a[n]) - int(b[n])) <= 100 for n in (5, 6))

    for (library, *_), pairs in group_duplicate_pairs(tagged(tables)).items():
        names = [pair[0].read_name for pair in pairs]
        unvisited = {
            name
            for name in names
            if name.count(":") == 6 and re.search(r":[0-9]{1,9}:[0-9]{1,9}\Z", name)
        }
        while unvisited:
            cluster = [unvisited.pop()]
            for name in cluster:
                neighbours = {
                    other for other in unvisited if are_neighbours(name, other)
                }
                cluster.extend(neighbours)
                unvisited -= neighbours
            yield from (
                (library, name, min(cluster), len(cluster))
                for name in cluster
                if len(cluster) > 1
            )


def fragment_size(pair):
    return max(map(end_pos, pair)) - min(row.pos for row in pair) + 1


def insert_size_profile(tables):
    sizes_by_library = defaultdict(list)
    for a, b in terms.pairs(tagged(tables)):
        if (
            a.contig == b.contig
            and (a.flag ^ b.flag) & 16
            and min(a.mapq, b.mapq) >= 10
        ):
            sizes_by_library[a.library].append(fragment_size((a, b)))
    for library, sizes in sizes_by_library.items():
        quartiles = [
            sorted(sizes)[math.ceil(len(sizes) * quantile) - 1]
            for quantile in (0.25, 0.5, 0.75)
        ]
        inliers = [size for size in sizes if size <= 1000]
        moments = (
            (statistics.fmean(inliers), statistics.pstdev(inliers))
            if inliers
            else (None, None)
        )
        yield library, len(sizes), *quartiles, len(sizes) - len(inliers), *moments
