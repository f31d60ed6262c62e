"""Brute-force reference implementations of read depth and coverage metrics."""

from collections import Counter
from itertools import groupby, product

from tests.brute_force import terms
from tests.brute_force.terms import group_by, tagged


def group_by_sample_contig(tables):
    rows = [
        row
        for row in tagged(tables)
        if terms.is_placed(row) and not row.flag & (256 | 512 | 1024)
    ]
    return group_by(rows, "sample contig")


def compute_depths(tables):
    depths = {
        key: Counter(pos for row in rows for pos, _ in terms.aligned(row))
        for key, rows in group_by_sample_contig(tables).items()
    }
    return {key: depth_by_pos for key, depth_by_pos in depths.items() if depth_by_pos}


def samples(tables):
    return {row.sample for row in tagged(tables)}


def base_depth(tables):
    return [
        (*key, pos, dp)
        for key, depth_by_pos in compute_depths(tables).items()
        for pos, dp in depth_by_pos.items()
    ]


def contig_coverage(tables):
    lengths = terms.contig_lengths(tables)
    reads = group_by_sample_contig(tables)
    for key, depth_by_pos in compute_depths(tables).items():
        rows, length = reads[key], lengths.get(key[1])
        read_stats = (
            len(rows),
            min(row.pos for row in rows),
            max(map(terms.end_pos, rows)),
        )
        depth_stats = (
            len(depth_by_pos),
            sum(dp >= 10 for dp in depth_by_pos.values()),
            max(depth_by_pos.values()),
        )
        yield *key, *read_stats, *depth_stats, length, (
            depth_by_pos.total() / length if length else None
        )


def capture_target_coverage(tables):
    depths = compute_depths(tables)
    for sample, (contig, start, end) in product(
        samples(tables), set(terms.intervals(tables, "capture"))
    ):
        target_depths = [
            dp
            for pos, dp in depths.get((sample, contig), {}).items()
            if start <= pos <= end
        ]
        width = end - start + 1
        depth_range = min(target_depths) if len(target_depths) == width else 0, max(
            target_depths, default=0
        )
        yield sample, contig, start, end, sum(target_depths) / width, *depth_range, sum(
            dp >= 10 for dp in target_depths
        )


def callable_regions(tables):
    depths = compute_depths(tables)
    for sample, (contig, length) in product(
        samples(tables), terms.contig_lengths(tables).items()
    ):
        position_depths = [
            (pos, depths.get((sample, contig), {}).get(pos, 0))
            for pos in range(1, length + 1)
        ]
        for status, region in groupby(
            position_depths, lambda item: ["none", "low", "callable"][min(item[1], 2)]
        ):
            positions, region_depths = zip(*region)
            yield sample, contig, positions[0], positions[-1], status, sum(
                region_depths
            )


def stream_region_coverage(tables):
    for key, rows in group_by_sample_contig(tables).items():
        read_counts, base_counts = Counter(), Counter()
        for row in rows:
            regions = [terms.region(pos) for pos, _ in terms.aligned(row)]
            read_counts.update(set(regions))
            base_counts.update(regions)
        yield from (
            (
                *key,
                region,
                read_counts[region],
                base_counts[region],
                base_counts[region] / 1000,
            )
            for region in read_counts
        )
