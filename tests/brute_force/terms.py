"""Shared helpers for the brute-force implementations: alignment predicates, read pairs, intervals and known alleles."""

import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

WHITESPACE = " \t\r\n"
MAX_POSITION = 999_999_999
UNAMBIGUOUS_BASES = set("ACGT")
CHROMOSOMES = [f"chr{name}" for name in [*range(1, 23), "X", "Y", "M"]]
BUCKETS = [f"chr{number}" for number in range(1, 24)]


class Row(SimpleNamespace):
    def but(self, **overrides):
        return Row(**vars(self) | overrides)

    def __getitem__(self, names):
        return tuple(getattr(self, name) for name in names.split())


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[item[key] if isinstance(key, str) else key(item)].append(item)
    return dict(groups)


def round_value(value, digits=0):
    result = Decimal(repr(value)).quantize(Decimal(10) ** -digits, ROUND_HALF_UP)
    return float(result) if digits else int(result)


def contig_order(contig):
    return (CHROMOSOMES.index(contig) if contig in CHROMOSOMES else 99, contig)


def contig_bucket(contig):
    return (
        BUCKETS[min(22, CHROMOSOMES.index(contig))] if contig in CHROMOSOMES else None
    )


def region(pos):
    return (pos - 1) // 1000


def reverse_complement(seq):
    return seq.upper().translate(str.maketrans("ACGT", "TGCA"))[::-1]


def words(line):
    return re.findall(f"[^{WHITESPACE}]+", line or "")


def genome_bases(tables, keep_case=False):
    return {
        (tile.contig, tile.tile_no * 60 + tile_pos): base if keep_case else base.upper()
        for tile in tables.genome_tiles
        for tile_pos, base in enumerate(tile.seq[:60], 1)
        if 1 <= tile.tile_no * 60 + tile_pos <= MAX_POSITION
    }


def contig_lengths(tables):
    return dict(sorted(genome_bases(tables)))


def parse_read_name(record):
    match = re.match(f"@([^{WHITESPACE}]*)", record.header_line or "")
    name = match[1] if match else ""
    return name[:-2] if name.endswith(("/1", "/2")) else name


def is_valid(record):
    seq, qual = record.seq or "", record.qual or ""
    return bool(
        parse_read_name(record)
        and (record.plus_line or "").startswith("+")
        and seq
        and set(seq) <= set("ACGTNacgtn")
        and len(qual) == len(seq)
        and all("!" <= qual_char <= "~" for qual_char in qual)
    )


def parse_cigar(cigar):
    """Parse a CIGAR string into (operation, length) pairs, or return None if it is missing or malformed."""
    matches = re.findall("([1-9][0-9]{0,5})([MIDNSHP=X])", cigar or "")
    if not matches or "".join(length + op for length, op in matches) != cigar:
        return None
    return [(op, int(length)) for length, op in matches]


def consumed_length(row, op_codes):
    return sum(length for op, length in parse_cigar(row.cigar) or [] if op in op_codes)


def is_placed(row):
    return (
        not row.flag & 4
        and row.contig is not None
        and 1 <= row.pos <= MAX_POSITION
        and consumed_length(row, "M=XDN") > 0
    )


def is_sound(row):
    if not is_placed(row) or row.seq is None or row.qual is None:
        return False
    return len(row.seq) == len(row.qual) == consumed_length(row, "M=XIS") and all(
        "!" <= qual_char <= "~" for qual_char in row.qual
    )


def is_primary(row):
    return not row.flag & (256 | 2048)


def mate_number(row):
    return {64: 1, 128: 2}.get(row.flag & 192, 0)


def end_pos(row):
    return row.pos + consumed_length(row, "M=XDN") - 1


def walk_cigar(row):
    """Yield (operation, length, reference position, index into seq) at the start of each CIGAR operation."""
    pos, index = row.pos, 0
    for op, length in parse_cigar(row.cigar):
        yield op, length, pos, index
        pos += length * (op in "M=XDN")
        index += length * (op in "M=XIS")


def aligned(row):
    """Return (reference position, index into seq) for each aligned base."""
    return [
        (pos + n, index + n)
        for op, length, pos, index in walk_cigar(row)
        if op in "M=X"
        for n in range(length)
    ]


def clipped(cigar_ops):
    total = 0
    for op, length in cigar_ops:
        if op not in "SH":
            break
        total += length
    return total


def unclipped_bounds(row):
    cigar_ops = parse_cigar(row.cigar)
    return row.pos - clipped(cigar_ops), end_pos(row) + clipped(cigar_ops[::-1])


def tagged(tables, rows=None):
    read_groups = {group.rg: group for group in tables.read_groups}
    missing_group = Row(sample_name=None, library_name=None, platform=None)

    def add_read_group_fields(row):
        sample, library, platform = read_groups.get(row.rg, missing_group)[
            "sample_name library_name platform"
        ]
        names = ["unknown" if name is None else name for name in (sample, library)]
        return row.but(sample=names[0], library=names[1], platform=platform)

    return [
        add_read_group_fields(row)
        for row in (tables.alignments if rows is None else rows)
    ]


def pairs(rows):
    read_pairs = []
    for group in group_by(
        (row for row in rows if is_placed(row) and is_primary(row)), "library read_name"
    ).values():
        mates = group_by(sorted(group, key=lambda row: row.aln_id), mate_number)
        if 1 in mates and 2 in mates:
            read_pairs.append((mates[1][0], mates[2][0]))
    return read_pairs


def parse_interval(line):
    """Parse an interval into (contig, start, end, has_explicit_end), or return None if it is invalid."""
    contig, colon, bounds = (line or "").strip(WHITESPACE).partition(":")
    start, dash, end = bounds.partition("-")
    coordinates = [start, *([end] if end else [])] if colon else []
    if not re.fullmatch("[A-Za-z0-9_.]+", contig) or not all(
        re.fullmatch("[0-9]{1,9}", n) for n in coordinates
    ):
        return None
    is_open_ended = not colon or (dash and not end)
    first_pos = int(start or 1)
    last_pos = MAX_POSITION if is_open_ended else int(coordinates[-1])
    return (
        (contig, first_pos, last_pos, not is_open_ended)
        if 1 <= first_pos <= last_pos
        else None
    )


def intervals(tables, list_name):
    parsed = [
        parse_interval(line.line_text)
        for line in tables.interval_lists
        if line.list_name == list_name
    ]
    return [interval[:3] for interval in parsed if interval]


def merge_ranges(ranges):
    """Merge overlapping or adjacent (contig, start, end, ...) ranges into [contig, start, end, members] intervals."""
    merged = []
    for member in sorted(ranges):
        contig, start, end = member[:3]
        if merged and merged[-1][0] == contig and start <= merged[-1][2] + 1:
            merged[-1][2] = max(merged[-1][2], end)
            merged[-1][3].append(member)
        else:
            merged.append([contig, start, end, [member]])
    return merged


def is_sequence_allele(allele):
    return bool(allele) and set(allele) <= set("ACGTNacgtn")


def known_alleles(tables, catalog=None):
    """Map each known (contig, pos, ref, alt) allele to its lexicographically smallest name, or None if unnamed."""
    names = defaultdict(list)
    for row in tables.known_variants:
        for alt in (row.alt_alleles or "").split(","):
            is_valid_allele = (
                1 <= row.pos <= MAX_POSITION
                and is_sequence_allele(row.ref_allele)
                and is_sequence_allele(alt)
            )
            if is_valid_allele and catalog in (None, row.catalog_name):
                names[row.contig, row.pos, row.ref_allele.upper(), alt.upper()].append(
                    row.variant_name
                )
    return {
        site: min((name for name in site_names if name is not None), default=None)
        for site, site_names in names.items()
    }


def known_indels(tables):
    def is_indel(site):
        shorter, longer = sorted(site[2:], key=len)
        return len(shorter) == 1 < len(longer) and longer.startswith(shorter)

    return sorted(filter(is_indel, known_alleles(tables, "indels")))


def known_sites(tables):
    rows = [row for row in tables.known_variants if row.catalog_name == "sites"]
    loci = {
        (row.contig, row.pos + n) for row in rows for n in range(len(row.ref_allele))
    }
    return {locus for locus in loci if 1 <= locus[1] <= MAX_POSITION}


def phred(n_obs, n_mismatch):
    return -10 * math.log10((n_mismatch + 1) / (n_obs + 1))


def with_empirical_quality(n_obs, n_mismatch):
    return n_obs, n_mismatch, min(40, round_value(phred(n_obs, n_mismatch)))
