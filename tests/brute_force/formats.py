"""Brute-force reference implementations of file format imports and exports."""

import re
from collections import Counter

from tests.brute_force import terms
from tests.brute_force.terms import WHITESPACE, Row, group_by


def get_file_lines(tables, suffix):
    lines = [line for line in tables.inbox_lines if line.file_name.endswith(suffix)]
    return sorted(
        (line.file_name, line.line_no, line.line_text.removesuffix("\r"))
        for line in lines
    )


def import_fastq_text(tables):
    for key, lines in group_by(
        get_file_lines(tables, ".fastq"), lambda line: (line[0], line[1] // 4)
    ).items():
        record = Row(
            **dict(
                zip(
                    ["header_line", "seq", "plus_line", "qual"],
                    [line[2] for line in lines],
                )
            )
        )
        if len(lines) == 4 and terms.is_valid(record):
            yield *key, "ok", terms.parse_read_name(
                record
            ), record.header_line, record.seq.upper(), record.qual
        else:
            yield *key, (
                "invalid" if len(lines) == 4 else "truncated"
            ), None, None, None, None


def import_fasta_tiles(tables):
    contigs = {}
    for lines in group_by(get_file_lines(tables, ".fa"), lambda line: line[0]).values():
        bases = []
        for text in (line[2].strip(WHITESPACE) for line in lines):
            if text.startswith(">"):
                bases = []
                contigs.setdefault(re.split(f"[{WHITESPACE}]", text[1:])[0], bases)
            elif not text.startswith(";"):
                bases.extend(
                    base.upper() if base in "ACGTacgt" else "N" for base in text
                )
    contigs.pop("", None)
    for name, bases in contigs.items():
        yield from (
            (name, start // 60, "".join(bases[start : start + 60]))
            for start in range(0, len(bases), 60)
        )


def is_number(text):
    return re.fullmatch("[0-9]{1,9}", text) is not None


def import_known_vcf(tables):
    for file_name, line_no, text in get_file_lines(tables, ".vcf"):
        fields = text.split("\t")
        if text.startswith("#") or len(fields) < 8:
            continue
        contig, pos, name, ref, alts = fields[:5]
        for alt_no, alt in enumerate(alts.split(","), 1):
            if (
                contig
                and is_number(pos)
                and int(pos)
                and terms.is_sequence_allele(ref)
                and terms.is_sequence_allele(alt)
            ):
                substitution_type = "snp" if len(ref) == 1 else "other"
                variant_type = (
                    "insertion"
                    if len(alt) > len(ref)
                    else "deletion" if len(alt) < len(ref) else substitution_type
                )
                variant = (
                    contig,
                    int(pos),
                    None if name == "." else name,
                    ref.upper(),
                    alt.upper(),
                )
                yield file_name, line_no, alt_no, *variant, variant_type


def import_sam_text(tables):
    for file_name, line_no, text in get_file_lines(tables, ".sam"):
        fields = text.split("\t")
        if text.startswith("@") or len(fields) < 11:
            continue
        if all(is_number(fields[n]) for n in (1, 3, 4, 7)) and is_number(
            fields[8].removeprefix("-")
        ):
            values = [
                int(field) if n in (1, 3, 4, 7, 8) else field
                for n, field in enumerate(fields[:11])
            ]
            values = [
                None if value == "*" and n else value for n, value in enumerate(values)
            ]
            values[6] = values[2] if values[6] == "=" else values[6]
            yield file_name, line_no, *values, next(
                (tag[5:] for tag in fields[11:] if tag.startswith("RG:Z:")), None
            )


def import_interval_lists(tables):
    lengths = terms.contig_lengths(tables)
    line_counts = Counter(
        (line.list_name, (line.line_text or "").strip(WHITESPACE))
        for line in tables.interval_lists
    )
    for (list_name, text), n_rows in line_counts.items():
        if not text or text.startswith("#"):
            continue
        contig, start, end, has_explicit_end = terms.parse_interval(text) or [None] * 4
        if contig in lengths and start <= lengths[contig]:
            status = "clipped" if has_explicit_end and end > lengths[contig] else "ok"
            yield list_name, text, n_rows, status, contig, start, min(
                end, lengths[contig]
            )
        else:
            status = (
                "malformed"
                if contig is None
                else "outside" if contig in lengths else "unknown_contig"
            )
            yield list_name, text, n_rows, status, None, None, None


def upsert_known_variants(tables):
    existing = terms.known_alleles(tables, "sites")
    incoming = {
        (row[3], row[4], row[6], row[7]): row[5] for row in import_known_vcf(tables)
    }
    for site in existing | incoming:
        name = existing.get(site) if incoming.get(site) is None else incoming[site]
        yield *site, name, (
            "inserted"
            if site not in existing
            else "unchanged" if name == existing[site] else "updated"
        )


def export_sam_text(tables):
    for row in tables.alignments:
        fields = row[
            "read_name flag contig pos mapq cigar mate_contig mate_pos tlen seq qual"
        ]
        if not any(
            delimiter in str(field)
            for field in (*fields, row.rg)
            for delimiter in "\t\r\n"
        ):
            sam_fields = [
                "*" if field in (None, "") else str(field) for field in fields
            ]
            sam_fields[6] = (
                "="
                if row.mate_contig and row.mate_contig == row.contig
                else sam_fields[6]
            )
            yield row.aln_id, row.run_name, "\t".join(
                sam_fields + ([] if row.rg is None else [f"RG:Z:{row.rg}"])
            )


def alignments_to_fastq(tables):
    reads = {}
    for row in sorted(tables.alignments, key=lambda row: row.aln_id):
        if (
            terms.is_primary(row)
            and row.seq
            and row.qual
            and len(row.seq) == len(row.qual)
        ):
            reads.setdefault((row.run_name, row.read_name, terms.mate_number(row)), row)
    for (run, name, mate), row in reads.items():
        seq_and_qual = (
            (terms.reverse_complement(row.seq), row.qual[::-1])
            if row.flag & 16
            else (row.seq.upper(), row.qual)
        )
        yield run, name, mate, (
            f"@{name}/{mate}" if mate else f"@{name}"
        ), *seq_and_qual, (run, name, 3 - mate) in reads
