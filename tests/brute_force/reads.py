"""Brute-force reference implementations of sample sheet validation, FASTQ chunking, mate pairing and read mapping."""

from collections import Counter, defaultdict
from itertools import product

from tests.brute_force.terms import (
    UNAMBIGUOUS_BASES,
    WHITESPACE,
    Row,
    contig_bucket,
    contig_order,
    genome_bases,
    group_by,
    is_valid,
    parse_read_name,
    reverse_complement,
)


def sort_in_file_order(records):
    return sorted(records, key=lambda record: record["file_name read_no"])


def get_valid_reads(records):
    return [
        record.but(name=parse_read_name(record), seq=record.seq.upper())
        for record in records
        if is_valid(record)
    ]


def validate_sample_sheet(tables):
    record_counts = Counter(record.file_name for record in tables.fastq_records)
    entries = Counter(
        tuple(
            (field or "").strip(WHITESPACE) or None
            for field in row["run_name lane forward_file reverse_file"]
        )
        for row in tables.sample_sheet
    )
    for entry, n_rows in entries.items():
        _, lane, forward, reverse = entry
        has_conflict = any(
            other != entry and (other[1] == lane or {forward, reverse} & set(other[2:]))
            for other in entries
        )
        if None in entry:
            status = "incomplete"
        elif forward == reverse or has_conflict:
            status = "conflict"
        else:
            status = (
                "ok"
                if record_counts[forward] and record_counts[reverse]
                else "missing_file"
            )
        yield *entry, n_rows, record_counts[forward], record_counts[reverse], status


def listed(tables):
    records_by_file = group_by(tables.fastq_records, lambda record: record.file_name)
    return [
        record.but(run_name=entry[0], lane=entry[1], mate=mate)
        for entry in validate_sample_sheet(tables)
        if entry[-1] == "ok"
        for mate in (1, 2)
        for record in records_by_file[entry[1 + mate]]
    ]


def chunk_of(record):
    return f"{record.lane}_{record.read_no // 10000:04d}"


def split_run_fastq(tables):
    for chunk, records in group_by(listed(tables), chunk_of).items():
        counts = [sum(record.mate == mate for record in records) for mate in (1, 2)]
        files = [
            f"{chunk}_R{mate}.fastq" if count else None
            for mate, count in enumerate(counts, 1)
        ]
        yield records[0].run_name, chunk, *files, *counts, sum(
            not is_valid(record) for record in records
        )


def split_lane_fastq(tables):
    for (lane, mate), records in group_by(
        sort_in_file_order(tables.fastq_records), "lane mate"
    ).items():
        for record_no, record in enumerate(records):
            lines = [
                (line or "").replace("\n", " ")
                for line in record["header_line seq plus_line qual"]
            ]
            yield *record[
                "file_name read_no"
            ], f"{lane}_R{mate}.fastq.{record_no // 1000:04d}", record_no % 1000, *lines


def mates(reads):
    for (lane, name), group in group_by(sort_in_file_order(reads), "lane name").items():
        forward, reverse = (
            [read for read in group if read.mate == mate] for mate in (1, 2)
        )
        if forward or reverse:
            yield lane, name, forward, reverse


def pair_mates(tables):
    missing_mate = Row(read_no=None, seq=None)
    for lane, name, forward, reverse in mates(get_valid_reads(tables.fastq_records)):
        r1 = [*forward, missing_mate][0]
        r2 = [*reverse, missing_mate][0]
        pair_status = "paired" if r1.read_no == r2.read_no else "out_of_step"
        status = "only_r1" if not reverse else "only_r2" if not forward else pair_status
        yield lane, name, len(forward), len(
            reverse
        ), r1.read_no, r2.read_no, r1.seq, r2.seq, status


def stream_pair_mates(tables):
    return [row[:2] + row[4:8] for row in pair_mates(tables) if row[2] and row[3]]


def rechunk_complete_pairs(tables):
    complete_pairs = [
        forward[0].but(other=reverse[0])
        for *_, forward, reverse in mates(get_valid_reads(tables.fastq_records))
        if forward and reverse
    ]
    for (lane,), r1_reads in group_by(
        sort_in_file_order(complete_pairs), "lane"
    ).items():
        for pair_no, r1 in enumerate(r1_reads):
            yield lane, r1.name, pair_no, f"{lane}_{pair_no // 10000:04d}", r1.read_no, r1.other.read_no


def fastq_cycle_quality(tables):
    calls_by_cycle = defaultdict(list)
    for read in get_valid_reads(tables.fastq_records):
        for cycle, (base, qual_char) in enumerate(zip(read.seq, read.qual), 1):
            calls_by_cycle[read.lane, read.mate, cycle].append(
                (ord(qual_char) - 33, base)
            )
    for key, base_calls in calls_by_cycle.items():
        quals, bases = zip(*sorted(base_calls))
        composition = bases.count("G") + bases.count("C"), bases.count("N")
        n = len(quals)
        yield *key, n, sum(quals) / n, quals[(n - 1) // 2], sum(
            quality >= 30 for quality in quals
        ), *composition


def extract_kmers(seq):
    return [
        seq[start : start + 16]
        for start in range(len(seq) - 15)
        if set(seq[start : start + 16]) <= UNAMBIGUOUS_BASES
    ]


def genome_dictionary(tables):
    contigs = group_by(
        genome_bases(tables, keep_case=True).items(), lambda item: item[0][0]
    )
    for contig_no, contig in enumerate(sorted(contigs, key=contig_order), 1):
        length = max(pos for (_, pos), _ in contigs[contig])
        bases = [base for _, base in contigs[contig]]
        unambiguous = [base for base in bases if base in "ACGTacgt"]
        gc_fraction = (
            sum(base in "GCgc" for base in unambiguous) / len(unambiguous)
            if unambiguous
            else None
        )
        n_masked = sum("a" <= base <= "z" for base in bases)
        yield contig, contig_no, contig_bucket(contig), length, length - len(
            bases
        ), len(bases) - len(unambiguous), n_masked, gc_fraction


def index(genome):
    loci_by_kmer = defaultdict(list)
    for contig, pos in genome:
        for kmer in extract_kmers(
            "".join(genome.get((contig, pos + n), "-") for n in range(16))
        ):
            loci_by_kmer[kmer].append((contig, pos))
    return {kmer: loci for kmer, loci in loci_by_kmer.items() if len(loci) <= 64}


def build_kmer_index(tables):
    return [
        (*locus, kmer, len(loci))
        for kmer, loci in index(genome_bases(tables)).items()
        for locus in loci
    ]


def with_candidates(tables, records):
    genome = genome_bases(tables)
    kmer_index = index(genome)
    for read in get_valid_reads(records):
        candidates = []
        for is_reverse, seq in (
            (False, read.seq),
            (True, reverse_complement(read.seq)),
        ):
            seeds = {
                offset: kmer_index.get(seq[offset : offset + 16], [])
                for offset in range(0, len(seq), 8)
            }
            hits = [
                (contig, pos - offset)
                for offset in seeds
                for contig, pos in seeds[offset]
                if pos > offset
            ]
            for (contig, pos), votes in Counter(hits).items():
                mismatches = sum(
                    base == "N" or base != genome.get((contig, pos + offset))
                    for offset, base in enumerate(seq)
                )
                candidates.append(
                    Row(
                        contig=contig,
                        pos=pos,
                        is_reverse=is_reverse,
                        votes=votes,
                        mismatches=mismatches,
                    )
                )
        candidates.sort(
            key=lambda c: (
                -c.votes,
                c.mismatches,
                contig_order(c.contig),
                c.pos,
                c.is_reverse,
            )
        )
        mapq = (
            60 * len(candidates)
            if len(candidates) < 2
            else max(
                0, min(60, 10 * (candidates[1].mismatches - candidates[0].mismatches))
            )
        )
        yield read.but(
            found=candidates,
            mapq=mapq,
            place=candidates[0] if candidates else None,
            size=None,
            other=None,
        )


def place_reads(tables):
    for read in with_candidates(tables, tables.fastq_records):
        alignment_fields = (
            read.place["contig pos is_reverse votes mismatches"]
            if read.place
            else [None] * 5
        )
        yield read.file_name, read.read_no, *alignment_fields, read.mapq


def stream_place_reads(tables):
    reads = with_candidates(tables, tables.fastq_records)
    for key, group in group_by(
        reads, lambda read: (read.lane, read.place.contig if read.place else "*")
    ).items():
        mismatches = sum(read.place.mismatches for read in group if read.place)
        yield *key, len(group), sum(read.mapq >= 10 for read in group), sum(
            len(read.seq) for read in group
        ), mismatches


def place_paired_reads(tables, records):
    reads = list(with_candidates(tables, records))
    for r1, r2 in [
        (forward[0], reverse[0])
        for *_, forward, reverse in mates(reads)
        if forward and reverse
    ]:
        r1.other, r2.other = r2, r1
        proper_pairs = []
        for (i, a), (j, b) in product(enumerate(r1.found[:4]), enumerate(r2.found[:4])):
            insert_size = max(a.pos + len(r1.seq), b.pos + len(r2.seq)) - min(
                a.pos, b.pos
            )
            if (
                a.contig == b.contig
                and a.is_reverse != b.is_reverse
                and insert_size <= 1000
            ):
                proper_pairs.append((a.mismatches + b.mismatches, i, j, insert_size))
        if proper_pairs:
            _, i, j, insert_size = min(proper_pairs)
            for read, rank in ((r1, i), (r2, j)):
                read.place, read.size, read.mapq = (
                    read.found[rank],
                    insert_size,
                    0 if rank else read.mapq,
                )
    return reads


def place_read_pairs(tables):
    for read in place_paired_reads(tables, tables.fastq_records):
        alignment_fields = (
            read.place["contig pos is_reverse mismatches"] if read.place else [None] * 4
        )
        yield read.file_name, read.read_no, *alignment_fields, read.size is not None, read.size, read.mapq


def map_chunks_min_mapq(tables):
    for chunk, reads in group_by(
        place_paired_reads(tables, tables.fastq_records), chunk_of
    ).items():
        mapped_reads = [read for read in reads if read.place]
        passing_reads = [read for read in mapped_reads if read.mapq >= 10]
        yield chunk, len(reads), len(mapped_reads), len(passing_reads), sum(
            read.place.mismatches for read in passing_reads
        )


def build_run_alignments(tables):
    for aln_id, read in enumerate(
        sort_in_file_order(place_paired_reads(tables, listed(tables)))
    ):
        if read.place and contig_bucket(read.place.contig):
            mate_alignment = read.other.place if read.other else None
            flag = (
                1
                + 2 * (read.size is not None)
                + 16 * read.place.is_reverse
                + 64 * read.mate
            )
            flag += 32 * mate_alignment.is_reverse if mate_alignment else 8
            seq, qual = (
                (reverse_complement(read.seq), read.qual[::-1])
                if read.place.is_reverse
                else (read.seq, read.qual)
            )
            alignment_fields = {
                "contig": read.place.contig,
                "pos": read.place.pos,
                "cigar": f"{len(seq)}M",
            }
            yield read.but(
                aln_id=aln_id,
                rg=read.lane,
                read_name=read.name,
                flag=flag,
                seq=seq,
                qual=qual,
                **alignment_fields,
            )


def align_run(tables):
    for row in build_run_alignments(tables):
        source_fields = row["file_name read_no run_name rg read_name"]
        yield *source_fields, contig_bucket(row.contig), *row[
            "contig pos mapq cigar flag seq qual"
        ]
