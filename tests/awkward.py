"""A small set of tables covering the edge cases of each input format.

All data is synthetic, and much of it is intentionally malformed.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.brute_force.terms import reverse_complement

RUNS = ["007", "run/b=ü", "rowan"]
READ_GROUPS = [
    ("L1", "ann", "ann-a", "SHORTREAD"),
    ("L2", "ann", "ann-a", None),
    (' L "3", ', "Bo", "bo-a", "shortread"),
    ("", "Bo", None, None),
    ("idle", None, "idle-a", None),
]
CONTIGS = {
    "chr1": 16_500,
    "chr2": 2_000,
    "chr10": 900,
    "chrX": 700,
    "chrM": 333,
    "chrY": 400,
    "Un.1": 500,
}
HOT_SPOTS = {
    "chr1": [1, 950, 1450, 14_950],
    "chr2": [250, 1_900],
    "chr10": [100, 500],
    "chrM": [1, 150, 290],
}
HOT_SPOTS |= {"chrX": [300], "chrY": [100], "Un.1": [200]}
BAD_CIGARS = [
    None,
    "",
    "*",
    "0M",
    "050M",
    "50m",
    "50M\n",
    " 50M",
    "1000000M",
    "M50",
    "50",
    "50S",
    "50I",
    "5H",
]
UNUSUAL_CIGARS = [
    "2D50M",
    "3I47M",
    "20M2I3D28M",
    "48M3D2S",
    "20M5S25M",
    "2H3S45M4H",
    "3S2H47M",
    "20M1P2I28M",
]
UNUSUAL_CIGARS += [
    "20=1X29=",
    "10=1X9M2D30M",
    "25M3100N25M",
    "20M4N2I28M",
    "45M5I",
    "49M",
]
START = datetime(2024, 3, 4, tzinfo=UTC)


class EdgeCaseTables:
    """Seeded test data generator. Each public method produces the rows of the table with the same name."""

    def __init__(self, seed: int = 1):
        self.random = random.Random(seed)
        self.genome = {
            contig: self._bases(length) for contig, length in CONTIGS.items()
        }
        self._overwrite("chr2", 1, "A" * 230 + "CAG" * 20 + "N" * 20)
        self._overwrite("chr2", 1300, "GT" * 150)
        self._overwrite("chr10", 450, self.genome["chr1"][900:1200])
        self._overwrite("chrX", 250, reverse_complement(self.genome["chr1"][900:1150]))
        self._overwrite("chrM", 170, "R")
        hotspots = [
            (contig, pos)
            for contig, positions in HOT_SPOTS.items()
            for pos in positions
        ]
        self.snps = {
            (contig, pos + self.random.randrange(60))
            for contig, pos in hotspots
            for _ in range(3)
        }
        self.indels = [
            self._indel(contig, pos + self.random.randrange(15, 30))
            for contig, pos in hotspots * 2
        ]

    def _bases(self, length):
        return "".join(self.random.choices("ACGT", k=length))

    def _quals(self, length):
        return "".join(
            self.random.choices(
                "!#&-.05?FI~", [1, 1, 1, 1, 2, 2, 4, 8, 9, 9, 1], k=length
            )
        )

    def _sometimes(self, default, *alternatives, chance=0.04):
        return (
            self.random.choice(alternatives)
            if self.random.random() < chance
            else default
        )

    def _overwrite(self, contig, pos, bases):
        original = self.genome[contig]
        self.genome[contig] = (
            original[: pos - 1] + bases + original[pos - 1 + len(bases) :]
        )

    def _indel(self, contig, pos):
        length = self.random.randint(1, 4)
        anchor = self.genome[contig][pos - 1]
        if self.random.random() < 0.5:
            return contig, pos, anchor, anchor + self._bases(length)
        return contig, pos, self.genome[contig][pos - 1 : pos + length], anchor

    def _sample(self, contig, pos, length):
        """Return reference bases with simulated SNPs and occasional sequencing errors."""
        bases = self.genome[contig][pos - 1 : pos - 1 + length].ljust(length, "C")
        has_snps = self.random.random() < 0.6
        mutated = [
            reverse_complement(b) if has_snps and (contig, pos + n) in self.snps else b
            for n, b in enumerate(bases)
        ]
        return "".join(self._sometimes(base, *"ACGTN", chance=0.01) for base in mutated)

    def _read(self, contig, pos):
        """Return a read's position, CIGAR and bases. It may contain an indel, aligned with or without a gap."""
        nearby_indels = [
            indel
            for indel in self.indels
            if indel[0] == contig and pos + 2 < indel[1] < pos + 42
        ]
        if not nearby_indels or self.random.random() < 0.4:
            return (
                pos,
                self._sometimes("50M", "46M4S", chance=0.1),
                self._sample(contig, pos, 50),
            )
        _, anchor, ref, alt = self._sometimes(
            nearby_indels[0], *nearby_indels, chance=0.3
        )
        left_length = anchor - pos + 1
        length_diff = len(alt) - len(ref)
        right_length = 51 - left_length - len(alt)
        seq = (
            self._sample(contig, pos, left_length)
            + alt[1:]
            + self._sample(contig, anchor + len(ref), right_length)
        )
        gapped = f"{left_length}M{abs(length_diff)}{'I' if length_diff > 0 else 'D'}{right_length}M"
        return (
            *self.random.choice(
                [
                    (pos, gapped),
                    (pos, gapped),
                    (pos, "50M"),
                    (max(1, pos - length_diff), "50M"),
                ]
            ),
            seq,
        )

    def _spot(self):
        contig = self.random.choice(list(HOT_SPOTS))
        return contig, max(
            1, self.random.choice(HOT_SPOTS[contig]) + self.random.randrange(-20, 30, 7)
        )

    def sample_sheet(self):
        lanes = [
            (lane, f"{name}_1.fq", f"{name}_2.fq")
            for lane, name in [("L1", "z"), ("L2", "a"), ("L_9 x", "m")]
        ]
        return [
            *((*lane, run) for lane, run in zip(lanes, [RUNS[0], RUNS[0], RUNS[1]])),
            ("\tL1 ", "z_1.fq\r", "z_2.fq", f" {RUNS[0]}"),
            ("same", "s.fq", "s.fq", RUNS[0]),
            ("twice", "t_1.fq", "t_2.fq", RUNS[0]),
            ("twice", None, "", RUNS[1]),
            ("shares", "u_1.fq", "u_2.fq", RUNS[1]),
            (None, "u_2.fq", None, RUNS[1]),
            ("lost", "never_1.fq", "never_2.fq", RUNS[2]),
            ("a_1.fq", "v_1.fq", "v_2.fq", " "),
        ]

    def read_groups(self):
        return READ_GROUPS

    def _fastq_lines(self, name, seq):
        header = self._sometimes(
            f"@{name}",
            f"@{name}  é *",
            f"@{name}\tx",
            name,
            "@/1",
            "@ x",
            None,
            chance=0.1,
        )
        bases = self._sometimes(
            seq,
            seq.lower(),
            seq[:10],
            "",
            seq[:-1] + "X",
            self._bases(40),
            None,
            chance=0.1,
        )
        quals = self._quals(len(bases or ""))
        edge_case_quals = [
            quals[1:],
            quals[1:] + " ",
            quals[1:] + "é",
            quals + "\r",
            "@" + quals[1:],
            None,
        ]
        return (
            header,
            bases,
            self._sometimes("+", f"+{name}", "", None),
            self._sometimes(quals, *edge_case_quals),
        )

    def fastq_records(self):
        for prefix, lane, n_pairs in [
            ("z", "L1", 160),
            ("a", "L1", 60),
            ("m", "other", 60),
            ("t", "T", 5),
        ]:
            record_numbers = {1: 0, 2: 0}
            for pair in range(n_pairs):
                contig, pos = self._spot()
                length = self._sometimes(60, 16, 24, 1700)
                offset = self._sometimes(self.random.choice([0, 30, 90]), 940, 941)
                seqs = [
                    self._sample(contig, pos, length),
                    reverse_complement(self._sample(contig, pos + offset, 60)),
                ]
                seqs[0] = self._sometimes(
                    seqs[0], self._read(contig, pos)[2], chance=0.4
                )
                self.random.shuffle(seqs)
                for mate, seq in enumerate(seqs, 1):
                    for _ in range(self._sometimes(1, 0, 2)):
                        lines = self._fastq_lines(
                            self._sometimes(f"r{pair}/{mate}", f"r{pair}", "r0/1/2"),
                            seq,
                        )
                        yield f"{prefix}_{mate}.fq", record_numbers[
                            mate
                        ], lane, self._sometimes(mate, 0, 3), *lines
                        record_numbers[mate] += 1
        yield "z_1.fq", 123_456_789, "L1", 1, "@far", "ACGT", "+", "IIII"

    def genome_tiles(self):
        for contig, bases in self.genome.items():
            for tile_index, start in enumerate(range(0, len(bases), 60)):
                seq = bases[start : start + 60]
                overrides = {
                    ("chr10", 2): None,
                    ("chrY", 1): seq[:45],
                    ("chrX", 5): seq + "ACGT",
                    ("chr1", 100): "",
                }
                seq = overrides.get(
                    (contig, tile_index), self._sometimes(seq, seq.lower(), chance=0.2)
                )
                if seq is not None:
                    yield contig, tile_index, seq
        yield from [
            ("empty", 0, ""),
            ("unknowns", 3, "NNnn"),
            ("chr2", -1, "ACGT"),
            ("chr23", 0, "ACGT"),
        ]

    def _alignment(self, name, flag, contig, pos):
        pos, cigar, seq = self._read(contig, pos)
        quals = self._sometimes(self._quals(50), "I" * 50, chance=0.3)
        edge_case_seqs = [
            seq.lower(),
            seq[1:],
            "",
            None,
            "é" + seq[1:],
            seq[:-1] + "x",
            "\t" + seq[1:],
        ]
        return (
            name,
            flag | self._sometimes(0, 2, 4, 8, 192, 256, 512, 1024, 2048, chance=0.2),
            self._sometimes(contig, None, "decoy", "", chance=0.02),
            self._sometimes(
                pos, 0, -3, 999_999_990, 1_000_000_000, 249_980, chance=0.02
            ),
            self._sometimes(60, 0, 1, 9, 10, 255, chance=0.3),
            self._sometimes(
                self._sometimes(cigar, *BAD_CIGARS), *UNUSUAL_CIGARS, chance=0.1
            ),
            self._sometimes(contig, None, "", "chr9", chance=0.2),
            pos,
            self.random.choice([0, 50]),
            self._sometimes(seq, *edge_case_seqs, chance=0.08),
            self._sometimes(
                quals,
                None,
                "",
                quals[1:],
                "é" + quals[1:],
                " " + quals[1:],
                quals[1:] + "\n",
            ),
        )

    def _alignment_records(self):
        for _ in range(700):
            contig, pos = self._spot()
            read_id = f"M:1:F:1:{self.random.randint(1, 2)}:{self.random.randrange(400)}:{self.random.randrange(400)}"
            name, strand = self._sometimes(
                read_id, "*", "a:b:1:2", f"{read_id}x"
            ), self.random.choice([0, 16])
            mate_locus = self._sometimes(
                (contig, pos + self.random.choice([0, 14])), self._spot(), chance=0.1
            )
            read1 = self._alignment(name, 65 | strand, contig, pos)
            read2 = self._alignment(
                name, 129 | self._sometimes(16 - strand, strand), *mate_locus
            )
            yield None, self._sometimes(
                [read1, read2], [read1], [read2, read1, read1], chance=0.15
            )
        for step in range(60):
            name = f"M:1:F:1:9:{step % 30 * 100 + step // 30 * 7}:{5000 - step * self.random.choice([99, 100])}"
            yield "L1", [
                (name, flag, "chr1", 5000, 60, "4M", "chr1", 5000, 4, "ACGT", "IIII")
                for flag in (65, 145)
            ]
        long_read = self._sample("chr1", 13_000, 3200), self._quals(3200)
        yield "L1", [("long", 16, "chr1", 13_000, 60, "3200M", None, 0, 0, *long_read)]
        yield "L1", [
            ("ragged", 0, "chr1", 7_000, 60, "1M1I" * 1600, None, 0, 0, *long_read)
        ]
        yield "L2", [
            ("void", 0, contig, 20, 60, "5D", None, 0, 0, "", "")
            for contig in ("chrY", "chr7")
        ]
        yield "idle", [("lost", 4, None, 0, 0, None, None, 0, 0, "ACGT", "IIII")]

    def alignments(self):
        aln_ids = iter(self.random.sample(range(-50, 5000), 5000))
        for fixed_group, records in self._alignment_records():
            run = self.random.choices(RUNS, [6, 3, 1])[0]
            read_group = fixed_group or self._sometimes(
                self.random.choice(READ_GROUPS[:3])[0], "", "unlisted", None
            )
            chunk = self.random.randrange(6)
            written_at = START + timedelta(
                minutes=50 * chunk + self.random.randrange(1 + chunk % 3) * 1000
            )
            yield from (
                (next(aln_ids), run, f"c_{chunk:04d}", *record, read_group, written_at)
                for record in records
            )

    def known_variants(self):
        for index, (contig, pos, ref, alt) in enumerate(self.indels):
            alts = self._sometimes(
                alt, f"{alt},<DEL>,{ref[0]}T", alt.lower(), f"{alt},{alt}", chance=0.3
            )
            yield contig, pos, f"i{index}", ref, alts, None, self._sometimes(
                "indels", "sites", chance=0.15
            )
        for index, (contig, pos) in enumerate(sorted(self.snps)[::2] * 2):
            yield contig, pos, self._sometimes(
                f"s{index}", None, chance=0.3
            ), "a", "C,g", "AF=1", "sites"
        repeats = [
            (229, "A", "AA"),
            (200, "A", "AA"),
            (150, "AA", "A"),
            (287, "GCAG", "G"),
            (1597, "TGT", "T"),
        ]
        repeats += [
            (1599, "T", "TGTGT"),
            (305, "N", "NN"),
            (1, "A", "AA"),
            (2000, "AC", "A"),
            (10, "AC", "AGT"),
        ]
        yield from (
            ("chr2", pos, None, ref, alt, None, "indels") for pos, ref, alt in repeats
        )
        yield "chr1", 900, "wide", self.genome["chr1"][899:1010], self.genome["chr1"][
            899
        ], None, "indels"
        yield "chr1", 249_999, None, "ACGTA", "A", None, "indels"
        for catalog in ("sites", "indels"):
            edge_cases = [
                ("chrM", 0, "ACG", "A"),
                ("chrM", 160, "", "A"),
                ("1", 5, "A", "AT"),
                ("chrM", 20, "<X>", None),
            ]
            yield from (
                (contig, pos, "odd", ref, alt, None, catalog)
                for contig, pos, ref, alt in edge_cases
            )

    def interval_lists(self):
        edge_cases = [
            None,
            "",
            " ",
            "# note",
            "chr1:5 to 9",
            "chr1:9-5",
            "chr1:0-5",
            "chr1:",
            "chr1:-5",
            ":5",
            "chr1:1-2-3",
        ]
        edge_cases += [
            "chr1:1234567890",
            "chr1:1:2",
            "CHR1:5",
            "chrM:333",
            "chrM:334",
            "chrM:300-999999999",
            "empty",
        ]
        edge_cases += [
            "chrY",
            "chr1:15001-",
            " chr2:007-0100\r",
            "chr2:101-120",
            "chr2:122",
            "chr7:249990-250000",
        ]
        edge_cases += [
            "chr7:250001-250010",
            "chr7:400000-1300000",
            "chr7:700000-700005",
            "chr7:1300002",
            "chr7:1",
        ]
        for list_name in ("capture", "known_indels", "requests"):
            for _ in range(25):
                contig, pos = self._spot()
                yield list_name, f"{contig}:{pos}-{pos + self.random.choice([0, 6, 13, 40])}"
            yield from ((list_name, line) for line in edge_cases + edge_cases[-6:])

    def inbox_lines(self):
        fastq = [
            line or ""
            for n in range(40)
            for line in self._fastq_lines(f"x{n}/2", self._bases(20))
        ]
        fasta = [
            "ACGT",
            ">s1 first",
            " acgtRY\t",
            "; note",
            "",
            "AC GTé",
            self._bases(200),
            ">",
            "ACGT",
            "> s2",
            "AC",
        ]
        fasta += [
            ">bare",
            ">s3\tmore",
            *(self._bases(7) for _ in range(30)),
            ">s1",
            "GGGG",
            ">s4",
            self._bases(120),
        ]
        contig, pos = min(self.snps)
        vcf = [
            "##fileformat=VCFv4.2",
            "",
            f"{contig}|{pos}|new|A|c,<INS>,,T|.|.|.",
            f"{contig}|{pos}|.|A|G,T|.|.|.|GT",
        ]
        vcf += [
            "chr1|007||AC|GT,A,ACC|||",
            "chr1|0|z|A|C|.|.|.",
            "|5|z|A|C|.|.|.",
            "chr1|5|z|A|C|.|.",
            " ",
            "chr1 5",
        ]
        vcf += [
            "chr1|+5|z|A|C|.|.|.",
            "chr1|5|z|A |C|.|.|.",
            "chr1|1234567890|z|A|C|.|.|.",
            "chr1|5|z|A|.|.|.|.",
        ]
        sam = [
            "@HD|VN:1.6",
            "",
            "q|99|chr1|007|60|4M|=|9|-0|acgt|IIII|NM:i:0|RG:Z:L1|RG:Z:L2",
            "*|4|*|0|0|*|=|0|0|*|*",
        ]
        sam += [
            "RG:Z:q|0||1|1||chrX|1|-12|||RG:Z:",
            "q|0|Un|1|1|4M|*|1|1|A",
            "q|-1|chr1|1|1|4M|*|1|1|A|I",
        ]
        sam += [
            "q|0|chrM|1|1|4M|*|1|--1|A|I",
            "q|0|chrM|1|1|4M|*|1|1|A|*",
            "q|0|chr1|1 |1|4M|*|1|1|A|I",
        ]
        vcf, sam = ([line.replace("|", "\t") for line in lines] for lines in (vcf, sam))
        files = {"a.fastq": fastq[:-1], "b.fa": fasta, "c.vcf": vcf, "d.sam": sam}
        files |= {
            f"crlf_{name}": [line + "\r" for line in lines]
            for name, lines in files.items()
        }
        files |= {
            "a.fa": [">s4", "TT", ">bare2"],
            "z.fa": [">bare", "ACGT"],
            "e.FA": [">no", "A"],
            "f.txt": ["x"],
        }
        for name, lines in files.items():
            # Use large gaps between line numbers so the contigs in b.fa span multiple blocks.
            step = 7001 if name == "b.fa" else 1
            yield from (
                (name, n * step, line)
                for n, line in enumerate(lines)
                if (name, n) != ("a.fastq", 9)
            )

    def chunk_manifest(self):
        lines = [
            f"c_{n:04d}\tc_{n:04d}_R1.fastq \tc_{n:04d}_R2.fastq "
            for n in (0, 1, 1, 2, 9)
        ]
        lines += [
            None,
            "",
            " \t",
            "c_0003 c_0003_R1.fastq",
            " c_0004 c_0004_R1.fastq c_0001_R2.fastq",
            "c_0002 a b c",
        ]
        return [(run, line) for run in RUNS[:2] for line in lines] + [
            ("unstarted", None)
        ]

    def stage_keys(self):
        for stage in ("compare", "recalibrate", "detect", "other"):
            for key in (
                f"chr{number};{run}" for run in RUNS for number in (1, 2, 10, 23, 24)
            ):
                lines = [
                    [f"{key}\t{key}"],
                    [f" {key} 7", key],
                    [key],
                    [key],
                    [f"x {key}", f"{key};"],
                ]
                yield from ((stage, line) for line in self.random.choice(lines))
            yield from (
                (stage, line) for line in (None, "", "chr3", "chr7;", "chrX;007")
            )

    def recal_counts(self):
        for _ in range(1500):
            read_group = self.random.choice(
                [*(group[0] for group in READ_GROUPS[:4:2]), "", "unlisted"]
            )
            quality = self.random.choice([2, 5, 13, 20, 30, 37, 200, -4])
            cycle = self._sometimes(self.random.randint(-50, 50), 3000, 2_000_000_000)
            n_obs = self._sometimes(self.random.randint(1, 9000), 0, None)
            n_mismatch = self._sometimes(
                int((n_obs or 0) * 10 ** -self.random.uniform(1, 5)), -1, 9001, None
            )
            dinuc = self._sometimes(self._bases(2), "NN", "ac", "", None, chance=0.1)
            row = (
                self._sometimes(read_group, None),
                quality,
                cycle,
                dinuc,
                n_obs,
                n_mismatch,
            )
            yield from (
                (self.random.choice(RUNS[:2]), region, *row)
                for region in self.random.choices("12", k=2)
            )
        yield RUNS[0], "1", "L1", 40, 7, "AA", 5_000_000_000, 3_000_000

    def raw_calls(self):
        loci = sorted(self.snps)[:12] + [
            ("chr2", pos) for pos in (-1, 0, 1, 995, 999, 1000, 1001, 1004, 1010, 1011)
        ]
        alleles = [
            ("A", "C"),
            ("a", "g"),
            ("A", "G"),
            ("A", "A"),
            ("AC", "GT"),
            ("N", "T"),
            ("A", "C"),
            ("C", "T"),
        ]
        for call_id in range(700):
            contig, pos = self.random.choice(loci)
            ref_alt = self._sometimes(
                self.random.choice(alleles),
                ("A", "AT"),
                ("ACGTAC", "A"),
                ("", "T"),
                chance=0.1,
            )
            site = contig, pos, *ref_alt
            qual = self._sometimes(
                float(self.random.randint(0, 3)), None, float("nan"), chance=0.2
            )
            depth = self._sometimes(20, None, 1, 2, 10_000_000, 10_000_001, chance=0.2)
            strand_counts = [
                self._sometimes(
                    self.random.randint(0, 9), None, -1, 40, 1500, chance=0.08
                )
                for _ in range(4)
            ]
            genotype = self._sometimes(
                self.random.choice(["0/0", "0/1", "1/1"]),
                "./.",
                "1/0",
                None,
                chance=0.1,
            )
            pl = [self.random.randint(0, 40) for _ in range(3)]
            pl = self._sometimes(
                pl,
                None,
                pl[:2],
                [None, 0, 1],
                [-1, 0, 1],
                [9000, 5000, 9000],
                chance=0.1,
            )
            metrics = (
                qual,
                depth,
                *strand_counts,
                self._sometimes(50, 9, 10, None, chance=0.1),
                genotype,
                pl,
            )
            source = (
                self.random.choice(RUNS),
                "region.bcf",
                self.random.choice(["ann", "Bo", "Åsa"]),
            )
            metadata = START + timedelta(
                hours=self.random.randrange(2)
            ), self.random.choice([True, False, None])
            yield from [
                (call_id, *source, *site, *metrics, *metadata)
            ] * self._sometimes(1, 2)
