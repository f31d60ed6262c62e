"""End-to-end tests of the entry points on text files, each consuming the previous command's output."""

import gzip

import pytest
from readloom.__main__ import main
from tests.brute_force import formats, reads, terms
from tests.brute_force.terms import group_by
from tests.helpers import load_tables, text_lines

pytestmark = pytest.mark.usefixtures("many_small_stages")

RUN = "maple"
ALIGNED_RUN = "alder"


def write_lines(path, lines):
    text = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(text) if path.suffix == ".gz" else text)
    return str(path)


def csv_lines(rows):
    return [",".join(value or "" for value in row) for row in rows]


def fastq_lines(records):
    return [
        line or ""
        for record in reads.sort_in_file_order(records)
        for line in record["header_line seq plus_line qual"]
    ]


def read_vcf_calls(*folders):
    """Return (sample, contig, pos, ref, alt, gt) for every call, asserting that each VCF has a header and is sorted."""
    calls = []
    for lines in map(text_lines, folders):
        assert lines[0] == "##fileformat=VCFv4.2"
        header, *sites = [
            line.split("\t") for line in lines if not line.startswith("##")
        ]
        assert sites == sorted(
            sites, key=lambda site: (terms.contig_order(site[0]), int(site[1]))
        )
        for site in sites:
            genotypes = [
                (name, field[:3])
                for name, field in zip(header[9:], site[9:], strict=True)
                if field[0] != "."
            ]
            calls += [
                (name, site[0], int(site[1]), site[3], site[4], gt)
                for name, gt in genotypes
            ]
    return calls


@pytest.fixture(scope="module")
def tables(medium_dir):
    """Load the tables, filtered to one run of raw reads and one run of alignments."""
    all_tables = load_tables(medium_dir)
    return all_tables.but(
        sample_sheet=[
            entry for entry in all_tables.sample_sheet if entry.run_name == RUN
        ],
        alignments=sorted(
            (row for row in all_tables.alignments if row.run_name == ALIGNED_RUN),
            key=lambda row: row.aln_id,
        ),
    )


@pytest.fixture(scope="module")
def inputs(tables, tmp_path_factory):
    """Write the tables in their source text formats and return the file paths."""
    folder = tmp_path_factory.mktemp("delivered files")
    for (name,), records in group_by(tables.fastq_records, "file_name").items():
        write_lines(folder / name, fastq_lines(records))
    tiles = sorted(tile["contig tile_no seq"] for tile in tables.genome_tiles)
    read_groups = [vars(row).values() for row in tables.read_groups]
    lines_by_file = {
        "sheet.csv": csv_lines(
            entry["lane forward_file reverse_file"] for entry in tables.sample_sheet
        ),
        "read_groups.csv": [
            "rg,sample_name,library_name,platform",
            *csv_lines(read_groups),
        ],
        "genome.fa.gz": [
            seq if tile_no else f">{contig}\n{seq}" for contig, tile_no, seq in tiles
        ],
        "intervals.list": [
            line.line_text or ""
            for line in tables.interval_lists
            if line.list_name == "known_indels"
        ],
        "alignments.sam": [line for *_, line in formats.export_sam_text(tables)],
    }
    for (catalog,), rows in group_by(tables.known_variants, "catalog_name").items():
        sites = [row["contig pos ref_allele alt_alleles"] for row in rows]
        lines_by_file[f"known_{catalog}.vcf"] = [
            "{}\t{}\t.\t{}\t{}\t.\t.\t.".format(*site) for site in sites
        ]
    return terms.Row(
        **{
            name.split(".")[0]: write_lines(folder / name, lines)
            for name, lines in lines_by_file.items()
        }
    )


def test_cli_splits_lanes_into_one_folder_without_altering_text(spark, tmp_path):
    # Synthetic records containing characters that a shell would expand or alter.
    records = [
        line for n in range(4) for line in (f"@r{n}  two spaces é", "acGT", "+", "@*?[")
    ]
    forward = write_lines(tmp_path / "f.fq", records)
    reverse = write_lines(tmp_path / "r.fq.gz", records[:4])
    for lane, chunk_size in [("A", 1), ("B", 3), ("A", 2)]:
        options = f"--lane {lane} --forward-file {forward} --reverse-file {reverse} --chunk-size {chunk_size}"
        main(f"split-lane {options} --output {tmp_path}/out".split())
    chunks = sorted(tmp_path.glob("out/chunks/lane=A/*_R1*"))
    assert [text_lines(chunk) for chunk in chunks] == [records[:8], records[8:]]
    manifest_lines = text_lines(tmp_path / "out/chunk_list/lane=B")
    assert manifest_lines == [
        "B\tB_R1.fastq.0000\tB_R2.fastq.0000",
        "B\tB_R1.fastq.0001\t",
    ]
