"""Queries that summarize and index the reference genome and map reads to it."""

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import kmers, placement, sheets
from readloom.operators.gapped import align_gapped
from readloom.operators.genome import describe_contigs
from readloom.operators.reads import valid_reads
from readloom.plans import aligning
from readloom.sinks.index import GenomeIndex
from readloom.sources.sam import SAM_FIELDS
from readloom.sources.tables import read_table, read_tables
from readloom.workspace import materialize, new_temp_path


def _load_placement_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    records, genome = read_tables(spark, data_dir, "fastq_records", "genome_tiles")
    return valid_reads(records), *GenomeIndex.of(genome)


def genome_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contig's sort order, chromosome bucket, length and base composition."""
    return describe_contigs(read_table(spark, data_dir, "genome_tiles"))


def build_kmer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the genome's 16-mer index and return one row per occurrence."""
    index = aligning.build_index(
        read_table(spark, data_dir, "genome_tiles"), new_temp_path(spark, "index")
    )
    return index.kmers.select(
        "contig", "pos", kmers.kmer_text().alias("kmer"), "n_occurrences"
    )


def place_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid read's best ungapped alignment and mapping quality, ignoring its mate."""
    placements = placement.place_singly(*_load_placement_inputs(spark, data_dir))
    return placements.select(
        "file_name",
        "read_no",
        "contig",
        "pos",
        "is_reverse",
        "votes",
        "mismatches",
        "mapq",
    )


def place_read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid read's ungapped alignment, selected jointly with its mate's."""
    placements = placement.place_in_pairs(*_load_placement_inputs(spark, data_dir))
    return placements.select(
        "file_name",
        "read_no",
        "contig",
        "pos",
        "is_reverse",
        "mismatches",
        "is_proper",
        "insert_size",
        "mapq",
    )


def align_reads_gapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align valid reads with support for gaps, clipping, split alignments and mate rescue."""
    alignments = align_gapped(*_load_placement_inputs(spark, data_dir))
    return alignments.select(
        "file_name", "read_no", "part_no", *SAM_FIELDS, "rg", "score"
    )


def _run_alignment_stage(spark: SparkSession, data_dir: str, gapped: bool) -> DataFrame:
    sheet, records, genome = read_tables(
        spark, data_dir, "sample_sheet", "fastq_records", "genome_tiles"
    )
    entries = materialize(
        sheets.ok_entries(sheets.check_sheet(sheet, sheets.count_records(records)))
    )
    run_records = sheets.listed_records(records, entries)
    alignments = aligning.align_runs(
        run_records,
        entries,
        GenomeIndex.of(genome),
        new_temp_path(spark, "aligned"),
        gapped=gapped,
    )
    id_columns = ["file_name", "read_no", "run_name", "rg", "read_name"]
    return alignments.select(
        *id_columns,
        "chr_bucket",
        "contig",
        "pos",
        "mapq",
        "cigar",
        "flag",
        "seq",
        "qual",
    )


def align_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the sample sheet's runs (stage 1) and return one row per read written to a chromosome bucket."""
    return _run_alignment_stage(spark, data_dir, gapped=False)


def align_run_gapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 with the gapped aligner so later stages can detect indels, and return one row per record."""
    return _run_alignment_stage(spark, data_dir, gapped=True)


def map_chunks_min_mapq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all lanes as one run, filter each chunk by minimum mapping quality and return counts per chunk."""
    records, genome = read_tables(spark, data_dir, "fastq_records", "genome_tiles")
    return aligning.map_chunks(
        records,
        GenomeIndex.of(genome),
        new_temp_path(spark, "mapped"),
        run_name="all_lanes",
    )
