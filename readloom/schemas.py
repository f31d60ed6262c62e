"""Explicit table schemas; schema inference is never used. Coordinates are 1-based and inclusive."""

SAMPLE_SHEET = "lane string, forward_file string, reverse_file string, run_name string"

READ_GROUPS = "rg string, sample_name string, library_name string, platform string"

FASTQ_RECORDS = (
    "file_name string, read_no bigint, lane string, mate int, "
    "header_line string, seq string, plus_line string, qual string"
)

TEXT_LINES = "file_name string, line_no bigint, line_text string"

CHUNK_MANIFEST = "run_name string, line_text string"

STAGE_KEYS = "stage_name string, line_text string"

GENOME_TILES = "contig string, tile_no bigint, seq string"

KMER_INDEX = "kmer_code_prefix int, places array<struct<contig string, layout binary, numbers binary>>, max_occurrences int"

GENOME_WINDOWS = "contig string, window_no bigint, window_bases binary"

ALIGNMENTS = (
    "aln_id bigint, run_name string, sample_chunk string, read_name string, flag int, contig string, pos int, "
    "mapq int, cigar string, mate_contig string, mate_pos int, tlen int, seq string, qual string, rg string, "
    "written_at timestamp"
)

BUCKETED_ALIGNMENTS = f"{ALIGNMENTS}, chr_bucket string"

KNOWN_VARIANTS = (
    "contig string, pos int, variant_name string, ref_allele string, alt_alleles string, info string, "
    "catalog_name string"
)

INTERVAL_LISTS = "list_name string, line_text string"

COVARIATE_COUNTS = "rg string, quality int, cycle_no int, dinuc string, n_obs bigint, n_mismatch bigint"

RECAL_COUNTS = f"run_name string, region_no string, {COVARIATE_COUNTS}"

RAW_CALLS = (
    "call_id bigint, run_name string, region_file string, sample_name string, contig string, pos int, "
    "ref_allele string, alt_allele string, qual double, dp int, ref_fwd int, ref_rev int, alt_fwd int, "
    "alt_rev int, rms_mapq int, gt string, pl array<int>, called_at timestamp, confirmed boolean"
)

SHEET_REPORT = "lane string, forward_file string, reverse_file string, status string, chunk_size int, run_name string"

VARIANTS = (
    "run_name string, chr_bucket string, sample_name string, contig string, pos int, ref_allele string, "
    "alt_allele string, dp bigint, ad_ref bigint, ad_alt bigint, gt string, qual double, filter_status string"
)

FILTERED_CALLS = (
    "run_name string, sample_name string, contig string, pos int, ref_allele string, alt_allele string, "
    "gt string, qual double, dp bigint, rms_mapq double"
)

FLAGGED_VARIANTS = VARIANTS.replace("chr_bucket string, ", "")

# Types are widened to support both externally supplied calls and calls written by this library.
CALL_FILES = (
    f"call_id bigint, {FILTERED_CALLS}, ref_fwd bigint, ref_rev bigint, alt_fwd bigint, alt_rev bigint, "
    "pl array<int>, called_at timestamp, confirmed boolean"
)

TABLES = {
    "sample_sheet": SAMPLE_SHEET,
    "read_groups": READ_GROUPS,
    "fastq_records": FASTQ_RECORDS,
    "inbox_lines": TEXT_LINES,
    "chunk_manifest": CHUNK_MANIFEST,
    "stage_keys": STAGE_KEYS,
    "genome_tiles": GENOME_TILES,
    "alignments": ALIGNMENTS,
    "known_variants": KNOWN_VARIANTS,
    "interval_lists": INTERVAL_LISTS,
    "recal_counts": RECAL_COUNTS,
    "raw_calls": RAW_CALLS,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the DDL schemas above, in order."""
    return [field.split()[0] for field in schema.split(", ")]
