"""Pileup and variant calling queries."""

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import genotypes
from readloom.operators.alignment_quality import apply_baq
from readloom.operators.duplicates import find_survivors, mark_duplicates
from readloom.operators.filters import flag_failed_filters
from readloom.operators.pileup import cap_depth, build_pileup
from readloom.operators.recalibration import filter_valid_counts
from readloom.plans import calling, routes
from readloom.sinks.output import JobOutput
from readloom.sources.intervals import KNOWN_INDELS_LIST, parse_intervals
from readloom.sources.tables import read_table, read_tables, read_tagged_alignments
from readloom.workspace import new_temp_path

_ALIGNMENT_COLUMNS = ["aln_id", "flag", "contig", "pos", "cigar", "seq", "qual"]


def _load_reads_and_genome(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_tagged_alignments(spark, data_dir), read_table(
        spark, data_dir, "genome_tiles"
    )


def pileup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed bases by sample, position and strand."""
    return build_pileup(*_load_reads_and_genome(spark, data_dir))


def cap_pileup_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each covered position's bases before and after unbiased downsampling to a maximum depth of 25."""
    return cap_depth(*_load_reads_and_genome(spark, data_dir))


def base_alignment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply base alignment quality (BAQ) to lower the quality scores of ambiguously aligned bases."""
    alignments_df, genome = read_tables(spark, data_dir, "alignments", "genome_tiles")
    baq_df = apply_baq(alignments_df.select(*_ALIGNMENT_COLUMNS), genome)
    return baq_df.selectExpr("aln_id", "qual AS new_qual", "n_lowered")


def call_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genotype likelihoods and the most probable genotype wherever a sample has a non-reference base."""
    sites = genotypes.call_genotypes(*_load_reads_and_genome(spark, data_dir))
    evidence_cols = ["dp", "ad_ref", "ad_alt", "pl_rr", "pl_ra", "pl_aa"]
    return sites.select(
        "sample_name",
        "contig",
        "pos",
        "ref_allele",
        "alt_allele",
        *evidence_cols,
        "gt",
        "qual",
    )


def genotype_indels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genotype the short insertions and deletions observed in each sample's reads."""
    indel_key_cols = [
        "sample_name",
        "contig",
        "anchor_pos",
        "inserted",
        "deleted_length",
    ]
    indels = genotypes.call_indels(read_tagged_alignments(spark, data_dir))
    return indels.select(*indel_key_cols, "ad_ref", "ad_alt", "gt", "qual")


def call_snps_and_indels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call each run's SNPs and indels as one call set and flag failed hard filters, including indel proximity."""
    inputs = _load_reads_and_genome(spark, data_dir)
    calls = genotypes.call_raw_snps(*inputs).unionByName(
        genotypes.call_raw_indels(*inputs)
    )
    stored_df = calling.store_raw_calls(
        calls, JobOutput(new_temp_path(spark, "calls"), inputs[0])
    )
    return flag_failed_filters(stored_df).drop("call_id", "called_at", "pl")


def read_bias_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each variant for base quality, mapping quality and read position bias."""
    statistic_cols = (f"t_{name}" for name in genotypes.BIAS_MEASURES)
    bias_df = genotypes.measure_read_biases(*_load_reads_and_genome(spark, data_dir))
    return bias_df.select(
        "sample_name", "contig", "pos", "ad_ref", "ad_alt", *statistic_cols
    )


def filter_biased_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sample's VCF without biased SNPs and return one row per SNP with its failed bias tests."""
    return calling.filter_biased(
        *_load_reads_and_genome(spark, data_dir), new_temp_path(spark, "unbiased")
    )


def call_deduplicated_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute duplicate flags, then call each sample's variants across all of its runs."""
    alignments_df, genome = _load_reads_and_genome(spark, data_dir)
    return genotypes.call_confident_variants(
        mark_duplicates(alignments_df, find_survivors(alignments_df)), genome
    ).drop("pl")


def call_well_aligned_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call each sample's variants after applying BAQ, which reduces false-positive SNPs near indels."""
    alignments_df, genome = _load_reads_and_genome(spark, data_dir)
    return genotypes.call_confident_variants(
        calling.with_alignment_quality(alignments_df, genome), genome
    ).drop("pl")


def detect_variants_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run variant detection (stage 3) on all cleaned buckets and return one row per run, sample and variant."""
    tables = read_tables(
        spark, data_dir, "alignments", "stage_keys", "read_groups", "genome_tiles"
    )
    return calling.call_runs(*tables, new_temp_path(spark, "variants"))


def recalibrate_and_call_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's raw variants, called from recalibrated base qualities."""
    alignments_df, counts, read_groups, genome = read_tables(
        spark, data_dir, "alignments", "recal_counts", "read_groups", "genome_tiles"
    )
    calls = calling.recalibrate_and_call(
        alignments_df,
        filter_valid_counts(counts),
        read_groups,
        genome,
        new_temp_path(spark, "calls"),
    )
    return calls.drop("call_id", "called_at", "pl")


def fastq_to_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from sample sheet and FASTQ to VCF and return one row per run, sample and variant."""
    sample_sheet, records, genome, read_groups, known_variants = read_tables(
        spark,
        data_dir,
        "sample_sheet",
        "fastq_records",
        "genome_tiles",
        "read_groups",
        "known_variants",
    )
    return routes.reads_to_variants(
        sample_sheet,
        lambda: records,
        genome,
        read_groups,
        known_variants,
        new_temp_path(spark, "run"),
    )


def fastq_to_snp_indel_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process FASTQ into one VCF of SNPs and left-aligned indels, and return one row per run, sample and variant."""
    sample_sheet, records, *reference_tables = read_tables(
        spark,
        data_dir,
        "sample_sheet",
        "fastq_records",
        "genome_tiles",
        "read_groups",
        "known_variants",
    )
    return routes.reads_to_snps_and_indels(
        sample_sheet, lambda: records, *reference_tables, new_temp_path(spark, "run")
    )


def alignments_to_filtered_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from alignments to filtered VCF, with recalibration, and return one row per passing call."""
    alignments_df, read_groups, interval_lines, known_variants, genome = read_tables(
        spark,
        data_dir,
        "alignments",
        "read_groups",
        "interval_lists",
        "known_variants",
        "genome_tiles",
    )
    intervals = parse_intervals(interval_lines, KNOWN_INDELS_LIST)
    output_dir = new_temp_path(spark, "recalibrated-run")
    return routes.alignments_to_filtered_variants(
        alignments_df, read_groups, intervals, known_variants, genome, output_dir
    )


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the pending stages of all runs and return one row per run and bucket with its state before resuming.

    The data directory has a single alignments table, so it is also used as the output of completed stages.
    """
    manifest, stage_keys, alignments_df, *reference_tables = read_tables(
        spark,
        data_dir,
        "chunk_manifest",
        "stage_keys",
        "alignments",
        "read_groups",
        "known_variants",
        "genome_tiles",
    )
    return routes.resume_runs(
        manifest,
        stage_keys,
        alignments_df,
        *reference_tables,
        new_temp_path(spark, "resumed"),
        cleaned_earlier=alignments_df,
    )
