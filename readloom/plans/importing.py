"""Jobs that ingest raw text files into tables. Each writes its invalid records to a `quarantine` dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from readloom.functions.coordinates import chr_bucket
from readloom.sinks.output import replace, overwrite_table
from readloom.sources import fasta, fastq, intervals, sam, vcf
from readloom.workspace import materialize, run_concurrently


def _store_with_quarantine(
    valid_df: DataFrame,
    table_name: str,
    invalid_df: DataFrame,
    output_dir: str,
    *partition_by: str,
):
    stored_df, _ = run_concurrently(
        valid_df.sparkSession,
        lambda: overwrite_table(valid_df, f"{output_dir}/{table_name}", partition_by),
        lambda: replace(invalid_df, f"{output_dir}/quarantine"),
    )
    return stored_df


def import_fastq(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid FASTQ records to `reads` and return all records with their validation status."""
    records = materialize(fastq.with_status(fastq.parse_fastq(lines)))
    is_valid = col("status") == "ok"
    status_df = fastq.checked_reads(records)
    _store_with_quarantine(
        status_df.filter(is_valid).drop("status"),
        "reads",
        records.filter(~is_valid),
        output_dir,
    )
    return status_df


def import_fasta(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the reference genome's `tiles`, listing invalid and duplicate contigs in `quarantine`."""
    return _store_with_quarantine(
        fasta.parse_fasta(lines), "tiles", fasta.rejected_contigs(lines), output_dir
    )


def import_vcf(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the `alleles` of known variants."""
    return _store_with_quarantine(
        vcf.split_alleles(vcf.parse_vcf(lines)),
        "alleles",
        vcf.bad_vcf_lines(lines),
        output_dir,
    )


def import_sam(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return `alignments`, partitioned by chromosome bucket ('none' for rows without a bucket)."""
    records = sam.parse_sam(lines).withColumn(
        "chr_bucket", coalesce(chr_bucket(), lit("none"))
    )
    rebalanced_df = records.hint("rebalance", "chr_bucket")
    stored_df = _store_with_quarantine(
        rebalanced_df, "alignments", sam.bad_sam_lines(lines), output_dir, "chr_bucket"
    )
    return stored_df.drop("chr_bucket")


def import_intervals(lines: DataFrame, genome: DataFrame, output_dir: str) -> DataFrame:
    """Write the usable `intervals` and return every distinct line with its validation status."""
    status_df = materialize(intervals.check_intervals(lines, genome))
    is_usable = col("contig").isNotNull()
    _store_with_quarantine(
        status_df.filter(is_usable),
        "intervals",
        status_df.filter(~is_usable),
        output_dir,
    )
    return status_df
