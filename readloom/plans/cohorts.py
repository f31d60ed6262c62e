"""Cohort-level jobs: joint genotyping, lane identity verification and per-sample consensus genomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from readloom.functions import cigar
from readloom.functions.coordinates import contig_rank
from readloom.functions.text import string_array_literal
from readloom.operators.alignments import with_read_group
from readloom.operators.calls import current_calls, filter_final_variants
from readloom.operators.cohort import compare_lanes, doubtful_lanes, genotype_jointly
from readloom.operators.duplicates import find_survivors, mark_duplicates
from readloom.operators.filters import PASS, Thresholds, flag_failed_filters
from readloom.operators.genome import contig_lengths
from readloom.operators.genotypes import CALL_CONFIDENCE
from readloom.operators.known import SITE
from readloom.operators.ranking import collect_distinct_names, range_partition_and_sort
from readloom.operators.sample_genomes import build_consensus_lines, validate_edits
from readloom.sinks import vcf
from readloom.sinks.output import TEXT, TSV_WITH_HEADER, replace, overwrite_table
from readloom.workspace import materialize_as_parquet, run_concurrently


def genotype_cohort(
    tagged_reads: DataFrame,
    genome: DataFrame,
    output_dir: str,
    min_confidence: float = CALL_CONFIDENCE,
) -> DataFrame:
    """Jointly genotype all samples across their runs, excluding duplicates and reads with invalid CIGARs.

    Writes and returns the `genotypes` table, which can be read as calls, and exports it as a single `vcf`.
    """
    samples, survivors = run_concurrently(
        tagged_reads.sparkSession,
        lambda: collect_distinct_names(tagged_reads, "sample_name"),
        lambda: find_survivors(tagged_reads),
    )
    reads = mark_duplicates(tagged_reads, survivors).filter(
        cigar.rejection_reason().isNull()
    )
    genotypes = overwrite_table(
        genotype_jointly(reads, genome, samples, min_confidence),
        f"{output_dir}/genotypes",
    )
    samples_col = string_array_literal(samples).alias("samples")
    lines = (
        vcf.gather_sites(genotypes, vcf.COMPLETE)
        .select("*", samples_col)
        .select(*SITE, vcf.vcf_line(vcf.COMPLETE))
    )
    text = vcf.vcf_text(
        lines,
        tagged_reads.sparkSession.range(1).select(samples_col),
        contig_lengths(genome),
        vcf.COMPLETE,
    )
    replace(text, f"{output_dir}/vcf", TEXT)
    return genotypes


def verify_lane_identity(
    alignments: DataFrame,
    read_groups: DataFrame,
    known_sites: DataFrame,
    genome: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write and return lane-to-sample `comparisons`, and report `doubtful_lanes`, even those not in `read_groups`."""
    comparisons = overwrite_table(
        compare_lanes(with_read_group(alignments, read_groups), known_sites, genome),
        f"{output_dir}/comparisons",
    )
    rg_names = (
        alignments.select("rg").union(read_groups.select("rg")).dropna().distinct()
    )
    report = doubtful_lanes(
        comparisons, with_read_group(rg_names, read_groups).select("rg", "sample_name")
    )
    replace(
        range_partition_and_sort(report, ["rg"]),
        f"{output_dir}/doubtful_lanes",
        TSV_WITH_HEADER,
    )
    return comparisons


def build_genomes(
    calls: DataFrame,
    genome: DataFrame,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Apply each sample's current, passing calls to the reference, ignoring zygosity, and return the consensus lines.

    Writes each sample's `fasta`, and writes the passing calls that were rejected to `not_applied` with their reason.
    """
    join_keys = ["run_name", "sample_name", *SITE]
    passing_calls = flag_failed_filters(
        filter_final_variants(calls), thresholds
    ).filter(col("filter_status") == PASS)
    current_passing = materialize_as_parquet(
        passing_calls.join(
            current_calls(calls).select(*join_keys), join_keys, "left_semi"
        ).select("call_id", *join_keys)
    )
    edits = materialize_as_parquet(validate_edits(current_passing, genome))
    lines = materialize_as_parquet(
        build_consensus_lines(
            edits.filter("reason IS NULL"),
            genome,
            collect_distinct_names(calls, "sample_name"),
        )
    )
    sorted_lines = range_partition_and_sort(
        lines, ["sample_name", contig_rank(), "contig", "line_no"]
    )
    text = sorted_lines.selectExpr(
        "sample_name", r"if(line_no = 0, concat('>', contig, '\n', seq), seq)"
    )
    run_concurrently(
        calls.sparkSession,
        lambda: replace(text, f"{output_dir}/fasta", TEXT, ["sample_name"]),
        lambda: replace(
            edits.filter("reason IS NOT NULL"), f"{output_dir}/not_applied"
        ),
    )
    return lines
