"""Jobs that export stored data as SAM, VCF and FASTQ for external tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from readloom.functions.text import string_array_literal
from readloom.operators.alignments import recover_reads
from readloom.operators.calls import current_calls
from readloom.operators.known import SITE
from readloom.operators.ranking import collect_distinct_names
from readloom.sinks import sam, vcf
from readloom.sinks.fastq import fastq_text
from readloom.sinks.output import GZIP_TEXT, TEXT, JobOutput, replace
from readloom.workspace import materialize, run_concurrently


def export_sam(
    alignments: DataFrame, read_groups: DataFrame, genome: DataFrame, output_dir: str
) -> DataFrame:
    """Write each run's sorted `sam` text and return the lines; rows containing a SAM delimiter go to `rejected`."""
    output = JobOutput(output_dir, alignments)
    accepted = alignments.filter(~sam.has_sam_delimiter())
    run_concurrently(
        output.spark,
        lambda: output.write(
            "sam", sam.build_sam_text(accepted, output.runs, read_groups, genome), TEXT
        ),
        lambda: output.write("rejected", alignments.filter(sam.has_sam_delimiter())),
    )
    return accepted.select("aln_id", "run_name", sam.sam_line())


def export_cohort_vcf(calls: DataFrame, output_dir: str) -> DataFrame:
    """Write a multi-sample `vcf` of current calls at sites where any sample has a variant, and return its lines."""
    samples_col = string_array_literal(
        collect_distinct_names(calls, "sample_name")
    ).alias("samples")
    sites = vcf.gather_sites(
        current_calls(calls).select(*SITE, "sample_name", "gt", "dp"), vcf.BRIEF
    )
    lines = materialize(
        sites.filter("allele_count > 0")
        .select("*", samples_col)
        .select(*SITE, vcf.vcf_line(vcf.BRIEF))
    )
    replace(
        vcf.vcf_text(
            lines, calls.sparkSession.range(1).select(samples_col), lines, vcf.BRIEF
        ),
        f"{output_dir}/vcf",
        TEXT,
    )
    return lines


def export_fastq(alignments: DataFrame, output_dir: str) -> DataFrame:
    """Write each run's reads as gzipped `fastq`, partitioned into R1, R2 and unpaired, and return them.

    Both mates are written by the same task, so R1 and R2 part files with the same number list the same
    read names in the same order.
    """
    reads = materialize(recover_reads(alignments))
    records = reads.withColumns(
        {
            "reads": expr("if(has_mate, concat('R', mate), 'unpaired')"),
            "plus_line": lit("+"),
        }
    )
    text = records.sortWithinPartitions("run_name", "reads", "read_name").select(
        "run_name", "reads", fastq_text()
    )
    JobOutput(output_dir, alignments).write("fastq", text, GZIP_TEXT, ["reads"])
    return reads
