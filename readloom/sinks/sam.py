"""SAM text output, written like VCF output as a folder of ordered part files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

from readloom.functions.coordinates import contig_rank
from readloom.operators.alignments import UNKNOWN
from readloom.operators.genome import contig_lengths
from readloom.operators.ranking import explode_names, range_partition_and_sort
from readloom.sources.sam import NUMERIC_FIELDS, READ_GROUP_TAG, SAM_FIELDS

_TEXT_FIELDS = [name for name in SAM_FIELDS if name not in NUMERIC_FIELDS]


def has_sam_delimiter() -> Column:
    """Check whether any of a record's text fields contains a tab or a line break."""
    return concat_ws("", *_TEXT_FIELDS, "rg").rlike(r"[\t\r\n]")


def sam_line() -> Column:
    """Format a record as a SAM line."""
    exprs = {name: name for name in SAM_FIELDS} | {
        name: f"if({name} != '', {name}, '*')" for name in _TEXT_FIELDS
    }
    exprs["mate_contig"] = (
        "if(mate_contig != '', if(mate_contig = contig, '=', mate_contig), '*')"
    )
    return expr(
        f"concat_ws('\\t', {', '.join(exprs.values())}, concat('{READ_GROUP_TAG}', rg)) AS sam_line"
    )


def _build_header(read_groups: DataFrame, genome: DataFrame) -> DataFrame:
    hd_line = genome.sparkSession.sql(
        "SELECT 0 AS section, '@HD\\tVN:1.6\\tSO:coordinate' AS sam_line"
    )
    sq_lines = contig_lengths(genome).selectExpr(
        "1 AS section",
        "contig",
        "concat('@SQ\\tSN:', contig, '\\tLN:', contig_length) AS sam_line",
    )
    rg_lines = read_groups.selectExpr(
        "2 AS section",
        f"concat_ws('\\t', '@RG', 'ID:' || rg, 'SM:' || nvl(sample_name, '{UNKNOWN}'), 'LB:' || library_name,"
        " 'PL:' || platform) AS sam_line",
        "rg AS group_name",
    )
    return hd_line.unionByName(sq_lines, allowMissingColumns=True).unionByName(
        rg_lines, allowMissingColumns=True
    )


def build_sam_text(
    alignments: DataFrame,
    runs: Sequence[str],
    read_groups: DataFrame,
    genome: DataFrame,
) -> DataFrame:
    """Build each run's header and coordinate-sorted records. Records without a contig sort last."""
    records = alignments.select(
        "run_name", lit(3).alias("section"), "contig", "pos", "aln_id", sam_line()
    )
    headers = _build_header(read_groups, genome).withColumn(
        "run_name", explode_names(runs)
    )
    sort_keys = [
        "run_name",
        "section",
        contig_rank(),
        "contig",
        "pos",
        "aln_id",
        "group_name",
    ]
    return range_partition_and_sort(
        records.unionByName(headers, allowMissingColumns=True), sort_keys
    ).select("run_name", "sam_line")
