"""Interval lists with lines of the form `contig:start-end`, `contig:position`, `contig:start-` or `contig`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from readloom.functions.coordinates import MAX_POSITION
from readloom.functions.text import NUMBER_PATTERN, matches, trim_whitespace
from readloom.operators.genome import contig_lengths
from readloom.workspace import broadcast_if_small

CAPTURE_LIST = "capture"
KNOWN_INDELS_LIST = "known_indels"
REQUESTS_LIST = "requests"

_INTERVAL = f"[A-Za-z0-9_.]+(?::{NUMBER_PATTERN}(?:-(?:{NUMBER_PATTERN})?)?)?"


def read_interval_lists(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the lines of interval files, using the file name up to the first dot as `list_name`."""
    return spark.read.text(paths).selectExpr(
        "substring_index(_metadata.file_name, '.', 1) AS list_name",
        "value AS line_text",
    )


def _parse_bounds(lines: DataFrame) -> DataFrame:
    """Parse the bounds of trimmed lines and flag the lines that are valid intervals."""
    bounds_sql = "split_part(line_text, ':', 2)"
    return (
        lines.selectExpr(
            "*",
            "split_part(line_text, ':', 1) AS contig",
            f"nvl(try_cast(nullif(split_part({bounds_sql}, '-', 1), '') AS INT), 1) AS start_pos",
            f"try_cast(nullif(split_part({bounds_sql}, '-', -1), '') AS INT) AS written_end",
        )
        .withColumn("end_pos", coalesce("written_end", lit(MAX_POSITION)))
        .withColumn(
            "is_interval",
            matches("line_text", _INTERVAL) & F.expr("start_pos BETWEEN 1 AND end_pos"),
        )
    )


def parse_intervals(lines: DataFrame, list_name: str | None = None) -> DataFrame:
    """Return valid interval lines, trimmed, with `contig`, `start_pos` and `end_pos`, optionally for one list."""
    selected_df = (
        lines if list_name is None else lines.filter(col("list_name") == list_name)
    )
    parsed_df = _parse_bounds(
        selected_df.withColumn("line_text", trim_whitespace("line_text"))
    )
    return parsed_df.filter("is_interval").drop("written_end", "is_interval")


def check_intervals(lines: DataFrame, genome: DataFrame) -> DataFrame:
    """Validate distinct lines against the genome, adding `status` and, if usable, bounds clipped to the contig."""
    distinct_lines = (
        lines.withColumn("line_text", trim_whitespace("line_text"))
        .filter("line_text != '' AND NOT startswith(line_text, '#')")
        .groupBy("list_name", "line_text")
        .agg(count("*").alias("n_rows"))
    )
    status_sql = """CASE WHEN NOT is_interval THEN 'malformed' WHEN contig_length IS NULL THEN 'unknown_contig'
        WHEN start_pos > contig_length THEN 'outside' WHEN written_end > contig_length THEN 'clipped' ELSE 'ok' END"""
    bound_exprs = {
        "contig": "contig",
        "start_pos": "start_pos",
        "end_pos": "int(least(end_pos, contig_length))",
    }
    return (
        _parse_bounds(distinct_lines)
        .join(broadcast_if_small(contig_lengths(genome)), "contig", "left")
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *distinct_lines.columns,
            "status",
            *(
                f"if(status IN ('ok', 'clipped'), {expr}, NULL) AS {name}"
                for name, expr in bound_exprs.items()
            ),
        )
    )
