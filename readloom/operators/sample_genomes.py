"""Build each sample's consensus sequence by applying its variants to the reference genome, block by block.

Each edit is exploded into one row per block it overlaps. A block's offset in the consensus comes from a running sum of
per-block length changes, so no task has to hold a whole contig's sequence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    sort_array,
    when,
)

from readloom.functions.coordinates import bin_index, overlapping_bins
from readloom.functions.evaluation import evaluate_once
from readloom.functions.text import matches
from readloom.operators.genome import (
    NO_BASE,
    contig_lengths,
    build_genome_windows,
    single_interval_array,
    with_genome_slice,
)
from readloom.operators.known import PLAIN_ALLELE, SITE
from readloom.operators.ranking import explode_names

LINE_WIDTH = 60
# A multiple of the tile width.
BLOCK_WIDTH = 15_000

_SAMPLE_CONTIG_KEY = ["sample_name", "contig"]


def _explode_into_blocks(edits: DataFrame, block: int) -> DataFrame:
    end_pos = expr("bigint(pos) + length(ref_allele) - 1")
    return edits.select(
        "*",
        end_pos.alias("last"),
        explode(overlapping_bins(col("pos"), end_pos, block)).alias("window_no"),
    )


def validate_edits(
    calls: DataFrame, genome: DataFrame, block: int = BLOCK_WIDTH
) -> DataFrame:
    """Annotate stored calls (one per sample and site) with a rejection `reason`, or null if they can be applied.

    The reasons are 'not_plain' (non-sequence alleles), 'reference_mismatch', and 'overlap' (overlaps an earlier edit
    that passes the first two checks).
    """
    calls = calls.select("call_id", "sample_name", *SITE)
    has_sequence_alleles = matches("ref_allele", PLAIN_ALLELE) & matches(
        "alt_allele", PLAIN_ALLELE
    )
    ref_interval = single_interval_array(col("pos"), length("ref_allele"))
    calls_with_ref = with_genome_slice(
        calls.filter(has_sequence_alleles), build_genome_windows(genome), ref_interval
    )
    edit_window = Window.partitionBy(*_SAMPLE_CONTIG_KEY, "window_no").orderBy(
        "pos", "call_id", "ref_allele", "alt_allele"
    )
    matches_ref = col("genome_slice") == col("ref_allele")
    max_prev_end = F.max(when(matches_ref, col("last"))).over(
        edit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reason = when(~matches_ref, "reference_mismatch").when(
        max_prev_end >= col("pos"), "overlap"
    )
    validated = _explode_into_blocks(calls_with_ref, block).withColumn("reason", reason)
    validated = validated.filter(
        col("window_no") == bin_index(col("pos"), block)
    ).select(*calls.columns, "reason")
    return validated.unionByName(
        calls.filter(~has_sequence_alleles).withColumn("reason", lit("not_plain"))
    )


def _apply_edits_to_blocks(
    edits: DataFrame, genome: DataFrame, samples: Sequence[str], block: int
) -> DataFrame:
    """Return the edited `bases` and their 0-based consensus `offset` for each sample, contig and block."""
    block_start = f"(window_no * {block} + 1)"
    # The alternate allele goes in the block where the edit starts; later blocks only drop the overlapped bases.
    change_sql = f"""struct(int(greatest(pos, {block_start}) - {block_start} + 1) AS place,
        int(least(last, {block_start} + {block - 1}) - greatest(pos, {block_start}) + 1) AS n_old,
        if(pos >= {block_start}, alt_allele, '') AS new)"""
    changes = (
        _explode_into_blocks(edits, block)
        .withColumn("change", expr(change_sql))
        .groupBy(*_SAMPLE_CONTIG_KEY, "window_no")
        .agg(
            sort_array(collect_list("change"), asc=False).alias("changes"),
            expr("sum(length(change.new) - change.n_old) AS growth"),
        )
    )
    block_numbers = explode(
        overlapping_bins(lit(1), col("contig_length"), block)
    ).alias("window_no")
    blocks = (
        contig_lengths(genome)
        .select("*", block_numbers)
        .withColumn("sample_name", explode_names(samples))
    )
    preceding_blocks = (
        Window.partitionBy(*_SAMPLE_CONTIG_KEY)
        .orderBy("window_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = col("window_no") * block + coalesce(
        F.sum("growth").over(preceding_blocks), lit(0)
    )
    block_length = f"int(least({block}, contig_length - window_no * {block}))"
    ref_bases = f"rpad(translate(nvl(string(window_bases), ''), '{NO_BASE}', 'N'), {block_length}, 'N')"
    edited_bases = f"aggregate(nvl(changes, array()), {ref_bases}, (text, c) -> overlay(text, c.new, c.place, c.n_old))"
    return (
        blocks.join(changes.drop("changes"), [*_SAMPLE_CONTIG_KEY, "window_no"], "left")
        .withColumn("offset", offset)
        .join(changes.drop("growth"), [*_SAMPLE_CONTIG_KEY, "window_no"], "left")
        .join(build_genome_windows(genome, block), ["contig", "window_no"], "left")
        .select(
            *_SAMPLE_CONTIG_KEY,
            "offset",
            evaluate_once(bases=f"binary({edited_bases})"),
        )
    )


def build_consensus_lines(
    edits: DataFrame,
    genome: DataFrame,
    samples: Sequence[str],
    block: int = BLOCK_WIDTH,
) -> DataFrame:
    """Apply non-overlapping edits and return each sample's contigs as numbered lines, with N for missing bases."""
    fragment_start = f"greatest(line_no * {LINE_WIDTH}, offset)"
    fragment = f"string(substr(bases, int({fragment_start} - offset + 1), int((line_no + 1) * {LINE_WIDTH} - {fragment_start})))"
    line_numbers = overlapping_bins(
        col("offset") + 1, col("offset") + length("bases"), LINE_WIDTH
    )
    return (
        _apply_edits_to_blocks(edits, genome, samples, block)
        .filter("length(bases) > 0")
        .withColumn("line_no", explode(line_numbers))
        .selectExpr(
            *_SAMPLE_CONTIG_KEY,
            "line_no",
            f"struct(offset, {fragment} AS text) AS part",
        )
        .groupBy(*_SAMPLE_CONTIG_KEY, "line_no")
        .agg(array_join(sort_array(collect_list("part"))["text"], "").alias("seq"))
    )
