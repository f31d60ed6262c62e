"""Base alignment quality (BAQ): suppress false SNP calls from bases misaligned around an undetected indel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    overlay,
    struct,
)

from readloom.functions import cigar
from readloom.functions.evaluation import evaluate_once
from readloom.functions.misalignment import cap_by_alignment_quality
from readloom.functions.sequences import upper_ascii
from readloom.operators.alignments import has_valid_bases, is_placed
from readloom.operators.genome import (
    build_genome_windows,
    reads_with_genome_slice,
    single_interval_array,
)

# Alternative alignments are considered up to this many bases on either side of the read's own alignment.
MARGIN = 7
# Number of reference bases kept at each end of a deletion. No alignment in the band gets near the bases in between.
DELETION_EDGE = 2 * MARGIN


def _with_band(reads: DataFrame) -> DataFrame:
    """Add each read's reference intervals (`_stretches`) and the band positions of its aligned blocks (`_blocks`).

    The reference is spliced to match the read: skipped regions and the interior of long deletions are excluded.
    """
    edge = f"if(gap.op = 'D', {DELETION_EDGE}, 0)"
    is_internal = "gap.ref_offset BETWEEN _aligned[0].ref_offset AND element_at(_aligned, -1).ref_offset"
    excluded_intervals = f"""transform(filter(_gaps, gap -> gap.length > 2 * {edge} AND {is_internal}),
        gap -> struct(gap.ref_offset + {edge} AS first, gap.length - 2 * {edge} AS length))"""
    diagonals = """transform(_aligned, block -> aggregate(_cuts, block.ref_offset - block.read_offset + _lead,
        (diagonal, cut) -> diagonal - if(cut.first < block.ref_offset, cut.length, 0)))"""
    band_start = f"(array_min(_diagonals) - {MARGIN})"
    band_stop = f"aggregate(_cuts, array_max(_diagonals) + {MARGIN} + _size, (total, cut) -> total + cut.length)"
    intervals = f"""zip_with(array({band_start}) || transform(_cuts, cut -> cut.first + cut.length),
        _cuts.first || array({band_stop}), (first, stop) -> struct(pos + first AS ref_start, stop - first AS length))"""
    blocks = f"""zip_with(_aligned, _diagonals, (block, diagonal) ->
        struct(block.read_offset - _lead AS read_offset, block.length, diagonal - {band_start} AS column))"""
    left_clip = cigar.leading_clip_length("S").cast("int")
    cigar_cols = {
        "_aligned": cigar.operations(cigar.ALIGNED_OPS),
        "_gaps": cigar.operations("DN"),
        "_lead": left_clip,
    }
    length = (F.length("qual") - left_clip - cigar.trailing_clip_length("S")).cast(
        "int"
    )
    return (
        reads.select("*", evaluate_once(**cigar_cols, _size=length))
        .select("*", evaluate_once(_cuts=excluded_intervals))
        .select("*", evaluate_once(_diagonals=diagonals))
        .select(
            *reads.columns,
            "_lead",
            "_size",
            evaluate_once(_stretches=intervals, _blocks=blocks),
        )
    )


def _with_gapless_band(reads: DataFrame) -> DataFrame:
    """Fast path of `_with_band` for the common case of a single M operation, which needs no array traversal."""
    length = octet_length("qual")
    block = struct(
        expr("0L AS read_offset"),
        length.cast("bigint").alias("length"),
        expr(f"{MARGIN}L AS column"),
    )
    intervals = single_interval_array(
        col("pos") - MARGIN, length.cast("bigint") + 2 * MARGIN
    )
    return reads.withColumns(
        {
            "_lead": lit(0),
            "_size": length,
            "_stretches": intervals,
            "_blocks": array(block),
        }
    )


def apply_baq(alignments: DataFrame, genome: DataFrame) -> DataFrame:
    """Return all alignments with each aligned base's quality capped at its BAQ, and add `n_lowered`.

    BAQ is computed for every valid alignment, regardless of gaps and skips. Clipped and inserted bases are unchanged.
    """
    is_eligible = coalesce(
        is_placed() & has_valid_bases() & cigar.uses(cigar.ALIGNED_OPS), lit(False)
    )
    seq, qual = (expr(f"substr({name}, _lead + 1, _size)") for name in ("seq", "qual"))
    capped = cap_by_alignment_quality(
        upper_ascii(seq), qual, col("genome_slice"), col("_blocks")
    )
    gapless = _with_gapless_band(alignments.filter(cigar.is_gapless() & is_eligible))
    banded = gapless.unionByName(
        _with_band(alignments.filter(~cigar.is_gapless() & is_eligible))
    )
    adjusted = (
        reads_with_genome_slice(banded, build_genome_windows(genome), col("_stretches"))
        .withColumn("_capped", capped)
        .withColumn("qual", overlay("qual", "_capped.qual", expr("_lead + 1")))
    )
    unchanged = alignments.filter(~is_eligible).withColumn("n_lowered", lit(0))
    return adjusted.select(*alignments.columns, "_capped.n_lowered").unionByName(
        unchanged
    )
