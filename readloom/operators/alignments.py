"""Filter, tag, pair and summarise alignment records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    reverse,
    struct,
    upper,
    when,
)

from readloom.functions import cigar, flags
from readloom.functions.coordinates import (
    MAX_POSITION,
    REGION_WIDTH,
    overlapping_bins,
    chr_bucket,
    is_valid_position,
    region_index,
    overlap_length,
)
from readloom.functions.sequences import QUALITY_OFFSET, reverse_complement, upper_ascii
from readloom.functions.text import matches, zero_pad
from readloom.operators.genome import (
    NO_BASE,
    split_segments_by_window,
    explode_mismatches,
    build_genome_windows,
    slice_read_bytes,
    with_genome_bases,
)
from readloom.operators.intervals import ANY_RANGES, bin_width, join_overlapping
from readloom.workspace import broadcast_if_small, broadcast_table_if_small

# Runs are aligned independently, so aln_id is only guaranteed to be unique within a run.
ALIGNMENT_KEY = ["aln_id", "run_name"]
UNKNOWN = "unknown"
CONFIDENT_MAPQ = 10
# Skip predicate pushdown when requests span more contigs than this, since it would prune little data.
MAX_PUSHED_CONTIGS = 100


def is_placed() -> Column:
    """Check that the row is mapped to a valid position and has a well-formed, reference-consuming CIGAR."""
    has_position = (
        flags.has_none(flags.UNMAPPED)
        & col("contig").isNotNull()
        & is_valid_position(col("pos"))
    )
    return (
        has_position
        & col("cigar").isNotNull()
        & cigar.is_well_formed()
        & cigar.uses(cigar.REF_CONSUMING_OPS)
    )


def has_valid_bases() -> Column:
    """Check that `seq` and `qual` match the CIGAR's read length and that all quality characters are printable."""
    lengths_match = (length("seq") == octet_length("qual")) & (
        octet_length("qual") == cigar.total_length(cigar.READ_CONSUMING_OPS)
    )
    return lengths_match & matches("qual", "[!-~]*")


def end_pos() -> Column:
    """Return the inclusive end position of a placed alignment on the reference."""
    return col("pos") + cigar.total_length(cigar.REF_CONSUMING_OPS) - 1


def filter_placed(alignments: DataFrame) -> DataFrame:
    """Keep placed alignments and add `end_pos`."""
    return alignments.filter(is_placed()).withColumn("end_pos", end_pos())


def filter_mapped_with_bucket(alignments: DataFrame) -> DataFrame:
    """Keep alignments mapped to a chromosome and add `chr_bucket`."""
    bucketed = alignments.filter(flags.has_none(flags.UNMAPPED)).withColumn(
        "chr_bucket", chr_bucket()
    )
    return bucketed.filter(col("chr_bucket").isNotNull())


def filter_by_regions(
    alignments: DataFrame, regions: Sequence[tuple[str, int, int]]
) -> DataFrame:
    """Keep placed alignments overlapping any of a few (contig, start, end) ranges, with pushdown on contig and pos."""
    pushdown_filters = [
        (col("contig") == contig) & (col("pos") <= end) for contig, _, end in regions
    ]
    overlap_filters = [
        condition & (col("end_pos") >= start)
        for condition, (_, start, _) in zip(pushdown_filters, regions)
    ]
    return filter_placed(
        alignments.filter(reduce(or_, pushdown_filters, lit(False)))
    ).filter(reduce(or_, overlap_filters, lit(False)))


def filter_by_region(
    alignments: DataFrame, contig: str, start: int = 1, end: int = MAX_POSITION
) -> DataFrame:
    """Keep placed alignments that overlap a single range."""
    return filter_by_regions(alignments, [(contig, start, end)])


def with_read_group(alignments: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Add the read group's sample_name, library_name and platform; missing names default to 'unknown'."""
    tagged = alignments.join(broadcast_table_if_small(read_groups), "rg", "left")
    return tagged.fillna(UNKNOWN, ["sample_name", "library_name"])


def aligned_segments(alignments: DataFrame) -> DataFrame:
    """Explode placed alignments into one segment (ref_start, read_offset, length) per M, = or X operation."""
    return (
        alignments.select("*", inline(cigar.operations(cigar.ALIGNED_OPS)))
        .withColumn("ref_start", col("pos") + col("ref_offset"))
        .drop("op", "previous_op", "ref_offset")
    )


def gap_operations(alignments: DataFrame) -> DataFrame:
    """Explode placed alignments into one row per I or D operation; `anchor_pos` is the preceding position."""
    gaps = alignments.filter(cigar.uses(cigar.INDEL_OPS)).select(
        "*", inline(cigar.operations(cigar.INDEL_OPS))
    )
    return gaps.withColumn("anchor_pos", col("pos") + col("ref_offset") - 1)


def aligned_blocks(alignments: DataFrame) -> DataFrame:
    """Return each placed alignment's blocks in read and reference coordinates, with its unclipped start and end."""
    blocks = filter_placed(alignments).select(
        "aln_id",
        "contig",
        "pos",
        (col("pos") - cigar.leading_clip_length()).alias("unclipped_start"),
        (col("end_pos") + cigar.trailing_clip_length()).alias("unclipped_end"),
        posexplode(cigar.operations(cigar.ALIGNED_OPS)).alias("index", "block"),
    )
    return blocks.selectExpr(
        "aln_id",
        "index + 1 AS block_no",
        "contig",
        "int(pos + block.ref_offset) AS ref_start",
        "int(pos + block.ref_offset + block.length - 1) AS ref_end",
        "int(block.read_offset + 1) AS read_start",
        "int(unclipped_start) AS unclipped_start",
        "int(unclipped_end) AS unclipped_end",
    )


def join_segments_to_genome(segments: DataFrame, windows: DataFrame) -> DataFrame:
    """Split segments by window and add `bases`, `quals` and `genome_bases`. Rows must pass `has_valid_bases`."""
    read_columns = {
        "bases": slice_read_bytes(upper_ascii("seq")),
        "quals": slice_read_bytes(col("qual")),
    }
    return with_genome_bases(
        split_segments_by_window(segments).withColumns(read_columns), windows
    )


def mismatch_quality() -> Column:
    """Return the base quality for a row of `explode_mismatches`, or 0 if the row does not represent a base."""
    return expr(f"if(place = 0, 0, ascii(substr(quals, place, 1)) - {QUALITY_OFFSET})")


def count_mismatches(alignments: DataFrame, genome: DataFrame) -> DataFrame:
    """Compute compared bases, mismatches and edit distance per valid alignment. Only A, C, G and T are compared."""
    valid_alignments = (
        filter_placed(alignments)
        .filter(has_valid_bases())
        .withColumn("gap_length", cigar.total_length(cigar.INDEL_OPS))
    )
    # Mask non-ACGT reference bases so that every position excluded from the comparison shows up as a difference.
    masked_bases = expr(
        f"binary(regexp_replace(string(window_bases), '[^ACGT]', '{NO_BASE}'))"
    )
    windows = build_genome_windows(genome).withColumn("window_bases", masked_bases)
    is_mismatch = expr(
        "place > 0 AND contains('ACGT', substr(bases, place, 1)) AND contains('ACGT', substr(genome_bases, place, 1))"
    )
    counts = (
        explode_mismatches(
            join_segments_to_genome(aligned_segments(valid_alignments), windows)
        )
        .groupBy(*ALIGNMENT_KEY, "gap_length")
        .agg(
            (expr("sum(if(place = 0, length, -1))") + count_if(is_mismatch))
            .cast("int")
            .alias("n_compared"),
            count_if(is_mismatch).cast("int").alias("n_mismatch"),
            F.sum(when(is_mismatch, mismatch_quality())).alias("mismatch_quality"),
        )
    )
    without_aligned_bases = filter_placed(
        alignments.filter(~cigar.uses(cigar.ALIGNED_OPS))
    ).filter(has_valid_bases())
    without_aligned_bases = without_aligned_bases.select(
        *ALIGNMENT_KEY, cigar.total_length(cigar.INDEL_OPS).alias("gap_length")
    )
    counts = counts.unionByName(without_aligned_bases, allowMissingColumns=True).fillna(
        0
    )
    return counts.selectExpr(
        "* EXCEPT (gap_length)", "n_mismatch + gap_length AS edit_distance"
    )


def read_pairs(alignments: DataFrame, *columns: str) -> DataFrame:
    """Pair placed primary alignments by library and read name, dropping reads that lack a mate.

    The `first` and `second` structs hold the key and `columns` of each mate's alignment with the lowest aln_id.
    """
    mates = alignments.select(
        "library_name",
        "read_name",
        flags.mate_number().alias("mate"),
        struct(*ALIGNMENT_KEY, *columns).alias("row"),
    )
    return (
        mates.groupBy("library_name", "read_name")
        .agg(
            expr("min(if(mate = 1, row, NULL)) AS first"),
            expr("min(if(mate = 2, row, NULL)) AS second"),
        )
        .dropna()
    )


def filter_placed_primary(alignments: DataFrame) -> DataFrame:
    """Keep placed alignments that are neither secondary nor supplementary."""
    return filter_placed(alignments.filter(flags.has_none(flags.NOT_PRIMARY)))


def _fragment_length() -> Column:
    return (
        greatest("first.end_pos", "second.end_pos")
        - least("first.pos", "second.pos")
        + 1
    )


def mate_fields(tagged: DataFrame) -> DataFrame:
    """Recompute the mate fields of both reads in each pair from their current positions, and flag changed rows."""
    pairs = read_pairs(
        filter_placed_primary(tagged),
        "contig",
        "pos",
        "end_pos",
        "mate_contig",
        "mate_pos",
        "tlen",
    )
    sign = expr(
        "CASE WHEN first.contig != second.contig THEN 0 WHEN first.pos <= second.pos THEN 1 ELSE -1 END"
    )
    mates = pairs.withColumn(
        "tlen", (sign * _fragment_length()).cast("int")
    ).selectExpr(
        "stack(2, first, second, tlen, second, first, -tlen) AS (own, other, tlen)"
    )
    return mates.selectExpr(
        "own.aln_id",
        "own.run_name",
        "own.pos",
        "other.contig AS mate_contig",
        "other.pos AS mate_pos",
        "tlen",
        "NOT (own.mate_contig <=> other.contig AND own.mate_pos <=> other.pos AND own.tlen <=> tlen) AS is_changed",
    )


def repair_mates(tagged: DataFrame) -> DataFrame:
    """Update paired alignments with the values from `mate_fields`, leaving all other rows unchanged."""
    fields = ["mate_contig", "mate_pos", "tlen"]
    updates = (
        mate_fields(tagged)
        .filter("is_changed")
        .select(*ALIGNMENT_KEY, struct(*fields).alias("_mate"))
    )
    repaired = {name: coalesce(f"_mate.{name}", name) for name in fields}
    return (
        tagged.join(broadcast_if_small(updates), ALIGNMENT_KEY, "left")
        .withColumns(repaired)
        .drop("_mate")
    )


def inward_pair_sizes(tagged: DataFrame, min_mapq: int = CONFIDENT_MAPQ) -> DataFrame:
    """Return library_name and fragment `size` for confidently mapped pairs on opposite strands of the same contig."""
    primary_alignments = filter_placed_primary(tagged).withColumn(
        "is_reverse", flags.has(flags.REVERSE)
    )
    return (
        read_pairs(primary_alignments, "contig", "pos", "end_pos", "is_reverse", "mapq")
        .filter(
            "first.contig = second.contig AND first.is_reverse != second.is_reverse"
        )
        .filter(least("first.mapq", "second.mapq") >= min_mapq)
        .select("library_name", _fragment_length().alias("size"))
    )


def summarise_lanes(alignments: DataFrame) -> DataFrame:
    """Compute flagstat-style counts (primary, mapped, properly paired, etc.) per run and read group."""
    is_primary = flags.has_none(flags.NOT_PRIMARY)
    is_mapped = flags.has_none(flags.NOT_PRIMARY | flags.UNMAPPED)
    both_mapped = (
        is_mapped & flags.has(flags.PAIRED) & flags.has_none(flags.MATE_UNMAPPED)
    )
    conditions = {
        "n_secondary": flags.has(flags.SECONDARY),
        "n_supplementary": flags.has(flags.SUPPLEMENTARY),
        "n_primary": is_primary,
        "n_failed": is_primary & flags.has(flags.QC_FAIL),
        "n_mapped": is_mapped,
        "n_mapq10": is_mapped & (col("mapq") >= CONFIDENT_MAPQ),
        "n_proper": is_mapped & flags.has(flags.PAIRED | flags.PROPER_PAIR),
        "n_singletons": is_mapped & flags.has(flags.PAIRED | flags.MATE_UNMAPPED),
        "n_mate_elsewhere": both_mapped & (col("contig") != col("mate_contig")),
    }
    return (
        alignments.fillna(UNKNOWN, ["rg"])
        .groupBy("run_name", "rg")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def query_intervals(alignments: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per placed alignment and distinct requested interval that it overlaps.

    The requests' per-contig bounds filter the scan, and alignments are binned only at the widths the requests use.
    """
    intervals = requests.selectExpr(
        "line_text AS request_text", "contig", "start_pos AS first", "end_pos AS last"
    )
    extent_aggs = (
        F.min("first"),
        F.max("last"),
        collect_set(bin_width(col("first"), col("last"))),
    )
    extents = sorted(
        intervals.groupBy("contig")
        .agg(*extent_aggs)
        .limit(MAX_PUSHED_CONTIGS + 1)
        .collect()
    )
    candidates = filter_placed(alignments)
    widths = ANY_RANGES
    if len(extents) <= MAX_PUSHED_CONTIGS:
        candidates = filter_by_regions(alignments, [extent[:3] for extent in extents])
        widths = sorted({width for extent in extents for width in extent[3]}) or widths
    return join_overlapping(
        candidates,
        ("pos", "end_pos"),
        intervals.distinct(),
        ("first", "last"),
        widths=widths,
    ).select(
        "request_text",
        *ALIGNMENT_KEY,
        overlap_length("pos", "end_pos", "first", "last")
        .cast("int")
        .alias("overlap_bases"),
        expr("pos >= first AND end_pos <= last AS is_contained"),
    )


def with_regions(alignments: DataFrame) -> DataFrame:
    """Explode placed alignments into one row per overlapping `region_no`."""
    regions = overlapping_bins(col("pos"), col("end_pos"), REGION_WIDTH).cast(
        "array<int>"
    )
    return filter_placed(alignments).withColumn("region_no", explode(regions))


def summarise_regions(region_alignments: DataFrame) -> DataFrame:
    """Compute bounds and read counts per region from `with_regions` output; a contig's last region is open-ended."""
    region = col("region_no")
    counts = region_alignments.groupBy("run_name", "contig", "region_no").agg(
        count("*").alias("n_reads"),
        count_if(region_index(col("pos")) == region).alias("n_starting"),
    )
    last_region = F.max(region).over(Window.partitionBy("run_name", "contig"))
    return counts.select(
        "run_name",
        "contig",
        zero_pad(region).alias("region_no"),
        (region * REGION_WIDTH + 1).alias("start_pos"),
        when(region < last_region, (region + 1) * REGION_WIDTH).alias("end_pos"),
        "n_reads",
        "n_starting",
    )


def recover_reads(alignments: DataFrame) -> DataFrame:
    """Reconstruct each read in its original sequencing orientation from its primary record with the lowest aln_id."""
    is_complete = (length("seq") > 0) & (length("seq") == length("qual"))
    primary_alignments = alignments.filter(
        flags.has_none(flags.NOT_PRIMARY) & is_complete
    ).select(
        "run_name",
        "read_name",
        flags.mate_number().alias("mate"),
        expr("struct(aln_id, flag, seq, qual) AS row"),
    )
    reads = (
        primary_alignments.groupBy("run_name", "read_name")
        .agg(
            array(
                *(expr(f"min(if(mate = {mate}, row, NULL))") for mate in range(3))
            ).alias("mates")
        )
        .selectExpr("*", "posexplode(mates) AS (mate, row)")
        .filter("row IS NOT NULL")
        .select("*", "row.*")
    )
    is_reverse = flags.has(flags.REVERSE)
    return reads.select(
        "run_name",
        "read_name",
        "mate",
        expr(
            "concat('@', read_name, if(mate = 0, '', concat('/', mate))) AS header_line"
        ),
        when(is_reverse, reverse_complement(upper("seq")))
        .otherwise(upper("seq"))
        .alias("seq"),
        when(is_reverse, reverse("qual")).otherwise(col("qual")).alias("qual"),
        expr("mate > 0 AND mates[1] IS NOT NULL AND mates[2] IS NOT NULL AS has_mate"),
    )
