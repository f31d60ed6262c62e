"""Operations on reference genome tiles, and reference base lookups for read segments.

The genome is never assumed to fit on one machine. Tiles are concatenated into fixed-width windows and segments
are split at window boundaries, so each split segment matches exactly one window in an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    overlay,
    pmod,
    regexp_replace,
    rpad,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
)

from readloom.functions.coordinates import (
    MAX_POSITION,
    bin_index,
    overlapping_bins,
    chr_bucket,
    contig_rank,
)
from readloom.functions.sequences import upper_ascii
from readloom.operators.ranking import number_rows

TILE_WIDTH = 60
WINDOW_WIDTH = 25 * TILE_WIDTH
# Placeholder for a missing reference base. Lowercase, so it never matches a base in an uppercased read.
NO_BASE = "x"

_STRIDE = 10


def filter_valid_tiles(genome: DataFrame) -> DataFrame:
    """Return non-empty, in-range tiles, truncating sequences to the tile width and the maximum position."""
    max_length = least(
        lit(TILE_WIDTH), MAX_POSITION - col("tile_no") * TILE_WIDTH
    ).cast("int")
    in_range = col("tile_no").between(0, MAX_POSITION // TILE_WIDTH)
    return genome.filter(in_range & (col("seq") != "")).withColumn(
        "seq", left("seq", max_length)
    )


def _contig_length() -> Column:
    return F.max(col("tile_no") * TILE_WIDTH + F.length("seq")).alias("contig_length")


def contig_lengths(genome: DataFrame) -> DataFrame:
    """Return each contig's length, defined as the highest position that has a base."""
    return filter_valid_tiles(genome).groupBy("contig").agg(_contig_length())


def describe_contigs(genome: DataFrame) -> DataFrame:
    """Return each contig's ordinal, bucket, length and base composition."""

    def count_bases(char_class: str) -> Column:
        return F.sum(F.length(regexp_replace("seq", f"[^{char_class}]+", "")))

    n_bases = F.sum(F.length("seq"))
    n_acgt = count_bases("ACGTacgt")
    contigs = (
        filter_valid_tiles(genome)
        .groupBy("contig")
        .agg(
            _contig_length(),
            n_bases.alias("n_bases"),
            (n_bases - n_acgt).alias("n_unknown"),
            count_bases("a-z").alias("n_masked"),
            try_divide(count_bases("GCgc"), n_acgt).alias("gc_share"),
        )
    )
    return number_rows(contigs, [], [contig_rank(), "contig"], "contig_no").select(
        "contig",
        col("contig_no").cast("int"),
        chr_bucket().alias("chr_bucket"),
        "contig_length",
        (col("contig_length") - col("n_bases")).alias("n_missing"),
        "n_unknown",
        "n_masked",
        "gc_share",
    )


def _group_positions_by_tile(positions: DataFrame) -> DataFrame:
    return positions.groupBy(
        "contig", bin_index(col("pos"), TILE_WIDTH).alias("tile_no")
    ).agg(collect_set(((col("pos") - 1) % TILE_WIDTH + 1).cast("int")).alias("places"))


def mask_positions(genome: DataFrame, positions: DataFrame) -> DataFrame:
    """Mask the genome with N at each given `contig` and `pos`, which is far cheaper than masking every read."""
    masked = aggregate(
        "places", col("seq"), lambda seq, pos: overlay(seq, lit("N"), pos)
    )
    return genome.join(
        _group_positions_by_tile(positions), ["contig", "tile_no"], "left"
    ).select(
        "contig", "tile_no", coalesce(left(masked, F.length("seq")), "seq").alias("seq")
    )


def keep_positions(genome: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep only the bases at each given `contig` and `pos`, restricting a pileup to those sites."""
    seq_sql = "aggregate(sort_array(places), '', (done, place) -> rpad(done, place - 1, 'N') || substr(seq, place, 1))"
    matched_tiles = genome.join(
        _group_positions_by_tile(positions), ["contig", "tile_no"]
    )
    return matched_tiles.selectExpr("contig", "tile_no", f"{seq_sql} AS seq")


def build_genome_windows(
    genome: DataFrame, width: int = WINDOW_WIDTH, overlapping: bool = False
) -> DataFrame:
    """Concatenate tiles into uppercase binary `window_bases` for each contig and `window_no`.

    `width` must be a multiple of `TILE_WIDTH`. Overlapping windows also include the next window's first tile.
    """
    n_tiles = width // TILE_WIDTH
    start_tile = f"tile_no div {n_tiles} * {n_tiles}"
    first_tile = (
        f"explode(sequence((tile_no - 1) div {n_tiles} * {n_tiles}, {start_tile}, {n_tiles}))"
        if overlapping
        else start_tile
    )
    tile = struct(
        expr("int(tile_no - first_tile) AS slot"), upper_ascii("seq").alias("seq")
    )
    padded_bases = f"""array_join(transform(tiles, (tile, i) -> concat(
        repeat('{NO_BASE}', {TILE_WIDTH} * (tile.slot - if(i = 0, 0, tiles[i - 1].slot + 1))),
        rpad(tile.seq, {TILE_WIDTH}, '{NO_BASE}'))), '')"""
    # Group by a column other than the join key so the join gets its own shuffle, which skew splitting requires.
    return (
        filter_valid_tiles(genome)
        .withColumn("first_tile", expr(first_tile))
        .groupBy("first_tile", "contig")
        .agg(sort_array(collect_list(tile)).alias("tiles"))
        .selectExpr(
            "contig",
            f"first_tile div {n_tiles} AS window_no",
            f"binary({padded_bases}) AS window_bases",
        )
    )


def split_segments_by_window(
    segments: DataFrame, width: int = WINDOW_WIDTH
) -> DataFrame:
    """Split ungapped segments at window boundaries.

    A segment aligns `length` read bases, starting at the 0-based `read_offset`, to the genome at `ref_start`.
    The output has the same columns plus `window_no` and a 0-based `window_offset`.
    """
    ref_start = col("ref_start")
    length = col("length")
    window_start = col("window_no") * width + 1
    start = greatest(ref_start, window_start)
    return segments.withColumn(
        "window_no", explode(overlapping_bins(ref_start, ref_start + length - 1, width))
    ).withColumns(
        {
            "ref_start": start,
            "read_offset": (col("read_offset") + start - ref_start).cast("int"),
            "length": (least(ref_start + length, window_start + width) - start).cast(
                "int"
            ),
            "window_offset": (start - window_start).cast("int"),
        }
    )


def slice_read_bytes(text: Column) -> Column:
    """Return a segment's slice of its read's ASCII bases or qualities, as bytes."""
    return substring(text.cast("binary"), col("read_offset") + 1, col("length"))


def with_genome_bases(segments: DataFrame, windows: DataFrame) -> DataFrame:
    """Add `genome_bases` to segments already split by window, using `NO_BASE` for missing reference bases."""
    ref_bases = "coalesce(substr(window_bases, window_offset + 1, length), binary(''))"
    # Put the high-cardinality join key first so the sort resolves most comparisons on that key alone.
    return (
        segments.join(windows, ["window_no", "contig"], "left")
        .withColumn(
            "genome_bases", expr(f"rpad({ref_bases}, length, binary('{NO_BASE}'))")
        )
        .drop("window_bases")
    )


def explode_mismatches(segments: DataFrame) -> DataFrame:
    """Return one row for each 1-based position (`place`) where a segment's `bases` and `genome_bases` differ.

    Every segment also emits a sentinel row with `place` 0, so per-read aggregations never drop a read. Mismatches
    are rare, so individual bases are compared only within the strides that differ.
    """
    return (
        segments.selectExpr(
            "*", f"explode(sequence({1 - _STRIDE}, length, {_STRIDE})) AS stride"
        )
        .filter(
            f"stride < 0 OR substr(bases, stride, {_STRIDE}) != substr(genome_bases, stride, {_STRIDE})"
        )
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stride, 0), stride + {_STRIDE - 1})) AS place",
        )
        .filter(
            "place = 0 OR substr(bases, place, 1) != substr(genome_bases, place, 1)"
        )
    )


def single_interval_array(start: Column, length: Column) -> Column:
    """Return an array containing a single (`ref_start`, `length`) interval."""
    return array(
        struct(start.cast("bigint").alias("ref_start"), length.alias("length"))
    )


def _slice_intervals_by_window(
    df: DataFrame, windows: DataFrame, intervals: Column
) -> DataFrame:
    segments = df.select("*", inline(intervals), lit(0).alias("read_offset"))
    split_segments = with_genome_bases(split_segments_by_window(segments), windows)
    return split_segments.withColumn("genome_slice", col("genome_bases").cast("string"))


def with_genome_slice(
    df: DataFrame, windows: DataFrame, intervals: Column
) -> DataFrame:
    """Add `genome_slice`, the concatenated reference bases of `intervals`. Expects distinct, narrow rows."""
    sorted_slices = sort_array(collect_list(struct("ref_start", "genome_slice")))[
        "genome_slice"
    ]
    segments = _slice_intervals_by_window(df, windows, intervals)
    return segments.groupBy(*df.columns).agg(
        array_join(sorted_slices, "").alias("genome_slice")
    )


def reads_with_genome_slice(
    reads: DataFrame, windows: DataFrame, intervals: Column
) -> DataFrame:
    """Like `with_genome_slice`, but for large, wide inputs: only reads with multiple segments are reshuffled."""
    start = intervals[0]["ref_start"]
    length = intervals[0]["length"]
    is_unsplit = (size(intervals) == 1) & (
        pmod(start - 1, lit(WINDOW_WIDTH)) + length <= WINDOW_WIDTH
    )
    unsplit = _slice_intervals_by_window(
        reads.filter(is_unsplit), windows, intervals
    ).select(*reads.columns, "genome_slice")
    return unsplit.unionByName(
        with_genome_slice(reads.filter(~is_unsplit), windows, intervals)
    )


def _extend_windows(windows: DataFrame, overlap: int) -> DataFrame:
    """Extend each window with the first `overlap` bases of the next, even if only the next window exists."""
    stack_sql = f"stack(2, window_no + 1, window_bases, NULL, window_no, NULL, substr(window_bases, 1, {overlap}))"
    padded_bases = (
        f"rpad(nvl(max(own), binary('')), {WINDOW_WIDTH}, binary('{NO_BASE}'))"
    )
    return (
        windows.selectExpr("contig", f"{stack_sql} AS (next_no, own, head)")
        .groupBy("next_no", "contig")
        .agg(
            expr(f"concat({padded_bases}, nvl(max(head), binary(''))) AS window_bases")
        )
        .selectExpr("contig", "next_no - 1 AS window_no", "window_bases")
    )


def with_short_slice(
    df: DataFrame, windows: DataFrame, start: Column, length: Column, max_length: int
) -> DataFrame:
    """Like `with_genome_slice`, but for one interval of up to `max_length` bases (at most `WINDOW_WIDTH`).

    Each row joins only to the window where its interval starts, so it is read once and never regrouped.
    """
    ref_bases = substring(
        "window_bases", pmod(start - 1, lit(WINDOW_WIDTH)) + 1, length
    )
    padded_bases = rpad(coalesce(ref_bases, lit(b"")), length, lit(NO_BASE.encode()))
    return (
        df.withColumn("window_no", bin_index(start, WINDOW_WIDTH))
        .join(_extend_windows(windows, max_length), ["window_no", "contig"], "left")
        .select(*df.columns, padded_bases.cast("string").alias("genome_slice"))
    )
