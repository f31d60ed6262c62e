"""Count bases and sequencing errors by read group, reported quality, cycle and dinucleotide."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    size,
    substring,
)

from readloom.functions import flags
from readloom.functions.arrays import (
    OTHER_BASE,
    base_codes,
    flattened_positions,
    flatten,
    sum_per_text,
)
from readloom.functions.coordinates import REGION_WIDTH
from readloom.functions.sequences import BASES, QUALITY_OFFSET, upper_ascii
from readloom.operators.alignments import (
    aligned_segments,
    has_valid_bases,
    filter_placed,
)
from readloom.operators.counting import count_codes
from readloom.operators.genome import (
    split_segments_by_window,
    build_genome_windows,
    mask_positions,
    slice_read_bytes,
    with_genome_bases,
)
from readloom.operators.known import known_positions
from readloom.operators.windowed import (
    BASES_PER_SHARD,
    GenomeWindow,
    WindowSummary,
    summarise_windows,
)

COVARIATES = ["rg", "quality", "cycle_no", "dinuc"]
REGION_TABLE_KEY = ["run_name", "contig", "region_no", "rg", "quality"]
DINUCLEOTIDES = [*(previous + current for previous in BASES for current in BASES), "NN"]

# A base's covariates are bit-packed into one integer. From low to high bits: dinucleotide, cycle, quality.
_CYCLE_SHIFT = 5
_CYCLE_OFFSET = 1 << 31
_QUALITY_SHIFT = 37
_REGION_SHIFT = 44
_ARRAY_COLUMNS = ["codes", "obs", "mismatches"]
_TASKS_PER_READ_GROUP = 2
# With roughly 100,000 covariate combinations per read group, partial aggregation only reduces a task's row count
# up to about this many groups.
_MAX_MIXED_GROUPS = 16


def sequencing_context(
    padded_codes: np.ndarray,
    index: np.ndarray,
    flag: np.ndarray,
    offset: np.ndarray,
    read_length: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each base's cycle and index into `DINUCLEOTIDES`, in the original sequencing orientation.

    `index` locates the base in `padded_codes`, where it is flanked by its neighbours. `offset` is its zero-based
    position in the stored read.
    """
    is_reverse = (flag & flags.REVERSE) != 0
    cycle = np.where(is_reverse, read_length - offset, offset + 1)
    current = padded_codes[index]
    previous = np.where(is_reverse, padded_codes[index + 1], padded_codes[index - 1])
    pair = previous * 4 + current
    dinuc = np.where(
        (previous == OTHER_BASE) | (current == OTHER_BASE),
        16,
        np.where(is_reverse, 15 - pair, pair),
    )
    return np.where(flag & flags.SECOND_IN_PAIR, -cycle, cycle), dinuc


def _piece_columns() -> list[Column | str]:
    flanked = concat(lit("N"), upper_ascii("seq"), lit("N")).cast("binary")
    return [
        substring(flanked, col("read_offset") + 1, col("length") + 2).alias(
            "flanked_bases"
        ),
        slice_read_bytes(col("qual")).alias("quals"),
        octet_length("qual").alias("read_length"),
        "read_offset",
        "flag",
    ]


def _extract_observations(
    pieces: pa.Table, ref_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-base packed covariates, a mismatch mask and a mask of the bases that are valid to count."""
    quals, lengths = flatten(pieces["quals"])
    padded_codes = base_codes(flatten(pieces["flanked_bases"])[0])
    index = np.arange(len(quals)) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)
    cycle, dinuc = sequencing_context(
        padded_codes,
        index,
        np.repeat(pieces["flag"].to_numpy(), lengths),
        flattened_positions(pieces["read_offset"].to_numpy(), lengths),
        np.repeat(pieces["read_length"].to_numpy(), lengths),
    )
    quality = quals - QUALITY_OFFSET
    read_codes = padded_codes[index]
    packed = (
        (quality.astype(np.int64) << _QUALITY_SHIFT)
        + ((cycle + _CYCLE_OFFSET) << _CYCLE_SHIFT)
        + dinuc
    )
    return (
        packed,
        read_codes != ref_codes,
        (quality > 0) & (read_codes != OTHER_BASE) & (ref_codes != OTHER_BASE),
    )


def _cycle_and_dinuc() -> list[Column]:
    return [
        expr(
            f"int((packed % {1 << _QUALITY_SHIFT} >> {_CYCLE_SHIFT}) - {_CYCLE_OFFSET}) AS cycle_no"
        ),
        expr(
            f"split('{' '.join(DINUCLEOTIDES)}', ' ')[packed % {1 << _CYCLE_SHIFT}] AS dinuc"
        ),
    ]


def _filter_eligible_reads(alignments: DataFrame) -> DataFrame:
    is_informative = flags.has_none(flags.SECONDARY | flags.DUPLICATE) & (
        col("mapq") > 0
    )
    return filter_placed(alignments.filter(is_informative & col("rg").isNotNull()))


def _outcome_codes(pieces: pa.Table) -> np.ndarray:
    packed, is_error, is_valid = _extract_observations(
        pieces, base_codes(flatten(pieces["genome_bases"])[0])
    )
    return (packed * 2 + is_error)[is_valid]


def count_covariates(
    alignments: DataFrame, genome: DataFrame, known: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute `n_obs` and `n_mismatch` per `by` group and covariate combination, excluding known variant sites.

    Bases are partially aggregated in the task that joins them to the genome, so only counts are shuffled. If a task
    would see too many groups for partial aggregation to be effective, the data is first repartitioned by group.
    """
    group_keys = [*by, "rg"]
    pieces = split_segments_by_window(
        aligned_segments(_filter_eligible_reads(alignments).filter(has_valid_bases()))
    )
    pieces = pieces.select(
        *group_keys, "contig", "window_no", "window_offset", "length", *_piece_columns()
    )
    joined = with_genome_bases(
        pieces, build_genome_windows(mask_positions(genome, known_positions(known)))
    )
    if (
        len(alignments.select(*group_keys).distinct().take(_MAX_MIXED_GROUPS + 1))
        > _MAX_MIXED_GROUPS
    ):
        salt = pmod(F.hash("quals", "window_offset"), lit(_TASKS_PER_READ_GROUP))
        joined = joined.withColumn("salt", salt).hint("rebalance", *group_keys, "salt")
    joined = joined.drop("contig", "window_no", "window_offset", "length", "salt")
    return (
        count_codes(joined, group_keys, _outcome_codes)
        .groupBy(*group_keys, expr("code >> 1").alias("packed"))
        .agg(
            F.sum("count").alias("n_obs"), expr("sum(count * (code & 1)) AS n_mismatch")
        )
        .withColumn("quality", expr(f"int(packed >> {_QUALITY_SHIFT})"))
        .select(*group_keys, "quality", *_cycle_and_dinuc(), "n_obs", "n_mismatch")
    )


def _count_by_region(pieces: pa.Table, window: GenomeWindow) -> dict:
    offset = flattened_positions(
        pieces["window_offset"].to_numpy(), flatten(pieces["quals"])[1]
    )
    packed, is_error, is_valid = _extract_observations(
        pieces, window.base_codes[offset]
    )
    packed += (offset // REGION_WIDTH) << _REGION_SHIFT
    unique_codes, n_obs = np.unique(packed[is_valid], return_counts=True)
    n_mismatch = np.bincount(
        np.searchsorted(unique_codes, packed[is_valid & is_error]),
        minlength=len(unique_codes),
    )
    group_codes, sizes = np.unique(unique_codes >> _QUALITY_SHIFT, return_counts=True)
    region, quality = np.divmod(group_codes, 1 << (_REGION_SHIFT - _QUALITY_SHIFT))
    list_offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    list_arrays = (
        pa.ListArray.from_arrays(list_offsets, values)
        for values in (unique_codes, n_obs, n_mismatch)
    )
    sums = {
        "n_obs": sum_per_text(n_obs, sizes),
        "n_mismatch": sum_per_text(n_mismatch, sizes),
    }
    return (
        {"region_no": region + window.start // REGION_WIDTH, "quality": quality}
        | sums
        | dict(zip(_ARRAY_COLUMNS, list_arrays))
    )


def _explode_codes(tables: DataFrame) -> DataFrame:
    codes = tables.selectExpr("*", "posexplode(codes) AS (place, packed)")
    return codes.withColumns(
        {"n_obs": expr("obs[place]"), "n_mismatch": expr("mismatches[place]")}
    )


def _merge_region_tables(shards: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_obs", "n_mismatch")]
    array_exprs = (
        f"lines.{field} AS {name}"
        for field, name in zip(("packed", "n_obs", "n_mismatch"), _ARRAY_COLUMNS)
    )
    return (
        _explode_codes(shards)
        .groupBy("packed", *REGION_TABLE_KEY)
        .agg(*sums)
        .groupBy(*REGION_TABLE_KEY)
        .agg(*sums, expr("collect_list(struct(packed, n_obs, n_mismatch)) AS lines"))
        .selectExpr("* EXCEPT (lines)", *array_exprs)
    )


def count_region_covariates(
    alignments: DataFrame,
    genome: DataFrame,
    known: DataFrame,
    bases_per_shard: int = BASES_PER_SHARD,
) -> DataFrame:
    """Compute the `count_covariates` counts by run, contig, each base's own `region_no`, rg and quality.

    A region has nearly as many covariate combinations as bases, so each row stores the totals and the number of
    combinations (`n_tuples`), and keeps the individual combinations in arrays that `count_covariates_by_region` explodes.
    """
    fields = [
        "region_no int, quality int, n_obs bigint, n_mismatch bigint",
        *(f"{n} array<bigint>" for n in _ARRAY_COLUMNS),
    ]
    summary = WindowSummary(
        ["run_name", "rg"],
        _piece_columns(),
        _count_by_region,
        ", ".join(fields),
        _merge_region_tables,
    )
    masked_genome = mask_positions(genome, known_positions(known))
    tables = summarise_windows(
        _filter_eligible_reads(alignments), masked_genome, summary, bases_per_shard
    )
    return tables.withColumn("n_tuples", size("codes").cast("bigint"))


def count_covariates_by_region(tables: DataFrame) -> DataFrame:
    """Explode each row of `count_region_covariates` into one row per cycle_no and dinuc."""
    return (
        _explode_codes(tables)
        .select("*", *_cycle_and_dinuc())
        .drop(*_ARRAY_COLUMNS, "n_tuples", "place", "packed")
    )
