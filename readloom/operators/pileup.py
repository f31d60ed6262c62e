"""Pileup statistics for the read bases aligned to each reference position."""

from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, octet_length, when, xxhash64

from readloom.functions import flags
from readloom.functions.arrays import (
    OTHER_BASE,
    base_codes,
    flattened_positions,
    flatten,
)
from readloom.functions.sequences import BASES, QUALITY_OFFSET, upper_ascii
from readloom.functions.statistics import sample_hypergeometric
from readloom.operators.alignments import filter_placed
from readloom.operators.genome import slice_read_bytes
from readloom.operators.windowed import (
    BASES_PER_SHARD,
    GenomeWindow,
    WindowSummary,
    summarise_windows,
)

MIN_MAPQ = 1
MIN_QUALITY = 13
DEPTH_CAP = 25

# Log-likelihoods are summed in fixed point (millionths) so that results don't depend on summation order.
LOG_UNIT = 1_000_000


def _log_gain(probability: np.ndarray, error_rate: np.ndarray) -> np.ndarray:
    """Return, per quality score, a base's scaled log10 likelihood ratio for genotypes with vs. without its allele."""
    return np.rint(LOG_UNIT * np.log10(probability)) - np.rint(
        LOG_UNIT * np.log10(error_rate / 3)
    )


_ERROR = 10 ** (np.arange(127 - QUALITY_OFFSET).clip(1) / -10)
_HOMOZYGOUS_GAIN = _log_gain(1 - _ERROR, _ERROR)
_HETEROZYGOUS_GAIN = _log_gain((1 - _ERROR) / 2 + _ERROR / 6, _ERROR)


class _CountedBases:
    """Properties of a window's counted bases, computed lazily when a measure needs them."""

    def __init__(
        self,
        pieces: pa.Table,
        lengths: np.ndarray,
        quals: np.ndarray,
        selected: np.ndarray,
    ):
        self._pieces = pieces
        self._lengths = lengths
        self._chosen = selected
        self.quality = quals[selected].astype(np.int64) - QUALITY_OFFSET

    def _of_read(self, column: str) -> np.ndarray:
        return np.repeat(self._pieces[column].to_numpy(), self._lengths)[
            self._chosen
        ].astype(np.int64)

    @cached_property
    def is_reverse(self) -> np.ndarray:
        return self._of_read("is_reverse")

    @cached_property
    def mapq(self) -> np.ndarray:
        return self._of_read("mapq")

    @cached_property
    def end_distance(self) -> np.ndarray:
        offset = flattened_positions(
            self._pieces["read_offset"].to_numpy(), self._lengths
        )[self._chosen]
        return np.minimum(offset, self._of_read("read_length") - 1 - offset)


# Measures that can be summed per position and allele.
MEASURES = {
    "n_bases": lambda bases: None,
    "n_reverse": lambda bases: bases.is_reverse,
    "sum_quality": lambda bases: bases.quality,
    "sum_quality2": lambda bases: bases.quality**2,
    "sum_mapq": lambda bases: bases.mapq,
    "sum_mapq2": lambda bases: bases.mapq**2,
    "sum_end_distance": lambda bases: bases.end_distance,
    "sum_end_distance2": lambda bases: bases.end_distance**2,
    "homozygous_gain": lambda bases: _HOMOZYGOUS_GAIN[bases.quality],
    "heterozygous_gain": lambda bases: _HETEROZYGOUS_GAIN[bases.quality],
}


def _tally_window(
    pieces: pa.Table, window: GenomeWindow, measures: Sequence[str], varying_only: bool
) -> dict:
    base_bytes, lengths = flatten(pieces["bases"])
    quals, _ = flatten(pieces["quals"])
    offset = flattened_positions(pieces["window_offset"].to_numpy(), lengths)
    read_base = base_codes(base_bytes)
    ref_base = window.base_codes[offset]
    is_counted = (
        (quals >= MIN_QUALITY + QUALITY_OFFSET)
        & (read_base != OTHER_BASE)
        & (ref_base != OTHER_BASE)
    )

    # A shard with only part of a group must also emit reference-only positions: another shard may have a mismatch.
    should_emit = (
        is_counted & (read_base != ref_base)
        if varying_only and window.has_all_pieces
        else is_counted
    )
    is_site = np.zeros(len(window.base_codes), bool)
    is_site[offset[should_emit]] = True
    sites = np.flatnonzero(is_site)
    selected = np.flatnonzero(is_counted & is_site[offset])
    bin_indices = (np.cumsum(is_site) - 1)[offset[selected]] * len(BASES) + read_base[
        selected
    ]

    bases = _CountedBases(pieces, lengths, quals, selected)
    tallies = {"pos": sites + window.start, "ref": window.base_codes[sites]}
    for name in measures:
        sums = np.bincount(bin_indices, MEASURES[name](bases), len(sites) * len(BASES))
        tallies[name] = pa.FixedSizeListArray.from_arrays(
            sums.astype(np.int64), len(BASES)
        )
    return tallies


def filter_pileup_reads(alignments: DataFrame) -> DataFrame:
    """Return the placed alignments that pass the flag and MAPQ filters for variant calling."""
    return filter_placed(
        alignments.filter(
            flags.has_none(flags.EXCLUDED_FROM_COUNTS) & (col("mapq") >= MIN_MAPQ)
        )
    )


def sum_over_bases(measure: str) -> Column:
    """Sum a `site_tallies` measure over A, C, G and T."""
    return expr(" + ".join(f"{measure}[{index}]" for index in range(len(BASES))))


def letter(index: str) -> str:
    """Return a SQL expression that maps a tally array index to its base."""
    return f"substr('{BASES}', {index} + 1, 1)"


def site_tallies(
    tagged_reads: DataFrame,
    genome: DataFrame,
    measures: Sequence[str] = (),
    group_cols: Sequence[str] = ("sample_name",),
    varying_only: bool = False,
    bases_per_shard: int = BASES_PER_SHARD,
) -> DataFrame:
    """Aggregate bases by `group_cols`, contig and covered pos; `varying_only` keeps only sites with a mismatch.

    `n_bases` and each requested entry of `MEASURES` is an array of sums for A, C, G and T. `ref` is the
    index of the reference base, and `dp` is the total depth. Depth is not capped.
    """
    measures = ["n_bases", *measures]

    def merge_tallies(shards: DataFrame) -> DataFrame:
        sums = (
            expr(f"array({', '.join(f'sum({name}[{i}])' for i in range(4))}) AS {name}")
            for name in measures
        )
        return shards.groupBy(*group_cols, "contig", "pos", "ref").agg(*sums)

    columns = [
        slice_read_bytes(upper_ascii("seq")).alias("bases"),
        slice_read_bytes(col("qual")).alias("quals"),
    ]
    columns += [
        flags.has(flags.REVERSE).alias("is_reverse"),
        octet_length("qual").alias("read_length"),
    ]
    summary = WindowSummary(
        group_cols,
        columns=[*columns, "read_offset", "mapq"],
        compute=partial(_tally_window, measures=measures, varying_only=varying_only),
        fields=", ".join(
            ["pos int", "ref int", *(f"{name} array<bigint>" for name in measures)]
        ),
        merge=merge_tallies,
    )
    tallies = summarise_windows(
        filter_pileup_reads(tagged_reads), genome, summary, bases_per_shard
    )
    tallies = tallies.withColumn("dp", sum_over_bases("n_bases"))
    return tallies.filter("n_bases[ref] < dp") if varying_only else tallies


def build_pileup(
    tagged_reads: DataFrame, genome: DataFrame, bases_per_shard: int = BASES_PER_SHARD
) -> DataFrame:
    """Return one row per sample, position and observed base, with strand counts and quality sums."""
    tallies = site_tallies(
        tagged_reads,
        genome,
        ["n_reverse", "sum_quality", "sum_mapq2"],
        bases_per_shard=bases_per_shard,
    )
    return (
        tallies.selectExpr("*", "posexplode(n_bases) AS (base, n_shown)")
        .filter("n_shown > 0")
        .selectExpr(
            "sample_name",
            "contig",
            "pos",
            f"{letter('base')} AS read_base",
            f"{letter('ref')} AS ref_base",
            "n_shown - n_reverse[base] AS n_forward",
            "n_reverse[base] AS n_reverse",
            "sum_quality[base] AS sum_quality",
            "sum_mapq2[base] AS sum_mapq2",
        )
    )


def cap_depth(
    tagged_reads: DataFrame, genome: DataFrame, max_depth: int = DEPTH_CAP
) -> DataFrame:
    """Return per-position base counts before and after deterministic, unbiased downsampling to `max_depth`.

    Sampling uses the aggregated counts, which avoids collecting or ranking the bases at any position.
    """
    site_key = ["sample_name", "contig", "pos"]
    depth, n_nonref = col("dp"), col("n_nonref")
    sampled_nonref = sample_hypergeometric(
        n_nonref, depth, max_depth, xxhash64(*site_key)
    )
    return (
        site_tallies(tagged_reads, genome)
        .selectExpr(*site_key, "dp", "dp - n_bases[ref] AS n_nonref")
        .withColumns(
            {
                "is_capped": depth > max_depth,
                "kept_dp": least(depth, lit(max_depth)),
                "kept_nonref": when(depth > max_depth, sampled_nonref).otherwise(
                    n_nonref
                ),
            }
        )
    )
