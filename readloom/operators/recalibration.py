"""Base quality score recalibration (BQSR) from covariate counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    expr,
    least,
    length,
    lit,
    rint,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from readloom.functions.arrays import (
    OTHER_BASE,
    base_codes,
    flattened_positions,
    flatten,
    group_indices_by_label,
    sum_per_text,
    unflatten_strings,
)
from readloom.functions.sequences import QUALITY_OFFSET
from readloom.functions.statistics import error_quality
from readloom.operators.covariates import COVARIATES, DINUCLEOTIDES, sequencing_context
from readloom.operators.ranking import number_rows
from readloom.workspace import broadcast_if_small, materialize, materialize_and_measure

MAX_QUALITY = 40
# Sequencers use qualities below this to mark unreadable bases, so they are left unchanged.
MIN_CORRECTED_QUALITY = 5
TABLE_ORDER = ["quality", "cycle_no", "dinuc", "rg"]

MAX_BROADCAST_LEVELS = 2_000_000
READS_PER_SHARD = 50_000

_CORRECTION_RESULT_TYPE = pa.struct({"new_qual": pa.string(), "n_changed": pa.int32()})


def is_usable(counts: DataFrame) -> Column:
    """Check that a row has no nulls, at least one observation and a mismatch count within range."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in counts.columns)
    return expr(f"{all_not_null} AND n_obs >= 1 AND n_mismatch BETWEEN 0 AND n_obs")


def filter_valid_counts(counts: DataFrame) -> DataFrame:
    """Return the valid rows, deduplicated so that a redelivered row counts only once."""
    return counts.where(is_usable(counts)).distinct()


def count_aggregates() -> list[Column]:
    """Return aggregate expressions for the total counts and their empirical quality."""
    n_obs = F.sum("n_obs")
    n_mismatch = F.sum("n_mismatch")
    return [
        n_obs.alias("n_obs"),
        n_mismatch.alias("n_mismatch"),
        empirical_quality(n_mismatch, n_obs),
    ]


def empirical_quality(n_mismatch: Column, n_obs: Column) -> Column:
    """Convert the observed error rate to an integer Phred quality, capped at 40."""
    return (
        least(rint(error_quality(n_mismatch, n_obs)), lit(MAX_QUALITY))
        .cast("int")
        .alias("q_empirical")
    )


def merge_counts(valid_counts: DataFrame) -> DataFrame:
    """Build each run's recalibration table: one row per combination of covariates, numbered by `line_no`."""
    merged = valid_counts.groupBy("run_name", *COVARIATES).agg(*count_aggregates())
    return number_rows(merged, ["run_name"], TABLE_ORDER, "line_no")


def quality_levels(valid_counts: DataFrame) -> DataFrame:
    """Compute empirical quality per read group, broken down by reported quality and then by cycle or dinucleotide."""
    grouping_sets = [
        ["rg"],
        ["rg", "quality"],
        ["rg", "quality", "cycle_no"],
        ["rg", "quality", "dinuc"],
    ]
    level_name = """CASE WHEN quality IS NULL THEN 'rg' WHEN cycle_no IS NOT NULL THEN 'cycle'
        WHEN dinuc IS NOT NULL THEN 'dinuc' ELSE 'quality' END"""
    return (
        valid_counts.groupingSets(grouping_sets, *COVARIATES)
        .agg(*count_aggregates())
        .selectExpr(f"{level_name} AS level_name", "*")
    )


def with_new_quality(counts: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the recalibrated `new_quality` to each row of covariates."""
    join_keys_by_level = {
        "rg": [],
        "quality": ["quality"],
        "cycle": ["quality", "cycle_no"],
        "dinuc": ["quality", "dinuc"],
    }
    joined = counts
    for level, join_keys in join_keys_by_level.items():
        lookup = levels.where(col("level_name") == level).selectExpr(
            "rg", *join_keys, f"q_empirical AS by_{level}"
        )
        joined = joined.join(lookup, ["rg", *join_keys], "left")
    baseline = "coalesce(by_quality, by_rg)"
    corrected = f"greatest(1, least({MAX_QUALITY}, nvl(by_cycle, {baseline}) + nvl(by_dinuc, {baseline}) - {baseline}))"
    keep_original = f"by_rg IS NULL OR quality < {MIN_CORRECTED_QUALITY}"
    return joined.selectExpr(
        *counts.columns, f"if({keep_original}, quality, {corrected}) AS new_quality"
    )


def calibration_report(counts: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute the observed quality for each reported quality, 'before' and 'after' recalibration."""
    unpivot_phases = (
        "stack(2, 'before', quality, 'after', new_quality) AS (phase_name, quality)"
    )
    return (
        with_new_quality(counts, materialize(levels))
        .selectExpr("rg", unpivot_phases, "n_obs", "n_mismatch")
        .groupBy("rg", "phase_name", "quality")
        .agg(F.sum("n_obs").alias("n_obs"), F.sum("n_mismatch").alias("n_mismatch"))
        .withColumn("q_observed", error_quality(col("n_mismatch"), col("n_obs")))
    )


def _lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Map each small integer to its index in `sorted_keys`, or to `len(sorted_keys)` if it is missing."""
    min_value = int(values.min(initial=0))
    max_value = int(values.max(initial=0))
    lookup = np.full(max_value - min_value + 1, len(sorted_keys))
    in_range = np.flatnonzero((sorted_keys >= min_value) & (sorted_keys <= max_value))
    lookup[sorted_keys[in_range] - min_value] = in_range
    return lookup[values - min_value]


class _CorrectionTables:
    """Lookup arrays for one read group's levels, with a final fallback row and column for unseen covariate values."""

    def __init__(self, levels: pa.Table):
        def get_level(name: str) -> dict[str, np.ndarray]:
            rows = levels.filter(pc.field("level_name") == name)
            return {
                column: rows[column].to_numpy()
                for column in ("quality", "context", "q_empirical")
            }

        by_quality = get_level("quality")
        by_cycle = get_level("cycle")
        by_dinuc = get_level("dinuc")
        self.qualities = np.sort(by_quality["quality"])
        self.cycles = np.unique(by_cycle["context"])
        self.basis = np.full(
            len(self.qualities) + 1, get_level("rg")["q_empirical"][0], np.int8
        )
        self.basis[np.searchsorted(self.qualities, by_quality["quality"])] = by_quality[
            "q_empirical"
        ]
        self.by_cycle = self._table(by_cycle, self.cycles)
        self.dinuc_shift = (
            self._table(by_dinuc, np.arange(len(DINUCLEOTIDES))) - self.basis[:, None]
        )

    def _table(self, rows: dict[str, np.ndarray], contexts: np.ndarray) -> np.ndarray:
        table = np.repeat(self.basis[:, None], len(contexts) + 1, axis=1)
        indices = np.searchsorted(self.qualities, rows["quality"]), np.searchsorted(
            contexts, rows["context"]
        )
        table[indices] = rows["q_empirical"]
        return table

    def apply(self, flag: pa.Array, seq: pa.Array, qual: pa.Array) -> pa.StructArray:
        """Return `new_qual` and `n_changed` for each read, whose `seq` and `qual` must have equal length."""
        old_qual, lengths = flatten(qual)
        index = np.arange(len(old_qual)) + np.repeat(
            np.arange(len(lengths)) + 1, lengths
        )
        padded = np.full(len(old_qual) + len(lengths) + 1, OTHER_BASE, np.uint8)
        padded[index] = base_codes(flatten(seq)[0])
        cycle, dinuc = sequencing_context(
            padded,
            index,
            np.repeat(flag.to_numpy(), lengths),
            flattened_positions(0, lengths),
            np.repeat(lengths, lengths),
        )
        quality = old_qual.astype(np.int32) - QUALITY_OFFSET
        row = _lookup_indices(self.qualities, quality)
        corrected = (
            self.by_cycle[row, _lookup_indices(self.cycles, cycle)]
            + self.dinuc_shift[row, dinuc]
        ).clip(1, MAX_QUALITY)
        new_qual = np.where(
            quality < MIN_CORRECTED_QUALITY, old_qual, corrected + QUALITY_OFFSET
        )
        n_changed = pa.array(sum_per_text(new_qual != old_qual, lengths), pa.int32())
        return pa.StructArray.from_arrays(
            [unflatten_strings(new_qual, lengths), n_changed],
            fields=list(_CORRECTION_RESULT_TYPE),
        )


def _correct_qualities(
    tables_by_rg: dict[str, _CorrectionTables], rg: pa.Array, *read_cols: pa.Array
) -> pa.Array:
    """Recalibrate each read from its flag, seq and qual; return null where its read group has no correction tables."""
    results, row_indices = [], []
    for (rg_name,), rows in group_indices_by_label(pa.table({"rg": rg})):
        tables = tables_by_rg.get(rg_name)
        results.append(
            tables.apply(*(column.take(rows) for column in read_cols))
            if tables
            else pa.nulls(len(rows), _CORRECTION_RESULT_TYPE)
        )
        row_indices.append(rows)
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(row_indices)))


def _correct_with_broadcast(reads: DataFrame, levels: pa.Table) -> DataFrame:
    """Recalibrate by broadcasting the lookup tables of all read groups, which avoids shuffling the reads."""
    tables_by_rg = {
        rg: _CorrectionTables(levels.take(rows))
        for (rg,), rows in group_indices_by_label(levels.select(["rg"]))
    }

    @arrow_udf(from_arrow_type(_CORRECTION_RESULT_TYPE))
    def correct_batch(
        rg: pa.Array, flag: pa.Array, seq: pa.Array, qual: pa.Array
    ) -> pa.Array:
        return _correct_qualities(tables_by_rg, rg, flag, seq, qual)

    # Mark the UDF nondeterministic so that a downstream filter on the new qualities doesn't evaluate it again.
    return reads.withColumn(
        "corrected", correct_batch.asNondeterministic()("_group", "flag", "seq", "qual")
    )


def _correct_with_cogroup(reads: DataFrame, levels: DataFrame) -> DataFrame:
    """Recalibrate by cogrouping each shard of a read group's reads with a copy of that group's levels."""
    eligible_reads = reads.where("_group IS NOT NULL")
    shard_counts = broadcast_if_small(
        eligible_reads.groupBy("rg").agg(
            ceil(count("*") / READS_PER_SHARD).alias("_shards")
        )
    )
    sharded = eligible_reads.join(shard_counts, "rg").selectExpr(
        *reads.columns, "pmod(xxhash64(aln_id), _shards) AS _shard"
    )
    replicated_levels = levels.join(shard_counts, "rg").selectExpr(
        *levels.columns, "explode(sequence(0, _shards - 1)) AS _shard"
    )

    def correct_shard(shard: pa.Table, rg_levels: pa.Table) -> pa.Table:
        tables_by_rg = (
            {rg_levels["rg"][0].as_py(): _CorrectionTables(rg_levels)}
            if len(rg_levels)
            else {}
        )
        return shard.append_column(
            "corrected",
            _correct_qualities(
                tables_by_rg, *shard.select(["rg", "flag", "seq", "qual"])
            ),
        )

    schema = StructType(
        [
            *sharded.schema,
            StructField("corrected", from_arrow_type(_CORRECTION_RESULT_TYPE)),
        ]
    )
    corrected = (
        sharded.groupBy("rg", "_shard")
        .cogroup(replicated_levels.groupBy("rg", "_shard"))
        .applyInArrow(correct_shard, schema)
    )
    return reads.where("_group IS NULL").unionByName(
        corrected.drop("_shard"), allowMissingColumns=True
    )


def recalibrate(
    alignments: DataFrame,
    levels: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_LEVELS,
) -> DataFrame:
    """Return the alignments with recalibrated `qual` and the number of changed quality scores in `n_changed`.

    Each base gets the empirical quality for its reported quality, adjusted for its cycle and dinucleotide.
    Levels are broadcast if they have at most `max_broadcast_rows` rows, and otherwise cogrouped by read group.
    """
    dinuc_index = array_position(lit(DINUCLEOTIDES), col("dinuc")) - 1
    lookups = levels.where(col("dinuc").isNull() | (dinuc_index >= 0)).select(
        "level_name",
        "rg",
        "quality",
        coalesce("cycle_no", dinuc_index).alias("context"),
        "q_empirical",
    )
    reads = alignments.withColumn(
        "_group", when(length("seq") == length("qual"), col("rg"))
    )
    lookups, _, can_broadcast = materialize_and_measure(lookups, max_broadcast_rows)
    corrected = (
        _correct_with_broadcast(reads, lookups.toArrow())
        if can_broadcast
        else _correct_with_cogroup(reads, lookups)
    )
    return corrected.withColumns(
        {
            "qual": coalesce("corrected.new_qual", "qual"),
            "n_changed": coalesce("corrected.n_changed", lit(0)),
        }
    ).drop("_group", "corrected")
