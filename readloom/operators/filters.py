"""Hard filters for raw variant calls."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    when,
)

from readloom.functions.evaluation import evaluate_once
from readloom.functions.statistics import fisher_exact

MIN_DEPTH = 2
MAX_DEPTH = 10_000_000
PASS = "PASS"
LOW_QUAL = "LowQual"


@dataclass(frozen=True)
class Thresholds:
    """Hard filter thresholds, with conventional defaults for short-read variant calls."""

    min_rms_mapq: float = 10
    min_depth: int = MIN_DEPTH
    max_depth: int = MAX_DEPTH
    min_alt_reads: int = 2
    gap_margin: int = 3
    gap_spacing: int = 10
    min_strand_p: float = 0.0001


@dataclass(frozen=True)
class BiasThresholds:
    """Minimum p-values for the one-sided read bias tests; 0 disables a test."""

    min_base_quality_p: float = 1e-100
    min_mapq_p: float = 0
    min_end_distance_p: float = 0.0001

    def tests(self) -> dict[str, Column]:
        """Return the pass conditions for the p-values from `measure_read_biases`, keyed by filter name."""
        return {
            "quality_bias": col("p_base_quality") >= self.min_base_quality_p,
            "mapq_bias": col("p_mapq") >= self.min_mapq_p,
            "end_bias": col("p_end_distance") >= self.min_end_distance_p,
        }


def strand_p_value() -> Column:
    """Return the p-value of Fisher's exact test for strand bias between the two alleles."""
    return fisher_exact("ref_fwd", "ref_rev", "alt_fwd", "alt_rev")


def is_gap() -> Column:
    """Return whether a call is an indel, i.e. its alleles differ in length."""
    return length("ref_allele") != length("alt_allele")


def with_gap_proximity_flags(
    calls: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Flag substitutions near an indel (`is_near_gap`) and indels near a higher-ranked one (`has_better_gap`).

    Calls are compared within each run and sample. Indels are exploded to nearby positions and aggregated
    before the join, which avoids pairwise comparisons in dense indel clusters.
    """
    join_keys = ["pos", "contig", "sample_name", "run_name"]
    has_qual = "qual IS NOT NULL AND NOT isnan(qual)"
    rank_key = expr(
        f"struct({has_qual} AS has_qual, if({has_qual}, qual, 0) AS qual, ~call_id AS seniority)"
    )
    gaps = calls.filter(is_gap()).select(
        *join_keys[1:],
        expr("bigint(pos) AS first"),
        expr("bigint(pos) + length(ref_allele) - 1 AS last"),
        rank_key.alias("standing"),
    )
    margin = thresholds.gap_margin
    spacing = thresholds.gap_spacing
    nearby_positions = f"sequence(first - {max(margin, spacing)}, greatest(first + {spacing}, last + {margin}))"
    gaps_by_position = (
        gaps.withColumn("pos", explode(expr(nearby_positions)))
        .groupBy(*join_keys)
        .agg(
            expr(
                f"bool_or(last >= first AND pos BETWEEN first - {margin} AND last + {margin}) AS _beside_gap"
            ),
            expr(
                f"max(if(abs(pos - first) <= {spacing}, standing, NULL)) AS _best_gap"
            ),
        )
    )
    flag_columns = {
        "is_near_gap": ~is_gap() & col("_beside_gap"),
        "has_better_gap": is_gap() & (col("_best_gap") > rank_key),
    }
    flagged = calls.join(gaps_by_position, join_keys, "left").withColumns(flag_columns)
    return flagged.select(*calls.columns, *flag_columns).fillna(
        False, list(flag_columns)
    )


def flag_failed_filters(
    calls: DataFrame,
    thresholds: Thresholds = Thresholds(),
    may_have_gaps: bool = True,
    extra_filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `filter_status`: the failed filter names joined by ';', or 'PASS'. Null metrics count as failures.

    Set `may_have_gaps` to False to skip the indel proximity checks for SNP-only input. `extra_filters` are listed last.
    """
    pass_conditions = {
        "low_mapq": col("rms_mapq") >= thresholds.min_rms_mapq,
        "bad_depth": col("dp").between(thresholds.min_depth, thresholds.max_depth),
        "few_alt_reads": col("alt_fwd").cast("bigint") + col("alt_rev")
        >= thresholds.min_alt_reads,
    }
    if may_have_gaps:
        pass_conditions |= {
            "near_gap": ~col("is_near_gap"),
            "gap_cluster": ~col("has_better_gap"),
        }
    pass_conditions["strand_bias"] = (
        coalesce(strand_p_value(), lit(1.0)) >= thresholds.min_strand_p
    )
    pass_conditions |= extra_filters or {}
    failed = concat_ws(
        ";",
        *(
            when(condition, None).otherwise(name)
            for name, condition in pass_conditions.items()
        ),
    )
    annotated = with_gap_proximity_flags(calls, thresholds) if may_have_gaps else calls
    return annotated.select(
        *calls.columns, evaluate_once(filter_status=regexp_replace(failed, "^$", PASS))
    )
