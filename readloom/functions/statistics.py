"""Statistical tests and estimators as column expressions."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    exp,
    expm1,
    expr,
    greatest,
    lit,
    log10,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

MIN_P_VALUE = 1e-300
# Contingency tables whose probabilities differ by less than this factor are treated as ties.
TIE_FACTOR = 1.0000001


def error_quality(n_mismatch: Column, n_obs: Column) -> Column:
    """Return the Phred-scaled error rate, with a pseudocount of one error to keep it finite."""
    return log10((n_obs + 1) / (n_mismatch + 1)) * 10


def _fisher_tail_sql(a: str, b: str, c: str, d: str) -> str:
    """Build SQL that sums the probabilities of tables with increasing `a` and `d`, relative to the observed table.

    By Hoeffding's bound, tables more than 40 * sqrt(smallest margin) steps away fall outside the range of a
    double, so the sum stays short and exact even at the highest read depths. The accumulator stops updating
    once the remaining terms are too small to affect the result, or the p-value is certain to be `MIN_P_VALUE`.
    """
    smallest_margin = f"least({a} + {b}, {c} + {d}, {a} + {c}, {b} + {d})"
    return f"""aggregate(
        sequence(0, int(least({b}, {c}, 40 * sqrt({smallest_margin})))),
        struct(1D AS weight, 0D AS total, 0D AS tail),
        (walk, step) -> if(walk.weight < 1e-25 OR walk.total >= 1e305, walk, struct(
            least(1e305, walk.weight * (({b} - step) * ({c} - step) / (({a} + step + 1) * ({d} + step + 1))))
                AS weight,
            walk.total + walk.weight AS total,
            walk.tail + if(walk.weight <= {TIE_FACTOR}D, walk.weight, 0D) AS tail)))"""


def fisher_exact(
    top_left: str, top_right: str, bottom_left: str, bottom_right: str
) -> Column:
    """Return the two-sided Fisher's exact p-value for a 2x2 table of count columns; null if any is null or negative."""
    a, b, c, d = (
        f"double({name})" for name in (top_left, top_right, bottom_left, bottom_right)
    )
    # Both tails include the observed table, so start the sums at -1 to avoid double counting it.
    p_value = f"""aggregate(
        array({_fisher_tail_sql(a, b, c, d)}, {_fisher_tail_sql(b, a, d, c)}),
        struct(-1D AS total, -1D AS tail),
        (sums, side) -> struct(sums.total + side.total AS total, sums.tail + side.tail AS tail),
        sums -> greatest({MIN_P_VALUE}, least(1D, sums.tail / sums.total)))"""
    return expr(f"if({a} >= 0 AND {b} >= 0 AND {c} >= 0 AND {d} >= 0, {p_value}, NULL)")


def pooled_t_statistic(
    sample1: tuple[Column, Column, Column], sample2: tuple[Column, Column, Column]
) -> Column:
    """Return the pooled t-statistic for two integer samples, each given as (count, sum, sum of squares).

    The result is null if a sample is empty or the variance is zero; decimals keep that check exact at any read depth.
    """

    def sum_squared_deviations(n: Column, total: Column, sum_squares: Column) -> Column:
        decimal_type = "decimal(38, 0)"
        return try_divide(
            (
                sum_squares.cast(decimal_type) * n - total.cast(decimal_type) * total
            ).cast("double"),
            n,
        )

    (n1, sum1, _), (n2, sum2, _) = sample1, sample2
    variance = try_divide(
        sum_squared_deviations(*sample1) + sum_squared_deviations(*sample2), n1 + n2 - 2
    )
    standard_error = sqrt(variance * try_divide(n1 + n2, n1.cast("double") * n2))
    return try_divide(try_divide(sum1, n1) - try_divide(sum2, n2), standard_error)


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction with Lentz's method. Converges quickly for `x` below the mean."""
    c = np.ones_like(x)
    d = 1 / (1 - (a + b) * x / (a + 1))
    value = d
    unconverged = np.ones(len(x), bool)
    step = 0
    while unconverged.any():
        step += 1
        even_term = step * (b - step) * x / ((a + 2 * step - 1) * (a + 2 * step))
        odd_term = (
            -(a + step) * (a + b + step) * x / ((a + 2 * step) * (a + 2 * step + 1))
        )
        for term in (even_term, odd_term):
            c, d = 1 + term / c, 1 / (1 + term * d)
            value = np.where(unconverged, value * c * d, value)
        unconverged &= np.abs(c * d - 1) > 1e-14
    return value


def _student_tail(statistics: pa.Array, degrees: pa.Array) -> pa.Array:
    t, dof = statistics.to_numpy(), degrees.to_numpy()
    half_dof, ratio = dof / 2, t * t / dof
    log_beta = np.array(
        [math.lgamma(a) + math.lgamma(0.5) - math.lgamma(a + 0.5) for a in half_dof]
    )
    prefactor = np.exp(
        0.5 * np.log(ratio) - (half_dof + 0.5) * np.log1p(ratio) - log_beta
    )
    in_tail = 1 / (1 + ratio) < (half_dof + 1) / (half_dof + 2.5)
    a = np.where(in_tail, half_dof, 0.5)
    b = np.where(in_tail, 0.5, half_dof)
    incomplete_beta = (
        prefactor
        * _beta_continued_fraction(a, b, np.where(in_tail, 1, ratio) / (1 + ratio))
        / a
    )
    return pa.array(np.where(in_tail, incomplete_beta, 1 - incomplete_beta) / 2)


def student_tail(t: Column, degrees: Column) -> Column:
    """Return the upper-tail probability of Student's t-distribution, or 1 if `t` is null or not positive."""
    inputs = (
        when(t > 0, value.cast("double")).otherwise(1.0) for value in (t, degrees)
    )
    p_value = greatest(arrow_udf(_student_tail, "double")(*inputs), lit(MIN_P_VALUE))
    return when(t > 0, p_value).otherwise(1.0)


def sample_hypergeometric(
    n_successes: Column, n_total: Column, n_draws: int, seed: Column
) -> Column:
    """Sample the number of successes in `n_draws` draws without replacement. Deterministic for a given seed."""

    def draw(acc: Column, draw_idx: Column) -> Column:
        item_idx = pmod(xxhash64(seed, draw_idx), n_total - draw_idx)
        return acc + (item_idx < n_successes - acc).cast("bigint")

    return aggregate(sequence(lit(0), lit(n_draws - 1)), lit(0).cast("bigint"), draw)


def estimate_population_size(n_distinct: Column, n_draws: Column) -> Column:
    """Estimate the population size at which `n_draws` draws are expected to yield `n_distinct` distinct items.

    The result is null if there are no duplicates. Newton's method solves for the draws per item; the equation is
    concave, so it converges from above without overshooting.
    """
    distinct_ratio = n_distinct / n_draws

    def apply_newton_step(rate: Column, _: Column) -> Column:
        return rate + (expm1(-rate) + distinct_ratio * rate) / (
            exp(-rate) - distinct_ratio
        )

    rate = aggregate(sequence(lit(1), lit(100)), 1 / distinct_ratio, apply_newton_step)
    return when(n_distinct < n_draws, n_draws / rate)
