"""Predict base error probabilities from covariates, including combinations not seen in training."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ln, log1p

from readloom.models.logistic import fit_logistic, build_fallback_model, probability
from readloom.operators.covariates import COVARIATES, DINUCLEOTIDES
from readloom.operators.recalibration import count_aggregates, filter_valid_counts
from readloom.sinks.output import TSV_WITH_HEADER, replace
from readloom.workspace import materialize_as_parquet, materialize, run_concurrently

HOLDOUT_INTERVAL = 5
DISPERSION = 1e-5

REPORTED_ERROR = "least(0.75D, pow(10, -quality / 10))"
_CYCLE = "abs(double(cycle_no))"
_QUALITY = "least(93, greatest(0, quality))"
_CATEGORICAL_FEATURES = [
    _QUALITY,
    f"if(dinuc IN {tuple(DINUCLEOTIDES)}, dinuc, 'other')",
]
_GROUP_EFFECTS_SCHEMA = "rg string, group_effect double"
_NUMERIC_FEATURES = [
    "nvl(group_effect, 0)",
    f"{_QUALITY} / 10",
    "int(cycle_no < 0)",
    f"{_CYCLE} / ({_CYCLE} + 200) * 3",
    f"pow({_CYCLE} / ({_CYCLE} + 200) * 3, 2)",
]


class ErrorModel(NamedTuple):
    """A regression model and a lookup table that supplies its read group feature, for any number of read groups."""

    regression: PipelineModel
    group_effects: DataFrame

    def save(self, model_dir: str) -> None:
        """Save the model to `model_dir`, overwriting any existing one."""
        self.regression.write().overwrite().save(f"{model_dir}/regression")
        replace(self.group_effects, f"{model_dir}/group_effects")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ErrorModel":
        """Load a saved model from `model_dir`."""
        effects = spark.read.schema(_GROUP_EFFECTS_SCHEMA).parquet(
            f"{model_dir}/group_effects"
        )
        return cls(PipelineModel.load(f"{model_dir}/regression"), effects)


def _group_effects(counts: DataFrame) -> DataFrame:
    """Compute each read group's log ratio of observed to expected errors, based on pooled error rates per quality."""
    rates = counts.groupBy("quality").agg(expr("sum(n_mismatch) / sum(n_obs) AS rate"))
    expected = "sum(cast(n_obs * rate AS decimal(30, 8)))"
    effect = expr(f"ln((sum(n_mismatch) + 1) / double({expected} + 1)) AS group_effect")
    by_quality = counts.groupBy("rg", "quality").agg(
        *(F.sum(name).alias(name) for name in ("n_obs", "n_mismatch"))
    )
    return by_quality.join(rates, "quality").groupBy("rg").agg(effect)


def fit_error_model(counts: DataFrame, dispersion: float = DISPERSION) -> ErrorModel:
    """Fit additive effects of read group, quality, dinucleotide and cycle on the log-odds of an error.

    The covariates don't explain all variation in error rates. `dispersion` is the resulting correlation between bases
    with the same covariates: n bases get weight n / (1 + n * dispersion), as in a beta-binomial model. 0 disables this.
    """
    effects = materialize_as_parquet(_group_effects(counts))
    if effects.isEmpty():
        return ErrorModel(build_fallback_model(REPORTED_ERROR), effects)
    weight = col("n_obs") / (1 + col("n_obs") * dispersion)
    examples = counts.join(effects, "rg").withColumns(
        {"label": expr("n_mismatch / n_obs"), "weight": weight}
    )
    return ErrorModel(
        fit_logistic(
            materialize(examples), _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, ridge=1e-4
        ),
        effects,
    )


def with_error_probability(covariates: DataFrame, model: ErrorModel) -> DataFrame:
    """Add `p_error` to rows of covariates. Read groups not seen in training are treated as average."""
    scored = model.regression.transform(
        covariates.join(model.group_effects, "rg", "left")
    )
    return scored.select(*covariates.columns, probability().alias("p_error"))


def compute_holdout_losses(scored: DataFrame) -> DataFrame:
    """Return one row with the holdout log loss of the model, the overall training rate and the reported quality."""

    def log_loss(p: Column) -> Column:
        return F.sum(
            -col("n_mismatch") * ln(p) - (col("n_obs") - col("n_mismatch")) * log1p(-p)
        )

    overall_rate = (
        scored.filter("NOT is_held_out")
        .agg(F.sum("n_mismatch") / F.sum("n_obs"))
        .scalar()
    )
    return (
        scored.filter("is_held_out")
        .withColumn("overall_rate", overall_rate)
        .agg(
            count("*").alias("n_tuples"),
            log_loss(col("p_error")).alias("model_loss"),
            log_loss(col("overall_rate")).alias("overall_rate_loss"),
            log_loss(expr(REPORTED_ERROR)).alias("reported_quality_loss"),
        )
    )


def train_and_score_base_errors(counts: DataFrame, output_dir: str) -> DataFrame:
    """Train with every fifth cycle held out and score all covariate combinations. Write `model` and `evaluation`."""
    totals = (
        filter_valid_counts(counts)
        .groupBy(*COVARIATES)
        .agg(*count_aggregates())
        .drop("q_empirical")
    )
    totals = materialize(
        totals.withColumn("is_held_out", col("cycle_no") % HOLDOUT_INTERVAL == 0)
    )
    model = fit_error_model(totals.filter("NOT is_held_out"))
    scored = with_error_probability(totals, model)
    run_concurrently(
        counts.sparkSession,
        lambda: model.save(f"{output_dir}/model"),
        lambda: replace(
            compute_holdout_losses(scored), f"{output_dir}/evaluation", TSV_WITH_HEADER
        ),
    )
    return scored
