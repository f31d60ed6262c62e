"""Classify calls as real variants or artefacts from their metrics, using lab results or known alleles as labels."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from readloom.models.logistic import fit_logistic, build_fallback_model, probability
from readloom.operators.calls import filter_final_variants, with_known_allele
from readloom.operators.filters import with_gap_proximity_flags
from readloom.sinks.output import TSV_WITH_HEADER, replace
from readloom.workspace import materialize, run_concurrently

HOLDOUT_INTERVAL = 5

_ALT_DEPTH = "(double(alt_fwd) + alt_rev)"
_REF_DEPTH = "(double(ref_fwd) + ref_rev)"
_ALT_FRACTION = f"try_divide({_ALT_DEPTH}, {_ALT_DEPTH} + {_REF_DEPTH})"


def _impute_and_clip(expr: str, upper_bound: float, fill_value: float) -> str:
    """Return SQL that replaces null or NaN in `expr` with `fill_value` and clips the result to [0, `upper_bound`]."""
    return f"least({upper_bound}, greatest(0, nvl(nanvl(double({expr}), NULL), {fill_value})))"


MEASURES = [
    f"log1p({_impute_and_clip('qual', 1000, 30)})",
    f"log1p({_impute_and_clip('dp', 1000, 20)})",
    f"log1p({_impute_and_clip('try_divide(qual, dp)', 50, 5)})",
    f"log1p({_impute_and_clip(_ALT_DEPTH, 1000, 10)})",
    f"log1p({_impute_and_clip('get(pl, 0)', 1000, 100)})",
    f"{_impute_and_clip('rms_mapq', 60, 50)} / 10",
    f"{_impute_and_clip('rms_mapq', 35, 35)} / 10",
    f"5 * {_impute_and_clip(_ALT_FRACTION, 1, 0.5)}",
    f"10 * {_impute_and_clip(_ALT_FRACTION, 0.35, 0.35)}",
    _impute_and_clip(
        f"try_divide(abs(double(alt_fwd) - alt_rev), sqrt({_ALT_DEPTH}))", 6, 1
    ),
    f"3 * {_impute_and_clip(f'abs(try_divide(alt_fwd, {_ALT_DEPTH}) - try_divide(ref_fwd, {_REF_DEPTH}))', 1, 0.2)}",
    "int(gt <=> '1/1')",
    "int(length(ref_allele) != length(alt_allele))",
    "log1p(abs(length(ref_allele) - length(alt_allele)))",
]
GAP_CONTEXT_FEATURES = ["2 * int(is_near_gap)", "2 * int(has_better_gap)"]


def _fit(calls: DataFrame, label_col: str, features: Sequence[str]) -> PipelineModel:
    """Fit a logistic model to a boolean column, falling back to a constant 0.5 unless both classes are present."""
    examples = calls.filter(col(label_col).isNotNull()).selectExpr(
        "*", f"double({label_col}) AS label", "1D AS weight"
    )
    has_both_classes = examples.agg(F.min("label") < F.max("label")).first()[0]
    return (
        fit_logistic(examples, features)
        if has_both_classes
        else build_fallback_model("0.5")
    )


def score_calls(calls: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability to calls. The lab model requires the columns from `with_gap_proximity_flags`."""
    return model.transform(calls).select(
        *calls.columns, probability().alias(output_col)
    )


def area_under_roc(scored: DataFrame, score_col: str, label_col: str) -> float:
    """Compute the area under the ROC curve, ignoring rows with a null label."""
    labelled = scored.filter(col(label_col).isNotNull()).selectExpr(
        score_col, f"double({label_col}) AS label"
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, numBins=0
    ).evaluate(labelled)


def train_and_score_from_lab_results(calls: DataFrame, output_dir: str) -> DataFrame:
    """Train on lab-tested calls, holding out every fifth position, and add `p_real` to each final variant.

    Write the `model` and its `evaluation` on the held-out calls to `output_dir`.
    """
    spark = calls.sparkSession
    variants = with_gap_proximity_flags(filter_final_variants(calls))
    variants = materialize(
        variants.withColumn("is_held_out", col("pos") % HOLDOUT_INTERVAL == 0)
    )
    model = _fit(
        variants.filter("NOT is_held_out"), "confirmed", MEASURES + GAP_CONTEXT_FEATURES
    )
    scored = score_calls(variants, model, "p_real")

    def write_evaluation() -> None:
        auc = area_under_roc(scored.filter("is_held_out"), "p_real", "confirmed")
        replace(
            spark.sql("SELECT :area AS held_out_roc_area", {"area": auc}),
            f"{output_dir}/evaluation",
            TSV_WITH_HEADER,
        )

    run_concurrently(
        spark,
        lambda: model.write().overwrite().save(f"{output_dir}/model"),
        write_evaluation,
    )
    return scored


def train_and_score_from_known_alleles(
    calls: DataFrame, known_alleles: DataFrame, output_dir: str
) -> DataFrame:
    """Train with calls at known alleles as positives and add a `score` to each final variant. Write the `model`."""
    variants = materialize(
        with_known_allele(filter_final_variants(calls.drop("confirmed")), known_alleles)
    )
    model = _fit(variants, "is_known", MEASURES)
    model.write().overwrite().save(f"{output_dir}/model")
    return score_calls(variants, model, "score")
