"""Tests for ML models: held-out accuracy, data leakage and model persistence."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr, lit

from readloom.models import base_errors, call_quality
from readloom.queries import calls, recalibration
from readloom.sources.tables import read_table
from tests.helpers import make_df, collect_records, collect_tuples, text_lines


def roc_auc(rows, score_fn):
    positives, negatives = (
        sorted(score_fn(row) for row in rows if row.confirmed is label)
        for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 100
    return sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(positives) * len(negatives))


def test_error_model_outperforms_baselines_on_held_out_cycles(
    spark, medium_dir, tmp_path
):
    counts_df = read_table(spark, medium_dir, "recal_counts")
    rows = collect_records(
        base_errors.train_and_score_base_errors(counts_df, f"{tmp_path}/first")
    )
    training, held_out = (
        [row for row in rows if row.is_held_out is flag] for flag in (False, True)
    )
    assert all(row.cycle_no % 5 == 0 for row in held_out) and all(
        0 < row.p_error < 1 for row in rows
    )

    def log_loss(predict):
        return -sum(
            r.n_mismatch * math.log(predict(r))
            + (r.n_obs - r.n_mismatch) * math.log(1 - predict(r))
            for r in held_out
        )

    overall_rate = sum(row.n_mismatch for row in training) / sum(
        row.n_obs for row in training
    )
    losses = [
        log_loss(lambda r: r.p_error),
        log_loss(lambda r: overall_rate),
        log_loss(lambda r: min(0.75, 10 ** (-r.quality / 10))),
    ]
    assert losses[0] < min(losses[1:])
    assert list(
        map(float, text_lines(tmp_path / "first/evaluation")[1].split("\t")[1:])
    ) == pytest.approx(losses)

    perturbed_df = counts_df.withColumn(
        "n_obs", expr("if(cycle_no % 5 = 0 AND n_mismatch <= n_obs, n_obs * 7, n_obs)")
    )
    rescored = collect_records(
        base_errors.train_and_score_base_errors(perturbed_df, f"{tmp_path}/second")
    )
    columns = "rg quality cycle_no dinuc p_error"
    assert {row[columns] for row in rescored} == {row[columns] for row in rows}

    schema = "rg string, quality int, cycle_no int, dinuc string"
    unseen_df = make_df(spark, [("new", 10, 900, "??"), ("new", 35, 900, "??")], schema)
    loaded_model = base_errors.ErrorModel.load(spark, f"{tmp_path}/first/model")
    low_quality, high_quality = sorted(
        collect_tuples(base_errors.with_error_probability(unseen_df, loaded_model))
    )
    assert 0 < high_quality[-1] < low_quality[-1] < 1


def test_error_model_fits_distinct_effects_for_thousands_of_read_groups(spark):
    count_exprs = (
        "30 AS quality",
        "1 AS cycle_no",
        "'AC' AS dinuc",
        "1000000L AS n_obs",
        "100 + 5 * id AS n_mismatch",
    )
    counts_df = spark.range(3000).selectExpr("string(id) AS rg", *count_exprs)
    rows = collect_records(
        base_errors.with_error_probability(
            counts_df, base_errors.fit_error_model(counts_df)
        )
    )
    assert len({row.p_error for row in rows}) == 3000
    assert all(
        row.p_error == pytest.approx(row.n_mismatch / row.n_obs, rel=0.25)
        for row in rows
    )


def test_learned_filter_outperforms_caller_qual(spark, large_dir, tmp_path):
    raw_df = read_table(spark, large_dir, "raw_calls")
    scored_df = call_quality.train_and_score_from_lab_results(
        raw_df, f"{tmp_path}/first"
    )
    rows = collect_records(scored_df)
    held_out = [row for row in rows if row.is_held_out]
    auc = roc_auc(held_out, lambda row: row.p_real)
    assert auc >= 0.75 and auc > roc_auc(
        held_out, lambda row: -1 if row.qual is None else row.qual
    )
    assert float(text_lines(tmp_path / "first/evaluation")[1]) == pytest.approx(auc)

    scores = {row["call_id p_real"] for row in rows}
    flipped_df = raw_df.withColumn(
        "confirmed", expr("if(pos % 5 = 0, NOT confirmed, confirmed)")
    )
    rescored_df = call_quality.train_and_score_from_lab_results(
        flipped_df, f"{tmp_path}/second"
    )
    assert set(collect_tuples(rescored_df.select("call_id", "p_real"))) == scores
    reloaded_scores_df = call_quality.score_calls(
        scored_df.drop("p_real"),
        PipelineModel.load(f"{tmp_path}/first/model"),
        "p_real",
    )
    assert set(collect_tuples(reloaded_scores_df.select("call_id", "p_real"))) == scores


def test_model_trained_on_known_alleles_generalizes_to_novel_calls(spark, large_dir):
    labels = dict(
        collect_tuples(
            read_table(spark, large_dir, "raw_calls").select("call_id", "confirmed")
        )
    )
    rows = collect_records(calls.learn_call_scores_from_known(spark, large_dir))
    novel_calls = [
        row.but(confirmed=labels[row.call_id]) for row in rows if not row.is_known
    ]
    assert roc_auc(novel_calls, lambda row: row.score) >= 0.7


def test_single_class_training_data_yields_neutral_scores(spark, small_dir, tmp_path):
    raw_df = read_table(spark, small_dir, "raw_calls").withColumn(
        "confirmed", lit(True)
    )
    assert {
        row.p_real
        for row in collect_records(
            call_quality.train_and_score_from_lab_results(raw_df, str(tmp_path))
        )
    } == {0.5}


@pytest.mark.parametrize(
    "query",
    [
        calls.learn_variant_filter,
        calls.learn_call_scores_from_known,
        recalibration.learn_base_error_model,
    ],
)
def test_scores_rows_with_missing_or_out_of_range_features(spark, awkward_dir, query):
    scores = [row[-1] for row in collect_tuples(query(spark, awkward_dir))]
    assert scores and all(0 < score < 1 for score in scores)
