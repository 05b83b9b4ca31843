"""Tests for the full-size tree models on a dataset large enough to evaluate them."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from goose_egg.functions.innings import HIT, PENDING
from goose_egg.ml import splits
from goose_egg.queries import forecasts_sql, models, models_sql
from goose_egg.schemas import FEATURE_COLUMNS
from tests.brute_force import drop_columns
from tests.support import assert_same_rows, run_duckdb_sql


@pytest.fixture(scope="module")
def results(spark, larger_dir, pool):
    queries = [
        models.cross_validate_forest,
        models.compare_models,
        models.train_boosted,
        models.boosted_model_board,
    ]
    queries += [models.train_forest, models.retrained_pick_board]
    return {query: pool.submit(query, spark, larger_dir) for query in queries}


def auc(pdf, score_column):
    positives = pdf["label"].sum()
    negatives = (1 - pdf["label"]).sum()
    return (
        pdf[score_column].rank()[pdf["label"] == 1].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize(
    "query",
    [models.train_forest, models.train_boosted],
    ids=lambda query: query.__name__,
)
def test_tree_holdout_auc_is_comparable_to_probability_baseline(
    results, larger_dir, query
):
    scored = results[query].result()
    assert_same_rows(
        scored.drop("subset", "score", "prediction"),
        run_duckdb_sql(larger_dir, models_sql.TRAINING_SET),
    )
    holdout = scored.where(splits.is_test_row()).toPandas()
    assert holdout["score"].between(0, 1).all()
    assert (holdout.groupby(FEATURE_COLUMNS)["score"].nunique() == 1).all()
    assert auc(holdout, "score") >= auc(holdout, "probability") - 0.04


def test_retrained_forest_auc_is_comparable_to_probability_baseline(results):
    board = (
        results[models.retrained_pick_board].result().where(col("result") != PENDING)
    )
    pdf = board.withColumn("label", (col("result") == HIT).cast("int")).toPandas()
    assert auc(pdf, "score") >= auc(pdf, "probability") - 0.02


def test_boosted_board_includes_all_results_and_pick_percentages(results, larger_dir):
    board = results[models.boosted_model_board].result()
    results = drop_columns(
        run_duckdb_sql(larger_dir, forecasts_sql.RESULTS), "away_1", "home_1"
    )
    assert_same_rows(board.select(*results[0]), results)
    pdf = board.withColumn("label", (col("result") == HIT).cast("int")).toPandas()
    assert auc(pdf, "score") >= auc(pdf, "probability") - 0.02
    assert ((pdf["model_pick"] == HIT) == (pdf["score"] > 0.5)).all()
    daily_counts = pdf.groupby("game_date")["prediction"].agg(["sum", "count"])
    for column, counts in {
        "pick_pct": daily_counts,
        "cumulative_pick_pct": daily_counts.cumsum(),
    }.items():
        assert pdf[column].tolist() == pytest.approx(
            pdf["game_date"].map(100 * counts["sum"] / counts["count"])
        )


def test_model_comparison_is_consistent_and_not_far_below_majority_baseline(
    results, larger_dir
):
    report = results[models.compare_models].result().collect()
    assert len(report) == 3
    assert len({(row.games, row.test_rows, row.tp + row.fn) for row in report}) == 1
    for row in report:
        assert row.tp + row.fp + row.fn + row.tn == row.test_rows >= 2000
        assert row.accuracy == (row.tp + row.tn) / row.test_rows
        assert (
            row.accuracy >= max(row.tp + row.fn, row.fp + row.tn) / row.test_rows - 0.03
        )


def test_cross_validation_covers_every_game_at_every_depth(results, larger_dir):
    report = results[models.cross_validate_forest].result().toPandas()
    labels = [
        row["label"] for row in run_duckdb_sql(larger_dir, models_sql.TRAINING_SET)
    ]
    assert report.groupby("max_depth")["test_rows"].sum().to_dict() == dict.fromkeys(
        (4, 8, 12), len(labels)
    )
    assert (
        report["accuracy"] >= max(np.mean(labels), 1 - np.mean(labels)) - 0.03
    ).all()
    assert (
        report[report["chosen"]]["mean_accuracy"].tolist()
        == [report["mean_accuracy"].max()] * 3
    )
