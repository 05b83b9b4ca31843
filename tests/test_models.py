"""Tests for splits, fitted models and metrics, using NumPy references where possible and holdout quality otherwise."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit, when, year

from goose_egg.ml import metrics, splits
from goose_egg.ml.boosting import fit_boosted
from goose_egg.ml.classifiers import fit_forest, fit_logistic, load_forest_leaves
from goose_egg.ml.examples import aggregate_examples
from goose_egg.ml.leaves import BOUNDS
from goose_egg.plans import training
from goose_egg.queries import dashboard_sql, forecasts_sql, models, models_sql, pitchers
from goose_egg.schemas import FEATURE_COLUMNS
from tests.brute_force import runs, drop_columns
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_sql,
    collect_tuples,
)

SMALL_LEARNERS = {
    "logistic": fit_logistic,
    "forest": partial(fit_forest, trees=10),
    "boosted": partial(fit_boosted, trees=5),
}


@pytest.fixture
def examples(spark):
    """Return three seasons of games, labelled positive exactly when the away batting rate is at least 70."""
    df = spark.range(900).selectExpr(
        "id AS game_id",
        "make_date(2023 + int(id % 3), 5, 1) AS game_date",
        "double(50 + id % 41) AS away_batting_rate",
        "double(60 + id % 7) AS home_pitching_rate",
    )
    return df.selectExpr(
        "*",
        "away_batting_rate * home_pitching_rate / 100 AS probability",
        "int(away_batting_rate >= 70) AS label",
    )


def fit_newton_logistic(pdf, features=FEATURE_COLUMNS):
    """Minimise the L2-penalised log loss with Newton's method and return the weights (intercept first) and loss."""
    x = build_design_matrix(pdf, features)
    y = pdf["label"].to_numpy()
    penalty = np.diag([0.0] + [1.0] * len(features))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        probabilities = sigmoid(x @ weights)
        hessian = (x.T * (probabilities * (1 - probabilities))) @ x + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - y) + penalty @ weights
        )
    return (
        weights,
        (np.logaddexp(0, x @ weights) - y * (x @ weights)).sum()
        + weights @ penalty @ weights / 2,
    )


def build_design_matrix(pdf, features=FEATURE_COLUMNS):
    return np.column_stack([np.ones(len(pdf)), pdf[features].to_numpy()])


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def assert_count_near_expected(count, fraction, total):
    assert abs(count - fraction * total) <= 2 * math.sqrt(total) + 1


def test_split_holds_out_20_percent_per_label_and_season(spark, larger_dir):
    split = models.split_train_test(spark, larger_dir)
    assert_same_rows(
        split.drop("subset"),
        drop_columns(
            run_duckdb_sql(larger_dir, models_sql.TRAINING_SET), *FEATURE_COLUMNS
        ),
    )
    groups = split.cube("label", year("game_date")).agg(
        count_if(splits.is_test_row()), F.count("*")
    )
    for *_, holdout_count, total in groups.collect():
        assert_count_near_expected(holdout_count, 0.2, total)


def test_split_depends_on_seed_but_not_partitioning_or_labels(examples):
    def collect_subsets(df, **options):
        return collect_tuples(
            splits.split_train_test(df, **options), "game_id", "subset"
        )

    assert collect_subsets(examples) == collect_subsets(
        examples.repartition(7).withColumn("label", 1 - col("label"))
    )
    assert collect_subsets(examples) != collect_subsets(examples, seed=1)


def test_holdout_row_count_per_game_is_independent_of_labels(examples):
    def collect_holdout_ids(second_label):
        duplicated = examples.unionByName(examples.withColumn("label", second_label))
        return collect_tuples(
            splits.split_train_test(duplicated).where(splits.is_test_row()), "game_id"
        )

    assert collect_holdout_ids(col("label")) == collect_holdout_ids(1 - col("label"))


def test_heavily_duplicated_row_does_not_skew_splits(examples):
    duplicates = (
        examples.where("game_id = 1")
        .selectExpr("*", "explode(sequence(1, 900)) AS n")
        .drop("n")
    )
    skewed = examples.unionByName(duplicates)
    assert_count_near_expected(
        splits.split_train_test(skewed).where(splits.is_test_row()).count(), 0.2, 1800
    )
    fold_sizes = dict(splits.assign_folds(skewed, 3).groupBy("fold").count().collect())
    assert sorted(fold_sizes) == [1, 2, 3]
    for size in fold_sizes.values():
        assert_count_near_expected(size, 1 / 3, 1800)


def test_metrics_match_hand_computed_values(spark):
    scored = spark.createDataFrame(
        [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4,
        "label int, prediction int",
    )
    assert collect_tuples(metrics.binary_metrics(scored)) == [
        (3, 1, 2, 4, 10, 0.7, 0.75, 0.6)
    ]
    assert collect_tuples(metrics.binary_metrics(scored.limit(0))) == [(0,) * 8]
    matrix = metrics.confusion_matrix(
        scored.withColumn("model_name", lit("a")), ["a", "b"]
    )
    assert collect_tuples(matrix) == [
        ("a", 0, 4, 1),
        ("a", 1, 2, 3),
        ("b", 0, 0, 0),
        ("b", 1, 0, 0),
    ]


@pytest.mark.parametrize("name", SMALL_LEARNERS)
def test_model_learns_threshold_and_scores_identically_after_reload(
    warehouse, examples, name
):
    scored = training.train_model(warehouse, name, SMALL_LEARNERS[name], examples)
    assert training.metrics_table(warehouse, name).read().first().accuracy > 0.95
    assert_same_rows(
        training.load_model(warehouse.model(name)).score(
            scored.drop("score", "prediction")
        ),
        scored,
    )


@pytest.mark.parametrize("name", SMALL_LEARNERS)
@pytest.mark.parametrize("label", [0, 1])
def test_model_fits_single_class_data(examples, name, label):
    classifier = SMALL_LEARNERS[name](
        aggregate_examples(examples.where(col("label") == label))
    )
    assert set(collect_tuples(classifier.score(examples), "prediction")) == {(label,)}


def test_model_is_independent_of_holdout_labels_and_row_order(warehouse, examples):
    baseline = training.train_model(
        warehouse, "forest", SMALL_LEARNERS["forest"], examples
    )
    flipped = baseline.withColumn(
        "label", when(splits.is_test_row(), 1 - col("label")).otherwise(col("label"))
    )
    shuffled = flipped.select(*examples.columns).repartition(5)
    retrained = training.train_model(
        warehouse, "forest", SMALL_LEARNERS["forest"], shuffled
    )
    assert collect_tuples(baseline, "game_id", "score") == collect_tuples(
        retrained, "game_id", "score"
    )


def test_boosted_leaf_requires_at_least_20_games(spark):
    def count_leaves(positives):
        rows = [(10.0, 10.0, 10.0, 0)] * 500 + [(90.0, 90.0, 90.0, 1)] * positives
        return fit_boosted(
            aggregate_examples(
                spark.createDataFrame(rows, [*FEATURE_COLUMNS, "label"])
            ),
            trees=1,
        ).leaves.count()

    assert (count_leaves(19), count_leaves(20)) == (1, 2)


def test_training_error_reports_first_missing_feature(examples):
    with pytest.raises(ValueError, match="away_batting_rate"):
        training.with_pseudo_labels(
            examples.drop("away_batting_rate", "home_pitching_rate")
        )


@pytest.mark.parametrize("name", SMALL_LEARNERS)
def test_empty_training_set_produces_no_scores_or_artifacts(warehouse, examples, name):
    assert training.train_model(
        warehouse, name, SMALL_LEARNERS[name], examples.limit(0)
    ).isEmpty()
    assert not warehouse.model(name).exists()
    assert not training.metrics_table(warehouse, name).exists()
    assert training.load_scorer(warehouse, name)(examples).isEmpty()
    with pytest.raises(ValueError, match="no examples"):
        SMALL_LEARNERS[name](aggregate_examples(examples.limit(0)))


def test_single_games_expands_weighted_rows_up_to_sample_limit(examples):
    weighted = aggregate_examples(examples.withColumn("weight", lit(100)))
    assert collect_tuples(
        weighted.single_games(100_000, seed=1).groupBy("weight").count()
    ) == [(1, 90_000)]
    sample_size, positive_rate = (
        weighted.single_games(5000, seed=1).agg(F.count("*"), avg("label")).first()
    )
    assert (sample_size, positive_rate) == pytest.approx(
        (5000, weighted.hits / weighted.games), rel=0.02
    )


def test_forest_bootstraps_large_dataset_without_expanding_weighted_rows(
    warehouse, examples, monkeypatch
):
    weighted = aggregate_examples(examples.withColumn("weight", lit(1_000_000)))
    monkeypatch.delattr(type(weighted), "single_games")
    forest = fit_forest(weighted, trees=10, max_depth=5)
    forest.save(warehouse.model("forest"))
    leaves = load_forest_leaves(warehouse.model("forest")).toPandas()
    sample_sizes = leaves.groupby("tree_no")["games"].sum()
    assert (
        sample_sizes.nunique() == 10
        and (abs(sample_sizes - weighted.games) < 5 * math.sqrt(weighted.games)).all()
    )
    assert max(tree.depth for tree in forest.model.trees) == 5
    scored = training.load_model(warehouse.model("forest")).score(examples).toPandas()
    assert (scored["prediction"] == scored["label"]).mean() > 0.97
    for leaf in leaves.to_dict("records"):
        out_of_bounds = [
            (scored[name] <= leaf[low]) | (scored[name] > leaf[high])
            for name, (low, high) in BOUNDS.items()
        ]
        labels = scored["label"][~np.any(out_of_bounds, axis=0)]
        assert leaf["games"] == pytest.approx(1_000_000 * len(labels), rel=0.01)
        assert leaf["vote"] == pytest.approx(10_000 * labels.mean() - 5000, abs=25)
    retrained = fit_forest(
        aggregate_examples(weighted.rows.repartition(7)), trees=10, max_depth=5
    )
    assert_same_rows(retrained.score_each(examples), forest.score_each(examples))


def test_forest_score_matches_positive_rate_for_constant_features(spark):
    df = spark.range(2).selectExpr(
        *(f"50D AS {name}" for name in FEATURE_COLUMNS), "int(id) AS label"
    )
    forest = fit_forest(
        aggregate_examples(df.withColumn("weight", 100_000 + 200_000 * col("label"))),
        trees=3,
    )
    assert forest.score_each(df).first().score == pytest.approx(0.75, abs=0.005)


def test_seeded_forest_is_independent_of_cluster_size(spark, configure, monkeypatch):
    def fit_and_dump_trees(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configure({"spark.sql.shuffle.partitions": str(cores)})
        features = [
            f"pmod(hash(id, '{name}'), 10000) / 100 AS {name}"
            for name in FEATURE_COLUMNS
        ]
        train_examples = aggregate_examples(
            spark.range(25_000, numPartitions=cores).selectExpr(
                *features, "pmod(hash(id), 2) AS label"
            )
        )
        return [
            tree.toDebugString.split("\n", 1)[1]
            for tree in fit_forest(train_examples, trees=3).model.trees
        ]

    assert fit_and_dump_trees(2) == fit_and_dump_trees(7)


def test_logistic_fit_logs_non_convergence(examples, caplog):
    noisy = aggregate_examples(
        examples.withColumn("label", expr("if(game_id % 5 = 0, 1 - label, label)"))
    )
    fit_logistic(noisy)
    assert "stopped short" not in caplog.text
    fit_logistic(noisy, max_iterations=1)
    assert "stopped short" in caplog.text


def test_logistic_objective_matches_reference_minimum(spark, data_dir):
    _, min_loss = fit_newton_logistic(models.training_set(spark, data_dir).toPandas())
    (fitted,) = models.logistic_coefficients(spark, data_dir).collect()
    assert fitted.objective == pytest.approx(min_loss, rel=1e-10)


def test_logistic_coefficients_are_empty_for_single_class_data(examples):
    assert training.logistic_coefficients(examples.where("label = 1")).isEmpty()


def test_logistic_model_matches_reference_fit_on_training_split(spark, data_dir):
    scored = models.train_logistic(spark, data_dir)
    assert_same_rows(
        scored.drop("subset", "score", "prediction"),
        run_duckdb_sql(data_dir, models_sql.TRAINING_SET),
    )
    pdf = scored.toPandas()
    weights, _ = fit_newton_logistic(pdf[pdf["subset"] == "train"])
    assert pdf["score"].to_numpy() == pytest.approx(
        sigmoid(build_design_matrix(pdf) @ weights), abs=1e-4
    )
    assert (pdf["prediction"] == (pdf["score"] > 0.5)).all()


def test_starter_model_uses_five_features(spark, larger_dir):
    pdf = models.train_with_starters(spark, larger_dir).toPandas()
    games = collect_dicts(pitchers.first_innings_with_starters(spark, larger_dir))
    completed = [
        row for row in games if None not in (runs(row["away_1"]), runs(row["home_1"]))
    ]
    games_with_era = [
        row for row in completed if None not in (row["away_era"], row["home_era"])
    ]
    assert sorted(pdf["game_id"]) == sorted(row["game_id"] for row in games_with_era)
    features = [*FEATURE_COLUMNS, "away_era", "home_era"]
    weights, _ = fit_newton_logistic(pdf[pdf["subset"] == "train"], features)
    assert pdf["score"].to_numpy() == pytest.approx(
        sigmoid(build_design_matrix(pdf, features) @ weights), abs=1e-4
    )


def test_backtest_trains_only_on_earlier_seasons(spark, sample_dir):
    all_games = (
        models.training_set(spark, sample_dir)
        .withColumn("season", year("game_date"))
        .toPandas()
    )
    scored = models.walk_forward_backtest(spark, sample_dir).toPandas()
    assert sorted(set(scored["season"])) == sorted(set(all_games["season"]))[1:]
    for season, season_pdf in scored.groupby("season"):
        train_pdf = all_games[all_games["season"] < season]
        expected = sigmoid(
            build_design_matrix(all_games[all_games["season"] == season])
            @ fit_newton_logistic(train_pdf)[0]
        )
        assert set(season_pdf["train_rows"]) == {len(train_pdf)}
        assert np.sort(season_pdf["score"]) == pytest.approx(
            np.sort(expected), abs=1e-4
        )


def test_backtest_is_empty_for_single_season(examples):
    assert training.walk_forward(examples.where("year(game_date) = 2024")).isEmpty()


def test_pseudo_label_model_learns_threshold(spark, sample_dir):
    scored = models.train_pseudo_label_logistic(spark, sample_dir)
    predictions = run_duckdb_sql(sample_dir, forecasts_sql.SNAPSHOT_PREDICTIONS)
    assert_same_rows(scored.drop("label", "subset", "score", "prediction"), predictions)
    board = models.logistic_model_board(spark, sample_dir)
    results = drop_columns(
        run_duckdb_sql(sample_dir, forecasts_sql.RESULTS), "away_1", "home_1"
    )
    assert_same_rows(board.drop("prediction", "model_pick"), results)
    for pdf in (scored.where(splits.is_test_row()).toPandas(), board.toPandas()):
        assert (pdf["prediction"] == (pdf["probability"] >= 50)).mean() >= 0.97


def test_retrained_forest_changes_only_pick_columns(spark, data_dir):
    pick_columns = ["prediction", "model_pick", "confidence", "model_correct"]
    board = models.retrained_pick_board(spark, data_dir)
    assert_same_rows(
        board.drop("score", *pick_columns),
        drop_columns(run_duckdb_sql(data_dir, dashboard_sql.PICK_BOARD), *pick_columns),
    )
    assert board.where("prediction != int(score > 0.5)").isEmpty()
    assert board.where(
        "(confidence = 'Strong') != (tier > 2 AND prediction = 1)"
    ).isEmpty()


def test_models_are_compared_on_same_split(warehouse, examples):
    warehouse.table(training.TRAINING_TABLE).replace(examples)
    holdout = splits.split_train_test(examples).where(splits.is_test_row())
    report = training.compare_models(warehouse, SMALL_LEARNERS).collect()
    assert sorted(row.model_name for row in report) == sorted(SMALL_LEARNERS)
    for row in report:
        expected = metrics.binary_metrics(
            training.load_model(warehouse.model(row.model_name)).score(holdout)
        ).first()
        assert (row.games, row.test_rows) == (900, expected.row_count)
        assert [row[cell] for cell in metrics.CONFUSION_CELLS] == [
            expected[cell] for cell in metrics.CONFUSION_CELLS
        ]


def test_cross_validation_saves_model_with_best_depth(warehouse, examples):
    report = training.cross_validate_forest(
        warehouse, examples, depths=(0, 4), trees=10
    ).toPandas()
    assert report.groupby("max_depth")["test_rows"].sum().tolist() == [900, 900]
    assert report["mean_accuracy"].tolist() == pytest.approx(
        report.groupby("max_depth")["accuracy"].transform("mean")
    )
    assert report[report["chosen"]]["max_depth"].tolist() == [4, 4, 4]
    assert training.load_model(warehouse.model("forest")).model.getMaxDepth() == 4


def test_cross_validation_breaks_ties_by_smallest_depth(warehouse, examples):
    report = training.cross_validate_forest(
        warehouse, examples.where("label = 1"), depths=(3, 2), folds=2, trees=2
    )
    assert collect_tuples(report.where("chosen"), "max_depth") == [(2,), (2,)]
