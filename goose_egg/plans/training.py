"""Jobs that train, evaluate and save models. They are run manually; the daily refresh does not retrain."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, desc, lit, rank, year

from goose_egg.functions.picks import pseudo_label
from goose_egg.ml import metrics, splits
from goose_egg.ml.boosting import BoostedTrees, fit_boosted
from goose_egg.ml.classifiers import Classifier, fit_forest, fit_logistic, no_scores
from goose_egg.ml.examples import Examples, aggregate_examples, count_examples
from goose_egg.operators import board, grading, records
from goose_egg.operators.columns import require_columns
from goose_egg.schemas import FEATURE_COLUMNS
from goose_egg.session import materialize, run_concurrently, small_tasks
from goose_egg.sources.tables import Table
from goose_egg.sources.versions import VersionedFolder
from goose_egg.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Model = Classifier | BoostedTrees
Learner = Callable[[Examples], Model]

TRAINING_TABLE = "training"
LEARNERS: dict[str, Learner] = {
    "logistic": fit_logistic,
    "forest": fit_forest,
    "boosted": fit_boosted,
}
PSEUDO_LABEL_MODEL = "pseudo_label_logistic"
PSEUDO_LABEL_LEARNER: Learner = partial(fit_logistic, max_iterations=100)


class FitResult(NamedTuple):
    """A fitted model (None if there was no training data) and its holdout metrics."""

    classifier: Model | None
    report: DataFrame


def store_training_set(warehouse: Warehouse) -> DataFrame:
    """Overwrite the training table with examples built from the stored predictions and results."""
    examples = grading.training_set(
        warehouse.predictions.read(), warehouse.results.read()
    )
    return warehouse.table(TRAINING_TABLE).replace(examples)


def with_pseudo_labels(predictions: DataFrame) -> DataFrame:
    """Add a pseudo-label to each prediction, indicating whether its probability is at least 50.

    The label is derived from a feature, so metrics on it measure goodness of fit, not forecast skill.
    """
    return require_columns(predictions, FEATURE_COLUMNS).withColumn(
        "label", pseudo_label(col("probability"))
    )


def train_model(
    warehouse: Warehouse,
    name: str,
    learner: Learner,
    examples: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Fit on 80% of ``examples`` and return all rows with ``subset``, ``score`` and ``prediction`` columns.

    The model is evaluated and saved by :func:`fit_on_split`. The result is empty if there are no training rows.
    """
    with small_tasks(warehouse.spark):
        split_df = materialize(
            splits.split_train_test(require_columns(examples, features))
        )
    classifier, _ = fit_on_split(warehouse, {name: learner}, split_df, features)[name]
    return classifier.score(split_df) if classifier else no_scores(split_df)


def fit_on_split(
    warehouse: Warehouse,
    learners: Mapping[str, Learner],
    split_df: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> dict[str, FitResult]:
    """Fit each learner on the "train" rows of ``split_df``, which is read only once for all learners.

    Each model is saved under its name. Its confusion matrix, accuracy, precision and recall on the "test" rows
    are written to the ``<name>_metrics`` table. If there are no training rows, nothing is fitted or stored.
    """
    counts = count_examples(split_df, features, by=["subset"])
    train_examples = Examples.of(counts.filter(~splits.is_test_row()), features)

    def fit_and_evaluate(name: str) -> FitResult:
        classifier = learners[name](train_examples) if train_examples.games else None
        report = _evaluate_model(
            classifier, counts.filter(splits.is_test_row())
        ).select(
            lit(name).alias("model_name"),
            (col("row_count") + train_examples.games).alias("games"),
            col("row_count").alias("test_rows"),
            *metrics.CONFUSION_CELLS,
            *metrics.METRIC_COLUMNS,
        )
        _save_model(warehouse, name, classifier, train_examples)
        return FitResult(
            classifier,
            metrics_table(warehouse, name).replace(report) if classifier else report,
        )

    return dict(
        zip(
            learners,
            run_concurrently(
                warehouse.spark, [partial(fit_and_evaluate, name) for name in learners]
            ),
        )
    )


def load_model(folder: VersionedFolder) -> Model:
    """Load the latest model saved in ``folder``, detecting its type from the version metadata."""
    return (
        BoostedTrees if folder.current().details.get("kind") == "leaves" else Classifier
    ).load(folder)


def load_scorer(warehouse: Warehouse, name: str) -> board.Scorer:
    """Load a saved model's scorer; no training data is needed. If no model is saved, the scorer returns no rows."""
    folder = warehouse.model(name)
    return load_model(folder).score if folder.exists() else no_scores


def saved_model_board(warehouse: Warehouse, name: str) -> DataFrame:
    """Return each stored result with a saved model's pick and the daily and cumulative percentage of hit picks."""
    graded = materialize(
        grading.join_results(warehouse.predictions.read(), warehouse.results.read())
    )
    return records.with_pick_percentages(
        materialize(board.model_board(graded, load_scorer(warehouse, name)))
    )


def metrics_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table that stores a saved model's holdout metrics."""
    return warehouse.table(f"{name}_metrics")


def compare_models(
    warehouse: Warehouse, learners: Mapping[str, Learner] = LEARNERS
) -> DataFrame:
    """Fit and save every learner on the same split of the training table, returning one metrics row per model."""
    fit_results = fit_on_split(
        warehouse,
        learners,
        splits.split_train_test(warehouse.table(TRAINING_TABLE).read()),
    )
    return reduce(
        DataFrame.unionByName, (result.report for result in fit_results.values())
    )


def walk_forward(examples: DataFrame, learner: Learner = fit_logistic) -> DataFrame:
    """Score each season after the first with a model trained only on the seasons before it."""
    with_season = examples.withColumn("season", year("game_date"))
    counts = count_examples(with_season, by=["season"])
    seasons = sorted(row.season for row in counts.select("season").distinct().collect())

    def score_season(season: int) -> DataFrame:
        train_examples = aggregate_examples(counts.filter(col("season") < season))
        # Filter on a date range for predicate pushdown; a filter on the derived year would not be pushed down.
        games = with_season.filter(
            col("game_date").between(date(season, 1, 1), date(season, 12, 31))
        )
        return learner(train_examples).score(
            games.withColumn("train_rows", lit(train_examples.games).cast("long"))
        )

    empty_df = no_scores(with_season.selectExpr("*", "0L AS train_rows"))
    scored_dfs = run_concurrently(
        examples.sparkSession, [partial(score_season, season) for season in seasons[1:]]
    )
    return reduce(DataFrame.unionByName, scored_dfs, empty_df)


def cross_validate_forest(
    warehouse: Warehouse,
    examples: DataFrame,
    depths: Sequence[int] = (4, 8, 12),
    folds: int = 3,
    trees: int = 100,
) -> DataFrame:
    """Cross-validate each depth, then refit on all examples with the best depth and save the model as "forest".

    The best depth has the highest mean accuracy; ties go to the smallest depth.
    """
    counts = count_examples(splits.assign_folds(examples, folds), by=["fold"])
    train_by_fold = {
        fold: aggregate_examples(counts.filter(col("fold") != fold))
        for fold in range(1, folds + 1)
    }

    def evaluate_fold(depth: int, fold: int) -> DataFrame:
        forest = (
            fit_forest(train_by_fold[fold], trees, depth)
            if train_by_fold[fold].games
            else None
        )
        fold_metrics = _evaluate_model(forest, counts.filter(col("fold") == fold))
        trial = fold_metrics.selectExpr(
            f"{depth} AS max_depth",
            f"{fold} AS fold",
            "row_count AS test_rows",
            "accuracy",
        )
        return materialize(trial)

    trials = [
        partial(evaluate_fold, depth, fold)
        for depth in sorted(depths, reverse=True)
        for fold in train_by_fold
    ]
    all_examples = aggregate_examples(counts)
    report = materialize(
        _select_best_depth(
            reduce(DataFrame.unionByName, run_concurrently(warehouse.spark, trials))
        )
    )
    best_model = (
        fit_forest(all_examples, trees, report.filter("chosen").first().max_depth)
        if all_examples.games
        else None
    )
    _save_model(warehouse, "forest", best_model, all_examples)
    return report.withColumn("games", lit(all_examples.games).cast("long"))


def logistic_coefficients(examples: DataFrame) -> DataFrame:
    """Fit the logistic model on all examples and return a one-row summary, or no rows unless both labels occur."""
    all_examples = aggregate_examples(examples)
    if not all_examples.has_both_labels:
        schema = "games long, objective double, intercept double, weights array<double>"
        return examples.sparkSession.createDataFrame([], schema)
    return metrics.logistic_objective(fit_logistic(all_examples), all_examples)


def _evaluate_model(classifier: Model | None, holdout_df: DataFrame) -> DataFrame:
    """Compute binary classification metrics on ``holdout_df``. Without a model, every prediction is 0 (miss)."""
    scored = (
        classifier.score_each(holdout_df)
        if classifier
        else holdout_df.withColumn("prediction", lit(0))
    )
    return metrics.binary_metrics(scored)


def _save_model(
    warehouse: Warehouse, name: str, classifier: Model | None, train_examples: Examples
) -> None:
    if classifier:
        classifier.save(warehouse.model(name))
        log.info("Fitted model %s on %d games", name, train_examples.games)
    else:
        log.warning("There are no training rows, so no model %s is saved", name)


def _select_best_depth(trials: DataFrame) -> DataFrame:
    # Sum the folds in a fixed order so that equal accuracies give identical floating-point means.
    depth_window = Window.partitionBy("max_depth").orderBy("fold")
    all_folds_window = depth_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    averaged = trials.withColumn(
        "mean_accuracy", avg("accuracy").over(all_folds_window)
    )
    return averaged.withColumn(
        "chosen", rank().over(Window.orderBy(desc("mean_accuracy"), "max_depth")) == 1
    )
