"""Queries for model training, comparison and inference."""

from pyspark.sql import DataFrame, SparkSession

from goose_egg.ml import splits
from goose_egg.ml.boosting import fit_boosted
from goose_egg.ml.classifiers import fit_forest, fit_logistic
from goose_egg.ml.leaves import count_rows_per_leaf
from goose_egg.operators import board, grading, predictions
from goose_egg.operators.games import completed_games
from goose_egg.plans import promotion, training
from goose_egg.queries.dashboard import outcome_board
from goose_egg.queries.forecasts import graded_warehouse, results
from goose_egg.queries.pitchers import first_innings_with_starters
from goose_egg.schemas import FEATURE_COLUMNS, FORECAST_COLUMNS, GAME_KEY
from goose_egg.session import materialize
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.warehouse import Warehouse

_STARTER_FEATURES = ["away_era", "home_era"]


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training table from the stored predictions and results."""
    return training.store_training_set(graded_warehouse(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled games deterministically into 80% training and 20% test sets."""
    labelled_games = grading.label_games(Inputs(spark, data_dir).read("boxscores"))
    return splits.split_train_test(labelled_games)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training split and score every graded game."""
    return _train_and_score(spark, data_dir, "logistic")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and score every graded game."""
    return _train_and_score(spark, data_dir, "forest")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and score every graded game."""
    return _train_and_score(spark, data_dir, "boosted")


def train_pseudo_label_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the pseudo-label ``probability >= 50`` and score every matchup."""
    model_name = training.PSEUDO_LABEL_MODEL
    learner = training.PSEUDO_LABEL_LEARNER
    return training.train_model(
        Warehouse.scratch(spark),
        model_name,
        learner,
        _load_pseudo_labelled_examples(spark, data_dir),
    )


def train_with_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression with both starters' ERAs as extra features and score completed games that have both."""
    games = completed_games(first_innings_with_starters(spark, data_dir)).dropna(
        subset=_STARTER_FEATURES
    )
    examples = predictions.with_forecast(
        games, Inputs(spark, data_dir).read("team_rates")
    ).selectExpr(
        "game_id",
        *GAME_KEY,
        *FORECAST_COLUMNS,
        *_STARTER_FEATURES,
        "scoreless AS label"
    )
    feature_columns = [*FEATURE_COLUMNS, *_STARTER_FEATURES]
    return training.train_model(
        Warehouse.scratch(spark),
        "with_starters",
        fit_logistic,
        examples,
        feature_columns,
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hold-out metrics of the logistic, forest and boosted models on the same split."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(training.TRAINING_TABLE).replace(
        _load_labelled_examples(spark, data_dir)
    )
    return training.compare_models(warehouse)


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold cross-validation accuracy of forests of depth 4, 8 and 12, flagging the best depth."""
    return training.cross_validate_forest(
        Warehouse.scratch(spark), _load_labelled_examples(spark, data_dir)
    ).select(
        "max_depth", "fold", "games", "test_rows", "accuracy", "mean_accuracy", "chosen"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each season's games with a logistic regression fitted on earlier seasons only."""
    return training.walk_forward(_load_labelled_examples(spark, data_dir)).select(
        "season",
        "game_id",
        *GAME_KEY,
        "probability",
        "label",
        "train_rows",
        "score",
        "prediction"
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression fitted on all labelled games."""
    return training.logistic_coefficients(
        _load_labelled_examples(spark, data_dir)
    ).selectExpr(
        "games",
        "objective",
        "intercept",
        "weights[0] AS probability_weight",
        "weights[1] AS batting_weight",
        "weights[2] AS pitching_weight",
    )


def retrained_pick_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a random forest, then use it to build the pick board."""
    games = Inputs(spark, data_dir).read("boxscores")
    forest_scorer = _save_and_load_scorer(
        "forest", fit_forest, _load_labelled_examples(spark, data_dir), games
    )
    return board.pick_board(
        materialize(outcome_board(spark, data_dir)), forest_scorer
    ).select(
        *grading.BOARD_COLUMNS,
        "score",
        "tier",
        "tier_label",
        "prediction",
        "model_pick",
        "confidence",
        "model_correct"
    )


def logistic_model_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graded game with the saved pseudo-label model's pick and the actual outcome."""
    model_name = training.PSEUDO_LABEL_MODEL
    learner = training.PSEUDO_LABEL_LEARNER
    scorer = _save_and_load_scorer(
        model_name, learner, _load_pseudo_labelled_examples(spark, data_dir)
    )
    return board.model_board(results(spark, data_dir), scorer).select(
        "game_id",
        *GAME_KEY,
        *FORECAST_COLUMNS,
        "prediction",
        "model_pick",
        "actual_runs",
        "result"
    )


def boosted_model_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a boosted model, then return each graded game with the model's pick and pick shares."""
    warehouse = graded_warehouse(spark, data_dir)
    split_examples = splits.split_train_test(
        grading.label_results(warehouse.results.read())
    )
    training.fit_on_split(warehouse, {"boosted": fit_boosted}, split_examples)
    return training.saved_model_board(warehouse, "boosted")


def promote_retrained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the supplied forest with a full-depth one and return its leaves with the rebuilt board's row counts."""
    warehouse = graded_warehouse(spark, data_dir)
    supplied_leaves = Inputs(spark, data_dir).read("model_leaves")
    promoted_leaves = promotion.promote_forest(
        warehouse, training.store_training_set(warehouse), supplied_leaves
    )
    return count_rows_per_leaf(
        promotion.rebuild_board(warehouse, "forest", supplied_leaves),
        promoted_leaves.drop("games"),
    )


def freeze_boosted_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a boosted model with leaf-wise growth on all labelled games and return its leaves with their game counts."""
    return promotion.promote_boosted(
        Warehouse.scratch(spark), _load_labelled_examples(spark, data_dir)
    )


def _load_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.label_results(results(spark, data_dir))


def _load_pseudo_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    matchups = predictions.predict_snapshot(
        inputs.read("boxscores"), inputs.read("team_rates")
    )
    return training.with_pseudo_labels(matchups)


def _train_and_score(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    examples = _load_labelled_examples(spark, data_dir).select(
        "game_id", *GAME_KEY, *FORECAST_COLUMNS, "label"
    )
    return training.train_model(
        Warehouse.scratch(spark), model_name, training.LEARNERS[model_name], examples
    )


def _save_and_load_scorer(
    model_name: str,
    learner: training.Learner,
    examples: DataFrame,
    games: DataFrame | None = None,
) -> board.Scorer:
    warehouse = Warehouse.scratch(examples.sparkSession)
    training.fit_on_split(
        warehouse, {model_name: learner}, splits.split_train_test(examples, games=games)
    )
    return training.load_scorer(warehouse, model_name)
