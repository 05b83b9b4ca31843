"""Evaluation queries for the predicted probabilities and the frozen models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from goose_egg.functions.innings import outcome_label
from goose_egg.ml import metrics
from goose_egg.ml.frozen import FROZEN_MODELS, every_model_scorer
from goose_egg.operators import board, calibration, predictions, records
from goose_egg.queries.forecasts import results
from goose_egg.schemas import GAME_KEY
from goose_egg.sources.inputs import Inputs


def model_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per graded game and frozen model, with the model's pick and the actual outcome."""
    scorer = every_model_scorer(Inputs(spark, data_dir).read("model_leaves"))
    return board.model_board(results(spark, data_dir), scorer).select(
        "model_name",
        "game_id",
        *GAME_KEY,
        "probability",
        "prediction",
        "model_pick",
        "actual_runs",
        "result"
    )


def model_pick_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative share of graded games that each frozen model predicts as scoreless."""
    return records.daily_pick_percentages(model_board(spark, data_dir))


def frozen_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frozen model's accuracy, precision and recall, per season and overall."""
    return metrics.season_metrics(_load_labelled_picks(spark, data_dir)).selectExpr(
        "model_name",
        "season",
        "row_count AS games",
        "accuracy",
        "hit_precision",
        "hit_recall",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count graded games by actual and predicted class for each frozen model."""
    return metrics.confusion_matrix(
        _load_labelled_picks(spark, data_dir), FROZEN_MODELS
    )


def tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and observed rates of scoreless first innings in each tier."""
    return calibration.tier_calibration(_load_forecast_outcomes(spark, data_dir))


def point_in_time_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier calibration for point-in-time predictions, which use team rates from earlier games only."""
    games = Inputs(spark, data_dir).read("boxscores")
    return calibration.tier_calibration(
        calibration.predicted_outcomes(games, predictions.predict_point_in_time(games))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate at each probability threshold and flag whether it meets the target."""
    return calibration.threshold_sweep(_load_forecast_outcomes(spark, data_dir))


def probability_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's ROC AUC as a predictor of a scoreless first inning."""
    return calibration.feature_auc(_load_forecast_outcomes(spark, data_dir))


def head_to_head_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and observed rates of scoreless first innings for each pair of teams."""
    return calibration.head_to_head(_load_forecast_outcomes(spark, data_dir))


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate probability quantiles per season, for comparison with the tier thresholds."""
    inputs = Inputs(spark, data_dir)
    matchups = predictions.predict_snapshot(
        inputs.read("boxscores"), inputs.read("team_rates")
    )
    return calibration.probability_quantiles(matchups)


def _load_labelled_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_board(spark, data_dir).withColumn(
        "label", outcome_label(col("actual_runs"))
    )


def _load_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return calibration.forecast_outcomes(
        inputs.read("boxscores"), inputs.read("team_rates")
    )
