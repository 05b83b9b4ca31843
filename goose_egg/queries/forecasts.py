"""Queries that generate, grade and refresh predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from goose_egg.functions.innings import HIT
from goose_egg.ml.frozen import frozen_scorer
from goose_egg.operators import grading, predictions
from goose_egg.operators.ordering import first_rows, last_distinct_rows
from goose_egg.plans import history, ledger, refresh
from goose_egg.plans.forecasts import revise_forecasts, update_forecasts
from goose_egg.schemas import GAME_KEY, HISTORY_ORDER
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.warehouse import PREDICTIONS, Warehouse


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end daily refresh on the raw scoreboards and pages, and return the stored results."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    scoreboards = inputs.read("scoreboards")
    pages = inputs.read("boxscore_pages")
    refresh.daily_refresh(
        warehouse,
        scoreboards,
        pages,
        inputs.read("team_rates"),
        initial=inputs.read("boxscores"),
    )
    return warehouse.results.read().select(*grading.BOARD_COLUMNS)


def refresh_with_new_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh that rebuilds the team rates, and return each matchup's prediction, graded games and hits."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_from_updates(
        warehouse, inputs.read("boxscore_updates"), initial=inputs.read("boxscores")
    )
    agg_exprs = [
        F.count("*").alias("graded_games"),
        count_if(col("result") == HIT).alias("hits"),
    ]
    result_counts = warehouse.results.read().groupBy(*GAME_KEY).agg(*agg_exprs)
    return (
        warehouse.predictions.read()
        .join(result_counts, GAME_KEY, "left")
        .fillna(0, ["graded_games", "hits"])
    )


def revised_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored predictions that change when missing team rates are computed from history, not defaulted."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history.seed_history(warehouse, inputs.read("boxscores"))
    update_forecasts(warehouse, supplied_rates := inputs.read("team_rates"))
    return revise_forecasts(warehouse, supplied_rates, fill_missing=True)


def daily_forecast_ledger(
    spark: SparkSession, data_dir: str, end_date: date | None = None
) -> DataFrame:
    """Return the pre-game forecasts published by each daily run, joined to the final game outcomes."""
    inputs = Inputs(spark, data_dir)
    forest_scorer = frozen_scorer(inputs.read("model_leaves"), "forest")
    updates = inputs.read("boxscore_updates")
    return ledger.run_ledger(
        Warehouse.scratch(spark),
        updates,
        forest_scorer,
        end_date,
        initial=inputs.read("boxscores"),
    )


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run health checks on the dashboard tables before and after predictions and results are written."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history.seed_history(warehouse, inputs.read("boxscores"))
    health_before = refresh.table_health(warehouse).select(
        lit("before").alias("stage"), "*"
    )
    games = warehouse.history.read()
    refresh.store_predictions(warehouse, games, inputs.read("team_rates"))
    refresh.store_results(warehouse, games)
    return health_before.unionByName(
        refresh.table_health(warehouse).withColumn("stage", lit("after"))
    )


def predict_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's probability using team rates computed from the same game history."""
    games = Inputs(spark, data_dir).read("boxscores", heavy_work=True)
    live_predictions = predictions.predict_live(games)
    return (
        Warehouse.scratch(spark)
        .table(PREDICTIONS)
        .replace(live_predictions, expected_rows=games.count())
    )


def predict_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each matchup's probability using the supplied team rates."""
    inputs = Inputs(spark, data_dir)
    return refresh.store_predictions(
        Warehouse.scratch(spark), inputs.read("boxscores"), inputs.read("team_rates")
    )


def both_halves_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each matchup's probability from both half-innings, adding the home batting and away pitching rates."""
    inputs = Inputs(spark, data_dir)
    return predictions.predict_both_halves(
        inputs.read("boxscores"), inputs.read("team_rates")
    )


def point_in_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each matchup's probability using only games played before its game date."""
    return predictions.predict_point_in_time(Inputs(spark, data_dir).read("boxscores"))


def grade_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the stored predictions against actual first-inning outcomes."""
    return graded_warehouse(spark, data_dir).results.read()


def confident_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results with a predicted probability of at least 65%."""
    high_confidence_results = grading.confident_results(results(spark, data_dir))
    return (
        Warehouse.scratch(spark)
        .table("confident_results")
        .replace(high_confidence_results)
    )


def latest_predictions(
    spark: SparkSession, data_dir: str, count: int = 425
) -> DataFrame:
    """Return the last ``count`` predictions by ``HISTORY_ORDER``."""
    inputs = Inputs(spark, data_dir)
    latest_matchups = last_distinct_rows(inputs.read("boxscores"), HISTORY_ORDER, count)
    return predictions.with_forecast(latest_matchups, inputs.read("team_rates")).select(
        "place", *GAME_KEY, "probability"
    )


def earliest_results(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` results by ``HISTORY_ORDER``."""
    inputs = Inputs(spark, data_dir)
    graded_games = grading.grade_games(inputs.read("boxscores"))
    earliest_games = first_rows(
        graded_games, [*HISTORY_ORDER, "game_id", "actual_runs"], count
    )
    return predictions.with_forecast(earliest_games, inputs.read("team_rates")).select(
        "place", "game_id", *GAME_KEY, "probability", "actual_runs", "result"
    )


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as :func:`grade_predictions` without writing any tables."""
    inputs = Inputs(spark, data_dir)
    return grading.grade_snapshot(inputs.read("boxscores"), inputs.read("team_rates"))


def graded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse populated with the predictions and results for the inputs."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    games = inputs.read("boxscores")
    refresh.store_predictions(warehouse, games, inputs.read("team_rates"))
    refresh.store_results(warehouse, games)
    return warehouse
