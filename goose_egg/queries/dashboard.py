"""Dashboard queries: picks, win-loss records and the win trend."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from goose_egg.ml.frozen import frozen_scorer
from goose_egg.operators import board, grading, records, trends
from goose_egg.operators.games import latest_completed_date
from goose_egg.plans.dashboard import Dashboard
from goose_egg.queries.forecasts import graded_warehouse, results
from goose_egg.schemas import GAME_KEY
from goose_egg.sources.inputs import Inputs

_PICK_AND_OUTCOME = ["model_pick", "confidence", "actual_runs", "result"]


def pick_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game with its tier, the frozen forest's pick, the confidence label and the outcome."""
    scorer = frozen_scorer(Inputs(spark, data_dir).read("model_leaves"), "forest")
    return board.pick_board(outcome_board(spark, data_dir), scorer)


def stored_outcome_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join stored predictions to stored results ("Pending" if unmatched), as the dashboard does after a refresh."""
    warehouse = graded_warehouse(spark, data_dir)
    return grading.join_results_left(
        warehouse.predictions.read(), warehouse.results.read()
    )


def day_slate(spark: SparkSession, data_dir: str, day: date | None = None) -> DataFrame:
    """Return the games on ``day``, most confident first. Defaults to the latest date with a completed first inning."""
    day = day or latest_completed_date(Inputs(spark, data_dir).read("boxscores"))
    slate = board.day_slate(pick_board(spark, data_dir), day)
    return slate.select(
        "slate_no", "game_id", *GAME_KEY, "tier_label", *_PICK_AND_OUTCOME
    )


def dashboard_as_of(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the daily record, cumulative record and win trend as of ``day``, from stored predictions and results.

    ``day`` defaults to the latest date with a completed first inning; if there is none, the result is empty.
    """
    inputs = Inputs(spark, data_dir)
    day = day or latest_completed_date(inputs.read("boxscores"))
    scorer = frozen_scorer(inputs.read("model_leaves"), "forest")
    overview = Dashboard(graded_warehouse(spark, data_dir), scorer, day).publish()
    return overview.dropna(subset="game_date").select(
        *("scope", "section", "line_no", "game_date", "confidence"),
        *("total", "wins", "model_hits", "win_pct", "smoothed_win_pct"),
    )


def best_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's games with a probability of at least 70, most confident first."""
    bets = board.best_bets(pick_board(spark, data_dir))
    return bets.select(
        "game_date",
        "bet_no",
        "game_id",
        "away_team",
        "home_team",
        "probability",
        *_PICK_AND_OUTCOME,
    )


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that have at least one game."""
    return board.available_dates(Inputs(spark, data_dir).read("boxscores"))


def daily_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily wins and losses, for all games and for the high tiers."""
    return records.daily_record(outcome_board(spark, data_dir))


def cumulative_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative wins and losses by date, for all games and for the high tiers."""
    return records.cumulative_record(outcome_board(spark, data_dir))


def settled_cumulative_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative record for graded games only, so that pending games do not count as losses."""
    return records.cumulative_record(results(spark, data_dir))


def daily_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily record per confidence label."""
    return records.daily_by_confidence(pick_board(spark, data_dir))


def cumulative_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative record by date and confidence label."""
    return records.cumulative_by_confidence(pick_board(spark, data_dir))


def final_win_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the final win percentage is at least 60, for all games and for the high tiers."""
    return records.final_win_status(outcome_board(spark, data_dir))


def win_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running win percentage and its moving average after each game."""
    return trends.win_trend(
        grading.game_outcomes(Inputs(spark, data_dir).read("boxscores"))
    )


def high_tier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win trend for games in tiers 3 to 5 only."""
    return trends.win_trend(board.high_tier(outcome_board(spark, data_dir)))


def outcome_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every graded game and pending matchup with its prediction and result."""
    inputs = Inputs(spark, data_dir)
    return grading.outcome_board(inputs.read("boxscores"), inputs.read("team_rates"))
