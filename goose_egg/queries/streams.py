"""Queries that run a streaming job over all available input files and return its output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from goose_egg.ml.frozen import frozen_scorer
from goose_egg.schemas import FIRST_INNING_COLUMNS, GAME_COLUMNS, GAME_KEY
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.warehouse import Warehouse
from goose_egg.streaming import history, landing, monitors


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of parsed fetches into the history table."""
    return _run_history_stream(spark, data_dir, GAME_COLUMNS).history.read()


def stream_team_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each team's rates as fetches add, settle and correct games."""
    warehouse = _run_history_stream(
        spark, data_dir, FIRST_INNING_COLUMNS, history.team_rates_view
    )
    return (
        warehouse.table(history.LIVE_TEAM_RATES)
        .read()
        .select("team", "games", "batting_rate", "pitching_rate")
    )


def stream_grade_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the results table, updating or retracting a grade when a later fetch changes the game."""
    warehouse = _run_history_stream(
        spark,
        data_dir,
        FIRST_INNING_COLUMNS,
        history.results_view(Inputs(spark, data_dir).read("team_rates")),
    )
    return warehouse.results.read().select(
        "game_id", *GAME_KEY, "probability", "actual_runs", "result"
    )


def stream_daily_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the win-loss record for each game date from the stream of parsed fetches."""
    return (
        _run_history_stream(
            spark, data_dir, FIRST_INNING_COLUMNS, history.daily_record_view
        )
        .table(history.DAILY_RECORD)
        .read()
    )


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally parse games as scoreboards and pages arrive."""
    scoreboards, pages = map(
        Inputs(spark, data_dir).stream, ["scoreboards", "boxscore_pages"]
    )
    return landing.follow_pages(Warehouse.scratch(spark), scoreboards, pages)


def stream_refresh_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline on raw scoreboards and pages, and return the pick board."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rates_snapshot = inputs.read("team_rates")
    forest_scorer = frozen_scorer(inputs.read("model_leaves"), "forest")
    view_updaters = history.build_forecast_views(
        rates_snapshot, forest_scorer, "forest"
    )
    scoreboards = inputs.stream("scoreboards")
    pages = inputs.stream("boxscore_pages")
    history.run_payload_streams(
        warehouse, scoreboards, pages, inputs.read("boxscores"), view_updaters
    )
    return warehouse.table(history.PICK_BOARD).read()


def stream_latest_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the projected starters as new grids arrive."""
    return landing.run_starter_grid_stream(
        Warehouse.scratch(spark), Inputs(spark, data_dir).stream("starter_grids")
    )


def stream_score_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frozen forest's pick for each matchup when it first appears in the stream."""
    inputs = Inputs(spark, data_dir)
    forest_scorer = frozen_scorer(inputs.read("model_leaves"), "forest")
    updates = inputs.stream("boxscore_updates")
    picks = monitors.publish_picks(
        Warehouse.scratch(spark), updates, inputs.read("team_rates"), forest_scorer
    )
    return picks.select(*GAME_KEY, "probability", "tier", "prediction", "confidence")


def stream_game_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each game was first seen, when its first inning settled and whether it reverted to pending."""
    return monitors.track_settlement(
        Warehouse.scratch(spark), Inputs(spark, data_dir).stream("boxscore_updates")
    )


def stream_fetch_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly volume and data quality metrics for the stream of parsed fetches."""
    return monitors.track_activity(
        Warehouse.scratch(spark), Inputs(spark, data_dir).stream("boxscore_updates")
    )


def _run_history_stream(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    *view_updaters: history.ViewUpdater
) -> Warehouse:
    """Run the history stream in a scratch warehouse, pruning the history to the ``columns`` that the views need."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    updates = inputs.stream("boxscore_updates").select("fetch_id", *columns)
    history.run_history_stream(
        warehouse,
        updates,
        view_updaters,
        initial=inputs.read("boxscores").select(*columns),
    )
    return warehouse
