"""Data quality audits of the game history and its update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from goose_egg.operators import feed, games, quality
from goose_egg.plans.history import validate_history
from goose_egg.schemas import GAME_KEY
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.warehouse import Warehouse


def completed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with a completed first inning, including its runs and both outcome flags."""
    completed = games.completed_games(Inputs(spark, data_dir).read("boxscores"))
    return completed.select(
        "game_id", *GAME_KEY, "away_runs", "home_runs", "yrfi", "scoreless"
    )


def validate_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history and return one row per failed check for each invalid record."""
    history = Inputs(spark, data_dir).read("boxscores", heavy_work=True)
    quarantined = validate_history(Warehouse.scratch(spark), history)
    return quarantined.select(
        "game_id", *GAME_KEY, explode("problems").alias("problem")
    )


def doubleheader_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game keys with multiple rows, distinguishing doubleheaders from duplicates."""
    return quality.doubleheader_audit(Inputs(spark, data_dir).read("boxscores"))


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of teams, team pairs and game keys per month, per season and overall."""
    return quality.estimate_distinct_counts(Inputs(spark, data_dir).read("boxscores"))


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per game date, what upserting the parsed fetches would insert, replace and leave unchanged."""
    inputs = Inputs(spark, data_dir)
    return feed.change_summary(
        inputs.read("boxscores"), inputs.read("boxscore_updates")
    )


def replay_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's row count and outcome counts as of each daily refresh."""
    inputs = Inputs(spark, data_dir)
    return feed.replay_runs(inputs.read("boxscores"), inputs.read("boxscore_updates"))


def game_key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history (SCD Type 2) of each fetched game key."""
    versions = feed.key_versions(Inputs(spark, data_dir).read("boxscore_updates"))
    return Warehouse.scratch(spark).table("game_key_versions").replace(versions)


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetches that changed a completed first inning, flagging those outside the daily refresh window."""
    inputs = Inputs(spark, data_dir)
    return feed.find_late_corrections(
        inputs.read("boxscores"), inputs.read("boxscore_updates")
    )


def stale_pending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matchups that are still pending but too old for the daily refresh to refetch."""
    inputs = Inputs(spark, data_dir)
    return feed.find_stale_pending(
        inputs.read("boxscores"), inputs.read("boxscore_updates")
    )


def next_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates the next daily run should fetch: its four-day window plus older dates with pending games."""
    inputs = Inputs(spark, data_dir)
    return feed.plan_next_fetches(
        inputs.read("boxscores"), inputs.read("boxscore_updates")
    )


def fetch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored game and fetch counts for each calendar date, and whether the last refresh covered it."""
    inputs = Inputs(spark, data_dir)
    return feed.fetch_calendar(inputs.read("boxscores"), inputs.read("scoreboards"))
