"""Team statistics."""

from pyspark.sql import DataFrame, SparkSession

from goose_egg.operators import adjustment, games, rates, trends
from goose_egg.plans.refresh import SNAPSHOT
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.warehouse import Warehouse


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and game, flagging whether the team scored or allowed a first-inning run."""
    return games.team_games(Inputs(spark, data_dir).read("boxscores"))


def team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's scoreless first innings, batting and pitching, with unrounded percentages."""
    counts_df = rates.team_counts(Inputs(spark, data_dir).read("boxscores"))
    return Warehouse.scratch(spark).table("team_counts").replace(counts_df)


def team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new snapshot of team rates, ranked by overall probability."""
    leaderboard_df = rates.team_leaderboard(Inputs(spark, data_dir).read("boxscores"))
    return Warehouse.scratch(spark).table(SNAPSHOT).replace(leaderboard_df)


def completed_team_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team rates from completed games only, so pending and missing innings do not count as scoreless."""
    return rates.rate_snapshot(
        Inputs(spark, data_dir).read("boxscores"), completed_only=True
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift between the supplied team rates and the rates from completed games."""
    inputs = Inputs(spark, data_dir)
    return rates.snapshot_drift(inputs.read("boxscores"), inputs.read("team_rates"))


def team_season_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's rates by season and by home or away, with subtotals."""
    return rates.season_splits(Inputs(spark, data_dir).read("boxscores"))


def inning_scoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoreless batting rate for each of the nine innings."""
    return rates.inning_profile(Inputs(spark, data_dir).read("boxscores"))


def rolling_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rates over a rolling seven-game window, as of every game."""
    return trends.rolling_form(Inputs(spark, data_dir).read("boxscores"))


def scoreless_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current streak of scoreless first innings."""
    return trends.scoreless_streaks(Inputs(spark, data_dir).read("boxscores"))


def opponent_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rates adjusted for opponent strength."""
    return adjustment.opponent_adjusted_rates(Inputs(spark, data_dir).read("boxscores"))
