"""Filtering and reshaping game rows."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from goose_egg.functions.dates import year_month_key
from goose_egg.functions.innings import (
    inning_runs,
    is_completed,
    is_pending,
    scored_flag,
    yrfi_flag,
)
from goose_egg.schemas import MONTH_PARTITION_COLUMN


def on_date(rows: DataFrame, day: date | None) -> DataFrame:
    """Return the rows on ``day``, or no rows if it is None. Month-partitioned tables are pruned to one partition."""
    return rows.filter(is_on_days(rows, [day] if day else []))


def through_date(rows: DataFrame, day: date | None) -> DataFrame:
    """Return the rows on or before ``day``, or no rows if it is None. Later month partitions are pruned."""
    end_date = lit(day).cast("date")
    partition_filter = (
        col(MONTH_PARTITION_COLUMN) <= year_month_key(end_date)
        if MONTH_PARTITION_COLUMN in rows.columns
        else lit(True)
    )
    return rows.filter(partition_filter & (col("game_date") <= end_date))


def is_on_days(rows: DataFrame, days: Collection[date]) -> Column:
    """Build a predicate matching ``days``, with a partition filter if ``rows`` has the month partition column."""
    date_filter = expr(
        "game_date IN ({})".format(", ".join(f"DATE '{day}'" for day in days) or "NULL")
    )
    if MONTH_PARTITION_COLUMN not in rows.columns:
        return date_filter
    return (
        col(MONTH_PARTITION_COLUMN).isin(
            sorted({day.year * 100 + day.month for day in days})
        )
        & date_filter
    )


def drop_pending(games: DataFrame) -> DataFrame:
    """Filter out pending games. Games with missing first-inning values are kept."""
    return games.filter(~is_pending())


def completed_games(games: DataFrame) -> DataFrame:
    """Return games with a known first inning, adding ``away_runs``, ``home_runs``, ``yrfi`` and ``scoreless``."""
    parsed = games.withColumns(
        {"away_runs": inning_runs("away_1"), "home_runs": inning_runs("home_1")}
    )
    runs = col("away_runs") + col("home_runs")
    flags = {"yrfi": (runs > 0).cast("int"), "scoreless": (runs == 0).cast("int")}
    return parsed.filter(runs.isNotNull()).withColumns(flags)


def latest_completed_date(games: DataFrame) -> date | None:
    """Return the latest date with a completed first inning, or None if there is none."""
    return completed_games(games).agg(F.max("game_date")).first()[0]


def normalize_first_inning(games: DataFrame) -> DataFrame:
    """Normalize first-inning values of completed games to integer strings ("2.0" becomes "2"), and add ``yrfi``."""
    completed = col("yrfi").isNotNull()
    normalized_columns = {
        name: when(completed, inning_runs(name).cast("string")).otherwise(col(name))
        for name in ("away_1", "home_1")
    }
    return games.withColumn("yrfi", yrfi_flag()).withColumns(normalized_columns)


def explode_sides(
    games: DataFrame, build_columns: Callable[[str, str], dict[str, Column]]
) -> DataFrame:
    """Explode each game into one row per ``side``, with its ``team`` and ``opponent``, in a single pass.

    ``build_columns(side, opponent_side)`` returns extra columns; its arguments are "away" and "home" or the reverse.
    """

    def build_side_struct(side: str, opponent_side: str) -> Column:
        team_columns = {
            "side": lit(side),
            "team": col(f"{side}_team"),
            "opponent": col(f"{opponent_side}_team"),
        }
        columns = team_columns | build_columns(side, opponent_side)
        return struct(*(column.alias(name) for name, column in columns.items()))

    return games.select(
        "*",
        inline(
            array(build_side_struct("away", "home"), build_side_struct("home", "away"))
        ),
    )


def team_games(games: DataFrame) -> DataFrame:
    """Return one row per team and game, flagging whether the team ``scored`` or ``allowed`` a first-inning run.

    Pending and missing values count as zero runs; ``completed`` is false for those games.
    """

    def build_flag_columns(side: str, opponent_side: str) -> dict[str, Column]:
        return {
            "scored": col(f"{side}_scored"),
            "allowed": col(f"{opponent_side}_scored"),
        }

    flagged = games.withColumns(
        {
            "away_scored": scored_flag("away_1"),
            "home_scored": scored_flag("home_1"),
            "completed": is_completed(),
        }
    )
    return explode_sides(flagged, build_flag_columns).select(
        "game_id",
        "game_date",
        "side",
        "team",
        "opponent",
        "scored",
        "allowed",
        "completed",
    )


def team_innings(games: DataFrame) -> DataFrame:
    """Return one row per team and completed game, with its first-inning ``runs_for`` and ``runs_against``."""

    def build_run_columns(side: str, opponent_side: str) -> dict[str, Column]:
        return {
            "runs_for": col(f"{side}_runs"),
            "runs_against": col(f"{opponent_side}_runs"),
        }

    return explode_sides(completed_games(games), build_run_columns).select(
        "game_id", "game_date", "side", "team", "opponent", "runs_for", "runs_against"
    )
