"""Predict a scoreless first inning from the away team's batting rate and the home team's pitching rate.

Rate tables grow with the number of teams, so they are broadcast only while they are small; see
:func:`~goose_egg.operators.skew.join_lookup`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, zeroifnull

from goose_egg.functions.arithmetic import rounded_percent
from goose_egg.functions.innings import scoreless_flag
from goose_egg.functions.picks import both_halves_probability, matchup_probability
from goose_egg.operators.columns import project
from goose_egg.operators.games import team_games
from goose_egg.operators.rates import team_rates
from goose_egg.operators.skew import HotKeys, join_lookup
from goose_egg.schemas import GAME_KEY, SIDES
from goose_egg.session import scratch_table

# Fallback rate for teams with no data.
DEFAULT_RATE = 50.0

Role = tuple[str, str]

# The (side, role) pairs for each half of an inning.
TOP_HALF = (("away", "batting"), ("home", "pitching"))
BOTTOM_HALF = (("home", "batting"), ("away", "pitching"))


def distinct_matchups(games: DataFrame) -> DataFrame:
    """Return the distinct game keys, so a doubleheader counts as one matchup."""
    return games.select(*GAME_KEY).distinct()


def attach_rates(
    rows: DataFrame,
    rates: DataFrame,
    games: DataFrame | None = None,
    roles: Sequence[Role] = TOP_HALF,
) -> DataFrame:
    """Add ``<side>_<role>_rate`` for each role, joining on exact team name. Unknown teams get null.

    If ``rows`` is expensive to compute, pass its source ``games`` to detect hot keys on that instead.
    """
    teams = (rows if games is None else games).select(
        explode(array("away_team", "home_team")).alias("team")
    )
    joined, hot_keys = rows, HotKeys(teams, ["team"])
    for side in SIDES:
        aliases = {"team": f"{side}_team"} | {
            f"{role}_rate": f"{side}_{role}_rate"
            for role_side, role in roles
            if role_side == side
        }
        joined = join_lookup(
            joined,
            project(rates, list(aliases), aliases),
            [f"{side}_team"],
            hot=hot_keys,
            resize=True,
        )
    return joined.select(*rows.columns, *_rate_columns(roles))


def fill_default_rates(
    rows: DataFrame, default: float = DEFAULT_RATE, roles: Sequence[Role] = TOP_HALF
) -> DataFrame:
    """Replace null and NaN rates with ``default``."""
    return rows.fillna(default, _rate_columns(roles))


def with_probability(rows: DataFrame) -> DataFrame:
    """Add ``probability``, computed from the away batting rate and the home pitching rate."""
    return rows.withColumn(
        "probability",
        matchup_probability(col("away_batting_rate"), col("home_pitching_rate")),
    )


def with_forecast(
    rows: DataFrame, snapshot: DataFrame, games: DataFrame | None = None
) -> DataFrame:
    """Join rates with :func:`attach_rates`, fill in the default for unknown teams, and add ``probability``."""
    return with_probability(fill_default_rates(attach_rates(rows, snapshot, games)))


def predict_snapshot(games: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Predict each matchup, including future ones, from a snapshot of team rates."""
    return with_forecast(distinct_matchups(games), snapshot, games)


def predict_both_halves(games: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Predict each matchup from all four rates. :func:`predict_snapshot` uses only the two for the top half."""
    roles = TOP_HALF + BOTTOM_HALF
    matchup_rates = fill_default_rates(
        attach_rates(distinct_matchups(games), snapshot, games, roles), roles=roles
    )
    return matchup_rates.withColumn(
        "probability", both_halves_probability(*map(col, _rate_columns(roles)))
    )


def predict_live(games: DataFrame, *, completed_only: bool = False) -> DataFrame:
    """Return every game with its ``scoreless`` flag and an in-sample prediction from rates over the same games.

    Each outcome leaks into its own prediction; use :func:`predict_point_in_time` for backtesting.
    """
    rates = scratch_table(team_rates(games, completed_only=completed_only))
    labelled_games = (
        games
        if "scoreless" in games.columns
        else games.withColumn("scoreless", scoreless_flag())
    )
    return with_forecast(labelled_games, rates)


def predict_point_in_time(games: DataFrame) -> DataFrame:
    """Predict each matchup using only games completed on earlier days."""
    prior_rates = scratch_table(_point_in_time_rates(games))
    away_rates = prior_rates.selectExpr(
        "game_date",
        "team AS away_team",
        "games AS away_prior_games",
        "batting_rate AS away_batting_rate",
    )
    home_rates = prior_rates.selectExpr(
        "game_date",
        "team AS home_team",
        "games AS home_prior_games",
        "pitching_rate AS home_pitching_rate",
    )
    hot_keys = HotKeys(team_games(games), ["game_date", "team"])
    joined = join_lookup(
        distinct_matchups(games), away_rates, ["game_date", "away_team"], hot=hot_keys
    )
    joined = join_lookup(joined, home_rates, ["game_date", "home_team"], hot=hot_keys)
    joined = joined.select(
        *GAME_KEY,
        "away_prior_games",
        "home_prior_games",
        "away_batting_rate",
        "home_pitching_rate",
    )
    return with_probability(fill_default_rates(joined))


def _rate_columns(roles: Sequence[Role]) -> list[str]:
    return [f"{side}_{role}_rate" for side, role in roles]


def _point_in_time_rates(games: DataFrame) -> DataFrame:
    """Compute each team's rates as of the start of each day it plays.

    The window runs over daily aggregates, so its size is bounded by the number of days rather than games.
    """
    completed = col("completed")
    conditions = {
        "games": completed,
        "batting_scoreless": completed & (col("scored") == 0),
        "pitching_scoreless": completed & (col("allowed") == 0),
    }
    team_days = team_games(games).groupBy("team", "game_date")
    daily = team_days.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    preceding_frame = (
        Window.partitionBy("team")
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily.withColumns(
        {name: zeroifnull(F.sum(name).over(preceding_frame)) for name in conditions}
    ).select(
        "team",
        "game_date",
        "games",
        rounded_percent("batting_scoreless", "games").alias("batting_rate"),
        rounded_percent("pitching_scoreless", "games").alias("pitching_rate"),
    )
