"""Team rates: how often a team's first inning is scoreless when batting and when pitching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from goose_egg.functions.arithmetic import nan_to_null, percent, round2, rounded_percent
from goose_egg.functions.dates import ALL_SEASONS, season_label
from goose_egg.functions.innings import inning_runs, is_completed
from goose_egg.functions.picks import matchup_probability
from goose_egg.operators.games import team_games
from goose_egg.operators.ordering import make_row_numberer, apply_global_window
from goose_egg.schemas import INNINGS, SIDES

COUNT_COLUMNS = ["games", "batting_scoreless", "pitching_scoreless"]


def count_aggregates() -> list[Column]:
    """Return the aggregates that compute ``COUNT_COLUMNS`` from :func:`~goose_egg.operators.games.team_games`."""
    return [
        count("*").alias("games"),
        count_if(col("scored") == 0).alias("batting_scoreless"),
        count_if(col("allowed") == 0).alias("pitching_scoreless"),
    ]


def tally_teams(
    games: DataFrame, by: Sequence[Column | str] = (), *, completed_only: bool = False
) -> DataFrame:
    """Count each team's games, home and away, and its scoreless first innings when batting and when pitching.

    Pending games and missing cells count as scoreless unless ``completed_only`` excludes them.
    """
    included_games = games.filter(is_completed()) if completed_only else games
    return team_games(included_games).groupBy("team", *by).agg(*count_aggregates())


def rate_columns() -> dict[str, Column]:
    """Return the expressions that compute ``batting_rate`` and ``pitching_rate`` from ``COUNT_COLUMNS``."""
    return {
        f"{role}_rate": rounded_percent(f"{role}_scoreless", "games")
        for role in ("batting", "pitching")
    }


def with_rates(counts: DataFrame) -> DataFrame:
    """Replace the batting and pitching scoreless counts with their rates."""
    return counts.withColumns(rate_columns()).drop(
        "batting_scoreless", "pitching_scoreless"
    )


def team_rates(games: DataFrame, *, completed_only: bool = False) -> DataFrame:
    """Return each team's ``games``, ``batting_rate`` and ``pitching_rate``."""
    return with_rates(tally_teams(games, completed_only=completed_only))


def team_counts(games: DataFrame) -> DataFrame:
    """Return each team's scoreless and game counts, with unrounded percentages."""
    return tally_teams(games).select(
        "team",
        "batting_scoreless",
        col("games").alias("batting_games"),
        percent("batting_scoreless", "games").alias("batting_pct"),
        "pitching_scoreless",
        col("games").alias("pitching_games"),
        percent("pitching_scoreless", "games").alias("pitching_pct"),
    )


def rate_snapshot(games: DataFrame, *, completed_only: bool = False) -> DataFrame:
    """Return the rates used for prediction, with the ``overall_probability`` that a team neither scores nor allows."""
    return with_overall_probability(
        team_rates(games, completed_only=completed_only).drop("games")
    )


def with_overall_probability(snapshot: DataFrame) -> DataFrame:
    """Add ``overall_probability``, computed from a team's own batting and pitching rates."""
    probability = matchup_probability(col("batting_rate"), col("pitching_rate"))
    return snapshot.withColumn("overall_probability", probability)


def fill_missing_rates(snapshot: DataFrame, games: DataFrame) -> DataFrame:
    """Fill missing teams and null or NaN rates in ``snapshot`` with rates computed from completed ``games``."""
    live_rates = team_rates(games, completed_only=True).toDF(
        "team", "games", "live_batting_rate", "live_pitching_rate"
    )
    filled = (
        coalesce(nan_to_null(rate), f"live_{rate}").alias(rate)
        for rate in ("batting_rate", "pitching_rate")
    )
    return snapshot.join(live_rates, "team", "full").select("team", *filled)


def fingerprint_snapshot(snapshot: DataFrame) -> str:
    """Return a short fingerprint of a snapshot's teams and rates that is independent of row order."""
    row_hash = xxhash64(to_json(struct("team", "batting_rate", "pitching_rate")))
    team_count, checksum = snapshot.agg(count("*"), bit_xor(row_hash)).first()
    return f"{team_count}:{checksum}"


def team_leaderboard(games: DataFrame) -> DataFrame:
    """Return the rate snapshot with each team's rank in ``place``, by descending overall probability."""
    return apply_global_window(
        rate_snapshot(games),
        [desc("overall_probability"), "team"],
        make_row_numberer("place"),
    )


def snapshot_drift(games: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute the drift between each team's rates over completed games and its rates in ``snapshot``."""
    live_rates = team_rates(games, completed_only=True).toDF(
        "team", "games", "live_batting_rate", "live_pitching_rate"
    )
    snapshot_rates = snapshot.select(
        "team",
        lit(True).alias("supplied"),
        nan_to_null("batting_rate").alias("snapshot_batting_rate"),
        nan_to_null("pitching_rate").alias("snapshot_pitching_rate"),
    )
    presence = (
        when(isnull("supplied"), "live_only")
        .when(isnull("games"), "snapshot_only")
        .otherwise("both")
    )
    comparisons = []
    for role in ("batting", "pitching"):
        live_rate = col(f"live_{role}_rate")
        snapshot_rate = col(f"snapshot_{role}_rate")
        comparisons += [
            live_rate,
            snapshot_rate,
            round2(live_rate - snapshot_rate).alias(f"{role}_drift"),
        ]
    return live_rates.join(snapshot_rates, "team", "full").select(
        "team",
        presence.alias("presence"),
        zeroifnull("games").alias("games"),
        *comparisons,
    )


def season_splits(games: DataFrame) -> DataFrame:
    """Return each team's rates over completed games by season and side, with subtotals labelled "all"."""
    base_counts = tally_teams(
        games, [season_label("game_date").alias("season"), "side"], completed_only=True
    )
    grouping_sets = [
        ["team", "season", "side"],
        ["team", "season"],
        ["team", "side"],
        ["team"],
    ]
    totals = base_counts.groupingSets(grouping_sets, "team", "season", "side").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return with_rates(totals).fillna(ALL_SEASONS, ["season", "side"])


def inning_profile(games: DataFrame) -> DataFrame:
    """Return the scoreless batting percentage per team and inning. Non-numeric cells are ignored."""
    stack_args = [
        f"{side}_team, {inning}, {side}_{inning}"
        for side in SIDES
        for inning in INNINGS
    ]
    unpivoted = games.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (team, inning, cell)"
    )
    return (
        unpivoted.withColumn("cell_runs", inning_runs("cell"))
        .groupBy("team", "inning")
        .agg(
            count("cell_runs").alias("innings_batted"),
            count_if(col("cell_runs") == 0).alias("scoreless_innings"),
            F.sum("cell_runs").alias("runs"),
        )
        .filter(col("innings_batted") > 0)
        .withColumn("scoreless_pct", percent("scoreless_innings", "innings_batted"))
    )
