"""Projected starting pitchers: parse grid cells, merge overlapping grids and join starters to games."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    min_by,
    rank,
    row_number,
    struct,
    to_date,
)

from goose_egg.functions.arithmetic import rounded_percent
from goose_egg.functions.starters import parse_pitcher, parse_pitcher_stats
from goose_egg.operators.games import completed_games, explode_sides
from goose_egg.operators.ordering import (
    GroupWindow,
    make_row_numberer,
    apply_group_window,
)
from goose_egg.operators.skew import HotKeys, join_lookup
from goose_egg.schemas import SIDES
from goose_egg.session import materialize, scratch_table

TEAM_DAY_KEY = ["team_code", "game_date"]
PITCHER_COLUMNS = ["pitcher_name", "throws", "record", "era"]


def parse_projections(blocks: DataFrame) -> DataFrame:
    """Parse the pitcher from each row of :func:`~goose_egg.sources.starter_grids.parse_grid_blocks`.

    Rows without a pitcher are kept with a null ``pitcher_name``, because they retract older projections.
    """
    return _with_pitcher(blocks).select(
        *TEAM_DAY_KEY,
        "received_at",
        "grid_id",
        "block_no",
        "column_no",
        *PITCHER_COLUMNS,
    )


def normalize_starters(blocks: DataFrame) -> DataFrame:
    """Return one row per projected starter. Drop off days, postponements and placeholders; keep doubleheaders."""
    return _drop_null_pitchers(_with_pitcher(blocks)).select(
        "grid_id",
        "block_no",
        "column_no",
        "game_date",
        "team_code",
        *PITCHER_COLUMNS,
        "opp_batting",
        "opp_pitcher",
    )


def newest_projections(projected: DataFrame) -> DataFrame:
    """Return the rows from the latest grid for each team and day.

    Spark applies the rank filter within each task before the shuffle, so each task emits rows from
    only one grid per team and day, no matter how many grids overlap.
    """
    latest_first = Window.partitionBy(*TEAM_DAY_KEY).orderBy(
        desc("received_at"), desc("grid_id")
    )
    ranked = projected.filter(col("team_code").isNotNull()).withColumn(
        "age", rank().over(latest_first)
    )
    return ranked.filter(col("age") == 1).drop("age")


def number_starters(newest: DataFrame) -> DataFrame:
    """Number the starters from :func:`newest_projections`; ``game_no`` is 2 for a doubleheader's second game."""
    game_no = row_number().over(
        Window.partitionBy(*TEAM_DAY_KEY).orderBy("block_no", "column_no")
    )
    return _drop_null_pitchers(newest).select(
        *TEAM_DAY_KEY, game_no.alias("game_no"), "grid_id", *PITCHER_COLUMNS
    )


def latest_starters(blocks: DataFrame) -> DataFrame:
    """Return the latest projected starters for each team and day."""
    return number_starters(newest_projections(parse_projections(blocks)))


def current_starters(blocks: DataFrame) -> DataFrame:
    """Return the rows of :func:`normalize_starters` that have not been superseded by a newer grid."""
    return normalize_starters(newest_projections(blocks))


def starter_changes(blocks: DataFrame) -> DataFrame:
    """Return a row for each change in a team's first starter for a day between consecutive grids."""

    def with_previous_pitcher(df: DataFrame, window: GroupWindow) -> DataFrame:
        return window.previous(df, "pitcher_name", "previous_pitcher")

    first_starter = min_by("pitcher_name", struct("block_no", "column_no")).alias(
        "pitcher_name"
    )
    per_grid = materialize(
        _drop_null_pitchers(parse_projections(blocks))
        .groupBy(*TEAM_DAY_KEY, "received_at", "grid_id")
        .agg(first_starter)
    )
    lagged = apply_group_window(
        per_grid.dropna(subset=["team_code"]),
        TEAM_DAY_KEY,
        ["received_at", "grid_id"],
        with_previous_pitcher,
    )
    return lagged.filter(col("pitcher_name") != col("previous_pitcher")).select(
        *TEAM_DAY_KEY,
        "grid_id",
        "previous_pitcher",
        "pitcher_name",
        datediff("game_date", to_date("received_at")).alias("days_ahead"),
    )


def attach_starters(
    games: DataFrame, starters: DataFrame, team_codes: DataFrame
) -> DataFrame:
    """Add each side's projected pitcher and ERA to every game, or null if there is no projection.

    A team's games on the same day are ordered by ``game_id`` and matched to its starters by ``game_no``.
    Grids cover only a few dates in the history, so games on other dates bypass the joins.
    """
    team_starters = scratch_table(_starters_by_team(starters, team_codes))
    has_grid = col("game_date").isin(
        [
            row.game_date
            for row in team_starters.select("game_date").distinct().collect()
        ]
    )
    games_with_grid = games.filter(has_grid)
    assignments = scratch_table(_assign_starters(games_with_grid, team_starters))
    joined, columns = games_with_grid, games.columns
    for side in SIDES:
        join_keys = [f"{side}_team", "game_date", "game_id"]
        starter_columns = [f"{side}_pitcher", f"{side}_era"]
        joined = join_lookup(
            joined,
            assignments.toDF(*join_keys, *starter_columns),
            join_keys,
            hot=HotKeys(games_with_grid, join_keys),
        )
        columns = [*columns, *starter_columns]
    return joined.select(*columns).unionByName(
        games.filter(~has_grid), allowMissingColumns=True
    )


def pitcher_rates(games_with_starters: DataFrame) -> DataFrame:
    """Compute how often each team's starters held the opponent scoreless in the first inning of completed games."""

    def build_start_columns(side: str, opponent_side: str) -> dict[str, Column]:
        return {
            "pitcher_name": col(f"{side}_pitcher"),
            "allowed": col(f"{opponent_side}_runs"),
        }

    starts = _drop_null_pitchers(
        explode_sides(completed_games(games_with_starters), build_start_columns)
    )
    totals = starts.groupBy("team", "pitcher_name").agg(
        count("*").alias("starts"),
        count_if(col("allowed") == 0).alias("scoreless_starts"),
        F.sum("allowed").alias("runs_allowed"),
    )
    return totals.withColumn(
        "pitching_rate", rounded_percent("scoreless_starts", "starts")
    )


def _with_pitcher(blocks: DataFrame) -> DataFrame:
    return blocks.withColumns(
        {**parse_pitcher(col("pitcher_cell")), **parse_pitcher_stats(col("stats_cell"))}
    )


def _drop_null_pitchers(df: DataFrame) -> DataFrame:
    return df.filter(col("pitcher_name").isNotNull())


def _starters_by_team(starters: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Return one starter per team name, day and ``game_no``, using the lowest code if a team has several."""
    starter = min_by(struct("pitcher_name", "era"), "team_code").alias("starter")
    return (
        starters.join(team_codes, "team_code")
        .groupBy("team", "game_date", "game_no")
        .agg(starter)
    )


def _assign_starters(games: DataFrame, team_starters: DataFrame) -> DataFrame:
    """Return ``team``, ``game_date``, ``game_id``, ``pitcher_name`` and ``era`` for each game that has a starter."""
    team_day_key = ["team", "game_date"]
    team_games = games.select(
        explode(array("away_team", "home_team")).alias("team"), "game_date", "game_id"
    )
    numbered = apply_group_window(
        materialize(team_games.distinct()),
        team_day_key,
        ["game_id"],
        make_row_numberer("game_no"),
    )
    return numbered.join(team_starters, [*team_day_key, "game_no"]).select(
        *team_day_key, "game_id", "starter.*"
    )
