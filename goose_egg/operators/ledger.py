"""Point-in-time reconstruction of the forecasts that each daily run would have published, for all runs at once.

A run's history differs from the previous run's only in the game keys fetched that day, so daily per-key count
deltas are accumulated to derive each team's rates as of each date. The history is never rebuilt per run, and
window partitions stay small because they hold at most one row per day.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    struct,
    to_date,
)

from goose_egg.functions.dates import REFRESH_DAYS_AHEAD
from goose_egg.functions.innings import first_inning_runs, is_pending, scored_flag
from goose_egg.operators.games import explode_sides
from goose_egg.operators.predictions import with_probability
from goose_egg.operators.rates import COUNT_COLUMNS, with_rates
from goose_egg.operators.skew import HotKeys, join_lookup
from goose_egg.schemas import GAME_KEY
from goose_egg.session import scratch_table

OUTCOME_COLUMNS = ["graded_games", "hits"]
_SIDE_COUNT_COLUMNS = ["games", "away_scoreless", "home_scoreless"]


def build_key_states(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each game key's outcome states, valid from ``since`` (inclusive) to ``until`` (exclusive).

    ``since`` is null for states from ``history``, and ``until`` is null for the latest state. ``added_<count>`` is the
    delta from the previous state. A state counts all rows received so far for the key's highest fetch ID, even if
    they arrived on different days.
    """
    count_columns = [*_SIDE_COUNT_COLUMNS, *OUTCOME_COLUMNS]
    combined = updates.withColumn("since", to_date("fetched_at")).unionByName(
        history, allowMissingColumns=True
    )
    fetches = combined.groupBy(*GAME_KEY, "since", "fetch_id").agg(
        *map(Column.alias, _count_aggregates(), count_columns)
    )
    if not HotKeys(updates, GAME_KEY).found:
        # Repartition by key so that the daily aggregation and the windows share one shuffle.
        fetches = fetches.repartition(*GAME_KEY)
    latest_fetch = F.max(struct("fetch_id", *count_columns)).alias("newest")
    daily_counts = (
        fetches.groupBy(*GAME_KEY, "since")
        .agg(latest_fetch)
        .select(*GAME_KEY, "since", "newest.*")
    )
    key_window = Window.partitionBy(*GAME_KEY).orderBy("since")
    effective_counts = daily_counts.withColumn(
        "highest", F.max("fetch_id").over(key_window)
    ).filter("fetch_id <=> highest")
    fetch_window = Window.partitionBy(*GAME_KEY, "fetch_id").orderBy("since")
    states = effective_counts.select(
        *GAME_KEY,
        "since",
        *(F.sum(name).over(fetch_window).alias(name) for name in count_columns),
    )
    deltas = {
        f"added_{name}": col(name) - lag(name, 1, 0).over(key_window)
        for name in _SIDE_COUNT_COLUMNS
    }
    return states.withColumns({"until": lead("since").over(key_window), **deltas}).drop(
        *_SIDE_COUNT_COLUMNS
    )


def daily_forecasts(
    states: DataFrame, baseline_counts: DataFrame, run_dates: Collection[date]
) -> DataFrame:
    """For each ``run_date``, forecast every key on that date or the next two that had only pending rows at the time.

    Rates cover the full history as of that run. ``baseline_counts`` holds each team's counts over the stored history.
    """
    run_date = explode(
        sequence(date_sub("game_date", REFRESH_DAYS_AHEAD), col("game_date"))
    )
    pending = states.filter("graded_games = 0").withColumn("run_date", run_date)
    as_of_filter = (
        "(since IS NULL OR since <= run_date) AND (until IS NULL OR run_date < until)"
    )
    matchups = (
        pending.filter(col("run_date").isin(list(run_dates)))
        .filter(as_of_filter)
        .select("run_date", *GAME_KEY)
    )
    rates = scratch_table(_daily_rates(states, baseline_counts, matchups))
    for side, rate in (("away", "batting_rate"), ("home", "pitching_rate")):
        lookup = rates.selectExpr(
            "run_date", f"team AS {side}_team", f"{rate} AS {side}_{rate}"
        )
        matchups = join_lookup(matchups, lookup, ["run_date", f"{side}_team"], "inner")
    return with_probability(
        matchups.select(
            "run_date", *GAME_KEY, "away_batting_rate", "home_pitching_rate"
        )
    )


def settle_forecasts(forecasts: DataFrame, states: DataFrame) -> DataFrame:
    """Join each forecast to the ``graded_games`` and ``hits`` from its key's latest state."""
    outcomes = states.filter("until IS NULL").select(*GAME_KEY, *OUTCOME_COLUMNS)
    return forecasts.join(outcomes, GAME_KEY).select(
        *forecasts.columns, *OUTCOME_COLUMNS
    )


def _count_aggregates() -> list[Column]:
    scoreless = [count_if(scored_flag(name) == 0) for name in ("away_1", "home_1")]
    return [
        count("*"),
        *scoreless,
        count_if(~is_pending()),
        count_if(~is_pending() & (first_inning_runs() == 0)),
    ]


def _daily_rates(
    states: DataFrame, baseline_counts: DataFrame, matchups: DataFrame
) -> DataFrame:
    """Compute each team's rates as of every date on which its counts change or ``matchups`` needs a forecast for it."""

    def build_delta_columns(side: str, opponent_side: str) -> dict[str, Column]:
        return dict(
            zip(
                COUNT_COLUMNS,
                map(
                    col,
                    (
                        "added_games",
                        f"added_{side}_scoreless",
                        f"added_{opponent_side}_scoreless",
                    ),
                ),
            )
        )

    changed_states = states.filter("since IS NOT NULL").filter(
        " OR ".join(f"added_{name} != 0" for name in _SIDE_COUNT_COLUMNS)
    )
    deltas = explode_sides(changed_states, build_delta_columns).selectExpr(
        "team", "since AS run_date", *COUNT_COLUMNS
    )
    lookup_keys = matchups.select(
        explode(array("away_team", "home_team")).alias("team"), "run_date"
    )
    combined = deltas.unionByName(
        baseline_counts.select("team", *COUNT_COLUMNS), True
    ).unionByName(lookup_keys, True)
    daily_deltas = combined.groupBy("team", "run_date").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    team_window = Window.partitionBy("team").orderBy("run_date")
    return with_rates(
        daily_deltas.withColumns(
            {name: F.sum(name).over(team_window) for name in COUNT_COLUMNS}
        )
    ).dropna(subset="run_date")
