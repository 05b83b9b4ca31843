"""Reports on the update feed: merge changes, late corrections and fetch coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hour,
    lag,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from goose_egg.functions.dates import (
    before_refresh_window,
    date_spine,
    in_refresh_window,
    refresh_window,
    scoreboard_key,
)
from goose_egg.functions.innings import (
    first_inning_runs,
    is_completed,
    is_pending,
    known_runs,
)
from goose_egg.operators.merge import exclude_fetched_keys
from goose_egg.operators.ordering import GroupWindow, apply_group_window
from goose_egg.operators.quality import (
    OUTCOME_COUNT_COLUMNS,
    outcome_count_aggregates,
    with_misses,
)
from goose_egg.operators.skew import deduplicate_stream, join_lookup
from goose_egg.schemas import GAME_KEY
from goose_egg.session import materialize


def change_summary(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the keys and rows per game date that merging ``updates`` would insert, replace or leave unchanged.

    ``shrunk_keys`` counts keys that would lose rows, e.g. when a fetch has only one game of a doubleheader.
    """
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    stored_counts = history.groupBy(*GAME_KEY).agg(count("*").alias("old_rows"))
    fetched_counts = _aggregate_latest_fetch(updates, new_rows=count("*"))
    return (
        stored_counts.join(fetched_counts, GAME_KEY, "full")
        .fillna(0, ["old_rows", "new_rows"])
        .groupBy("game_date")
        .agg(
            count_if(old_rows == 0).alias("inserted_keys"),
            count_if((old_rows > 0) & (new_rows > 0)).alias("replaced_keys"),
            count_if(new_rows == 0).alias("untouched_keys"),
            count_if((new_rows > 0) & (new_rows < old_rows)).alias("shrunk_keys"),
            F.sum(when(new_rows == 0, old_rows).otherwise(0)).alias("rows_kept"),
            F.sum(when(new_rows > 0, old_rows).otherwise(0)).alias("rows_removed"),
            F.sum(new_rows).alias("rows_added"),
        )
    )


def replay_runs(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the history's row count and outcome totals as of each daily merge.

    Past snapshots are not rebuilt. Instead, daily per-key deltas are accumulated into running
    totals, using the totals of ``history`` as the baseline.
    """
    sum_aggregates = [F.sum(name).alias(name) for name in OUTCOME_COUNT_COLUMNS]
    daily_deltas = (
        _daily_key_changes(history, updates).groupBy("run_date").agg(*sum_aggregates)
    )
    # The baseline has a null run date, so it sorts first. The unpartitioned window holds only one row per day.
    deltas = daily_deltas.unionByName(
        history.agg(*outcome_count_aggregates()), allowMissingColumns=True
    )
    date_window = Window.orderBy(asc_nulls_first("run_date"))
    totals = deltas.select(
        "run_date",
        *(F.sum(name).over(date_window).alias(name) for name in OUTCOME_COUNT_COLUMNS),
    )
    return with_misses(totals.dropna(subset=["run_date"])).withColumnRenamed(
        "row_count", "history_rows"
    )


def key_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per game key, starting a new version whenever a fetch changes its state."""
    state_aggregates = {
        "row_count": count("*"),
        "pending_rows": count_if(is_pending()),
        "first_inning_runs": F.sum(first_inning_runs()),
    }

    def assign_versions(df: DataFrame, window: GroupWindow) -> DataFrame:
        state_changes = window.previous(df, "state", "before").filter(
            ~col("state").eqNullSafe(col("before"))
        )
        return window.following(
            window.numbered(state_changes, "version_no"), "fetch_id", "to_fetch_id"
        )

    fetch_states = updates.groupBy(*GAME_KEY, "fetch_id").agg(
        struct(*(value.alias(name) for name, value in state_aggregates.items())).alias(
            "state"
        )
    )
    return apply_group_window(
        materialize(fetch_states), GAME_KEY, ["fetch_id"], assign_versions
    ).selectExpr(
        *GAME_KEY,
        "int(version_no) AS version_no",
        "fetch_id AS from_fetch_id",
        "to_fetch_id",
        "state.*",
    )


def find_late_corrections(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Find fetches that changed a game's previously known first-inning run total."""
    key_columns = ["game_id", "game_date"]

    def add_previous_runs(df: DataFrame, window: GroupWindow) -> DataFrame:
        return window.previous(df, "new_runs", "old_runs")

    runs = known_runs().alias("runs")
    fetched = updates.select(*key_columns, runs, "fetch_id", "fetched_at")
    # Stored rows have a null fetch ID, so they sort as a game's first observation.
    stored = join_lookup(
        history.select(*key_columns, runs),
        updates.select(*key_columns).distinct(),
        key_columns,
        "left_semi",
    )
    observations = (
        fetched.unionByName(stored, allowMissingColumns=True)
        .filter(col("runs").isNotNull())
        .groupBy(*key_columns, "fetch_id")
        .agg(
            F.max("runs").alias("new_runs"),
            to_date(F.max("fetched_at")).alias("seen_on"),
        )
    )
    old_runs = col("old_runs")
    new_runs = col("new_runs")
    lagged = apply_group_window(
        materialize(observations),
        key_columns,
        [asc_nulls_first("fetch_id")],
        add_previous_runs,
    )
    return lagged.filter(old_runs != new_runs).select(
        *key_columns,
        "fetch_id",
        old_runs,
        new_runs,
        ((old_runs == 0) != (new_runs == 0)).alias("flips_result"),
        datediff("seen_on", "game_date").alias("days_late"),
        before_refresh_window(col("game_date"), col("seen_on")).alias("outside_window"),
    )


def find_stale_pending(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Find matchups that are still pending after the merge and too old for a daily refresh to refetch."""
    pending = _pending_after_merge(history, updates).withColumn(
        "as_of", _last_fetch_day(updates)
    )
    return pending.filter(before_refresh_window(col("game_date"), col("as_of"))).select(
        *GAME_KEY,
        "pending_rows",
        datediff("as_of", "game_date").alias("days_stale"),
        "last_fetch_id",
    )


def plan_next_fetches(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the dates the next run should fetch: its refresh window plus older dates with pending games.

    ``pending_keys`` counts the matchups on each date that are pending after ``updates`` are merged.
    """
    next_run_date = date_add(to_date(F.max("fetched_at")), 1)
    refresh_dates = updates.agg(refresh_window(next_run_date).alias("days")).select(
        explode("days").alias("game_date"), lit(True).alias("in_window")
    )
    pending = (
        _pending_after_merge(history, updates)
        .groupBy("game_date")
        .agg(count("*").alias("pending_keys"))
    )
    candidate_dates = refresh_dates.join(pending, "game_date", "full").fillna(
        {"in_window": False, "pending_keys": 0}
    )
    should_fetch = col("in_window") | (col("game_date") < _last_fetch_day(updates))
    return candidate_dates.filter(should_fetch).withColumn(
        "scoreboard_key", scoreboard_key("game_date")
    )


def fetch_calendar(history: DataFrame, scoreboards: DataFrame) -> DataFrame:
    """Build a date spine with game and fetch counts, flagging the dates in the last run's refresh window."""
    stored = history.select(
        "game_date", lit(True).alias("stored"), is_pending().alias("pending")
    )
    fetched = scoreboards.select("game_date", lit(True).alias("fetched"))
    daily_counts = materialize(
        stored.unionByName(fetched, allowMissingColumns=True)
        .groupBy("game_date")
        .agg(
            count_if("fetched").alias("fetches"),
            count_if("stored").alias("stored_games"),
            count_if("pending").alias("pending_games"),
        )
    )
    date_range = daily_counts.agg(
        date_spine(F.min("game_date"), F.max("game_date")).alias("days")
    )
    all_dates = date_range.select(explode("days").alias("game_date"))
    calendar = all_dates.withColumn("scoreboard_key", scoreboard_key("game_date"))
    in_window = in_refresh_window(
        col("game_date"), _last_fetch_day(scoreboards)
    ).eqNullSafe(True)
    return (
        calendar.join(daily_counts, "game_date", "left")
        .fillna(0)
        .withColumn("in_window", in_window)
    )


def hourly_activity(updates: DataFrame) -> DataFrame:
    """Count feed rows per hour, including how many are pending, lack inning data or predate the refresh window.

    Supports both batch and streaming DataFrames.
    """
    fetch_date = to_date("fetched_at")
    return updates.groupBy(
        fetch_date.alias("fetch_date"), hour("fetched_at").alias("fetch_hour")
    ).agg(
        count("*").alias("row_count"),
        count_if(is_pending()).alias("pending_rows"),
        count_if(~is_pending() & ~is_completed()).alias("missing_rows"),
        count_if(before_refresh_window(col("game_date"), fetch_date)).alias(
            "revisit_rows"
        ),
    )


def game_settlement(updates: DataFrame) -> DataFrame:
    """Report when each game was first fetched, when its first inning settled, and whether it reverted to pending.

    Supports both batch and streaming DataFrames. Streaming does not support distinct aggregates, so each
    game's fetches are deduplicated before counting; the aggregation state per game has a fixed size.
    """
    fetch_id = col("fetch_id")
    fetched_at = col("fetched_at")
    is_settled = col("settled")
    flags = [is_completed().alias("settled"), is_pending().alias("pending")]
    flagged_updates = updates.select("game_id", fetch_id, fetched_at, *flags)
    distinct_fetches = deduplicate_stream(
        updates.select("game_id", fetch_id)
    ).withColumn("new_fetch", lit(True))
    settled_fetch_id = F.min(when(is_settled, fetch_id))
    return (
        flagged_updates.unionByName(distinct_fetches, allowMissingColumns=True)
        .groupBy("game_id")
        .agg(
            count("new_fetch").alias("fetches"),
            F.min(fetch_id).alias("first_fetch_id"),
            settled_fetch_id.alias("settled_fetch_id"),
            (F.min(when(is_settled, fetched_at)) - F.min(fetched_at))
            .cast("long")
            .alias("wait_seconds"),
            (F.max(when(col("pending"), fetch_id)) > settled_fetch_id)
            .eqNullSafe(True)
            .alias("reverted"),
        )
    )


def _pending_after_merge(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the game keys that have ``pending_rows`` after ``updates`` are merged, with their ``last_fetch_id``."""
    never_fetched = exclude_fetched_keys(
        history.filter(is_pending()).select(*GAME_KEY), updates
    )
    stored = never_fetched.groupBy(*GAME_KEY).agg(count("*").alias("pending_rows"))
    fetched = _aggregate_latest_fetch(
        updates, pending_rows=count_if(is_pending())
    ).filter(col("pending_rows") > 0)
    return fetched.unionByName(stored, allowMissingColumns=True)


def _last_fetch_day(fetches: DataFrame) -> Column:
    return fetches.agg(to_date(F.max("fetched_at"))).scalar()


def _aggregate_latest_fetch(
    updates: DataFrame, by: Sequence[str] = GAME_KEY, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` over each group's latest fetch (highest ID), whose ID is returned as ``last_fetch_id``."""
    fetches = updates.groupBy(*by, "fetch_id").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    latest_values = [max_by(name, "fetch_id").alias(name) for name in aggregates]
    return fetches.groupBy(*by).agg(
        F.max("fetch_id").alias("last_fetch_id"), *latest_values
    )


def _daily_key_changes(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the daily deltas in outcome counts for each game key.

    Window partitions stay small because they hold one row per date on which the key was fetched.
    """
    dated_updates = updates.withColumn("run_date", to_date("fetched_at"))
    daily_counts = _aggregate_latest_fetch(
        dated_updates,
        [*GAME_KEY, "run_date"],
        **dict(zip(OUTCOME_COUNT_COLUMNS, outcome_count_aggregates())),
    )
    stored_counts = history.groupBy(*GAME_KEY).agg(
        struct(*outcome_count_aggregates()).alias("stored")
    )
    key_window = Window.partitionBy(*GAME_KEY).orderBy("run_date")
    # A fetch's rows may arrive over several days. Late-arriving rows from a superseded fetch are ignored.
    fetch_window = Window.partitionBy(*GAME_KEY, "in_force").orderBy("run_date")
    is_current_fetch = col("last_fetch_id") == col("in_force")
    totals = (
        daily_counts.join(stored_counts, GAME_KEY, "left")
        .withColumn("in_force", F.max("last_fetch_id").over(key_window))
        .withColumns(
            {
                name: F.sum(when(is_current_fetch, col(name))).over(fetch_window)
                for name in OUTCOME_COUNT_COLUMNS
            }
        )
    )
    previous = {
        name: coalesce(lag(name).over(key_window), col("stored")[name], lit(0))
        for name in OUTCOME_COUNT_COLUMNS
    }
    return totals.select(
        "run_date",
        *((col(name) - previous[name]).alias(name) for name in OUTCOME_COUNT_COLUMNS),
    )
