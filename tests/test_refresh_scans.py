"""Hot key detection adds one history scan to a refresh and no extra scans of the initial games."""

import pytest

from goose_egg.operators import grading, merge, predictions
from goose_egg.operators.skew import HOT_KEY_MIN_ROWS
from goose_egg.plans import history
from goose_egg.plans.forecasts import update_forecasts
from goose_egg.session import scratch_table
from goose_egg.sources.layouts import Layout
from tests.support import (
    assert_same_rows,
    with_read_counter,
    fetched,
    frame,
    game,
    collect_tuples,
)

NUM_GAMES = HOT_KEY_MIN_ROWS + 1000
REFETCHED = game(1, "2025-04-01", "Bears", "Owls")
REPEATED = game(2, "2025-04-01", "Hawks", "Owls", None)
NULL_KEY_ROWS = [game(3, None, "Bears", "Owls"), game(4, "2025-04-01", None, "Owls")]
HISTORY_ROWS = [REFETCHED, REFETCHED, REPEATED, REPEATED, *NULL_KEY_ROWS]


@pytest.fixture(scope="module")
def snapshot(spark):
    return scratch_table(
        frame(
            spark,
            "team_rates",
            [{"team": "Owls", "batting_rate": 70.0, "pitching_rate": 80.0}],
        )
    )


def season(spark, num_games, guest="concat('guest ', id)"):
    return spark.range(num_games, numPartitions=8).selectExpr(
        *(
            "id AS game_id",
            "date'2025-04-01' AS game_date",
            f"{guest} AS away_team",
            "'Owls' AS home_team",
        ),
        *("string(id % 2) AS away_1", "'0' AS home_1"),
    )


def count_history_reads(warehouse, monkeypatch):
    rows_read = warehouse.spark.sparkContext.accumulator(0)
    original_resolve = warehouse.history._resolve
    monkeypatch.setattr(
        warehouse.history,
        "_resolve",
        lambda *args: with_read_counter(original_resolve(*args), rows_read),
    )
    return rows_read


def test_predictions_and_results_share_one_history_sample(
    spark, warehouse, snapshot, monkeypatch
):
    history.seed_history(warehouse, games := season(spark, NUM_GAMES))
    rows_read = count_history_reads(warehouse, monkeypatch)
    update_forecasts(warehouse, snapshot)
    assert rows_read.value == 3 * NUM_GAMES
    assert_same_rows(
        warehouse.predictions.read(), predictions.predict_snapshot(games, snapshot)
    )
    assert_same_rows(warehouse.results.read(), grading.grade_snapshot(games, snapshot))


def test_replaced_history_is_resampled(spark, warehouse, snapshot, monkeypatch):
    even_flags, original_write = [], Layout.write

    def spy_write(layout, *args, **kwargs):
        even_flags.extend([kwargs["even"]] if layout.buckets else [])
        return original_write(layout, *args, **kwargs)

    monkeypatch.setattr(Layout, "write", spy_write)
    for games in (
        season(spark, NUM_GAMES),
        season(spark, 2 * NUM_GAMES, guest="'Bears'"),
    ):
        warehouse.history.replace(merge.to_history_schema(games))
        update_forecasts(warehouse, snapshot)
    assert even_flags == [True, True, False, False]
    assert (warehouse.predictions.row_count(), warehouse.results.row_count()) == (
        1,
        2 * NUM_GAMES,
    )


def test_first_upsert_scans_initial_games_once_and_keeps_duplicates_and_null_keys(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_read = spark.sparkContext.accumulator(0)
    initial = with_read_counter(
        scratch_table(frame(spark, "boxscores", HISTORY_ROWS)), rows_read
    )
    updates = frame(
        spark,
        "boxscore_updates",
        [fetched(7, row) for row in (REFETCHED, *NULL_KEY_ROWS)],
    )
    merged = history.upsert_history(warehouse, updates, initial)
    assert rows_read.value == len(HISTORY_ROWS)
    assert collect_tuples(merged, "game_id", "fetch_id") == [
        (1, 7),
        (2, None),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_first_upsert_records_row_count_and_is_idempotent(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_read = spark.sparkContext.accumulator(0)
    fetches = [fetched(fetch_id, REFETCHED) for fetch_id in (6, 7, 7)]
    updates = with_read_counter(
        scratch_table(frame(spark, "boxscore_updates", fetches)), rows_read
    )
    merged = history.upsert_history(
        warehouse, updates, frame(spark, "boxscores", HISTORY_ROWS).drop("away_9")
    )
    assert rows_read.value == 2 * len(fetches)
    assert merged.columns == merge.to_history_schema(updates).columns
    assert collect_tuples(merged, "game_id", "fetch_id") == [
        (1, 7),
        (1, 7),
        (2, None),
        (2, None),
        (3, None),
        (4, None),
    ]
    history.upsert_history(warehouse, updates)
    assert warehouse.history.current().details["written"] == [6]


def test_exclude_fetched_keys_salts_hot_key_with_set_aside_enabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    games = season(spark, 2 * NUM_GAMES, guest="if(id < 10, 'Hawks', 'Bears')")
    unmatched = merge.exclude_fetched_keys(
        games, frame(spark, "boxscores", [REFETCHED]), set_aside=True
    )
    # Check the plan before execution: the join returns no rows, so it is pruned from the final plan.
    assert "_slot" in unmatched._jdf.queryExecution().executedPlan().toString()
    assert collect_tuples(unmatched, "game_id") == [(game_id,) for game_id in range(10)]
