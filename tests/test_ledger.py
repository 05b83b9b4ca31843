"""Tests for point-in-time correctness of the forecast ledger across batched, repeated and interrupted runs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from goose_egg.operators.board import rule_scorer
from goose_egg.operators.ledger import build_key_states
from goose_egg.plans import history, ledger
from tests.support import (
    get_executed_plan,
    fetched,
    frame,
    game,
    run_duckdb_sql,
    collect_tuples,
)

PLAYED_GAMES = [
    game(1, "2025-04-01", "Owls", "Bears", "0", "0"),
    game(2, "2025-04-02", "Owls", "Bears", "1", "0"),
]
UPCOMING_GAME = game(3, "2025-04-12", "Owls", "Bears", "Pending", "Pending")


def fetched_on_day(day, fetch_id, row):
    return fetched(fetch_id, row, datetime(2025, 4, day, 6))


def run(warehouse, updates, end_date=None):
    batch = frame(warehouse.spark, "boxscore_updates", updates)
    initial_history = frame(warehouse.spark, "boxscores", PLAYED_GAMES)
    return ledger.run_ledger(
        warehouse, batch, rule_scorer(lit(True)), end_date, initial_history
    )


def test_later_fetches_update_outcomes_but_not_forecasts(warehouse):
    updates = [
        fetched_on_day(9, 1, UPCOMING_GAME),
        fetched_on_day(10, 3, UPCOMING_GAME),
        fetched_on_day(11, 4, {**PLAYED_GAMES[0], "away_1": "2"}),
        fetched_on_day(12, 6, {**UPCOMING_GAME, "away_1": "0", "home_1": "0"}),
        # The second game of fetch 6 arrives a day late, along with an out-of-order older fetch.
        fetched_on_day(
            13, 6, {**UPCOMING_GAME, "game_id": 4, "away_1": "5", "home_1": "0"}
        ),
        fetched_on_day(13, 2, UPCOMING_GAME),
    ]
    columns = F.day("run_date"), "away_batting_rate", "graded_games", "hits"
    assert run(warehouse, updates, date(2025, 4, 8)).isEmpty()
    assert collect_tuples(run(warehouse, updates, date(2025, 4, 11)), *columns) == [
        (10, 66.67, 0, 0),
        (11, 33.33, 0, 0),
    ]
    assert collect_tuples(run(warehouse, updates, date(2025, 4, 12)), *columns) == [
        (10, 66.67, 1, 1),
        (11, 33.33, 1, 1),
    ]
    assert collect_tuples(run(warehouse, updates), *columns) == [
        (10, 66.67, 2, 1),
        (11, 33.33, 2, 1),
    ]


def test_build_key_states_uses_two_shuffles(spark):
    updates = [
        fetched_on_day(9, 1, UPCOMING_GAME),
        fetched_on_day(10, 2, UPCOMING_GAME),
        fetched_on_day(10, 3, {**UPCOMING_GAME, "away_1": "0", "home_1": "0"}),
    ]
    states = build_key_states(
        frame(spark, "boxscores", [UPCOMING_GAME]),
        frame(spark, "boxscore_updates", updates),
    )
    assert get_executed_plan(states).count("Exchange") == 2
    assert collect_tuples(states, F.day("since"), F.day("until"), "hits") == [
        (None, 9, 0),
        (9, 10, 0),
        (10, None, 1),
    ]


def test_rejects_history_updated_by_another_job(spark, warehouse):
    history.upsert_history(
        warehouse,
        frame(spark, "boxscore_updates", [fetched_on_day(9, 1, UPCOMING_GAME)]),
    )
    with pytest.raises(ValueError, match="know the future"):
        run(warehouse, [fetched_on_day(9, 1, UPCOMING_GAME)])
