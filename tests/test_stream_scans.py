"""A payload stream scans the initial games once, and its views share one fingerprint of the rates."""

import pytest
from pyspark.sql.functions import lit

from goose_egg.operators.board import rule_scorer
from goose_egg.session import scratch_table
from goose_egg.streaming import history, landing
from tests.support import with_read_counter, fetched, frame, game, collect_tuples

REFETCHED = game(1, "2025-04-01", "Bears", "Owls")
REPEATED = game(2, "2025-04-01", "Hawks", "Owls", None)
NULL_KEY_ROWS = [game(3, None, "Bears", "Owls"), game(4, "2025-04-01", None, "Owls")]
HISTORY_ROWS = [REFETCHED, REPEATED, REPEATED, *NULL_KEY_ROWS]
PARSED_UPDATES = [
    fetched(6, REFETCHED),
    *(fetched(7, row) for row in (REFETCHED, REFETCHED, *NULL_KEY_ROWS)),
]
UNCHANGED_ROWS = [(2, None), (2, None), (3, None), (4, None)]


@pytest.fixture
def games(warehouse, monkeypatch):
    """Stub out the landing streams and return the parsed games table for tests to populate."""
    table = warehouse.table(landing.STREAMED_GAMES)
    monkeypatch.setattr(landing, "follow_pages", lambda *args, then: then(table))
    return table


def run_history_stream(warehouse, initial):
    history.run_payload_streams(warehouse, None, None, initial)
    return collect_tuples(warehouse.history.read(), "game_id", "fetch_id")


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize(
    ("parsed", "refetched"), [(PARSED_UPDATES, [(1, 7), (1, 7)]), ([], [(1, None)])]
)
def test_initial_games_are_scanned_once(
    spark, warehouse, configure, games, broadcast_limit, parsed, refetched
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    games.replace(frame(spark, "boxscore_updates", parsed))
    rows_read = spark.sparkContext.accumulator(0)
    initial = with_read_counter(
        scratch_table(frame(spark, "boxscores", HISTORY_ROWS)), rows_read
    )
    assert (
        run_history_stream(warehouse, initial)
        == run_history_stream(warehouse, initial)
        == refetched + UNCHANGED_ROWS
    )
    assert rows_read.value == len(HISTORY_ROWS)


def test_replaced_initial_game_is_restored_when_its_updates_are_deleted(
    spark, warehouse, configure, games
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    parsed = games.replace(frame(spark, "boxscore_updates", PARSED_UPDATES[:3]))
    initial = frame(spark, "boxscores", HISTORY_ROWS)
    assert run_history_stream(warehouse, initial) == [(1, 7), (1, 7), *UNCHANGED_ROWS]
    games.patch(parsed.limit(0), parsed.select("fetch_id").distinct())
    assert run_history_stream(warehouse, initial) == [(1, None), *UNCHANGED_ROWS]
    assert len(warehouse.history.current().parts) == 2


def test_forecast_views_fingerprint_rates_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    snapshot = with_read_counter(
        scratch_table(frame(spark, "team_rates", [{"team": "Owls"}])), rows_read
    )
    assert (
        len(history.build_forecast_views(snapshot, rule_scorer(lit(True)), "rule")) == 3
    )
    assert rows_read.value == 1
