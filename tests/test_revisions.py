"""Stored forecasts match a full recomputation after team rates change."""

from datetime import date

import pytest

from goose_egg.operators import grading, predictions, rates, revisions
from goose_egg.plans import history
from goose_egg.plans.forecasts import revise_forecasts, update_forecasts
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    fetched,
    frame,
    game,
    sum_plan_metric,
    collect_tuples,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# The Owls host a third of the games. Some are pending, and the first sixty are doubleheaders.
SEASON_GAMES = [
    game(
        i,
        date(2025, 4, 1 + i % 29),
        f"t{i % 50}",
        f"t{i % 47}" if i % 3 else "Owls",
        inning_score,
    )
    for i, inning_score in zip(
        [*range(1500), *range(60)], ["0", "0", "1", "2", "0", "X", "Pending"] * 300
    )
]


def make_rates_snapshot(spark, **overrides):
    """Build a snapshot with batting rate 60 and pitching rate 70, applying ``overrides``. None omits a team."""
    teams = {f"t{i}": (60.0, 70.0) for i in range(50)} | overrides
    rows = [
        dict(team=team, batting_rate=pair[0], pitching_rate=pair[1])
        for team, pair in teams.items()
        if pair
    ]
    return frame(spark, "team_rates", rows)


@pytest.fixture
def stored(spark, warehouse):
    history.seed_history(warehouse, frame(spark, "boxscores", SEASON_GAMES))
    update_forecasts(warehouse, make_rates_snapshot(spark))
    return warehouse


def get_table_locations(warehouse):
    return warehouse.predictions.location(), warehouse.results.location()


def assert_results_up_to_date(warehouse, team_rates):
    games = warehouse.history.read()
    assert_same_rows(
        warehouse.predictions.read(), predictions.predict_snapshot(games, team_rates)
    )
    assert_same_rows(
        warehouse.results.read(), grading.grade_snapshot(games, team_rates)
    )


def test_missing_null_and_nan_rates_are_treated_as_default(spark):
    old = make_rates_snapshot(
        spark, t1=None, t2=(None, float("nan")), t3=(50.0, 50.0), t4=(60.0, None)
    )
    new = make_rates_snapshot(
        spark,
        t1=(50.0, None),
        t2=None,
        t3=(float("nan"), 51.0),
        t5=None,
        Owls=(1.0, 50.0),
    )
    expected = [
        ("Owls", True, False),
        ("t3", False, True),
        ("t4", False, True),
        ("t5", True, True),
    ]
    assert collect_tuples(revisions.find_changed_teams(old, new)) == expected


def test_stale_forecasts_are_filtered_during_scan(spark, stored, configure):
    configure(NO_BROADCAST_CONF)
    changed = spark.createDataFrame(
        [("t1", True, False), ("t2", False, True)], ["team", "batting", "pitching"]
    )
    stale_forecasts = revisions.prefilter_stale_forecasts(
        stored.predictions.read(), changed
    )
    assert sum_plan_metric(stale_forecasts, "shuffleRecordsWritten") < 20
    assert_same_rows(
        stale_forecasts,
        stored.predictions.read().filter("away_team = 't1' OR home_team = 't2'"),
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["few_teams", "too_many_to_broadcast"]
)
def test_rate_changes_write_only_affected_rows(spark, stored, configure, settings):
    configure(settings)
    old_locations = get_table_locations(stored)
    new_rates = make_rates_snapshot(spark, t1=(61.0, 70.0), t2=(60.0, None), t3=None)
    corrections = [
        fetched(5, {**SEASON_GAMES[1], "away_1": "4"}),
        fetched(5, game(9000, "2025-05-01", "t1", "t2")),
    ]
    history.upsert_history(stored, frame(spark, "boxscore_updates", corrections))
    stale_count = (
        stored.predictions.read()
        .filter("away_team IN ('t1', 't3') OR home_team IN ('t2', 't3')")
        .count()
    )
    update_forecasts(stored, new_rates)
    assert get_table_locations(
        stored
    ) == old_locations and stored.predictions.current().details["written"][1:] == [
        stale_count,
        2,
    ]
    assert_results_up_to_date(stored, new_rates)


@pytest.mark.parametrize(
    ("changes", "base_scans"),
    [({"t1": (61.0, 71.0)}, 1), ({"Owls": (99.0, 99.0)}, 2), ({}, 0)],
    ids=["patched", "rebuilt", "unchanged"],
)
def test_revision_compares_only_rewritten_predictions(
    spark, stored, configure, changes, base_scans
):
    configure(NO_BROADCAST_CONF)
    old_predictions = stored.predictions.read()
    diff = revise_forecasts(stored, make_rates_snapshot(spark, **changes))
    assert get_executed_plan(diff).count("FileScan parquet spark_catalog") == base_scans
    assert diff.isEmpty() == (not changes)
    assert_same_rows(
        diff, revisions.compare_predictions(old_predictions, stored.predictions.read())
    )


def test_unused_rate_change_writes_no_rows_and_hot_team_change_triggers_rebuild(
    spark, stored
):
    old_locations = get_table_locations(stored)
    unused_rates = make_rates_snapshot(spark, Owls=(99.0, None))
    hot_team_rates = make_rates_snapshot(spark, Owls=(99.0, 99.0))
    for _ in range(2):
        update_forecasts(stored, unused_rates)
    assert get_table_locations(
        stored
    ) == old_locations and stored.results.current().details["written"][1:] == [0]
    assert_results_up_to_date(stored, unused_rates)
    update_forecasts(stored, hot_team_rates)
    assert (
        len(stored.predictions.current().parts)
        == len(stored.results.current().parts)
        == 1
    )
    assert_results_up_to_date(stored, hot_team_rates)


@pytest.mark.parametrize(
    "then",
    [{"t1": (1.0, 2.0)}, {}, {"t2": (3.0, 4.0)}],
    ids=["same", "earlier", "another"],
)
def test_run_interrupted_between_table_writes_resumes_with_any_snapshot(
    spark, stored, monkeypatch, then
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored.results, "patch", raise_interrupted)
        update_forecasts(stored, make_rates_snapshot(spark, t1=(1.0, 2.0)))
    update_forecasts(stored, make_rates_snapshot(spark, **then))
    assert_results_up_to_date(stored, make_rates_snapshot(spark, **then))


def test_fill_missing_rates_keeps_supplied_values_and_uses_only_completed_games(spark):
    games = [
        game(1, "2025-04-01", *row)
        for row in (("a", "b", "1"), ("b", "c", "0"), ("c", "d", "X"))
    ]
    supplied = [
        dict(team="a", batting_rate=9.0),
        dict(team="b", batting_rate=float("nan"), pitching_rate=8.0),
    ]
    supplied.append(dict(team="e"))
    filled = rates.fill_missing_rates(
        frame(spark, "team_rates", supplied), frame(spark, "boxscores", games)
    )
    assert collect_tuples(filled) == [
        ("a", 9, 100),
        ("b", 100, 8),
        ("c", 100, 100),
        ("e", None, None),
    ]
