"""Test that predictions and results are bucketed in one shuffle, unless a skewed matchup would land on a single task."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from goose_egg.operators import grading, predictions
from goose_egg.plans import history
from goose_egg.plans.forecasts import update_forecasts
from goose_egg.session import scratch_table
from goose_egg.streaming.history import predictions_view, results_view
from tests.support import assert_same_rows, get_executed_plan, frame, game

GAMES = [
    game(i, f"2025-0{4 + i % 2}-01", f"team {i % 30}", "Owls", str(i % 3))
    for i in range(40)
]


@pytest.fixture(scope="module")
def games(spark):
    return frame(
        spark, "boxscores", [*GAMES, game(40, "2025-05-02", "Bears", "Owls", "Pending")]
    )


@pytest.fixture(scope="module")
def snapshot(spark):
    return scratch_table(
        frame(
            spark,
            "team_rates",
            [{"team": "Owls", "batting_rate": 70.0, "pitching_rate": 80.0}],
        )
    )


@pytest.fixture
def last_write(games, monkeypatch):
    """Return a function that gets the executed plan of the latest predictions or results write."""
    written_dfs = []
    original_observe = type(games).observe
    monkeypatch.setattr(
        type(games),
        "observe",
        lambda df, *args: written_dfs.append(df) or original_observe(df, *args),
    )
    # Spark keeps a redundant shuffle at the plan root, where it never is in a real write, so add a coalesce on top.
    return lambda: get_executed_plan(
        next(df for df in written_dfs[::-1] if "probability" in df.columns).coalesce(1)
    )


def test_skewed_matchup_results_are_rebalanced_on_write(
    spark, warehouse, games, snapshot, last_write
):
    skewed_df = spark.range(70_000).crossJoin(games.filter("game_id = 0")).drop("id")
    warehouse.results.replace_from(
        skewed_df,
        70_000,
        lambda df: grading.grade_snapshot(df, snapshot),
        in_buckets=True,
    )
    plan = last_write()
    assert "REBALANCE" in plan and "REPARTITION_BY_NUM" not in plan
    assert warehouse.results.row_count() == 70_000


def test_refresh_shuffles_results_once_and_compresses_with_zstd(
    warehouse, games, snapshot, last_write
):
    history.seed_history(warehouse, games)
    update_forecasts(warehouse, snapshot)
    assert [
        part.count("BroadcastHashJoin")
        for part in last_write().split("Exchange hashpartitioning")
    ] == [2, 0]
    parquet_files = Path(warehouse.results.path).rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(1).compression
        for path in parquet_files
    } == {"ZSTD"}
    assert_same_rows(
        warehouse.results.read(),
        grading.grade_snapshot(warehouse.history.read(), snapshot),
    )


def test_streaming_views_join_rates_after_single_shuffle(
    warehouse, games, snapshot, last_write
):
    history.seed_history(warehouse, games)
    for view, compute_expected in (
        (predictions_view, predictions.predict_snapshot),
        (results_view, grading.grade_snapshot),
    ):
        table = view(snapshot)(warehouse)
        assert [
            part.count("BroadcastHashJoin")
            for part in last_write().split("Exchange hashpartitioning")
        ] == [2, 0]
        assert_same_rows(
            table.read(), compute_expected(warehouse.history.read(), snapshot)
        )
