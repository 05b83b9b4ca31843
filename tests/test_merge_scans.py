"""Tests that the initial merge minimises source scans and returns the same rows for every join strategy."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from goose_egg.operators import merge
from goose_egg.operators.skew import HOT_KEY_MIN_ROWS, PrecountedHotKeys
from goose_egg.plans import consolidation, history
from goose_egg.session import scratch_table, smaller_scans
from tests.support import (
    assert_same_rows,
    with_read_counter,
    get_executed_plan,
    fetched,
    frame,
    game,
    collect_tuples,
)

UNIQUE_KEY_ROWS = [game(i, "2025-04-01", f"team {i}", "Owls") for i in range(100, 2100)]
REPEATED = game(1, "2025-04-02", "Bears", "Owls", None)
REFETCHED = game(2, "2025-04-03", "Bears", "Owls")
NULL_KEY_ROWS = [
    game(3, None, "Bears", "Owls"),
    *[game(4, "2025-04-02", None, "Owls")] * 2,
]
HISTORY_ROWS = [*UNIQUE_KEY_ROWS, REPEATED, REPEATED, REFETCHED, *NULL_KEY_ROWS]
UPDATES = [
    fetched(None, REFETCHED),
    fetched(1, REFETCHED),
    *[fetched(2, REFETCHED)] * 2,
    fetched(2, NULL_KEY_ROWS[0]),
]


@pytest.mark.parametrize(("broadcast_limit", "scans"), [("-1", 1), ("20k", 1)])
def test_consolidate_does_not_rescan_sources_for_hot_keys(
    spark, warehouse, configure, broadcast_limit, scans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows_read = spark.sparkContext.accumulator(0)
    stored = with_read_counter(
        scratch_table(frame(spark, "boxscores", HISTORY_ROWS)), rows_read
    )
    sources = {"stored": stored, "updates": frame(spark, "boxscore_updates", UPDATES)}
    merged = consolidation.consolidate(warehouse, sources)
    assert rows_read.value == scans * len(HISTORY_ROWS)
    expected = (
        [(1, "stored", None)] * 2
        + [(2, "updates", 2)] * 2
        + [(game_id, "stored", None) for game_id in range(100, 2100)]
    )
    assert collect_tuples(merged, "game_id", "source", "source_id") == expected
    consolidation.consolidate(warehouse, sources)
    assert sum(warehouse.history.current().details["written"]) == len(expected)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_source_precedence_is_updates_then_stored_then_archive(
    spark, warehouse, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    archived = [
        REPEATED,
        REFETCHED,
        *[game(5, "2019-04-01", "Bears", "Owls")] * 2,
        *NULL_KEY_ROWS,
    ]
    rows_read = spark.sparkContext.accumulator(0)
    updates = [*UPDATES, fetched(None, UNIQUE_KEY_ROWS[-1])]
    sources = {
        "archive": frame(spark, "boxscores", archived).withColumn("file_id", lit(9)),
        "stored": frame(spark, "boxscores", HISTORY_ROWS[-8:]),
        "updates": with_read_counter(
            scratch_table(frame(spark, "boxscore_updates", updates)), rows_read
        ),
    }
    expected = [(1, "stored"), (2, "updates"), (5, "archive")] * 2 + [
        (2098, "stored"),
        (2099, "updates"),
    ]
    assert collect_tuples(
        consolidation.consolidate(warehouse, sources), "game_id", "source"
    ) == sorted(expected)
    assert rows_read.value == 2 * len(updates)
    months = sorted(
        partition_dir.name
        for partition_dir in Path(warehouse.history.location()).glob("_month=*")
    )
    assert months == ["_month=201904", "_month=202504"]
    consolidation.consolidate(warehouse, sources)
    assert sum(warehouse.history.current().details["written"]) == len(expected)


@pytest.mark.parametrize(
    ("stored", "updates", "ids"),
    [(HISTORY_ROWS[-6:], [], [1, 1, 2]), ([], UPDATES, [2, 2]), ([], [], [])],
)
def test_consolidate_handles_empty_sources(
    spark, warehouse, configure, stored, updates, ids
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = {
        "stored": frame(spark, "boxscores", stored),
        "updates": frame(spark, "boxscore_updates", updates),
    }
    assert collect_tuples(consolidation.consolidate(warehouse, sources), "game_id") == [
        (game_id,) for game_id in ids
    ]
    assert warehouse.history.row_count() == len(ids)


def test_initial_merge_commits_nothing_on_failure_between_writes(
    spark, warehouse, monkeypatch
):
    sources = {
        "stored": frame(spark, "boxscores", HISTORY_ROWS[-6:]),
        "updates": frame(spark, "boxscore_updates", UPDATES),
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merge, "best_rows", lambda *args, **kwargs: 1 / 0)
        consolidation.consolidate(warehouse, sources)
    assert not warehouse.history.exists()
    assert collect_tuples(consolidation.consolidate(warehouse, sources), "game_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_detects_changes_when_each_row_stores_key_level_digest(spark):
    duplicates = merge.to_history_schema(
        frame(spark, "boxscore_updates", [fetched(2, REFETCHED)] * 2)
    )
    rank = col("fetch_id")
    stored = duplicates.crossJoin(
        merge.get_best_candidates(duplicates, rank).select(merge.DIGEST_COLUMN)
    )
    assert (
        merge.filter_changed_candidates(
            merge.get_best_candidates(duplicates.union(duplicates), rank), stored, rank
        ).count()
        == 1
    )


def test_initial_merge_materializes_candidates_only_for_multi_row_keys(
    spark, warehouse, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        history,
        "scratch_table",
        lambda df: materialized.append(scratch_table(df)) or materialized[-1],
    )
    consolidation.consolidate(
        warehouse,
        {"stored": frame(spark, "boxscores", [*UNIQUE_KEY_ROWS, REPEATED, REPEATED])},
    )
    assert [candidates.count() for candidates in materialized] == [1]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_multi_row_candidates_yield_same_rows_and_digests_as_all_candidates(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        *UPDATES,
        *(fetched(None, row) for row in HISTORY_ROWS[-10:]),
        fetched(1, UNIQUE_KEY_ROWS[0]),
    ]
    batch = merge.to_history_schema(frame(spark, "boxscore_updates", rows))
    rank = col("fetch_id")
    candidates = scratch_table(merge.get_best_candidates(batch, rank))
    best_rows = merge.best_rows(
        batch,
        scratch_table(merge.filter_multi_row_candidates(candidates)),
        rank,
        shared=True,
    )
    assert_same_rows(best_rows, merge.get_candidate_rows(batch, candidates, rank))


def test_hot_key_is_detected_from_candidates_and_salted(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    single_row_df = merge.to_history_schema(
        frame(spark, "boxscore_updates", [fetched(1, REPEATED)])
    )
    batch = scratch_table(
        spark.range(2 * HOT_KEY_MIN_ROWS).crossJoin(single_row_df).drop("id")
    )
    rank = col("fetch_id")
    best_rows = merge.best_rows(
        batch, scratch_table(merge.get_best_candidates(batch, rank)), rank, shared=True
    )
    partition_counts = best_rows.groupBy(spark_partition_id()).count()
    assert "_slot" in get_executed_plan(partition_counts)
    assert (
        max(collect_tuples(partition_counts, "count"))[0] <= HOT_KEY_MIN_ROWS
        and best_rows.count() == 2 * HOT_KEY_MIN_ROWS
    )


def test_precounted_hot_keys_reports_hot_keys_and_total_row_count(spark):
    counts = spark.createDataFrame(
        [("a", 11), ("b", 10), ("c", 9), (None, 12)], "team string, games long"
    )
    hot_keys = PrecountedHotKeys(counts, ["team"], "games", hot_rows=10)
    assert (
        collect_tuples(counts.filter(hot_keys.listed(["team"])), "team")
        == [(None,), ("a",)]
        and hot_keys.row_count == 42
    )
    empty_hot_keys = PrecountedHotKeys(counts.filter("games < 0"), ["team"], "games")
    assert not empty_hot_keys.found and empty_hot_keys.row_count == 0


def test_hot_key_is_salted_when_joining_full_batch(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    single_row_df = merge.to_history_schema(
        frame(spark, "boxscore_updates", [fetched(1, REPEATED)])
    )
    batch = spark.range(HOT_KEY_MIN_ROWS + 1).crossJoin(single_row_df).drop("id")
    rank = col("fetch_id")
    best_rows = merge.best_rows(
        batch, merge.get_best_candidates(batch, rank, digests=False), rank
    )
    plan = best_rows._jdf.queryExecution().executedPlan().toString()
    assert "_slot" in plan and "Union" not in plan


@pytest.mark.parametrize(("own", "lowered"), [("128m", 8), ("16m", 8), ("1m", 1)])
def test_smaller_scans_caps_and_restores_max_partition_bytes(
    spark, configure, own, lowered
):
    configure({"spark.sql.files.maxPartitionBytes": own})
    with smaller_scans(spark):
        assert spark._jconf.filesMaxPartitionBytes() == lowered * 1024 * 1024
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == own
