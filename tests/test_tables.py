"""Write semantics of stored tables, including atomicity and idempotency."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from goose_egg import session
from goose_egg.operators.grading import grade_predictions
from goose_egg.operators.merge import to_history_schema
from goose_egg.operators.predictions import (
    distinct_matchups,
    predict_live,
    predict_snapshot,
)
from goose_egg.plans import history
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.tables import MicroBatch
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_executed_plan,
    fetched,
    frame,
    game,
    collect_tuples,
)

GAMES = [
    game(1, "2025-04-30", "Owls", "Bears", "2.0", "0.0"),
    game(2, "2025-05-01", "Owls", "Hawks", "Pending", "Pending"),
    game(3, "2025-05-01", "Owls", "Hawks", "Pending", "Pending"),
    game(4, "2025-05-01", "Foxes", "Bears", "1.0", None),
]
COMPLETED_GAME = game(2, "2025-05-01", "Owls", "Hawks", "0", "0")


class SimulatedJobFailure(Exception):
    """Simulates a killed job."""


@pytest.fixture
def seeded(spark, warehouse):
    history.seed_history(warehouse, frame(spark, "boxscores", GAMES))
    return warehouse


def upsert(warehouse, *rows):
    return history.upsert_history(
        warehouse, frame(warehouse.spark, "boxscore_updates", rows)
    )


def test_upsert_replaces_all_rows_with_matching_key(seeded):
    assert collect_tuples(
        upsert(seeded, fetched(5, COMPLETED_GAME)),
        "game_id",
        "fetch_id",
        "away_1",
        "yrfi",
    ) == [
        (1, None, "2", 1),
        (2, 5, "0", 0),
        (4, None, "1.0", None),
    ]


def test_replayed_stale_or_empty_batch_is_a_noop(seeded):
    batch = [fetched(5, COMPLETED_GAME), fetched(5, COMPLETED_GAME)]
    merged = collect_dicts(upsert(seeded, *batch))
    version = seeded.history.current()
    assert len(merged) == 4
    for noop_batch in (batch, [fetched(4, GAMES[1])], []):
        assert_same_rows(upsert(seeded, *noop_batch), merged)
    assert seeded.history.current() == version
    assert upsert(seeded, batch[0]).count() == 3


def test_files_are_sorted_by_date_and_home_team(spark, warehouse, awkward_dir):
    history.seed_history(warehouse, Inputs(spark, awkward_dir).read("boxscores"))
    paths = list(Path(warehouse.history.path).rglob("*.parquet"))
    assert paths
    for path in paths:
        keys = [
            (row["game_date"], row["home_team"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_failed_write_leaves_table_unchanged(seeded):
    stored = seeded.history.read()
    failing_col = when(
        col("game_id") == 4, raise_error(lit("made-up failure"))
    ).otherwise(col("away_1"))
    with pytest.raises(PySparkException):
        seeded.history.patch(
            stored.withColumn("away_1", failing_col), distinct_matchups(stored)
        )
    assert_same_rows(seeded.history.read(), stored)


def test_concurrent_write_conflict_fails_the_later_commit(warehouse):
    def commit_competing_write(_):
        warehouse.export("notes").replace_with(lambda folder: None, writer="fast")

    with pytest.raises(FileExistsError):
        warehouse.export("notes").replace_with(commit_competing_write, writer="slow")
    assert warehouse.export("notes").current().details == {"writer": "fast"}


def test_reads_are_snapshot_isolated_and_unused_folders_are_reported(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot = table.replace(spark.range(3))
    first_folder = table.location()
    assert table.replace(first_snapshot.filter("id > 0")).count() == 2
    assert first_snapshot.count() == 3
    assert table.unused_folders() == [first_folder]


def test_current_returns_latest_version(warehouse):
    for version in range(1, 20):
        warehouse.export("notes").replace_with(lambda folder: None, written=version)
        assert warehouse.export("notes").current().details == {"written": version}


def test_table_tracks_committed_micro_batches(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2), MicroBatch("feed", 0))
    table.patch(spark.range(1), spark.range(1), MicroBatch("feed", 1))
    assert [
        table.has_taken(MicroBatch(*batch))
        for batch in [("feed", 1), ("feed", 2), ("other", 0)]
    ] == [1, 0, 0]
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        table.has_taken(MicroBatch("feed", 0))
    with pytest.raises(ValueError, match="patched by"):
        table.patch(spark.range(1), spark.range(1).toDF("other"))


def test_patches_are_append_only_and_scan_count_stays_constant(spark, warehouse):
    table = warehouse.table("numbers")
    scan_counts = set()
    table.replace(spark.range(4).withColumn("step", lit(0)))
    for step in range(1, 16):
        keys = spark.range(step % 3, step % 3 + 1, numPartitions=1)
        table.patch(keys.withColumn("step", lit(step)), keys)
        if step in (2, 15):
            scan_counts.add(get_executed_plan(table.read()).count("FileScan"))
    assert (len(table.current().parts), table.unused_folders()) == (16, [])
    assert len(scan_counts) == 1 and 0 not in scan_counts
    assert collect_tuples(table.read()) == [(0, 15), (1, 13), (2, 14), (3, 0)]


def test_patches_are_resolved_and_compacted_without_changing_any_rows(spark, warehouse):
    table, eager, lagging = map(warehouse.table, ("numbers", "eager", "lagging"))
    table.replace(spark.range(6).withColumn("step", lit(0)))
    lagging.derive_from(table, lambda df: df)
    expected = dict.fromkeys(range(6), 0)
    for step in range(1, 7):
        # Each step deletes one key and upserts the next two.
        keys = spark.range(step, step + 3, numPartitions=1)
        table.patch(keys.filter(col("id") > step).withColumn("step", lit(step)), keys)
        expected = {key: value for key, value in expected.items() if key != step} | {
            step + 1: step,
            step + 2: step,
        }
        eager.derive_from(table, lambda df: df)
        assert len(table.current().parts) == step + 1
    first_part = next(iter(eager.current().parts))
    table.compact()
    for derived_table in (eager, lagging):
        derived_table.derive_from(table, lambda df: df)
    assert all(
        collect_tuples(stored.read()) == sorted(expected.items())
        for stored in (table, eager, lagging)
    )
    assert len(table.current().parts) == 1
    assert first_part == next(iter(eager.current().parts)) == "1"


def test_validation_routes_every_row_to_clean_or_quarantine_table(
    spark, warehouse, awkward_dir
):
    games = Inputs(spark, awkward_dir).read("boxscores")
    quarantined = history.validate_history(warehouse, games)
    assert_same_rows(
        warehouse.table(history.CLEAN_GAMES)
        .read()
        .unionByName(quarantined.drop("problems")),
        games,
    )


def test_scratch_path_is_under_configured_shared_dir(spark):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get(session.CHECKPOINT_SETTING)
    )


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
