"""Steps that buffer a whole partition scale their task count with the input and restore the session config."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from goose_egg import session
from goose_egg.ml.classifiers import fit_logistic
from goose_egg.ml.examples import count_examples
from goose_egg.ml.splits import split_train_test
from goose_egg.plans import history, training
from goose_egg.schemas import FEATURE_COLUMNS, GAME_KEY
from goose_egg.sources.inputs import Inputs
from tests.support import make_arrow_table, game, collect_tuples

SPLITS = "spark.sql.files.maxPartitionBytes"
PARTITIONS = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
NUM_GAMES = 8000


@pytest.fixture
def games(spark, tmp_path, monkeypatch):
    """Return games from a file eight times the target task size, which Spark would normally read in one task."""
    rows = [game(i, "2025-04-01", f"team {i}", "Owls") for i in range(NUM_GAMES)]
    path = tmp_path / "boxscores.parquet"
    pq.write_table(
        make_arrow_table("boxscores", rows), path, row_group_size=NUM_GAMES // 8
    )
    monkeypatch.setattr(
        session, "SMALL_TASK_BYTES", path.stat().st_size // 8, raising=False
    )
    return Inputs(spark, str(tmp_path)).read("boxscores")


@pytest.fixture
def examples(games, configure):
    """Return training examples, with AQE coalescing shuffles by advisory size only, as it would for a large table."""
    coalesce_conf = {"minPartitionSize": "1k", "parallelismFirst": "false"}
    configure(
        {
            f"spark.sql.adaptive.coalescePartitions.{name}": value
            for name, value in coalesce_conf.items()
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})
    features = (
        f"double(pmod(hash(game_id, '{name}'), 5)) AS {name}"
        for name in FEATURE_COLUMNS
    )
    return games.selectExpr(
        "game_id", *GAME_KEY, *features, "int(game_id % 2) AS label"
    )


def test_history_is_sorted_in_small_tasks(warehouse, games):
    history.seed_history(warehouse, games)
    counts = [
        pq.read_metadata(path).num_rows
        for path in Path(warehouse.history.path).rglob("*.parquet")
    ]
    assert max(counts) <= NUM_GAMES / 4
    assert collect_tuples(warehouse.history.read(), "game_id") == [
        (game_id,) for game_id in range(NUM_GAMES)
    ]


def test_games_are_bucketed_in_small_tasks(warehouse, games):
    stored = warehouse.results.replace_from(
        games, NUM_GAMES, lambda df: df.withColumn("task", spark_partition_id())
    )
    counts = Counter(collect_tuples(stored, "task")).values()
    assert max(counts) <= NUM_GAMES / 4 and sum(counts) == NUM_GAMES


def test_examples_are_split_in_small_tasks(warehouse, examples):
    scored = training.train_model(warehouse, "logistic", fit_logistic, examples)
    counts = Counter(collect_tuples(scored, spark_partition_id())).values()
    assert max(counts) <= NUM_GAMES / 4 and sum(counts) == NUM_GAMES


def test_unmaterialized_split_is_counted_in_small_tasks(examples):
    example_counts = count_examples(
        split_train_test(examples).withColumn("task", spark_partition_id()), by=["task"]
    )
    counts = [
        count for _, count in example_counts.groupBy("task").sum("weight").collect()
    ]
    assert max(counts) <= NUM_GAMES / 4 and sum(counts) == NUM_GAMES


def test_small_tasks_never_increases_sizes_and_restores_config_after_overlapping_contexts(
    spark, configure
):
    configure({SPLITS: "1m"})
    first_context = session.small_tasks(spark)
    second_context = session.small_tasks(spark)
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), second_context:
        first_context.__exit__(None, None, None)
        assert (spark.conf.get(SPLITS), spark.conf.get(PARTITIONS)) == (
            "1m",
            str(session.SMALL_TASK_BYTES),
        )
        raise ZeroDivisionError
    assert (spark.conf.get(SPLITS), spark.conf.get(PARTITIONS, None)) == ("1m", None)
