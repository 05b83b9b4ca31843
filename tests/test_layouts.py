"""Tests for table read and update costs: rows shuffled, files opened, pages parsed and tables counted."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from goose_egg.operators import grading, ingest, key_filter, merge
from goose_egg.operators.key_filter import KeyBloomFilter
from goose_egg.plans import history
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.tables import Table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    fetched,
    frame,
    game,
    sum_plan_metric,
    read_dicts,
    collect_tuples,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_BUCKET_CONF = NO_BROADCAST_CONF | {"spark.gooseEgg.bucketRows": "250"}
DAY = date(2025, 5, 2)
SEASON_GAMES = [
    game(i, date(2025, 4 + i % 4, 1 + i % 7), f"team {i}", "Owls", str(i % 3))
    for i in range(8000)
]
# A correction for every date, a game that reverts to pending, a doubleheader and a new matchup.
UPDATES = [
    *(fetched(5, {**row, "away_1": "4"}) for row in SEASON_GAMES[:96]),
    fetched(5, {**SEASON_GAMES[113], "away_1": "Pending"}),
    *[fetched(5, SEASON_GAMES[141])] * 2,
    fetched(5, game(9000, DAY, "Bears", "Owls")),
]


def build_outcome_board(warehouse):
    return grading.outcome_board(
        warehouse.history.read(), frame(warehouse.spark, "team_rates", [])
    )


def test_pending_first_avoids_shuffling_completed_matchups(spark):
    keys = [
        (DAY, "Bears", "Owls"),
        (None, "Bears", "Owls"),
        (DAY, None, "Owls"),
        (DAY, "Bears", None),
    ]
    pending = [game(9000, *key, "Pending") for key in keys * 2]
    partially_completed = [
        game(9001, day, away, "Cats", cell)
        for day, away, _ in keys
        for cell in ("Pending", "0")
    ]
    games = frame(spark, "boxscores", SEASON_GAMES + pending + partially_completed)
    outcomes = grading.game_outcomes(games, pending_first=True)
    assert sum_plan_metric(outcomes, "shuffleRecordsWritten") < 100
    assert outcomes.filter("result = 'Pending'").count() == len(keys)
    assert_same_rows(outcomes, grading.game_outcomes(games))
    assert (
        grading.game_outcomes(games.filter("game_id < 50"), pending_first=True).count()
        == 50
    )


@pytest.mark.parametrize("words", [1, key_filter.MAX_WORDS], ids=["overfull", "roomy"])
def test_key_filter_is_exact_regardless_of_bloom_saturation(
    spark, configure, monkeypatch, words
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    df = spark.range(3000).selectExpr("nullif(id, 1) AS id")
    bloom_filter = KeyBloomFilter(spark.range(0, 2000, 5))
    matched = [(i,) for i in range(0, 2000, 5)]
    assert collect_tuples(bloom_filter.keep(df)) == matched
    assert collect_tuples(bloom_filter.drop(df)) == [
        (None,),
        *((i,) for i in range(2, 3000) if (i,) not in matched),
    ]
    assert set(matched) <= set(
        candidates := collect_tuples(bloom_filter.likely(df))
    ) and (len(candidates) < 430) == (words > 1)
    assert KeyBloomFilter(spark.range(0)).drop(df).count() == 3000


def list_partition_files(warehouse, table, month):
    return list(Path(warehouse.table(table).path).glob(f"data/*/{month}/*.parquet"))


def max_rows_per_task(df):
    return max(Counter(collect_tuples(df, spark_partition_id())).values())


def test_compacting_patches_preserves_deletes(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(5))
    base_location = table.location()
    for step in (1, 2, 3):
        table.patch(spark.range(step + 1, step + 2), spark.range(step, step + 2))
    table.compact(keep_base=True)
    assert (table.location(), len(table.current().parts)) == (base_location, 2)
    assert (collect_tuples(table.read()), table.row_count()) == ([(0,), (4,)], 2)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["few_fetches", "too_many_to_broadcast"]
)
def test_single_day_backfill_filters_pages_before_parsing(
    spark, warehouse, larger_dir, configure, monkeypatch, settings
):
    configure(settings)
    date_by_fetch_id = {
        row["fetch_id"]: row["game_date"]
        for row in read_dicts(larger_dir, "scoreboards")
    }
    day = date(2025, 8, 3)
    parser_inputs = []
    parse_pages = ingest.parse_pages
    expected_ids = [
        (row["page_id"],)
        for row in read_dicts(larger_dir, "boxscore_pages")
        if date_by_fetch_id.get(row["fetch_id"]) == day
    ]
    monkeypatch.setattr(
        ingest,
        "parse_pages",
        lambda pages: parser_inputs.append(pages) or parse_pages(pages),
    )
    source_dfs = map(Inputs(spark, larger_dir).read, ["scoreboards", "boxscore_pages"])
    history.backfill_history(warehouse, *source_dfs, day, day)
    assert set(expected_ids) <= set(
        parsed_ids := collect_tuples(*parser_inputs, "page_id")
    ) and len(expected_ids) <= len(parsed_ids) <= 1.1 * len(expected_ids)
    assert "hashpartitioning(fetch_id" not in get_executed_plan(*parser_inputs)
