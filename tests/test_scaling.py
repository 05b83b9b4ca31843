"""Physical plan properties that the jobs need in order to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit, sha2, spark_partition_id

from goose_egg.operators import (
    adjustment,
    grading,
    merge,
    predictions,
    rates,
    skew,
    trends,
)
from goose_egg.operators.skew import HotKeys, join_lookup, repeat_rows, sort_skewed
from goose_egg.queries import evaluation, teams
from goose_egg.session import materialize, scratch_table
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

# Makes a small table behave like one that is too large to broadcast or to coalesce into a few partitions.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed history in which a third of the rows are duplicates of one game."""
    configure(LARGE_SCALE_CONF)
    return (
        spark.range(240_000, numPartitions=8)
        .selectExpr("if(id % 3 = 0, 0, id) AS game_id")
        .selectExpr(
            "game_id",
            "date'2025-04-01' + int(game_id % 50) AS game_date",
            "concat('team ', game_id % 199) AS away_team",
            "concat('team ', game_id % 197) AS home_team",
            "string(game_id % 2) AS away_1",
            "'0' AS home_1",
        )
    )


def to_history_with_fetch_id(games, fetch_id):
    return merge.to_history_schema(
        games.withColumn("fetch_id", lit(fetch_id).cast("long"))
    )


def rows_and_checksum_per_task(df):
    checksum = F.sum(F.hash(*df.columns))
    return (
        df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), checksum)
        .collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda games: merge.upsert_games(
            merge.to_history_schema(games), to_history_with_fetch_id(games, 1)
        ),
        lambda games: merge.upsert_streamed_games(
            merge.to_history_schema(games), to_history_with_fetch_id(games, 1)
        ),
        lambda games: merge.exclude_fetched_keys(
            games, games.filter("away_team > 'team 9'")
        ),
        lambda games: grading.grade_predictions(
            materialize(predictions.predict_point_in_time(games)), games
        ),
        predictions.predict_live,
    ],
    ids=["upsert", "extend", "untouched", "grade", "predict_live"],
)
def test_hot_key_does_not_skew_partitions_or_change_results(skewed, configure, job):
    _, counts, checksums = zip(*rows_and_checksum_per_task(job(skewed)))
    assert max(counts) < sum(counts) / 8
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    _, broadcast_counts, broadcast_checksums = zip(
        *rows_and_checksum_per_task(job(skewed))
    )
    assert (sum(counts), sum(checksums)) == (
        sum(broadcast_counts),
        sum(broadcast_checksums),
    )


def test_outcome_board_samples_hot_teams_once_and_scans_history_twice(
    spark, skewed, monkeypatch
):
    games = scratch_table(skewed)
    sample_calls = []
    original_sample = type(skewed).sample
    snapshot = scratch_table(rates.rate_snapshot(games))
    monkeypatch.setattr(
        type(games),
        "sample",
        lambda *args, **kwargs: sample_calls.append(args)
        or original_sample(*args, **kwargs),
    )
    plan = get_executed_plan(
        grading.outcome_board(games, snapshot).groupBy("probability", "result").count()
    )
    assert plan.count("shufflepartitionidpassthrough") == 4
    assert "_slot" not in "".join(re.findall("hashpartitioning.*", plan))
    assert (
        len(sample_calls),
        len(re.findall(r"FileScan parquet \[[^\]]*away_1", plan)),
    ) == (1, 2)


def test_hot_keys_beyond_max_hot_keys_are_also_salted(spark, configure, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    configure(LARGE_SCALE_CONF)
    df = spark.range(6000, numPartitions=8).selectExpr("id % 6 AS key")
    hot_keys = HotKeys(df, ["key"], hot_rows=100)
    joined = join_lookup(
        df,
        spark.range(6).selectExpr("id AS key", "-id AS value"),
        ["key"],
        hot=hot_keys,
    )
    per_key = joined.withColumn("task", spark_partition_id()).groupBy("value")
    distribution = per_key.agg(F.count("*"), count_distinct("task"))
    assert not hot_keys.complete
    assert [
        (count, num_tasks > 3) for _, count, num_tasks in collect_tuples(distribution)
    ] == [(1000, True)] * 6


def test_team_with_many_opponents_is_salted_without_aqe_skew_join(skewed, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    home_team = expr("if(game_id % 2 = 0, 'hub', home_team)")
    games = skewed.filter("game_id BETWEEN 1 AND 900").withColumn(
        "home_team", home_team
    )
    salted = adjustment.opponent_adjusted_rates(games, passes=2, hot_rows=50)
    assert "_slot" in get_executed_plan(salted)
    assert_same_rows(salted, adjustment.opponent_adjusted_rates(games, passes=2))


def test_adjustment_passes_use_integer_ids_instead_of_team_names(skewed):
    games = skewed.filter("game_id BETWEEN 1 AND 900")
    renamed = games.withColumns(
        {side: sha2(side, 512) for side in ("away_team", "home_team")}
    )
    plan = get_executed_plan(
        adjusted := adjustment.opponent_adjusted_rates(renamed, passes=2)
    )
    assert set(
        re.findall(r"struct<(?:[a-z]+:[a-z]+,)*(?:batting|pitching):([a-z]+)", plan)
    ) == {"bigint"}
    assert_same_rows(
        adjusted,
        adjustment.opponent_adjusted_rates(games, 2).withColumn(
            "team", sha2("team", 512)
        ),
    )


def test_win_trend_sends_only_aggregates_to_a_single_partition(skewed):
    trend = trends.win_trend(grading.game_outcomes(skewed))
    plan = get_executed_plan(trend)
    assert (
        len(re.findall(r"Exchange (?:hash|shuffle).*\n[\W\d]*+(?!HashAggregate)", plan))
        == 1
    )
    single_partition_inputs = re.findall(
        r"Exchange SinglePartition.*\n[\W\d]*(\w+)", plan
    )
    assert set(single_partition_inputs) == {"HashAggregate"}


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    copy_counts = spark.createDataFrame(
        [("hot", 1000), ("cold", 2)], "name string, copies long"
    )
    copies = (
        repeat_rows(copy_counts, "copies", "copy_no", piece=30)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in copies) == [
        ("cold", 1),
        ("cold", 2),
        *(("hot", n) for n in range(1, 1001)),
    ]
    assert len({row.task for row in copies if row.name == "hot"}) > 1


def test_sort_skewed_distributes_ties_across_partitions(skewed):
    rows = (
        sort_skewed(skewed.select("game_date"), ["game_date"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.game_date for row in rows] == sorted(row.game_date for row in rows)
    assert len({row.task for row in rows if row.game_date == rows[0].game_date}) > 1


def test_frozen_models_score_in_the_jvm_without_a_join(spark, sample_dir):
    plan = get_executed_plan(evaluation.model_board(spark, sample_dir))
    assert not re.search("Python|Arrow|NestedLoop|hashpartitioning", plan)


def test_two_model_scoring_codegen_stays_under_jit_method_size_limit(
    spark, sample_dir, capsys
):
    scored = evaluation.model_board(spark, sample_dir)
    scored.collect()
    scored.explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
