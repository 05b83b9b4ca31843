"""Tests that windows split across partitions match a standard window regardless of partition boundaries."""

import random

import pytest
from pyspark.sql.functions import avg, col, desc, least, lit, spark_partition_id, when

from goose_egg.operators import skew
from goose_egg.operators.ordering import (
    GroupWindow,
    first_rows,
    last_distinct_rows,
    last_rows,
    make_row_numberer,
    apply_group_window,
    apply_global_window,
    with_lookback,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def rows(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    rng = random.Random(1)
    values = [(rng.choice("aaaabbbcd"), rng.randrange(60)) for _ in range(200)]
    values += [("a", 30)] * 100 + [("e", 1)]
    rng.shuffle(values)
    df = spark.createDataFrame(values, "team string, day int")
    return df.withColumns(
        {"amount": col("day") % 3, "note": when(col("day") % 4 > 0, col("day"))}
    )


def everything(rows, window):
    rows = window.running_sums(window.numbered(rows, "n"), total=col("amount"))
    rows = window.following(window.previous(rows, "note", "before"), "note", "after")
    return window.trailing_means(rows, "n", 7, mean=col("total"))


def changes_only(rows, window):
    changes = window.previous(rows, "day", "before").filter(
        ~col("day").eqNullSafe(col("before"))
    )
    return window.following(window.numbered(changes, "n"), "day", "after")


@pytest.mark.parametrize("calculate", [everything, changes_only])
@pytest.mark.parametrize("max_rows", [3, 40, 1000])
def test_group_window_matches_standard_window(rows, calculate, max_rows):
    expected = calculate(rows, GroupWindow(["team"], [desc("day")]))
    assert_same_rows(
        apply_group_window(rows, ["team"], [desc("day")], calculate, max_rows), expected
    )


@pytest.mark.parametrize("calculate", [everything, changes_only])
def test_global_window_matches_standard_window(rows, calculate):
    expected = calculate(rows, GroupWindow([], ["day", "team"]))
    assert_same_rows(
        apply_global_window(rows, ["day", "team"], calculate, max_rows=10), expected
    )


@pytest.mark.parametrize("count", [0, 5, 40, 301])
def test_lookback_sums_and_means_match_standard_window(rows, count):
    def add_mean(df, trailing_window):
        return df.withColumn("mean", avg("total").over(trailing_window))

    expected = everything(rows, GroupWindow([], ["day", "team"])).filter(
        col("n") <= count
    )
    assert_same_rows(
        with_lookback(expected.drop("total", "mean"), "n", 6, add_mean, total="amount"),
        expected,
    )


def test_group_window_is_correct_when_hot_key_limit_is_exceeded(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    expected = everything(rows, GroupWindow(["team"], ["day"]))
    assert_same_rows(
        apply_group_window(rows, ["team"], ["day"], everything, max_rows=3), expected
    )


def test_duplicate_rows_are_distributed_across_partitions(rows):
    numbered = apply_group_window(
        rows, ["team"], ["day"], make_row_numberer("n"), max_rows=40
    )
    rows_with_partition_id = numbered.withColumn("task", spark_partition_id()).collect()
    partition_ids = {
        row.task for row in rows_with_partition_id if (row.team, row.day) == ("a", 30)
    }
    assert len(partition_ids) >= 3


def test_windows_handle_empty_input(rows):
    assert apply_global_window(rows.limit(0), ["day"], everything).isEmpty()
    assert apply_group_window(rows.limit(0), ["team"], ["day"], everything).isEmpty()


@pytest.mark.parametrize("copies", [1, 100])
def test_last_distinct_rows_ignores_trailing_duplicates(spark, copies):
    df = spark.range(10 + copies).select(least("id", lit(10)).alias("id"))
    assert collect_tuples(last_distinct_rows(df, ["id"], 3)) == [
        (1, 8),
        (2, 9),
        (3, 10),
    ]


def test_first_and_last_rows_are_numbered_in_ascending_order(spark):
    assert collect_tuples(first_rows(spark.range(9), ["id"], 2)) == [(1, 0), (2, 1)]
    assert collect_tuples(last_rows(spark.range(9), ["id"], 2)) == [(1, 7), (2, 8)]
    assert collect_tuples(last_rows(spark.range(1), ["id"], 2)) == [(1, 0)]
