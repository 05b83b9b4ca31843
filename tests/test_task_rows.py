"""Rows per task stay bounded as the input grows, even with few shuffle partitions and broadcast joins disabled."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from goose_egg.ml import splits
from goose_egg.operators import predictions
from goose_egg.operators.skew import join_lookup
from goose_egg.plans import forecasts, history
from tests.support import frame, sum_plan_metric, collect_tuples

GAMES, TASK_ROWS = 160_000, 20_000


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.gooseEgg.taskRows": str(TASK_ROWS)})


@pytest.fixture(scope="module")
def snapshot(spark):
    return frame(
        spark,
        "team_rates",
        [{"team": "Owls", "batting_rate": 70.0, "pitching_rate": 80.0}],
    )


def season(spark, num_games, owls_host_every=2):
    """Generate games with distinct matchups. Every other game has a scoreless first inning."""
    return spark.range(num_games, numPartitions=8).selectExpr(
        *(
            "id AS game_id",
            "date'2025-04-01' + int(id % 20) AS game_date",
            "concat('guest ', id) AS away_team",
        ),
        f"if(id % {owls_host_every} = 0, 'Owls', concat('host ', id)) AS home_team",
        *("string(id % 2) AS away_1", "'0' AS home_1"),
    )


def max_rows_per_task(df):
    return max(
        collect_tuples(
            df.withColumn("task", spark_partition_id()).groupBy("task").count(), "count"
        )
    )[0]


@pytest.fixture
def matchups(configure, monkeypatch):
    """Capture the result of each ``distinct_matchups`` call, with buckets limited to 250 rows."""
    configure({"spark.gooseEgg.bucketRows": "250"})
    results = []
    original = predictions.distinct_matchups
    monkeypatch.setattr(
        predictions,
        "distinct_matchups",
        lambda games: results.append(original(games)) or results[-1],
    )
    return results


def test_salted_join_bounds_rows_per_task(spark, snapshot):
    forecast_df = predictions.with_forecast(season(spark, GAMES), snapshot)
    assert max_rows_per_task(forecast_df) <= TASK_ROWS
    assert collect_tuples(forecast_df.groupBy("probability").count()) == [
        (25, GAMES / 2),
        (40, GAMES / 2),
    ]


def test_rates_join_bounds_rows_per_task_without_hot_keys(spark, snapshot):
    forecast_df = predictions.with_forecast(
        season(spark, GAMES, owls_host_every=1000), snapshot
    )
    assert max_rows_per_task(forecast_df) <= TASK_ROWS
    assert collect_tuples(forecast_df.groupBy("probability").count()) == [
        (25, GAMES - 160),
        (40, 160),
    ]


def test_feature_join_bounds_rows_per_task_despite_float_key_normalization(spark):
    df = spark.range(GAMES).selectExpr("if(id = 0, -0D, double(id % 8000)) AS rate")
    joined = join_lookup(
        df,
        spark.range(8000).selectExpr("double(id) AS rate"),
        ["rate"],
        "inner",
        resize=True,
    )
    assert max_rows_per_task(joined) <= 1.5 * TASK_ROWS and joined.count() == GAMES


def test_refresh_deduplicates_matchups_per_bucket(spark, warehouse, snapshot, matchups):
    history.seed_history(warehouse, season(spark, 1600))
    forecasts.update_forecasts(warehouse, snapshot)
    assert max_rows_per_task(matchups[0]) <= 250
    assert collect_tuples(
        warehouse.predictions.read().groupBy("probability").count()
    ) == [(25, 800), (40, 800)]


def test_split_with_known_games_shuffles_once_and_matches_default_split(spark):
    games = (
        season(spark, 4000)
        .union(season(spark, 200))
        .union(season(spark, 100).withColumn("away_1", lit("7")))
    )
    split = splits.split_train_test(games, games=games)
    assert sum_plan_metric(split, "shuffleRecordsWritten") == 4300
    assert collect_tuples(split) == collect_tuples(splits.split_train_test(games))


def test_split_with_known_games_does_not_shuffle_hot_key_duplicates(spark):
    games = (
        season(spark, 1)
        .selectExpr("*", f"explode(sequence(1, {GAMES})) AS copy")
        .drop("copy")
    )
    subset_counts = (
        splits.split_train_test(games, games=games).groupBy("subset").count()
    )
    assert sum_plan_metric(subset_counts, "shuffleRecordsWritten") < 100
    assert sum(count for _, count in collect_tuples(subset_counts)) == GAMES
