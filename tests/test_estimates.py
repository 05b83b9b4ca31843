"""Tests that the approximate reports stay within their error bounds."""

from pyspark.sql.functions import col

from goose_egg.operators.quality import estimate_distinct_counts
from goose_egg.queries import audits, evaluation, forecasts_sql
from tests.support import assert_same_rows, read_dicts, run_duckdb_sql


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    predictions = run_duckdb_sql(data_dir, forecasts_sql.SNAPSHOT_PREDICTIONS)
    estimates = evaluation.approx_probability_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len({row["game_date"].year for row in predictions})
    for season, pct, matchups, estimate in estimates:
        values = [
            row["probability"] for row in predictions if row["game_date"].year == season
        ]
        assert matchups == len(values)
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (pct / 100 + 0.005) * matchups + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (pct / 100 - 0.005) * matchups - 1
        )


def test_small_distinct_counts_are_exact(spark, data_dir):
    keys_by_span = {}
    for row in read_dicts(data_dir, "boxscores"):
        for span in (f"{row['game_date']:%Y-%m}", f"{row['game_date']:%Y}", "all"):
            keys_by_span.setdefault(span, []).append(
                (row["game_date"], row["away_team"], row["home_team"])
            )
    expected = [
        {
            "time_span": span,
            "row_count": len(keys),
            "teams": len({team for key in keys for team in key[1:]}),
            "pairings": len({key[1:] for key in keys}),
            "game_keys": len(set(keys)),
        }
        for span, keys in keys_by_span.items()
    ]
    assert_same_rows(audits.approx_distinct_matchups(spark, data_dir), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    games = spark.range(120_000).selectExpr(
        "date'2025-04-01' + int(id % 60) AS game_date",
        "string(id) AS away_team",
        "string(id + 30000) AS home_team",
    )
    estimates = estimate_distinct_counts(games).drop("row_count")
    total = estimates.filter(col("time_span") == "all").first()
    assert abs(total.teams / 150_000 - 1) < 0.05
    assert abs(total.pairings / 120_000 - 1) < 0.05
    assert abs(total.game_keys / 120_000 - 1) < 0.05
    assert_same_rows(
        estimate_distinct_counts(games.union(games).repartition(7)).drop("row_count"),
        estimates,
    )
