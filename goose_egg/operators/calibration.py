"""Calibration and discrimination metrics for predicted probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    year,
    zeroifnull,
)

from goose_egg.functions import picks
from goose_egg.functions.arithmetic import percent
from goose_egg.functions.dates import ALL_SEASONS, season_label
from goose_egg.operators.games import completed_games
from goose_egg.operators.predictions import with_forecast
from goose_egg.operators.skew import HotKeys, join_lookup
from goose_egg.schemas import FEATURE_COLUMNS, GAME_KEY

QUANTILE_PCTS = (5, 25, 50, 75, 95)


def forecast_outcomes(games: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return completed games with their forecast and ``scoreless`` flag, as input for the calibration reports."""
    return with_forecast(
        completed_games(games).select(*GAME_KEY, "scoreless"), snapshot, games
    )


def predicted_outcomes(games: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build the calibration input by joining completed games to a table with one prediction per matchup."""
    outcomes = completed_games(games).select(*GAME_KEY, "scoreless")
    return join_lookup(
        outcomes, predictions, GAME_KEY, "inner", HotKeys(games, GAME_KEY)
    )


def tier_calibration(outcomes: DataFrame) -> DataFrame:
    """Compute the predicted and observed scoreless first-inning rates and the Brier score per tier."""
    error = col("probability") / 100 - col("scoreless")
    by_tier = outcomes.groupBy(picks.tier(col("probability")).alias("tier"))
    return by_tier.agg(*_calibration_aggregates(), avg(error * error).alias("brier"))


def head_to_head(outcomes: DataFrame) -> DataFrame:
    """Compare predicted and observed scoreless rates per team pair, regardless of which team was at home."""
    pair = [
        least("away_team", "home_team").alias("team_a"),
        greatest("away_team", "home_team").alias("team_b"),
    ]
    return outcomes.groupBy(*pair).agg(
        *_calibration_aggregates(), F.max("game_date").alias("last_date")
    )


def threshold_sweep(
    outcomes: DataFrame, target_pct: int = picks.TARGET_WIN_PCT
) -> DataFrame:
    """Compute the record of betting on all games at or above each integer probability threshold from 0 to 100."""
    threshold_bucket = floor(least("probability", lit(100))).cast("int")
    bucket_counts = outcomes.groupBy(threshold_bucket.alias("threshold")).agg(
        count("*").alias("picks"), F.sum("scoreless").alias("hits")
    )
    thresholds = outcomes.sparkSession.range(0, 101, numPartitions=1).selectExpr(
        "int(id) AS threshold"
    )
    cumulative_window = Window.orderBy(desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = thresholds.join(bucket_counts, "threshold", "left").withColumns(
        {
            name: zeroifnull(F.sum(name).over(cumulative_window))
            for name in ("picks", "hits")
        }
    )
    meets_target = (col("picks") > 0) & (col("hits") * 100 >= col("picks") * target_pct)
    return cumulative_counts.withColumns(
        {"win_pct": percent("hits", "picks"), "meets_target": meets_target}
    )


def feature_auc(
    outcomes: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    label: str = "scoreless",
) -> DataFrame:
    """Compute the exact ROC AUC of each feature, per season and overall ("all").

    Cumulative counts avoid a pairwise join: each hit outranks the misses at lower values, and ties count as half.
    The window runs over distinct values, of which a two-decimal percentage has at most 10,001.
    """
    feature_values = outcomes.select(
        season_label("game_date").alias("season"), label, *features
    ).unpivot(["season", label], list(features), "feature", "value")
    counts = (
        feature_values.groupBy("feature", "season", "value")
        .agg(F.sum(label).alias("hits"), count_if(col(label) == 0).alias("misses"))
        .withColumn("season", explode(array("season", lit(ALL_SEASONS))))
        .groupBy("feature", "season", "value")
        .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
    )
    cumulative_window = Window.partitionBy("feature", "season").orderBy("value")
    outranked_misses = F.sum("misses").over(cumulative_window) - col("misses") / 2
    total_pairs = F.sum("hits").cast("double") * F.sum("misses")
    return (
        counts.withColumn("pairs_won", col("hits") * outranked_misses)
        .groupBy("feature", "season")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("misses").alias("misses"),
            try_divide(F.sum("pairs_won"), total_pairs).alias("auc"),
        )
    )


def probability_quantiles(
    predictions: DataFrame,
    quantile_pcts: Sequence[int] = QUANTILE_PCTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate probability quantiles per season, with a relative rank error of ``1 / accuracy``."""
    estimates = percentile_approx(
        "probability", [pct / 100 for pct in quantile_pcts], accuracy
    )
    season_stats = predictions.groupBy(year("game_date").alias("season")).agg(
        count("*").alias("matchups"),
        map_from_arrays(lit(list(quantile_pcts)), estimates).alias("quantiles"),
    )
    quantiles = season_stats.select(
        "season", "matchups", explode("quantiles").alias("quantile_pct", "probability")
    )
    return quantiles.select("season", "quantile_pct", "matchups", "probability")


def _calibration_aggregates() -> list[Column]:
    game_count = count("*")
    hit_count = F.sum("scoreless")
    return [
        game_count.alias("games"),
        hit_count.alias("hits"),
        percent(hit_count, game_count).alias("hit_pct"),
        avg("probability").alias("mean_probability"),
    ]
