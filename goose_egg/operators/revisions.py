"""Find the forecasts that change when one team rates snapshot replaces another.

A forecast depends on two values: the away team's batting rate and the home team's pitching rate. Diffing the
snapshots, which have one row per team, therefore identifies which rows of the much larger forecast table to check.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from goose_egg.functions.picks import tier
from goose_egg.operators.key_filter import KeyBloomFilter
from goose_egg.operators.predictions import DEFAULT_RATE, TOP_HALF, with_forecast
from goose_egg.schemas import FORECAST_COLUMNS, GAME_KEY


def find_changed_teams(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return each ``team`` whose rates differ between two snapshots, with ``batting`` and ``pitching`` change flags.

    Missing teams and null or NaN rates are treated as the default rate, as they are in a forecast.
    """
    old_rates = old_snapshot.selectExpr(
        "team", "batting_rate AS old_batting", "pitching_rate AS old_pitching"
    )
    joined = old_rates.join(
        new_snapshot.select("team", "batting_rate", "pitching_rate"), "team", "full"
    ).fillna(DEFAULT_RATE)
    flags = joined.selectExpr(
        "team", *(f"old_{role} != {role}_rate AS {role}" for _, role in TOP_HALF)
    )
    return flags.filter("team IS NOT NULL AND (batting OR pitching)")


def prefilter_stale_forecasts(
    forecasts: DataFrame, changed_teams: DataFrame
) -> DataFrame:
    """Return the ``forecasts`` that use a rate flagged by :func:`find_changed_teams`, plus a few false positives.

    Two Bloom filters select them in a single scan, so forecasts are never shuffled, regardless of the team count.
    """
    away_filter, home_filter = (
        KeyBloomFilter(changed_teams.filter(role).selectExpr(f"team AS {side}_team"))
        for side, role in TOP_HALF
    )
    return forecasts.filter(
        away_filter.passes(forecasts) | home_filter.passes(forecasts)
    )


def recompute_forecasts(forecasts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Recompute ``forecasts`` from ``snapshot`` and return only the changed rows. Other columns are preserved."""
    previous = forecasts.withColumn("_previous", struct(*FORECAST_COLUMNS)).drop(
        *FORECAST_COLUMNS
    )
    return (
        with_forecast(previous, snapshot)
        .filter(struct(*FORECAST_COLUMNS) != col("_previous"))
        .select(*forecasts.columns)
    )


def compare_predictions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` rows whose probability changed, with ``tier`` and the previous probability and tier."""
    previous = before.select(
        *GAME_KEY, col("probability").alias("previous_probability")
    )
    changed = after.join(previous, GAME_KEY).filter(
        "probability != previous_probability"
    )
    return changed.withColumns(
        {
            "tier": tier(col("probability")),
            "previous_tier": tier(col("previous_probability")),
        }
    )
