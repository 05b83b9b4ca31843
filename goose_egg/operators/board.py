"""Dashboard views that list games with their tier, a model's pick and a confidence label.

A *board* has one row per graded game and one per pending matchup; see
:mod:`goose_egg.operators.grading`. A *scorer* is any function that adds a 0/1 ``prediction`` column to
a DataFrame, such as the ``score`` method of a frozen or fitted model.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from goose_egg.functions import picks
from goose_egg.functions.innings import PENDING
from goose_egg.operators.games import on_date
from goose_egg.operators.ordering import (
    make_row_numberer,
    apply_group_window,
    apply_global_window,
)
from goose_egg.operators.predictions import distinct_matchups
from goose_egg.session import materialize

Scorer = Callable[[DataFrame], DataFrame]

# Minimum probability for a game to count as a best bet.
BEST_BET_PROBABILITY = 70


def rule_scorer(condition: Column) -> Scorer:
    """Return a scorer that predicts 1 where ``condition`` is true, for evaluating a rule in place of a model."""
    return lambda df: df.withColumn(
        "prediction", condition.eqNullSafe(True).cast("int")
    )


def model_board(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add a model's ``prediction`` and its display label, ``model_pick``."""
    return scorer(df).withColumn(
        "model_pick", picks.model_pick_label(col("prediction"))
    )


def with_picks(predictions_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add the pre-game columns: the tier, the model's pick and the confidence label."""
    tier = col("tier")
    tiered_df = predictions_df.withColumn("tier", picks.tier(col("probability")))
    picks_df = model_board(
        tiered_df.withColumn("tier_label", picks.tier_label(tier)), scorer
    )
    return picks_df.withColumn(
        "confidence", picks.confidence_label(tier, col("prediction"))
    )


def pick_board(board_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add picks to the board, plus ``model_correct`` for each predicted hit."""
    model_correct = picks.model_correct(col("prediction"), col("result"))
    return with_picks(board_df, scorer).withColumn("model_correct", model_correct)


def high_tier(board_df: DataFrame) -> DataFrame:
    """Filter to rows in tiers 3 to 5."""
    return board_df.filter(picks.is_high_tier(col("probability")))


def settled(board_df: DataFrame) -> DataFrame:
    """Filter to rows that have a result. Without this filter, win-loss records count pending games as losses."""
    return board_df.filter(col("result") != PENDING)


def confidence_sort_keys() -> list[Column | str]:
    """Return the sort keys for a day's games: highest confidence first, with ties ordered as in the history."""
    return [
        picks.confidence_no(col("confidence")),
        "home_team",
        "away_team",
        "game_id",
        "actual_runs",
    ]


def day_slate(picks_df: DataFrame, day: date | None) -> DataFrame:
    """Filter a pick board to one day and number its rows in ``slate_no``, highest confidence first."""
    return apply_global_window(
        materialize(on_date(picks_df, day)),
        confidence_sort_keys(),
        make_row_numberer("slate_no"),
    )


def best_bets(
    picks_df: DataFrame, threshold: float = BEST_BET_PROBABILITY
) -> DataFrame:
    """Return pick board rows with a probability of at least ``threshold``, numbered per day in ``bet_no``, highest confidence first."""
    bets_df = materialize(picks_df.filter(col("probability") >= threshold))
    return apply_group_window(
        bets_df, ["game_date"], confidence_sort_keys(), make_row_numberer("bet_no")
    )


def available_dates(games_df: DataFrame) -> DataFrame:
    """Return one numbered row per date that has matchups, with its matchup count and the overall first and last dates."""
    # An unpartitioned window is safe here because its input is already aggregated to one row per day.
    date_window = Window.orderBy("game_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_counts_df = (
        distinct_matchups(games_df)
        .groupBy("game_date")
        .agg(count("*").alias("matchups"))
    )
    return daily_counts_df.select(
        "game_date",
        row_number().over(date_window).alias("date_no"),
        "matchups",
        F.min("game_date").over(unbounded_window).alias("first_date"),
        F.max("game_date").over(unbounded_window).alias("last_date"),
    )
