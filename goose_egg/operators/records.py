"""Daily and cumulative win-loss records for a board, computed for all dates at once.

A win is a scoreless first inning, regardless of the prediction; every other row, including pending
ones, is a loss. Each record has two scopes: "all" rows and "high_tier" rows. Games are pre-aggregated
to daily counts, so the size of every window is bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    when,
)

from goose_egg.functions import picks
from goose_egg.functions.arithmetic import (
    percent,
    round2,
    rounded_percent,
    safe_percent,
)
from goose_egg.functions.dates import ALL_SEASONS
from goose_egg.functions.innings import HIT, is_hit, is_pending
from goose_egg.operators.games import through_date
from goose_egg.schemas import GAME_KEY

SCOPES = [ALL_SEASONS, "high_tier"]


def daily_record(board: DataFrame) -> DataFrame:
    """Return each day's record for both scopes, zero-filled for a scope with no games."""
    return _with_record_summary(_daily_counts(board))


def cumulative_record(board: DataFrame) -> DataFrame:
    """Return the cumulative record through each day, starting from each scope's first game."""
    counts = _with_running_totals(_daily_counts(board), ["scope"], ["total", "wins"])
    return _with_record_summary(counts.filter(col("total") > 0))


def final_win_status(
    board: DataFrame, threshold: int = picks.ON_TRACK_WIN_PCT
) -> DataFrame:
    """Return each scope's final win percentage and whether it is at least ``threshold``."""
    totals = (
        _daily_counts(board)
        .filter(col("total") > 0)
        .groupBy("scope")
        .agg(
            F.max("game_date").alias("last_date"),
            F.sum("total").alias("games"),
            F.sum("wins").alias("wins"),
        )
    )
    on_track = col("wins") * 100 >= col("games") * threshold
    return totals.withColumns(
        {"final_win_pct": percent("wins", "games"), "on_track": on_track}
    )


def daily_by_confidence(pick_board: DataFrame) -> DataFrame:
    """Return each day's record per confidence label. All four labels are always included."""
    return _summarize_confidence_counts(_confidence_counts(pick_board))


def cumulative_by_confidence(pick_board: DataFrame) -> DataFrame:
    """Return the cumulative record through each day per confidence label, omitting labels with no games yet."""
    counts = _with_running_totals(
        _confidence_counts(pick_board),
        ["scope", "confidence"],
        ["total", "wins", "model_hits"],
    )
    return _summarize_confidence_counts(counts.filter(col("total") > 0))


def daily_pick_percentages(
    predictions: DataFrame, by: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Return the daily and cumulative percentage of games a model predicts scoreless, regardless of outcome."""
    daily = predictions.groupBy(*by, "game_date").agg(
        count("*").alias("games"), F.sum("prediction").alias("hit_picks")
    )
    daily = daily.withColumn("pick_pct", percent("hit_picks", "games"))
    return _with_running_totals(
        daily, by, ["games", "hit_picks"], prefix="cumulative_"
    ).withColumn(
        "cumulative_pick_pct", percent("cumulative_hit_picks", "cumulative_games")
    )


def with_pick_percentages(predictions: DataFrame) -> DataFrame:
    """Add the day's ``pick_pct`` and ``cumulative_pick_pct`` to each game. The broadcast has only one row per day."""
    daily_pcts = daily_pick_percentages(predictions, by=()).select(
        "game_date", "pick_pct", "cumulative_pick_pct"
    )
    return predictions.join(broadcast(daily_pcts), "game_date").select(
        *predictions.columns, "pick_pct", "cumulative_pick_pct"
    )


def record_as_of(pick_board: DataFrame, day: date) -> DataFrame:
    """Return each scope's record in two sections: "day" for ``day`` alone, and "cumulative" through that date.

    ``line_no`` 0 is the total across confidence labels, and 1 to 4 are the individual labels. Rows in the
    "day" section are included even when there are no games.
    """
    by = [
        (col("game_date") == day).alias("on_day"),
        picks.confidence_no(col("confidence")).alias("label_no"),
    ]
    counts = _count_per_scope(
        through_date(pick_board, day), by, [F.sum("model_correct").alias("model_hits")]
    )
    placeholder_rows = pick_board.sparkSession.tvf.explode(lit(SCOPES)).toDF("scope")
    report_lines = (
        counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("section", explode(lit(["day", "cumulative"])))
        .withColumn(
            "line_no", explode(sequence(lit(0), lit(len(picks.CONFIDENCE_LABELS))))
        )
    )
    condition = expr(
        "in_scope AND (on_day OR section = 'cumulative') AND line_no IN (0, label_no)"
    )
    totals = _sum_where(
        report_lines,
        condition,
        ["scope", "section", "line_no"],
        ["total", "wins", "model_hits"],
    )
    return totals.filter("total > 0 OR section = 'day'").withColumns(
        {
            "game_date": lit(day).cast("date"),
            "confidence": get(lit(picks.CONFIDENCE_LABELS), col("line_no") - 1),
            "win_pct": coalesce(
                rounded_percent("wins", "total"), when(col("line_no") == 0, 0.0)
            ),
            "model_hit_pct": rounded_percent("model_hits", "total"),
        }
    )


def history_counts(games: DataFrame) -> DataFrame:
    """Compute daily counts directly from the history, separating graded games from pending matchups."""
    matchups = games.groupBy(*GAME_KEY).agg(
        count_if(~is_pending()).alias("graded"), count_if(is_hit()).alias("hits")
    )
    return matchups.groupBy("game_date").agg(
        F.sum("graded").alias("graded_games"),
        count_if(col("graded") == 0).alias("pending_keys"),
        F.sum(greatest("graded", lit(1))).alias("total"),
        F.sum("hits").alias("wins"),
    )


def with_losses(counts: DataFrame) -> DataFrame:
    """Add ``losses`` and the unrounded ``win_pct``, computed from ``total`` and ``wins``."""
    return counts.withColumns(
        {"losses": col("total") - col("wins"), "win_pct": percent("wins", "total")}
    )


def _daily_counts(board: DataFrame) -> DataFrame:
    counts = _count_per_scope(board)
    return _sum_where(
        counts, col("in_scope"), ["game_date", "scope"], ["total", "wins"]
    )


def _confidence_counts(pick_board: DataFrame) -> DataFrame:
    counts = _count_per_scope(
        pick_board,
        [col("confidence").alias("seen")],
        [F.sum("model_correct").alias("model_hits")],
    )
    exploded = counts.withColumn("confidence", explode(lit(picks.CONFIDENCE_LABELS)))
    condition = col("in_scope") & (col("confidence") == col("seen"))
    return _sum_where(
        exploded,
        condition,
        ["game_date", "scope", "confidence"],
        ["total", "wins", "model_hits"],
    )


def _count_per_scope(
    board: DataFrame, by: Sequence[Column] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Count each day's high-tier and other rows, then replicate the counts per scope with an ``in_scope`` flag."""
    counts = board.groupBy(
        "game_date", picks.is_high_tier(col("probability")).alias("high"), *by
    ).agg(
        count("*").alias("total"),
        count_if(col("result") == HIT).alias("wins"),
        *extra_aggs
    )
    exploded = counts.withColumn("scope", explode(lit(SCOPES)))
    return exploded.withColumn("in_scope", (col("scope") == ALL_SEASONS) | col("high"))


def _sum_where(
    counts: DataFrame, condition: Column, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per group over the rows matching ``condition``. Groups with no matches are kept as zeros."""
    return counts.groupBy(*by).agg(
        *(
            F.sum(when(condition, col(name)).otherwise(0)).alias(name)
            for name in measures
        )
    )


def _with_running_totals(
    daily: DataFrame, by: Sequence[str], measures: Sequence[str], prefix: str = ""
) -> DataFrame:
    running_frame = (
        Window.partitionBy(*by)
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumns(
        {prefix + name: F.sum(name).over(running_frame) for name in measures}
    )


def _with_record_summary(counts: DataFrame) -> DataFrame:
    wins = col("wins")
    losses = col("total") - wins
    win_pct = round2(safe_percent(wins, "total"))
    return counts.withColumns(
        {
            "losses": losses,
            "win_pct": win_pct,
            "record_text": picks.format_record(wins, losses, win_pct),
        }
    )


def _summarize_confidence_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "game_date",
        "scope",
        "confidence",
        picks.confidence_no(col("confidence")).alias("confidence_no"),
        "total",
        "wins",
        "model_hits",
        rounded_percent("wins", "total").alias("real_win_pct"),
        rounded_percent("model_hits", "total").alias("model_hit_pct"),
    )
