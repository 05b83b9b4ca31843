"""Game-by-game time series: the overall win trend, rolling team form and streaks."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    least,
    lit,
    max_by,
    struct,
    when,
)

from goose_egg.functions.arithmetic import percent
from goose_egg.functions.innings import HIT
from goose_egg.functions.picks import TARGET_WIN_PCT
from goose_egg.operators.games import team_innings
from goose_egg.operators.ordering import (
    GroupWindow,
    make_row_numberer,
    apply_group_window,
    apply_global_window,
    with_lookback,
)
from goose_egg.schemas import GAME_KEY, HISTORY_ORDER

# Rolling window size, in games, for the smoothed trend and team form.
RECENT_GAMES = 7


def win_trend(
    board: DataFrame,
    smoothing: int = RECENT_GAMES,
    target_pct: float = TARGET_WIN_PCT,
    *,
    expected_rows: int = 0
) -> DataFrame:
    """Compute a board's running win percentage and its moving average over the last ``smoothing`` rows.

    Rows are sorted in history order, then by ``game_id``, with hits before misses. Pass ``expected_rows`` if the
    count is cheap to get, so that a large board is sorted across more partitions.
    """

    def with_win_percentages(df: DataFrame, window: WindowSpec) -> DataFrame:
        with_running_pct = df.withColumn(
            "running_win_pct", percent("running_wins", "running_games")
        )
        return with_running_pct.withColumn(
            "smoothed_win_pct", avg("running_win_pct").over(window)
        )

    games = board.select(
        "game_id", *GAME_KEY, "result", (col("result") == HIT).cast("int").alias("won")
    )
    order_by = [*HISTORY_ORDER, "game_id", desc("won")]
    numbered = apply_global_window(
        games, order_by, make_row_numberer("running_games"), expected_rows=expected_rows
    )
    return with_lookback(
        numbered,
        "running_games",
        smoothing - 1,
        with_win_percentages,
        running_wins="won",
    ).select(
        "running_games",
        "game_id",
        *GAME_KEY,
        "result",
        "running_wins",
        "running_win_pct",
        "smoothed_win_pct",
        lit(float(target_pct)).alias("target_pct"),
    )


def rolling_form(games: DataFrame, window_size: int = RECENT_GAMES) -> DataFrame:
    """Compute each team's rolling batting and pitching rates over its last ``window_size`` completed games."""

    def with_rolling_rates(df: DataFrame, window: GroupWindow) -> DataFrame:
        return window.trailing_means(
            window.numbered(df, "game_no"),
            "game_no",
            window_size,
            batting_share=(col("runs_for") == 0).cast("int"),
            pitching_share=(col("runs_against") == 0).cast("int"),
        )

    order_by = ["game_date", "game_id", "side", "runs_for", "runs_against"]
    return apply_group_window(
        team_innings(games).drop("opponent"), ["team"], order_by, with_rolling_rates
    ).select(
        "team",
        "game_no",
        "game_id",
        "game_date",
        least("game_no", lit(window_size)).cast("int").alias("window_games"),
        (col("batting_share") * 100).alias("batting_form"),
        (col("pitching_share") * 100).alias("pitching_form"),
    )


def scoreless_streaks(games: DataFrame) -> DataFrame:
    """Compute each team's longest and current streak of completed games with no first-inning runs by either side."""

    def with_streak_no(df: DataFrame, window: GroupWindow) -> DataFrame:
        return window.running_sums(df, streak_no=col("missed"))

    missed = (col("runs_for") + col("runs_against") > 0).cast("int")
    outcomes = team_innings(games).select(
        "team", "game_date", "game_id", missed.alias("missed")
    )
    # Gaps and islands: a miss and the hits that follow it share the same running miss count.
    streak_games = apply_group_window(
        outcomes, ["team"], ["game_date", "game_id", "missed"], with_streak_no
    )
    hit_date = when(col("missed") == 0, col("game_date"))
    streaks = streak_games.groupBy("team", "streak_no").agg(
        count("*").alias("games"),
        count(hit_date).alias("length"),
        F.min(hit_date).alias("first_date"),
        F.max(hit_date).alias("last_date"),
    )
    longest_then_earliest = struct("length", -col("streak_no"))
    return streaks.groupBy("team").agg(
        F.sum("games").alias("games"),
        F.max("length").alias("longest_streak"),
        max_by("first_date", longest_then_earliest).alias("longest_from"),
        max_by("last_date", longest_then_earliest).alias("longest_to"),
        max_by("length", "streak_no").alias("current_streak"),
    )
