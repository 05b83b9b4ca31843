"""Grading predictions against actual game outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, isnull

from goose_egg.functions.innings import (
    PENDING,
    first_inning_runs,
    is_completed,
    is_pending,
    outcome_label,
    result_label,
)
from goose_egg.operators.games import drop_pending
from goose_egg.operators.key_filter import KeyBloomFilter
from goose_egg.operators.predictions import distinct_matchups, with_forecast
from goose_egg.operators.skew import HotKeys, join_lookup
from goose_egg.schemas import (
    FEATURE_COLUMNS,
    FIRST_INNING_COLUMNS,
    FORECAST_COLUMNS,
    GAME_KEY,
)
from goose_egg.session import scratch_table

RESULT_COLUMNS = [
    "game_id",
    *GAME_KEY,
    *FORECAST_COLUMNS,
    "away_1",
    "home_1",
    "actual_runs",
    "result",
]
BOARD_COLUMNS = ["game_id", *GAME_KEY, *FORECAST_COLUMNS, "actual_runs", "result"]
_OUTCOME_COLUMNS = ["game_id", *GAME_KEY, "actual_runs", "result"]

# Minimum probability (inclusive) for a result to count as confident.
CONFIDENT_PROBABILITY = 65


def grade_games(
    games: DataFrame, carry: Sequence[str] = (), *, completed_only: bool = False
) -> DataFrame:
    """Return non-pending games with ``actual_runs``, ``result`` and the pass-through columns in ``carry``.

    Missing values count as zero runs, so a game without inning data is graded as a hit unless
    ``completed_only`` excludes it.
    """
    graded = games.filter(is_completed()) if completed_only else drop_pending(games)
    games_with_runs = graded.select(
        *FIRST_INNING_COLUMNS, *carry, first_inning_runs().alias("actual_runs")
    )
    return games_with_runs.withColumn("result", result_label(col("actual_runs")))


def grade_predictions(
    predictions: DataFrame, games: DataFrame, *, completed_only: bool = False
) -> DataFrame:
    """Join one prediction per matchup to its graded games. A doubleheader gives two results."""
    return _with_prediction(
        grade_games(games, completed_only=completed_only), predictions
    ).select(*RESULT_COLUMNS)


def grade_snapshot(games: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Grade forecasts computed directly from ``snapshot``, without an intermediate predictions table."""
    return with_forecast(grade_games(games), snapshot, games).select(*RESULT_COLUMNS)


def confident_results(
    results: DataFrame, threshold: float = CONFIDENT_PROBABILITY
) -> DataFrame:
    """Return the results with a probability of at least ``threshold``."""
    return results.filter(col("probability") >= threshold)


def join_results(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join predictions to results by matchup, giving one row per result. Unmatched predictions are dropped."""
    return _with_prediction(results.select(*_OUTCOME_COLUMNS), predictions).select(
        *BOARD_COLUMNS
    )


def join_results_left(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Build the board from stored tables: :func:`join_results` plus a "Pending" row per unmatched prediction.

    Co-bucketed tables are scanned once each, without a shuffle. If a matchup is a hot key, a left join would
    send all its results to one task, so the board is instead the union of an inner join and an anti join.
    """
    if not HotKeys(results, GAME_KEY).found:
        joined = _deduplicate_predictions(predictions).join(
            results.select(*_OUTCOME_COLUMNS), GAME_KEY, "left"
        )
        return fill_pending(joined.select(*BOARD_COLUMNS))
    unmatched = _deduplicate_predictions(predictions).join(
        distinct_matchups(results), GAME_KEY, "left_anti"
    )
    return fill_pending(
        join_results(predictions, results).unionByName(
            unmatched, allowMissingColumns=True
        )
    )


def game_outcomes(
    games: DataFrame, carry: Sequence[str] = (), *, pending_first: bool = False
) -> DataFrame:
    """Return all graded games, plus one "Pending" row with a null ``game_id`` per matchup with no graded game.

    The ``carry`` columns must be constant within a matchup. With ``pending_first``, an extra scan finds the
    matchups that have a pending game, which avoids shuffling the much larger set of other matchups.
    """
    candidates = _prefilter_pending_matchups(games) if pending_first else games
    matchups = candidates.groupBy(*GAME_KEY, *carry).agg(
        bool_and(is_pending()).alias("waiting")
    )
    graded = grade_games(games, carry).drop("away_1", "home_1")
    pending = matchups.filter("waiting").drop("waiting")
    return fill_pending(graded.unionByName(pending, allowMissingColumns=True))


def outcome_board(
    games: DataFrame,
    snapshot: DataFrame,
    carry: Sequence[str] = (),
    *,
    pending_first: bool = False
) -> DataFrame:
    """Build the board directly from game history by adding forecasts from ``snapshot`` to :func:`game_outcomes`."""
    outcomes = game_outcomes(games, carry, pending_first=pending_first)
    return with_forecast(outcomes, snapshot, games).select(*carry, *BOARD_COLUMNS)


def fill_pending(board: DataFrame) -> DataFrame:
    """Fill null results with "Pending"."""
    return board.fillna(PENDING, ["result"])


def drop_unlabeled(results: DataFrame) -> DataFrame:
    """Drop rows whose actual runs are unknown."""
    return results.dropna(subset=["actual_runs"])


def label_games(games: DataFrame) -> DataFrame:
    """Return graded games with a ``label`` (1 for a hit), for callers that do not need features."""
    return grade_games(games).select(
        "game_id", *GAME_KEY, outcome_label(col("actual_runs")).alias("label")
    )


def label_results(results: DataFrame) -> DataFrame:
    """Convert results to training examples: game identifiers, the three features and a ``label`` (1 for a hit)."""
    label = outcome_label(col("actual_runs")).alias("label")
    return drop_unlabeled(results).select("game_id", *GAME_KEY, *FEATURE_COLUMNS, label)


def training_set(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Build training examples with features from ``predictions`` and labels from ``results``."""
    return label_results(join_results(predictions, results))


def _prefilter_pending_matchups(games: DataFrame) -> DataFrame:
    """Keep all games of matchups with a pending game, plus false positives. Null dates bypass the date filter."""
    pending_filter = KeyBloomFilter(
        scratch_table(distinct_matchups(games.filter(is_pending())))
    )
    return games.filter(pending_filter.passes(games) | isnull("game_date"))


def _with_prediction(games: DataFrame, predictions: DataFrame) -> DataFrame:
    return join_lookup(games, _deduplicate_predictions(predictions), GAME_KEY, "inner")


def _deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Keep one forecast per matchup. Live predictions repeat it for each game, which would cause join fan-out."""
    return predictions.select(*GAME_KEY, *FORECAST_COLUMNS).dropDuplicates(GAME_KEY)
