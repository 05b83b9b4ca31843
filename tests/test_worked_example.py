"""Test rates, the outcome board and the win trend against hand-calculated results for seven games."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from goose_egg.functions.innings import HIT, MISS, PENDING
from goose_egg.operators import board, grading, predictions, rates, trends
from goose_egg.operators.columns import project
from goose_egg.plans import history
from tests.support import assert_same_rows, frame, game, collect_tuples

GAMES = [
    game(1, "2025-04-01", "Owls", "Bears", "0", "0"),
    game(2, "2025-04-01", "Foxes", "Hawks", "2", "0"),
    game(3, "2025-04-02", "Owls", "Bears", "0.0", "1.0"),
    game(4, "2025-04-02", "Owls", "Bears", "0", "0"),
    game(5, "2025-04-03", "Bears", "Foxes", None, None),
    game(6, "2025-04-03", "Hawks", "Owls", "1", "3"),
    game(7, "2025-04-04", "Foxes", "Owls", PENDING, PENDING),
]


@pytest.fixture
def games(spark):
    return frame(spark, "boxscores", GAMES)


def test_pending_and_missing_innings_count_as_scoreless(games):
    assert collect_tuples(rates.team_rates(games)) == [
        ("Bears", 4, 75.0, 100.0),
        ("Foxes", 3, 66.67, 100.0),
        ("Hawks", 2, 50.0, 0.0),
        ("Owls", 5, 80.0, 60.0),
    ]


def test_completed_only_excludes_pending_and_missing_innings(games):
    assert collect_tuples(
        rates.team_rates(games, completed_only=True), "games", "batting_rate"
    ) == [
        (1, 0.0),
        (2, 50.0),
        (3, 66.67),
        (4, 75.0),
    ]
    assert collect_tuples(
        grading.grade_games(games, completed_only=True), "game_id"
    ) == [(1,), (2,), (3,), (4,), (6,)]


def test_doubleheader_produces_one_prediction_and_two_results(games):
    predictions_df = predictions.predict_snapshot(games, rates.rate_snapshot(games))
    assert predictions_df.count() == 6
    assert collect_tuples(
        grading.grade_predictions(predictions_df, games),
        "game_id",
        "probability",
        "result",
    ) == [
        (1, 80.0, HIT),
        (2, 0.0, MISS),
        (3, 80.0, MISS),
        (4, 80.0, HIT),
        (5, 75.0, HIT),
        (6, 30.0, MISS),
    ]


def test_probability_defaults_to_25_when_both_teams_lack_rates(spark, games):
    assert set(
        collect_tuples(
            predictions.predict_snapshot(games, frame(spark, "team_rates", [])),
            "probability",
        )
    ) == {(25.0,)}


def test_predict_live_preserves_existing_scoreless_flag(games):
    assert set(
        collect_tuples(
            predictions.predict_live(games.withColumn("scoreless", lit(9))), "scoreless"
        )
    ) == {(9,)}


def test_outcome_board_from_stored_tables_matches_board_from_history(games):
    snapshot_df = rates.rate_snapshot(games)
    predictions_df = predictions.predict_snapshot(games, snapshot_df)
    stored_board_df = grading.join_results_left(
        predictions_df, grading.grade_predictions(predictions_df, games)
    )
    assert_same_rows(stored_board_df, grading.outcome_board(games, snapshot_df))


def test_win_trend_counts_pending_game_as_loss(games):
    trend_rows = (
        trends.win_trend(grading.game_outcomes(games))
        .orderBy("running_games")
        .collect()
    )
    assert [row.game_id for row in trend_rows] == [1, 2, 3, 4, 5, 6, None]
    assert [row.running_wins for row in trend_rows] == [1, 1, 1, 2, 3, 3, 3]
    expected_smoothed_pcts = [100, 75, 61.11, 58.33, 58.67, 57.22, 55.17]
    assert [row.smoothed_win_pct for row in trend_rows] == pytest.approx(
        expected_smoothed_pcts, abs=0.005
    )


def test_project_renames_columns_and_reports_first_missing_column(games):
    assert project(games, ["home_team", "game_id"], {"game_id": "id"}).columns == [
        "home_team",
        "id",
    ]
    with pytest.raises(ValueError, match="'umpire'"):
        project(games, ["game_id", "umpire", "weather"])
