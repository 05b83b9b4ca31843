"""Test queries against hand-calculated results for five games and six fetches."""

from datetime import date, datetime

import pytest

from goose_egg.functions.innings import PENDING
from goose_egg.queries import audits, evaluation, forecasts, teams
from tests.support import fetched, game, collect_tuples, write_tables

GAMES = [
    game(1, "2025-04-01", "Ants", "Bees"),
    game(2, "2025-04-02", "Ants", "Bees"),
    game(3, "2025-04-03", "Bees", "Ants", "1"),
    game(4, "2025-04-04", "Ants", "Cats"),
    game(5, "2025-04-05", "Cats", "Bees", PENDING, PENDING),
]
# Each tuple is (fetch day in April, game ID, away first-inning runs, home first-inning runs).
FETCHES = [
    (5, 5, PENDING, "0"),
    (6, 5, PENDING, "0"),
    (6, 5, "0", "0"),
    (9, 5, "2", "0"),
    (9, 3, "2", "1"),
]
FETCHES += [(9, 2, PENDING, PENDING)]
TEAM_RATES = {"Ants": (80.0, 50.0), "Bees": (40.0, 50.0), "Cats": (None, 20.0)}


def april_date(day):
    return date(2025, 4, day)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    updates = [
        fetched(
            fetch_id,
            {**GAMES[game_id - 1], "away_1": away, "home_1": home},
            datetime(2025, 4, day, 6),
        )
        for fetch_id, (day, game_id, away, home) in enumerate(FETCHES, 1)
    ]
    rates = [
        {"team": team, "batting_rate": bat, "pitching_rate": pitch}
        for team, (bat, pitch) in TEAM_RATES.items()
    ]
    tables = {"boxscores": GAMES, "boxscore_updates": updates, "team_rates": rates}
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_scoreless_streaks_returns_longest_and_current_streak_per_team(spark, folder):
    columns = (
        "team",
        "games",
        "longest_streak",
        "longest_from",
        "longest_to",
        "current_streak",
    )
    assert collect_tuples(teams.scoreless_streaks(spark, folder), *columns) == [
        ("Ants", 4, 2, april_date(1), april_date(2), 1),
        ("Bees", 3, 2, april_date(1), april_date(2), 0),
        ("Cats", 1, 1, april_date(4), april_date(4), 1),
    ]


def test_auc_counts_ties_as_half(spark, folder):
    overall_auc_df = evaluation.probability_auc(spark, folder).filter("season = 'all'")
    assert collect_tuples(overall_auc_df, "feature", "hits", "misses", "auc") == [
        ("away_batting_rate", 3, 1, 1.0),
        ("home_pitching_rate", 3, 1, pytest.approx(1 / 3)),
        ("probability", 3, 1, pytest.approx(2 / 3)),
    ]


def test_both_halves_predictions_match_expected_probabilities(spark, folder):
    predictions = collect_tuples(
        forecasts.both_halves_predictions(spark, folder), "game_date", "probability"
    )
    assert [probability for _, probability in predictions] == [
        29.25,
        29.25,
        29.25,
        25.0,
        15.0,
    ]


def test_replay_reports_history_counts_after_each_refresh_run(spark, folder):
    columns = "run_date", "history_rows", "pending_rows", "hits", "misses"
    refresh_runs = collect_tuples(audits.replay_refresh_runs(spark, folder), *columns)
    assert refresh_runs == [
        (april_date(5), 5, 1, 3, 1),
        (april_date(6), 5, 0, 4, 1),
        (april_date(9), 5, 1, 2, 2),
    ]


def test_unchanged_fetch_does_not_create_new_version(spark, folder):
    columns = (
        "game_date",
        "version_no",
        "from_fetch_id",
        "to_fetch_id",
        "pending_rows",
        "first_inning_runs",
    )
    assert collect_tuples(audits.game_key_versions(spark, folder), *columns) == [
        (april_date(2), 1, 6, None, 1, 0),
        (april_date(3), 1, 5, None, 0, 3),
        (april_date(5), 1, 1, 3, 1, 0),
        (april_date(5), 2, 3, 4, 0, 0),
        (april_date(5), 3, 4, None, 0, 2),
    ]


def test_late_corrections_require_known_first_inning_scores(spark, folder):
    columns = (
        "game_id",
        "fetch_id",
        "old_runs",
        "new_runs",
        "flips_result",
        "days_late",
        "outside_window",
    )
    corrections = collect_tuples(audits.late_corrections(spark, folder), *columns)
    assert corrections == [(3, 5, 1, 3, False, 6, True), (5, 4, 0, 2, True, 4, True)]


def test_next_fetch_plan_includes_refresh_window_and_game_reverted_to_pending(
    spark, folder
):
    plan = collect_tuples(
        audits.next_fetch_plan(spark, folder),
        "scoreboard_key",
        "in_window",
        "pending_keys",
    )
    assert plan == [
        ("20250402", False, 1),
        *((f"202504{day:02}", True, 0) for day in range(9, 13)),
    ]


def test_opponent_adjustment_attributes_round_robin_run_equally_to_batting_and_pitching(
    spark, tmp_path
):
    matchups = [("Ants", "Bees", "1"), ("Bees", "Cats", "0"), ("Cats", "Ants", "0")]
    data_dir = write_tables(
        tmp_path,
        {"boxscores": [game(1, "2025-04-01", *matchup) for matchup in matchups]},
    )
    adjusted_rates = collect_tuples(
        teams.opponent_adjusted_rates(spark, data_dir).drop("games")
    )
    # The overall rate is 250/3. Ten iterations converge to within 0.0001 of the least-squares effects (0 and +/-100/3).
    expected = [150 / 3, 250 / 3, 250 / 3, 150 / 3, 350 / 3, 350 / 3]
    assert [rate for _, *rates in adjusted_rates for rate in rates] == pytest.approx(
        expected, abs=1e-4
    )
