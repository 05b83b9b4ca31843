"""DuckDB statements for :mod:`goose_egg.queries.forecasts`."""

from goose_egg.queries.common_sql import (
    BATTING_RATE,
    CONFIDENCE,
    GAME_KEY_SQL,
    MERGED_GAMES,
    PITCHING_RATE,
    TIER,
    count_where,
    decode_first_inning,
    with_forecast,
    with_frozen_model_picks,
    nan_to_null,
    aggregate_team_rates,
    round_half_even,
    unpivot_sides,
)
from goose_egg.schemas import GAME_COLUMNS

_FORECAST_COLUMNS = "away_batting_rate, home_pitching_rate, probability"

SNAPSHOT_PREDICTIONS = (
    f"SELECT * FROM {with_forecast(f'(SELECT DISTINCT {GAME_KEY_SQL} FROM boxscores)')}"
)

REVISED_FORECASTS = f"""
WITH live AS (
    SELECT team, {BATTING_RATE} AS batting, {PITCHING_RATE} AS pitching FROM {unpivot_sides()} WHERE completed GROUP BY team),
filled AS (
    SELECT team, coalesce({nan_to_null("batting_rate")}, batting) AS batting_rate,
           coalesce({nan_to_null("pitching_rate")}, pitching) AS pitching_rate
    FROM team_rates FULL JOIN live USING (team)),
previous AS (SELECT {GAME_KEY_SQL}, probability AS previous_probability, {TIER} AS previous_tier FROM ({SNAPSHOT_PREDICTIONS}))
SELECT *, {TIER} AS tier FROM {with_forecast("previous", "filled")} WHERE probability <> previous_probability
"""

_BOTH_HALVES_PROBABILITY = "(away_batting_rate + home_pitching_rate) / 2 * ((home_batting_rate + away_pitching_rate) / 2) / 100"

BOTH_HALVES_PREDICTIONS = f"""
SELECT p.* EXCLUDE (probability), coalesce({nan_to_null("h.batting_rate")}, 50) AS home_batting_rate,
       coalesce({nan_to_null("a.pitching_rate")}, 50) AS away_pitching_rate, {round_half_even(_BOTH_HALVES_PROBABILITY)} AS probability
FROM ({SNAPSHOT_PREDICTIONS}) p
LEFT JOIN team_rates a ON a.team = p.away_team LEFT JOIN team_rates h ON h.team = p.home_team
"""

LIVE_PREDICTIONS = f"""
SELECT {", ".join(GAME_COLUMNS)}, (completed AND hit)::INT AS scoreless, {_FORECAST_COLUMNS}
FROM {with_forecast(decode_first_inning(), aggregate_team_rates("boxscores"))}
"""

RESULTS = f"""
SELECT game_id, {GAME_KEY_SQL}, {_FORECAST_COLUMNS}, away_1, home_1, actual_runs, result FROM {with_forecast(decode_first_inning())} WHERE NOT pending
"""

CONFIDENT_RESULTS = f"SELECT * FROM ({RESULTS}) WHERE probability >= 65"

LATEST_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY game_date, home_team, away_team)::INT AS place, {GAME_KEY_SQL}, probability
FROM ({SNAPSHOT_PREDICTIONS} ORDER BY game_date DESC, home_team DESC, away_team DESC LIMIT 425)
"""

EARLIEST_RESULTS = f"""
SELECT row_number() OVER (ORDER BY game_date, home_team, away_team, game_id, actual_runs)::INT AS place,
       game_id, {GAME_KEY_SQL}, probability, actual_runs, result
FROM ({RESULTS}) QUALIFY place <= 10
"""

REFRESHED_MATCHUPS = f"""
WITH matchups AS (
    SELECT {GAME_KEY_SQL}, {count_where("NOT pending")} AS graded_games, {count_where("hit")} AS hits
    FROM {decode_first_inning(MERGED_GAMES)} GROUP BY ALL),
rates AS {aggregate_team_rates(MERGED_GAMES)}
SELECT {GAME_KEY_SQL}, {_FORECAST_COLUMNS}, graded_games, hits FROM {with_forecast("matchups", "rates")}
"""

TABLE_HEALTH = f"""
WITH counts(stage, table_name, row_count) AS (VALUES
    ('before', 'boxscores', (SELECT count(*) FROM boxscores)),
    ('before', 'predictions', NULL),
    ('before', 'results', NULL),
    ('after', 'boxscores', (SELECT count(*) FROM boxscores)),
    ('after', 'predictions', (SELECT count(*) FROM ({SNAPSHOT_PREDICTIONS}))),
    ('after', 'results', (SELECT count(*) FROM ({RESULTS}))))
SELECT stage, table_name,
       CASE WHEN row_count IS NULL THEN 'missing' WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS status,
       row_count, bool_and(coalesce(row_count, 0) > 0) OVER (PARTITION BY stage) AS passed
FROM counts
"""

POINT_IN_TIME_PREDICTIONS = f"""
WITH sides AS {unpivot_sides()},
prior AS (
    SELECT d.team, d.game_date, count(s.team) AS games,
           coalesce({round_half_even(f"{count_where('runs_for = 0')} / nullif(games, 0) * 100")}, 50) AS batting_rate,
           coalesce({round_half_even(f"{count_where('runs_against = 0')} / nullif(games, 0) * 100")}, 50) AS pitching_rate
    FROM (SELECT DISTINCT team, game_date FROM sides) d
    LEFT JOIN (FROM sides WHERE completed) s ON s.team = d.team AND s.game_date < d.game_date
    GROUP BY d.team, d.game_date)
SELECT m.*, a.games AS away_prior_games, h.games AS home_prior_games,
       a.batting_rate AS away_batting_rate, h.pitching_rate AS home_pitching_rate,
       {round_half_even("a.batting_rate * h.pitching_rate / 100")} AS probability
FROM (SELECT DISTINCT {GAME_KEY_SQL} FROM boxscores) m
JOIN prior a ON a.team = m.away_team AND a.game_date = m.game_date
JOIN prior h ON h.team = m.home_team AND h.game_date = m.game_date
"""

FORECAST_LEDGER = f"""
WITH runs AS (SELECT DISTINCT fetched_at::DATE AS run_date FROM boxscore_updates),
fetched AS (
    FROM runs JOIN boxscore_updates ON fetched_at::DATE <= run_date
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, {GAME_KEY_SQL})),
histories AS (FROM fetched UNION ALL BY NAME FROM (FROM runs, boxscores) ANTI JOIN fetched USING (run_date, {GAME_KEY_SQL})),
known AS MATERIALIZED (SELECT run_date, {GAME_KEY_SQL}, pending, away_runs, home_runs FROM {decode_first_inning("histories")}),
rates AS (
    SELECT run_date, team, {BATTING_RATE} AS batting_rate, {PITCHING_RATE} AS pitching_rate
    FROM (SELECT run_date, away_team, coalesce(away_runs, 0), coalesce(home_runs, 0) FROM known
          UNION ALL SELECT run_date, home_team, coalesce(home_runs, 0), coalesce(away_runs, 0) FROM known
         ) sides(run_date, team, runs_for, runs_against) GROUP BY run_date, team),
due AS (
    SELECT run_date, {GAME_KEY_SQL} FROM known WHERE game_date BETWEEN run_date AND run_date + 2
    GROUP BY ALL HAVING bool_and(pending)),
forecasts AS (
    SELECT due.*, a.batting_rate AS away_batting_rate, h.pitching_rate AS home_pitching_rate,
           {round_half_even("away_batting_rate * home_pitching_rate / 100")} AS probability, {TIER} AS tier
    FROM due JOIN rates a ON (a.run_date, a.team) = (due.run_date, away_team)
             JOIN rates h ON (h.run_date, h.team) = (due.run_date, home_team)),
outcomes AS (SELECT {GAME_KEY_SQL}, graded_games, hits FROM ({REFRESHED_MATCHUPS}))
SELECT * EXCLUDE (model_pick), {CONFIDENCE} AS confidence
FROM {with_frozen_model_picks("forecasts", "forest")} JOIN outcomes USING ({GAME_KEY_SQL})
"""
