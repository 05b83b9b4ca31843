"""DuckDB statements for :mod:`goose_egg.queries.teams`."""

from goose_egg.queries.common_sql import (
    BATTING_RATE,
    PITCHING_RATE,
    count_where,
    nan_to_null,
    aggregate_team_rates,
    round_half_even,
    runs,
    unpivot_sides,
)
from goose_egg.schemas import INNINGS, SIDES

_COMPLETED_SIDES = f"(FROM {unpivot_sides()} WHERE completed)"
_INNING_CELLS = " UNION ALL ".join(
    f"SELECT {side}_team AS team, {inning} AS inning, {side}_{inning} AS cell FROM boxscores"
    for side in SIDES
    for inning in INNINGS
)

TEAM_GAMES = f"""
SELECT game_id, game_date, side, team, opponent, (runs_for > 0)::INT AS scored, (runs_against > 0)::INT AS allowed,
       completed
FROM {unpivot_sides()}
"""

TEAM_COUNTS = f"""
SELECT team, {count_where("runs_for = 0")} AS batting_scoreless, count(*) AS batting_games,
       batting_scoreless / batting_games * 100 AS batting_pct,
       {count_where("runs_against = 0")} AS pitching_scoreless, count(*) AS pitching_games,
       pitching_scoreless / pitching_games * 100 AS pitching_pct
FROM {unpivot_sides()} GROUP BY team
"""

TEAM_LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY overall_probability DESC, team) AS place
FROM (SELECT * EXCLUDE (games), {round_half_even("batting_rate * pitching_rate / 100")} AS overall_probability
      FROM {aggregate_team_rates("boxscores")})
"""

COMPLETED_TEAM_RATES = f"""
SELECT team, {BATTING_RATE} AS batting_rate, {PITCHING_RATE} AS pitching_rate,
       {round_half_even("batting_rate * pitching_rate / 100")} AS overall_probability
FROM {_COMPLETED_SIDES} GROUP BY team
"""

SNAPSHOT_DRIFT = f"""
WITH live AS (
    SELECT team, count(*) AS games, {BATTING_RATE} AS live_batting_rate, {PITCHING_RATE} AS live_pitching_rate
    FROM {_COMPLETED_SIDES} GROUP BY team)
SELECT team,
       CASE WHEN s.team IS NULL THEN 'live_only' WHEN live.team IS NULL THEN 'snapshot_only' ELSE 'both' END
           AS presence,
       coalesce(live.games, 0) AS games,
       live_batting_rate, {nan_to_null("batting_rate")} AS snapshot_batting_rate,
       {round_half_even("live_batting_rate - snapshot_batting_rate")} AS batting_drift,
       live_pitching_rate, {nan_to_null("pitching_rate")} AS snapshot_pitching_rate,
       {round_half_even("live_pitching_rate - snapshot_pitching_rate")} AS pitching_drift
FROM live FULL JOIN team_rates s USING (team)
"""

TEAM_SEASON_SPLITS = f"""
SELECT team, coalesce(s.season, 'all') AS season, coalesce(s.side, 'all') AS side, count(*) AS games,
       {BATTING_RATE} AS batting_rate, {PITCHING_RATE} AS pitching_rate
FROM (SELECT *, year(game_date)::VARCHAR AS season FROM {_COMPLETED_SIDES}) s GROUP BY team, CUBE (s.season, s.side)
"""

INNING_SCORING_PROFILE = f"""
SELECT team, inning, count(*) AS innings_batted, {count_where("n = 0")} AS scoreless_innings, sum(n)::BIGINT AS runs,
       scoreless_innings / innings_batted * 100 AS scoreless_pct
FROM (SELECT *, {runs("cell")} AS n FROM ({_INNING_CELLS})) WHERE n IS NOT NULL GROUP BY team, inning
"""

ROLLING_TEAM_FORM = f"""
SELECT team, game_no, game_id, game_date, (count(*) OVER w)::INT AS window_games,
       {count_where("runs_for = 0")} OVER w / window_games * 100 AS batting_form,
       {count_where("runs_against = 0")} OVER w / window_games * 100 AS pitching_form
FROM (SELECT *, row_number() OVER (PARTITION BY team ORDER BY game_date, game_id, side, runs_for, runs_against)
                    AS game_no
      FROM {_COMPLETED_SIDES})
WINDOW w AS (PARTITION BY team ORDER BY game_no ROWS 6 PRECEDING)
"""

SCORELESS_STREAKS = f"""
WITH games AS (
    SELECT team, game_date, runs_for + runs_against = 0 AS hit,
           row_number() OVER (PARTITION BY team ORDER BY game_date, game_id, runs_for + runs_against > 0) AS n
    FROM {_COMPLETED_SIDES}),
streaks AS (
    SELECT team, count(*) AS size, min(game_date) AS first_date, max(game_date) AS last_date, max(n) AS last_n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY team ORDER BY n) AS island FROM games WHERE hit)
    GROUP BY team, island),
longest AS (FROM streaks QUALIFY row_number() OVER (PARTITION BY team ORDER BY size DESC, last_n) = 1)
SELECT t.team, t.games, coalesce(l.size, 0) AS longest_streak, l.first_date AS longest_from, l.last_date AS longest_to,
       coalesce(c.size, 0) AS current_streak
FROM (SELECT team, count(*) AS games FROM games GROUP BY team) t
LEFT JOIN longest l ON l.team = t.team LEFT JOIN streaks c ON c.team = t.team AND c.last_n = t.games
"""

_ADJUSTMENT_PASSES = ", ".join(
    f"""b{n} AS MATERIALIZED (
            SELECT batting, count(*) AS games, avg(y - m - p) AS b
            FROM halves JOIN p{n - 1} USING (pitching) GROUP BY batting),
        p{n} AS MATERIALIZED (
            SELECT pitching, avg(y - m - b) AS p FROM halves JOIN b{n} USING (batting) GROUP BY pitching)"""
    for n in range(1, 11)
)

OPPONENT_ADJUSTED_RATES = f"""
WITH halves AS MATERIALIZED (
    SELECT *, avg(y) OVER () AS m
    FROM (SELECT team AS batting, opponent AS pitching, (runs_for = 0)::INT * 100 AS y FROM {_COMPLETED_SIDES})),
p0 AS (SELECT DISTINCT pitching, 0::DOUBLE AS p FROM halves), {_ADJUSTMENT_PASSES}
SELECT batting AS team, games, CASE WHEN abs(m + b) <= 1e-6 THEN 0 ELSE m + b END AS adjusted_batting_rate,
       CASE WHEN abs(m + p) <= 1e-6 THEN 0 ELSE m + p END AS adjusted_pitching_rate
FROM b10 JOIN p10 ON batting = pitching, (SELECT max(m) AS m FROM halves)
"""
