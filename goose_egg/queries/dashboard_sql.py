"""DuckDB reference queries for :mod:`goose_egg.queries.dashboard`."""

from goose_egg.queries.common_sql import (
    CONFIDENCE,
    HIT,
    GAME_KEY_SQL,
    TIER,
    count_where,
    decode_first_inning,
    with_frozen_model_picks,
    round_half_even,
)
from goose_egg.queries.forecasts_sql import RESULTS, SNAPSHOT_PREDICTIONS

_CONFIDENCE_LABELS = "['Strong', 'Medium', 'Caution', 'Weak']"
_CONFIDENCE_ORDER = f"list_position({_CONFIDENCE_LABELS}, confidence), home_team, away_team, game_id, actual_runs"
_WIN_COUNT = count_where(f"result = {HIT}")

OUTCOME_BOARD = f"""
SELECT r.game_id, p.*, r.actual_runs, coalesce(r.result, 'Pending') AS result
FROM ({SNAPSHOT_PREDICTIONS}) p LEFT JOIN ({RESULTS}) r USING ({GAME_KEY_SQL})
"""

PICK_BOARD = f"""
WITH tiered AS (
    SELECT *, {TIER} AS tier, CASE WHEN tier = 0 THEN 'no value' ELSE repeat('🔥', tier) END AS tier_label
    FROM ({OUTCOME_BOARD}))
SELECT *, {CONFIDENCE} AS confidence, (prediction = 1 AND result = {HIT})::INT AS model_correct
FROM {with_frozen_model_picks("tiered", "forest")}
"""

DAY_SLATE = f"""
SELECT row_number() OVER (ORDER BY {_CONFIDENCE_ORDER}) AS slate_no,
       game_id, {GAME_KEY_SQL}, tier_label, model_pick, confidence, actual_runs, result
FROM ({PICK_BOARD}) WHERE game_date = (SELECT max(game_date) FROM {decode_first_inning()} WHERE completed)
"""

BEST_BETS = f"""
SELECT game_date, row_number() OVER (PARTITION BY game_date ORDER BY {_CONFIDENCE_ORDER}) AS bet_no,
       game_id, away_team, home_team, probability, model_pick, confidence, actual_runs, result
FROM ({PICK_BOARD}) WHERE probability >= 70
"""

AVAILABLE_DATES = """
SELECT game_date, row_number() OVER (ORDER BY game_date)::INT AS date_no,
       count(DISTINCT (away_team, home_team)) AS matchups,
       min(game_date) OVER () AS first_date, max(game_date) OVER () AS last_date
FROM boxscores GROUP BY game_date
"""


def _build_scope_ctes(board_sql: str) -> str:
    return f"""board AS ({board_sql}),
    scoped AS (SELECT 'all' AS scope, * FROM board UNION ALL SELECT 'high_tier', * FROM board WHERE probability >= 55),
    days AS (FROM (SELECT DISTINCT game_date FROM board), (VALUES ('all'), ('high_tier')) s(scope))"""


def _build_record_query(
    window_frame: str, predicate: str, board_sql: str = OUTCOME_BOARD
) -> str:
    return f"""
WITH {_build_scope_ctes(board_sql)},
counts AS (
    SELECT game_date, scope, (sum(count(result)) OVER w)::BIGINT AS total, (sum({_WIN_COUNT}) OVER w)::BIGINT AS wins
    FROM days LEFT JOIN scoped USING (game_date, scope) GROUP BY game_date, scope
    WINDOW w AS (PARTITION BY scope ORDER BY game_date ROWS {window_frame}))
SELECT *, total - wins AS losses, coalesce({round_half_even("wins / nullif(total, 0) * 100")}, 0) AS win_pct,
       printf('%d Wins / %d Losses (%.2f%% Win Rate)', wins, losses, win_pct) AS record_text
FROM counts WHERE {predicate}
"""


def _build_confidence_record_query(window_frame: str, predicate: str) -> str:
    return f"""
WITH {_build_scope_ctes(PICK_BOARD)},
counts AS (
    SELECT game_date, scope, confidence, list_position({_CONFIDENCE_LABELS}, confidence)::INT AS confidence_no,
           (sum(count(result)) OVER w)::BIGINT AS total, (sum({_WIN_COUNT}) OVER w)::BIGINT AS wins,
           (sum({count_where("model_correct = 1")}) OVER w)::BIGINT AS model_hits
    FROM (SELECT *, unnest({_CONFIDENCE_LABELS}) AS confidence FROM days) LEFT JOIN scoped USING (game_date, scope, confidence)
    GROUP BY game_date, scope, confidence
    WINDOW w AS (PARTITION BY scope, confidence ORDER BY game_date ROWS {window_frame}))
SELECT *, {round_half_even("wins / nullif(total, 0) * 100")} AS real_win_pct,
       {round_half_even("model_hits / nullif(total, 0) * 100")} AS model_hit_pct
FROM counts WHERE {predicate}
"""


def _build_trend_query(predicate: str) -> str:
    return f"""
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY game_date, home_team, away_team, game_id, result <> {HIT}) AS running_games,
           game_id, {GAME_KEY_SQL}, result
    FROM ({OUTCOME_BOARD}) WHERE {predicate}),
running AS (
    SELECT *, {_WIN_COUNT} OVER (ORDER BY running_games) AS running_wins,
           running_wins / running_games * 100 AS running_win_pct
    FROM numbered)
SELECT *, avg(running_win_pct) OVER (ORDER BY running_games ROWS 6 PRECEDING) AS smoothed_win_pct,
       55::DOUBLE AS target_pct
FROM running
"""


DAILY_RECORD = _build_record_query("CURRENT ROW", "true")
CUMULATIVE_RECORD = _build_record_query("UNBOUNDED PRECEDING", "total > 0")
SETTLED_CUMULATIVE_RECORD = _build_record_query(
    "UNBOUNDED PRECEDING", "total > 0", RESULTS
)
DAILY_BY_CONFIDENCE = _build_confidence_record_query("CURRENT ROW", "true")
CUMULATIVE_BY_CONFIDENCE = _build_confidence_record_query(
    "UNBOUNDED PRECEDING", "total > 0"
)
WIN_TREND = _build_trend_query("true")
HIGH_TIER_TREND = _build_trend_query("probability >= 55")

FINAL_WIN_STATUS = f"""
WITH {_build_scope_ctes(OUTCOME_BOARD)}
SELECT scope, max(game_date) AS last_date, count(*) AS games, {_WIN_COUNT} AS wins,
       wins / games * 100 AS final_win_pct, wins * 100 >= games * 60 AS on_track
FROM scoped GROUP BY scope
"""

DASHBOARD_AS_OF = f"""
WITH {_build_scope_ctes(PICK_BOARD)},
chosen AS (SELECT max(game_date) AS day FROM {decode_first_inning()} WHERE completed HAVING day IS NOT NULL),
lines AS (
    FROM chosen, (VALUES ('all'), ('high_tier')) a(scope), (VALUES ('day'), ('cumulative')) b(section),
         range(5) c(line_no)),
trend AS (SELECT 'all' AS scope, * FROM ({WIN_TREND}) UNION ALL SELECT 'high_tier', * FROM ({HIGH_TIER_TREND}))
SELECT l.scope, section, line_no, day AS game_date, {_CONFIDENCE_LABELS}[line_no] AS confidence, count(result) AS total,
       {_WIN_COUNT} AS wins, {count_where("model_correct = 1")} AS model_hits,
       coalesce({round_half_even("wins / nullif(total, 0) * 100")}, CASE WHEN line_no = 0 THEN 0 END) AS win_pct,
       NULL::DOUBLE AS smoothed_win_pct
FROM lines l LEFT JOIN scoped s
  ON s.scope = l.scope AND (s.game_date = day OR section = 'cumulative' AND s.game_date < day)
 AND line_no IN (0, list_position({_CONFIDENCE_LABELS}, s.confidence))
GROUP BY l.scope, section, line_no, day HAVING total > 0 OR section = 'day'
UNION ALL
SELECT scope, 'trend', running_games, game_date, NULL, running_games, running_wins, NULL,
       running_win_pct, smoothed_win_pct
FROM trend, chosen WHERE game_date <= day
"""
