"""DuckDB reference queries for :mod:`goose_egg.queries.audits`."""

from goose_egg.queries.common_sql import (
    GAME_KEY_SQL,
    MERGED_GAMES,
    LATEST_UPDATES,
    IS_PENDING,
    count_where,
    decode_first_inning,
    runs,
)
from goose_egg.schemas import INNING_CELLS, INNINGS, SIDES

_OUTCOME_COUNT_COLUMNS = f"""{count_where("pending")} AS pending_rows, {count_where("hit")} AS hits,
                      {count_where("NOT pending AND NOT hit")} AS misses"""
_HAS_INVALID_CELL = " OR ".join(
    f"({cell} <> 'Pending' AND {runs(cell)} IS NULL)" for cell in INNING_CELLS
)
_SCORE_BELOW_INNINGS = " OR ".join(
    f"{side}_score < "
    + " + ".join(f"coalesce({runs(f'{side}_{inning}')}, 0)" for inning in INNINGS)
    for side in SIDES
)

COMPLETED_GAMES = f"""
SELECT game_id, {GAME_KEY_SQL}, away_runs, home_runs, (NOT hit)::INT AS yrfi, hit::INT AS scoreless
FROM {decode_first_inning()} WHERE completed
"""

HISTORY_PROBLEMS = f"""
WITH games AS {decode_first_inning()}
SELECT game_id, {GAME_KEY_SQL}, 'bad_cell' AS problem FROM games WHERE {_HAS_INVALID_CELL}
UNION ALL SELECT game_id, {GAME_KEY_SQL}, 'graded_without_data' FROM games WHERE NOT pending AND NOT completed
UNION ALL SELECT game_id, {GAME_KEY_SQL}, 'score_below_innings' FROM games WHERE {_SCORE_BELOW_INNINGS}
UNION ALL SELECT game_id, {GAME_KEY_SQL}, 'same_team' FROM games WHERE away_team = home_team
"""

DUPLICATE_KEYS = f"""
SELECT {GAME_KEY_SQL}, count(*) AS row_count, count(DISTINCT game_id) AS game_count,
       CASE game_count WHEN 1 THEN 'repeat' WHEN row_count THEN 'doubleheader' ELSE 'both' END AS kind,
       {_OUTCOME_COUNT_COLUMNS}
FROM {decode_first_inning()} GROUP BY {GAME_KEY_SQL} HAVING row_count > 1
"""

CHANGE_SUMMARY = f"""
WITH keys AS (
    SELECT game_date, {count_where("stored")} AS had, {count_where("NOT stored")} AS got
    FROM (SELECT {GAME_KEY_SQL}, true AS stored FROM boxscores UNION ALL SELECT {GAME_KEY_SQL}, false FROM {LATEST_UPDATES})
    GROUP BY {GAME_KEY_SQL})
SELECT game_date, {count_where("had = 0")} AS inserted_keys, {count_where("had > 0 AND got > 0")} AS replaced_keys,
       {count_where("got = 0")} AS untouched_keys, {count_where("got BETWEEN 1 AND had - 1")} AS shrunk_keys,
       sum(if(got = 0, had, 0))::BIGINT AS rows_kept, sum(if(got > 0, had, 0))::BIGINT AS rows_removed,
       sum(got)::BIGINT AS rows_added
FROM keys GROUP BY game_date
"""

HISTORY_AFTER_EACH_RUN = f"""
WITH known AS (
    FROM (SELECT DISTINCT fetched_at::DATE AS run_date FROM boxscore_updates)
    JOIN {decode_first_inning("(FROM boxscores UNION ALL BY NAME FROM boxscore_updates)")}
      ON fetched_at IS NULL OR fetched_at::DATE <= run_date
    QUALIFY fetch_id IS NOT DISTINCT FROM max(fetch_id) OVER (PARTITION BY run_date, {GAME_KEY_SQL}))
SELECT run_date, count(*) AS history_rows, {_OUTCOME_COUNT_COLUMNS} FROM known GROUP BY run_date
"""

GAME_KEY_VERSIONS = f"""
WITH states AS (
    SELECT {GAME_KEY_SQL}, fetch_id, count(*) AS row_count, {count_where("pending")} AS pending_rows,
           sum(actual_runs)::BIGINT AS first_inning_runs, [row_count, pending_rows, first_inning_runs] AS state
    FROM {decode_first_inning("boxscore_updates")} GROUP BY {GAME_KEY_SQL}, fetch_id),
starts AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {GAME_KEY_SQL} ORDER BY fetch_id))
SELECT {GAME_KEY_SQL}, (row_number() OVER w)::INT AS version_no, fetch_id AS from_fetch_id, lead(fetch_id) OVER w AS to_fetch_id,
       row_count, pending_rows, first_inning_runs
FROM starts WINDOW w AS (PARTITION BY {GAME_KEY_SQL} ORDER BY fetch_id)
"""

LATE_CORRECTIONS = f"""
WITH sightings AS (
    SELECT game_id, game_date, fetch_id, max(actual_runs) AS new_runs, max(fetched_at)::DATE AS seen_on
    FROM {decode_first_inning("(FROM boxscores UNION ALL BY NAME FROM boxscore_updates)")} WHERE completed GROUP BY ALL)
SELECT game_id, game_date, fetch_id,
       lag(new_runs) OVER (PARTITION BY game_id, game_date ORDER BY fetch_id NULLS FIRST) AS old_runs, new_runs,
       (old_runs = 0) <> (new_runs = 0) AS flips_result, (seen_on - game_date)::INT AS days_late,
       days_late > 1 AS outside_window
FROM sightings QUALIFY old_runs <> new_runs
"""

STALE_PENDING_GAMES = f"""
SELECT {GAME_KEY_SQL}, count(*) AS pending_rows, (as_of - game_date)::INT AS days_stale, max(fetch_id) AS last_fetch_id
FROM {MERGED_GAMES}, (SELECT max(fetched_at)::DATE AS as_of FROM boxscore_updates)
WHERE {IS_PENDING} AND as_of - game_date >= 2 GROUP BY {GAME_KEY_SQL}, as_of
"""

NEXT_FETCH_PLAN = f"""
WITH run AS (SELECT max(fetched_at)::DATE + 1 AS day FROM boxscore_updates HAVING count(*) > 0),
wanted AS (
    SELECT day + unnest([-1, 0, 1, 2]) AS game_date, true AS regular FROM run
    UNION ALL
    SELECT game_date, false FROM (SELECT DISTINCT {GAME_KEY_SQL} FROM {MERGED_GAMES} WHERE {IS_PENDING}), run
    WHERE game_date <= day + 2)
SELECT game_date, bool_or(regular) AS in_window, {count_where("NOT regular")} AS pending_keys,
       strftime(game_date, '%Y%m%d') AS scoreboard_key
FROM wanted GROUP BY game_date
"""

FETCH_CALENDAR = f"""
WITH days AS (
    SELECT unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT game_date FROM boxscores UNION ALL SELECT game_date FROM scoreboards))
SELECT day AS game_date, strftime(day, '%Y%m%d') AS scoreboard_key,
       (SELECT count(*) FROM scoreboards s WHERE s.game_date = day) AS fetches,
       (SELECT count(*) FROM boxscores b WHERE b.game_date = day) AS stored_games,
       (SELECT count(*) FROM boxscores b WHERE b.game_date = day AND {IS_PENDING}) AS pending_games,
       coalesce(day - (SELECT max(fetched_at)::DATE FROM scoreboards) BETWEEN -1 AND 2, false) AS in_window
FROM days
"""
