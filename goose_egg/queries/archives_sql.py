"""DuckDB reference queries for :mod:`goose_egg.queries.archives`."""

from goose_egg.queries.common_sql import (
    GAME_KEY_SQL,
    MERGED_GAMES,
    count_where,
    split_csv_fields,
    csv_lines,
    decode_first_inning,
    with_forecast,
    runs,
)
from goose_egg.queries.dashboard_sql import PICK_BOARD
from goose_egg.queries.forecasts_sql import RESULTS
from goose_egg.queries.pitchers_sql import LATEST_STARTERS, NORMALIZED_STARTERS
from goose_egg.schemas import TEXT
from goose_egg.sources.csv_tables import HISTORY_FILE

_FILES_AND_LINES_CTES = f"""
files AS (
    SELECT file_id, file_name, texts, {split_csv_fields("texts[1]")} AS header
    FROM (SELECT *, {csv_lines("csv_text")} AS texts FROM history_files)),
lines AS (
    SELECT file_id, header, {split_csv_fields("line")} AS fields
    FROM (SELECT file_id, header, unnest(texts[2:]) AS line FROM files) WHERE len(fields) = len(header))"""

_BOUND_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{header}')], '') AS {name}"
    for name, (header, _) in HISTORY_FILE.items()
)
_EXPORTED_FIELDS = ", ".join(
    f"nullif({name}, '') AS {name}" if data_type == TEXT else name
    for name, (_, data_type) in HISTORY_FILE.items()
)


def _score(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}([.][0-9]+)?') THEN split_part({column}, '.', 1)::INT END"


ARCHIVED_GAMES = f"""
WITH {_FILES_AND_LINES_CTES}
SELECT * REPLACE (try_cast(game_date AS DATE) AS game_date,
                  {_score("away_score")} AS away_score, {_score("home_score")} AS home_score)
FROM (SELECT file_id, {_BOUND_FIELDS} FROM lines) t
WHERE away_team IS NOT NULL AND home_team IS NOT NULL AND try_cast(t.game_date AS DATE)::VARCHAR = t.game_date
"""

FILE_HEALTH = f"""
WITH {_FILES_AND_LINES_CTES},
checked AS (
    SELECT *, greatest(len(texts) - 1, 0) AS data_lines,
           list_filter(['Game Date', 'Away Team', 'Home Team', 'Away 1th', 'Home 1th'],
                       lambda name: NOT list_contains(header, name))[1] AS absent
    FROM files)
SELECT file_id, file_name,
       CASE WHEN texts IS NULL THEN 'missing' WHEN data_lines = 0 THEN 'empty'
            WHEN absent IS NOT NULL THEN 'missing_column' ELSE 'ok' END AS status,
       CASE WHEN status = 'missing_column' THEN absent END AS first_missing, data_lines, coalesce(n, 0) AS valid_lines
FROM checked LEFT JOIN (SELECT file_id, count(*) AS n FROM ({ARCHIVED_GAMES}) GROUP BY file_id) USING (file_id)
"""

INFERRED_SCHEMAS = f"""
WITH {_FILES_AND_LINES_CTES},
names AS (SELECT file_id, generate_subscripts(header, 1) AS n, unnest(header) AS column_name FROM files),
cells AS (SELECT file_id, generate_subscripts(fields, 1) AS n, nullif(unnest(fields), '') AS cell FROM lines),
typed AS (
    SELECT file_id, column_name, {count_where("cell IS NOT NULL")} AS filled,
           CASE WHEN filled = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'decimal'
                ELSE 'text' END AS inferred_type
    FROM names LEFT JOIN cells USING (file_id, n) GROUP BY file_id, n, column_name)
SELECT column_name, inferred_type, count(DISTINCT file_id) AS file_count, sum(filled)::BIGINT AS value_count
FROM typed GROUP BY ALL
"""

EXPORTED_HISTORY = f"SELECT {_EXPORTED_FIELDS}, ({runs('away_1')} + {runs('home_1')} > 0)::INT AS yrfi FROM boxscores"

EXPORTED_STARTERS = f"""
SELECT * EXCLUDE (grid_id, block_no, column_no)
FROM ({NORMALIZED_STARTERS}) SEMI JOIN ({LATEST_STARTERS}) USING (team_code, game_date, grid_id)
"""

TRAINING_FILES = rf"""
SELECT {GAME_KEY_SQL}, probability, away_batting_rate, home_pitching_rate, hit::INT AS label
FROM {with_forecast(decode_first_inning(MERGED_GAMES))}
WHERE NOT pending AND regexp_full_match(away_team, '[^\r\n]+') AND regexp_full_match(home_team, '[^\r\n]+')
"""

EXPORTED_RESULTS = f"""
SELECT * EXCLUDE (game_id) REPLACE (nullif(away_1, '') AS away_1, nullif(home_1, '') AS home_1) FROM ({RESULTS})
"""

PUBLISHED_BOARDS = rf"""
WITH merged AS MATERIALIZED {MERGED_GAMES}, boards AS (
    SELECT 1 AS publication, * FROM ({PICK_BOARD})
    UNION ALL SELECT 2, * FROM (WITH boxscores AS (FROM merged) FROM ({PICK_BOARD})))
SELECT * EXCLUDE (game_id, tier_label, model_pick, model_correct) FROM boards
WHERE regexp_full_match(away_team, '[^\r\n]+') AND regexp_full_match(home_team, '[^\r\n]+')
"""
