"""DuckDB statements for :mod:`goose_egg.queries.ingestion`. Queries that parse HTML have no SQL equivalent."""

from goose_egg.queries.common_sql import MERGED_GAMES, runs

# DuckDB accepts trailing commas, which are invalid JSON, so check for them explicitly.
LISTED_GAMES = r"""
WITH payloads AS (
    SELECT fetch_id, game_date,
           regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]') AS stray_comma,
           CASE WHEN json_valid(body) AND NOT stray_comma THEN json_extract(body, '$.events[*]') END AS events
    FROM scoreboards),
events AS (
    SELECT fetch_id, game_date, generate_subscripts(events, 1)::INT AS event_no,
           json_extract_string(unnest(events), '$.id') AS id
    FROM payloads)
SELECT fetch_id, event_no, game_date, id::BIGINT AS game_id FROM events WHERE regexp_full_match(id, '[0-9]{1,18}')
"""

UPSERTED_HISTORY = f"""
SELECT * REPLACE (CASE WHEN yrfi IS NULL THEN away_1 ELSE {runs("away_1")}::VARCHAR END AS away_1,
                  CASE WHEN yrfi IS NULL THEN home_1 ELSE {runs("home_1")}::VARCHAR END AS home_1)
FROM (SELECT *, ({runs("away_1")} + {runs("home_1")} > 0)::INT AS yrfi FROM {MERGED_GAMES})
"""
