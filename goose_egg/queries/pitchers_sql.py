"""DuckDB statements for :mod:`goose_egg.queries.pitchers`."""

from goose_egg.queries.common_sql import (
    GAME_KEY_SQL,
    count_where,
    split_csv_fields,
    csv_lines,
    decode_first_inning,
    round_half_even,
    unpivot_sides,
)

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x85]"
_DAY_HEADER_PATTERN = f"'(?i)^(?:mon|tue|wed|thu|fri|sat|sun){_WHITESPACE_PATTERN}+([0-9]{{1,2}})/([0-9]{{1,2}})$'"


def _trim_to_null(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


GRID_BLOCKS = f"""
WITH grids AS (SELECT grid_id, received_at, {csv_lines("csv_text")} AS texts FROM starter_grids),
lines AS (
    SELECT grid_id, received_at, line_no, {split_csv_fields("line")} AS cells
    FROM (SELECT grid_id, received_at, generate_subscripts(texts, 1) - 1 AS line_no, unnest(texts) AS line FROM grids)),
headers AS (
    SELECT grid_id, received_at, generate_subscripts(cells, 1)::INT AS column_no, {_trim_to_null("unnest(cells)")} AS header
    FROM lines WHERE line_no = 0),
days AS (
    SELECT grid_id, column_no,
           try_cast(year(received_at) || regexp_replace(header, {_DAY_HEADER_PATTERN}, '-\\1-\\2') AS DATE) AS game_date
    FROM headers WHERE column_no > 1 AND regexp_matches(header, {_DAY_HEADER_PATTERN})),
blocks AS (
    SELECT grid_id, ((line_no + 4) // 5)::INT AS block_no, list(cells ORDER BY line_no) AS block
    FROM lines WHERE line_no > 0 GROUP BY ALL HAVING count(*) = 5)
SELECT grid_id, block_no, column_no, game_date, nullif(block[1][1], '') AS team_code,
       {_trim_to_null("block[1][column_no]")} AS pitcher_cell, {_trim_to_null("block[2][column_no]")} AS game_cell,
       {_trim_to_null("block[3][column_no]")} AS stats_cell, {_trim_to_null("block[4][column_no]")} AS opp_batting,
       {_trim_to_null("block[5][column_no]")} AS opp_pitcher
FROM blocks JOIN days USING (grid_id) WHERE game_date IS NOT NULL
"""

NORMALIZED_STARTERS = f"""
WITH pieces AS (
    SELECT *, string_split(pitcher_cell, '(') AS name_parts,
           CASE WHEN contains(stats_cell, 'ERA')
                THEN regexp_split_to_array({_trim_to_null("replace(stats_cell, 'ERA', '')")}, '{_WHITESPACE_PATTERN}+') END AS stats
    FROM ({GRID_BLOCKS}))
SELECT grid_id, block_no, column_no, game_date, team_code,
       CASE WHEN len(name_parts) = 2 THEN {_trim_to_null("name_parts[1]")}
            WHEN len(name_parts) > 2 THEN pitcher_cell END AS pitcher_name,
       CASE WHEN len(name_parts) = 2 THEN {_trim_to_null("replace(name_parts[2], ')', '')")} END AS throws,
       CASE WHEN len(stats) >= 2 THEN stats[1] END AS record,
       CASE WHEN regexp_full_match(stats[2], '[0-9]+([.][0-9]+)?') THEN stats[2]::DOUBLE END AS era,
       opp_batting, opp_pitcher
FROM pieces WHERE pitcher_name IS NOT NULL
"""

LATEST_STARTERS = f"""
WITH winners AS (
    SELECT team_code, game_date, grid_id FROM ({GRID_BLOCKS}) JOIN starter_grids USING (grid_id)
    QUALIFY row_number() OVER (PARTITION BY team_code, game_date ORDER BY received_at DESC, grid_id DESC) = 1)
SELECT team_code, game_date,
       row_number() OVER (PARTITION BY team_code, game_date ORDER BY block_no, column_no)::INT AS game_no,
       grid_id, pitcher_name, throws, record, era
FROM ({NORMALIZED_STARTERS}) JOIN winners USING (team_code, game_date, grid_id)
"""

STARTER_CHANGES = f"""
WITH firsts AS (
    FROM ({NORMALIZED_STARTERS}) WHERE team_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY grid_id, team_code, game_date ORDER BY block_no, column_no) = 1)
SELECT team_code, game_date, grid_id,
       lag(pitcher_name) OVER (PARTITION BY team_code, game_date ORDER BY received_at, grid_id) AS previous_pitcher,
       pitcher_name, (game_date - received_at::DATE)::INT AS days_ahead
FROM firsts JOIN starter_grids USING (grid_id) QUALIFY previous_pitcher <> pitcher_name
"""

_GAMES_AND_STARTERS = f"""(
WITH numbered AS (
    SELECT DISTINCT team, game_date, game_id,
           dense_rank() OVER (PARTITION BY team, game_date ORDER BY game_id) AS game_no
    FROM {unpivot_sides()}),
assigned AS (
    FROM ({LATEST_STARTERS}) JOIN team_codes USING (team_code) JOIN numbered USING (team, game_date, game_no)
    QUALIFY row_number() OVER (PARTITION BY team, game_date, game_id ORDER BY team_code) = 1)
SELECT g.*, a.pitcher_name AS away_pitcher, a.era AS away_era, h.pitcher_name AS home_pitcher, h.era AS home_era
FROM {decode_first_inning()} g
LEFT JOIN assigned a ON a.team = g.away_team AND a.game_date = g.game_date AND a.game_id = g.game_id
LEFT JOIN assigned h ON h.team = g.home_team AND h.game_date = g.game_date AND h.game_id = g.game_id)"""

GAMES_WITH_STARTERS = f"""
SELECT game_id, {GAME_KEY_SQL}, away_pitcher, away_era, home_pitcher, home_era FROM {_GAMES_AND_STARTERS}
"""

PITCHER_RATES = f"""
SELECT team, pitcher_name, count(*) AS starts, {count_where("allowed = 0")} AS scoreless_starts,
       sum(allowed)::BIGINT AS runs_allowed, {round_half_even("scoreless_starts / starts * 100")} AS pitching_rate
FROM (SELECT unnest([away_team, home_team]) AS team, unnest([away_pitcher, home_pitcher]) AS pitcher_name,
             unnest([home_runs, away_runs]) AS allowed
      FROM {_GAMES_AND_STARTERS} WHERE completed)
WHERE pitcher_name IS NOT NULL GROUP BY team, pitcher_name
"""
