"""DuckDB statements for the final output tables of the jobs in :mod:`goose_egg.queries.streams`."""

from goose_egg.queries.common_sql import (
    CONFIDENCE,
    GAME_KEY_SQL,
    MERGED_GAMES,
    TIER,
    count_where,
    decode_first_inning,
    with_forecast,
    with_frozen_model_picks,
    aggregate_team_rates,
)

MERGED_TEAM_RATES = f"SELECT * FROM {aggregate_team_rates(MERGED_GAMES)}"

MERGED_RESULTS = f"""
SELECT game_id, {GAME_KEY_SQL}, probability, actual_runs, result FROM {with_forecast(decode_first_inning(MERGED_GAMES))} WHERE NOT pending
"""

MERGED_DAILY_RECORD = f"""
SELECT game_date, {count_where("NOT pending")} AS graded_games,
       count(DISTINCT (away_team, home_team)) - count(DISTINCT (away_team, home_team)) FILTER (WHERE NOT pending)
           AS pending_keys,
       graded_games + pending_keys AS total, {count_where("hit")} AS wins, total - wins AS losses,
       wins / total * 100 AS win_pct
FROM {decode_first_inning(MERGED_GAMES)} GROUP BY game_date
"""

PUBLISHED_PICKS = f"""
SELECT {GAME_KEY_SQL}, probability, {TIER} AS tier, prediction, {CONFIDENCE} AS confidence
FROM {with_frozen_model_picks(with_forecast(f"(SELECT DISTINCT {GAME_KEY_SQL} FROM boxscore_updates)"), "forest")}
"""

GAME_SETTLEMENT = f"""
SELECT game_id, count(DISTINCT fetch_id) AS fetches, min(fetch_id) AS first_fetch_id,
       min(fetch_id) FILTER (WHERE completed) AS settled_fetch_id,
       (epoch_us(min(fetched_at) FILTER (WHERE completed)) - epoch_us(min(fetched_at))) // 1000000 AS wait_seconds,
       coalesce(max(fetch_id) FILTER (WHERE pending) > settled_fetch_id, false) AS reverted
FROM {decode_first_inning("boxscore_updates")} GROUP BY game_id
"""

HOURLY_ACTIVITY = f"""
SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INT AS fetch_hour, count(*) AS row_count,
       {count_where("pending")} AS pending_rows, {count_where("NOT pending AND NOT completed")} AS missing_rows,
       {count_where("fetched_at::DATE - game_date >= 2")} AS revisit_rows
FROM {decode_first_inning("boxscore_updates")} GROUP BY ALL
"""
