"""DuckDB statements for :mod:`goose_egg.queries.models`. Fitted models are covered by property checks instead."""

from goose_egg.queries.common_sql import GAME_KEY_SQL
from goose_egg.queries.forecasts_sql import RESULTS

TRAINING_SET = f"""
SELECT game_id, {GAME_KEY_SQL}, probability, away_batting_rate, home_pitching_rate, (actual_runs = 0)::INT AS label
FROM ({RESULTS})
"""
