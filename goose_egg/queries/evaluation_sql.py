"""DuckDB statements for :mod:`goose_egg.queries.evaluation`."""

from goose_egg.queries.common_sql import (
    GAME_KEY_SQL,
    TIER,
    count_where,
    decode_first_inning,
    with_forecast,
    with_frozen_model_picks,
)
from goose_egg.queries.forecasts_sql import POINT_IN_TIME_PREDICTIONS, RESULTS

_OUTCOMES = f"(FROM {with_forecast(decode_first_inning())} WHERE completed)"
_SEASONS = "unnest([year(game_date)::VARCHAR, 'all']) AS season"
_HIT_COUNT = count_where("hit")
_CALIBRATION_METRICS = f"""count(*) AS games, {_HIT_COUNT} AS hits, hits / games * 100 AS hit_pct,
                          avg(probability) AS mean_probability"""

MODEL_BOARD = f"""
WITH results AS ({RESULTS})
SELECT model_name, game_id, {GAME_KEY_SQL}, probability, prediction, model_pick, actual_runs, result
FROM (SELECT 'forest' AS model_name, * FROM {with_frozen_model_picks("results", "forest")}
      UNION ALL SELECT 'boosted', * FROM {with_frozen_model_picks("results", "boosted")})
"""

MODEL_PICK_SHARE = f"""
SELECT *, hit_picks / games * 100 AS pick_pct, (sum(games) OVER w)::BIGINT AS cumulative_games,
       (sum(hit_picks) OVER w)::BIGINT AS cumulative_hit_picks,
       cumulative_hit_picks / cumulative_games * 100 AS cumulative_pick_pct
FROM (SELECT model_name, game_date, count(*) AS games, {count_where("prediction = 1")} AS hit_picks
      FROM ({MODEL_BOARD}) GROUP BY ALL)
WINDOW w AS (PARTITION BY model_name ORDER BY game_date)
"""

FROZEN_MODEL_METRICS = f"""
SELECT model_name, season, count(*) AS games, avg((label = prediction)::INT) AS accuracy,
       coalesce(avg(label) FILTER (WHERE prediction = 1), 0) AS hit_precision,
       coalesce(avg(prediction) FILTER (WHERE label = 1), 0) AS hit_recall
FROM (SELECT model_name, prediction, (actual_runs = 0)::INT AS label, {_SEASONS} FROM ({MODEL_BOARD}))
GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
SELECT model_name, label, {count_where("prediction = 0")} AS predicted_0, {count_where("prediction = 1")} AS predicted_1
FROM (VALUES ('forest', 0), ('forest', 1), ('boosted', 0), ('boosted', 1)) cells(model_name, label)
LEFT JOIN (SELECT *, (actual_runs = 0)::INT AS label FROM ({MODEL_BOARD})) USING (model_name, label)
GROUP BY ALL
"""

_TIER_METRICS_SELECT = f"SELECT {TIER} AS tier, {_CALIBRATION_METRICS}, avg((probability / 100 - hit::INT) ** 2) AS brier"

TIER_CALIBRATION = f"{_TIER_METRICS_SELECT} FROM {_OUTCOMES} GROUP BY tier"

POINT_IN_TIME_CALIBRATION = f"""
{_TIER_METRICS_SELECT} FROM {decode_first_inning()} JOIN ({POINT_IN_TIME_PREDICTIONS}) USING ({GAME_KEY_SQL}) WHERE completed GROUP BY tier
"""

HEAD_TO_HEAD_RATES = f"""
SELECT least(away_team, home_team) AS team_a, greatest(away_team, home_team) AS team_b, {_CALIBRATION_METRICS},
       max(game_date) AS last_date
FROM {_OUTCOMES} GROUP BY team_a, team_b
"""

THRESHOLD_SWEEP = f"""
SELECT threshold::INT AS threshold, count(probability) AS picks, {_HIT_COUNT} AS hits,
       hits / nullif(picks, 0) * 100 AS win_pct, picks > 0 AND hits * 100 >= picks * 55 AS meets_target
FROM range(101) t(threshold) LEFT JOIN {_OUTCOMES} ON probability >= threshold GROUP BY t.threshold
"""

FEATURE_AUC = f"""
WITH long AS (
    UNPIVOT (SELECT hit, probability, away_batting_rate, home_pitching_rate, {_SEASONS} FROM {_OUTCOMES})
    ON probability, away_batting_rate, home_pitching_rate INTO NAME feature VALUE x),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature, season ORDER BY x)
              + (count(*) OVER (PARTITION BY feature, season, x) - 1) / 2 AS middle_rank
    FROM long)
SELECT feature, season, {_HIT_COUNT} AS hits, {count_where("NOT hit")} AS misses,
       (sum(middle_rank) FILTER (WHERE hit) - hits * (hits + 1) / 2) / nullif(hits * misses, 0) AS auc
FROM ranked GROUP BY feature, season
"""
