"""Team rates adjusted for opponent strength."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from goose_egg.operators.games import team_innings
from goose_egg.operators.skew import HOT_KEY_MIN_ROWS, HotKeys, join_lookup
from goose_egg.session import materialize, scratch_table

DEFAULT_ITERATIONS = 10

_ITERATIONS_PER_CHECKPOINT = 5
_RATE_EPSILON = 1e-6


def opponent_adjusted_rates(
    games_df: DataFrame,
    passes: int = DEFAULT_ITERATIONS,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Compute adjusted rates by modelling each completed half-inning as the overall rate plus batting and pitching effects.

    Each iteration refits all batting effects with the pitching effects held fixed, then the reverse.
    The games are scanned once: iterations run on one row per pair of batting and pitching teams. A team with
    more than about ``hot_rows`` opponents is treated as a hot key and spread across tasks in every iteration.
    """
    if passes < 1:
        raise ValueError("At least one pass is needed.")
    named_pairs_df = scratch_table(
        team_innings(games_df)
        .groupBy(col("team").alias("batting"), col("opponent").alias("pitching"))
        .agg(
            count("*").alias("innings"),
            (count_if(col("runs_for") == 0) * 100).alias("points"),
        )
    )
    teams_df, pairs_df = _index_teams(named_pairs_df, hot_rows)
    overall_rate = (
        pairs_df.agg(try_divide(F.sum("points"), F.sum("innings"))).first()[0] or 0.0
    )
    pairs_df = pairs_df.withColumn(
        "surplus", col("points") - col("innings") * overall_rate
    )
    # A team bats and pitches against the same opponents, so one hot-key sample covers both roles.
    hot_keys = HotKeys(pairs_df, ["batting"], hot_rows)

    batting_df = _fit_effects(pairs_df.withColumn("effect", lit(0.0)), "batting")
    for iteration in range(2, passes + 1):
        pitching_df = _refit_effects(pairs_df, "pitching", batting_df, hot_keys)
        batting_df = _refit_effects(pairs_df, "batting", pitching_df, hot_keys)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            batting_df = materialize(batting_df)
    pitching_df = _refit_effects(pairs_df, "pitching", batting_df, hot_keys)

    rate = _snap_to_zero(col("effect") + overall_rate)
    batting_rates_df = batting_df.select(
        col("batting").alias("team_no"), "games", rate.alias("adjusted_batting_rate")
    )
    pitching_rates_df = pitching_df.select(
        col("pitching").alias("team_no"), rate.alias("adjusted_pitching_rate")
    )
    return (
        teams_df.join(batting_rates_df, "team_no")
        .join(pitching_rates_df, "team_no")
        .drop("team_no")
    )


def _index_teams(pairs_df: DataFrame, hot_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return a lookup from ``team`` to the surrogate key ``team_no``, and the team pairs encoded with those keys.

    Team names would otherwise make up most of the data shuffled in each iteration.
    """
    names_df = pairs_df.select(col("batting").alias("team")).distinct()
    teams_df = scratch_table(
        names_df.withColumn("team_no", monotonically_increasing_id())
    )
    hot_keys = HotKeys(pairs_df, ["batting"], hot_rows)
    for role in ("batting", "pitching"):
        indexed_df = join_lookup(
            pairs_df, teams_df.withColumnRenamed("team", role), [role], hot=hot_keys
        )
        pairs_df = indexed_df.drop(role).withColumnRenamed("team_no", role)
    return teams_df, scratch_table(pairs_df)


def _refit_effects(
    pairs_df: DataFrame, role: str, opponents_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    opposing_role = opponents_df.columns[0]
    effects_df = opponents_df.select(opposing_role, "effect")
    return _fit_effects(
        join_lookup(pairs_df, effects_df, [opposing_role], "inner", hot_keys), role
    )


def _fit_effects(pairs_df: DataFrame, role: str) -> DataFrame:
    """Compute each team's mean residual (``surplus``) in ``role`` after subtracting each opponent's ``effect``."""
    effect = expr("sum(surplus - innings * effect) / sum(innings) AS effect")
    return pairs_df.groupBy(role).agg(expr("sum(innings) AS games"), effect)


def _snap_to_zero(rate: Column) -> Column:
    return when(F.abs(rate) <= _RATE_EPSILON, 0.0).otherwise(rate)
