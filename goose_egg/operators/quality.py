"""Data quality checks on the history table: invalid rows, duplicate keys and cardinality estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    date_format,
    exists,
    explode,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from goose_egg.functions.dates import ALL_SEASONS, season_label
from goose_egg.functions.innings import (
    PENDING,
    inning_runs,
    is_completed,
    is_hit,
    is_pending,
)
from goose_egg.schemas import GAME_KEY, INNING_CELLS, INNINGS, SIDES

OUTCOME_COUNT_COLUMNS = ["row_count", "pending_rows", "hits"]

# Sketches retain 2^14 hashes: exact up to that many distinct values, with about 0.8% error beyond that.
_HLL_LG_CONFIG_K = 14


def with_validation_errors(games: DataFrame) -> DataFrame:
    """Add ``problems``, an array of the validation checks that a row fails. It is empty for valid rows.

    - "bad_cell": an inning cell holds text that is neither a number nor "Pending".
    - "graded_without_data": the game would be graded although its first inning is missing.
    - "score_below_innings": a side's score is less than the sum of its inning runs.
    - "same_team": the away and home teams are the same.
    """
    parsed = games.withColumns(
        {f"{cell}_runs": inning_runs(cell) for cell in INNING_CELLS}
    )
    invalid_flags = array(
        *(
            expr(f"{cell} != '{PENDING}' AND {cell}_runs IS NULL")
            for cell in INNING_CELLS
        )
    )
    checks = {
        # Whole-stage codegen would fuse a chain of ORs with the scan into a method too large for the JVM to compile.
        "bad_cell": exists(invalid_flags, lambda is_invalid: is_invalid),
        "graded_without_data": ~is_pending() & ~is_completed(),
        "score_below_innings": _is_score_below_inning_sum("away")
        | _is_score_below_inning_sum("home"),
        "same_team": col("away_team") == col("home_team"),
    }
    errors = array_remove(
        array(*(when(check, name).otherwise("") for name, check in checks.items())), ""
    )
    return parsed.select(*games.columns, errors.alias("problems"))


def outcome_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``OUTCOME_COUNT_COLUMNS``, for any grouping of game rows."""
    return [
        count("*").alias("row_count"),
        count_if(is_pending()).alias("pending_rows"),
        count_if(is_hit()).alias("hits"),
    ]


def with_misses(counts: DataFrame) -> DataFrame:
    """Add ``misses``, the number of rows that :func:`outcome_count_aggregates` counted as neither pending nor hits."""
    return counts.withColumn(
        "misses", col("row_count") - col("pending_rows") - col("hits")
    )


def doubleheader_audit(games: DataFrame) -> DataFrame:
    """Return game keys with multiple rows, classified as "doubleheader", "repeat" (a duplicated game) or "both"."""
    key_counts = (
        games.groupBy(*GAME_KEY, "game_id")
        .agg(*outcome_count_aggregates())
        .groupBy(*GAME_KEY)
        .agg(
            count("*").alias("game_count"),
            *(F.sum(name).alias(name) for name in OUTCOME_COUNT_COLUMNS),
        )
    )
    row_count = col("row_count")
    game_count = col("game_count")
    kind = (
        when(game_count == 1, "repeat")
        .when(game_count == row_count, "doubleheader")
        .otherwise("both")
    )
    duplicate_keys = key_counts.filter(row_count > 1).select(
        *GAME_KEY, row_count, game_count, kind.alias("kind"), "pending_rows", "hits"
    )
    return with_misses(duplicate_keys)


def estimate_distinct_counts(games: DataFrame) -> DataFrame:
    """Estimate the number of distinct teams, pairings and game keys per month, per season and overall ("all").

    Theta sketches are built once per month, then unioned for the season and overall estimates.
    """
    hashes = {
        **{f"{side}_teams": xxhash64(f"{side}_team") for side in SIDES},
        "pairings": xxhash64("away_team", "home_team"),
        "game_keys": xxhash64(*GAME_KEY),
    }
    monthly_sketches = games.groupBy(trunc("game_date", "month").alias("month")).agg(
        count("*").alias("row_count"),
        *(
            theta_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
            for name, value in hashes.items()
        ),
    )
    time_spans = array(
        date_format("month", "yyyy-MM"), season_label("month"), lit(ALL_SEASONS)
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _HLL_LG_CONFIG_K)).alias(name)
        for name in ("teams", "pairings", "game_keys")
    ]
    return (
        monthly_sketches.withColumn(
            "teams", theta_union("away_teams", "home_teams", _HLL_LG_CONFIG_K)
        )
        .withColumn("time_span", explode(time_spans))
        .groupBy("time_span")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def _is_score_below_inning_sum(side: str) -> Column:
    return expr(
        f"{side}_score < "
        + " + ".join(f"coalesce({side}_{inning}_runs, 0)" for inning in INNINGS)
    )
