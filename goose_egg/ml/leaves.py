"""Tree models stored as leaf tables, and the range join that matches games to leaves.

A game matches a leaf if ``lo < value <= hi`` for all three features, where a null bound means unbounded. A null or
NaN feature fails any non-null bound. A full-depth forest has about as many leaves per tree as there are distinct
games, so neither side of the join is small. It is rewritten as an equi-join on a grid over the two rates: each game
falls in one cell, and each leaf is exploded to every cell it overlaps.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from goose_egg.operators.skew import join_lookup
from goose_egg.schemas import FEATURE_COLUMNS
from goose_egg.session import repartition_if_small, fits_broadcast, scratch_table

# The lower and upper bound columns for each feature.
BOUNDS = {
    "probability": ("probability_lo", "probability_hi"),
    "away_batting_rate": ("batting_lo", "batting_hi"),
    "home_pitching_rate": ("pitching_lo", "pitching_hi"),
}
BOUND_COLUMNS = [name for pair in BOUNDS.values() for name in pair]
# Schema of the leaves produced by training. ``games`` is the number of training rows in the leaf.
GROWN_LEAF_SCHEMA = f"tree_no int, {', '.join(f'{name} double' for name in BOUND_COLUMNS)}, vote int, games long"

# The probability is derived from these two rates, so a third axis would only add empty cells.
_GRID_AXES = ("away_batting_rate", "home_pitching_rate")


def with_votes(df: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Add ``votes``, summed over all leaves that match a row. Each distinct feature vector is looked up once."""
    join_keys = {
        f"_{name}": coalesce(col(name).cast("double"), lit(math.nan))
        for name in FEATURE_COLUMNS
    }
    keyed_df = df.withColumns(join_keys)
    points_df = scratch_table(
        keyed_df.select(*join_keys).distinct().toDF(*FEATURE_COLUMNS)
    )
    votes_df = (
        match_leaves(points_df, leaves_df)
        .groupBy(*FEATURE_COLUMNS)
        .agg(F.sum("vote"))
        .toDF(*join_keys, "votes")
    )
    joined_df = join_lookup(
        keyed_df, scratch_table(votes_df), list(join_keys), resize=True
    )
    return joined_df.select(*df.columns, "votes").fillna(0, "votes")


def match_leaves(points_df: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Join each point to every leaf that contains it. ``points_df`` must be materialized and have distinct feature vectors."""
    point_count, *axis_ranges = points_df.agg(
        count("*"), *map(_percentile_range, _GRID_AXES)
    ).first()
    leaf_count, tree_count = leaves_df.agg(
        count("*"), approx_count_distinct("tree_no")
    ).first()
    # A finer grid would replicate each leaf more often without pruning many more candidate points.
    grid_size = max(
        math.ceil(
            min(
                math.sqrt(point_count) / 2,
                2 * math.sqrt(leaf_count / max(tree_count, 1)),
            )
        ),
        1,
    )
    # Spark estimates the exploded leaves at their original table size, so only allow the points to be broadcast.
    point_cells_df = points_df.hint(
        "broadcast" if fits_broadcast(points_df) else "shuffle_hash"
    )
    leaf_cells_df = repartition_if_small(leaves_df)
    for name, axis_range in zip(_GRID_AXES, axis_ranges):
        lower, upper = (
            coalesce(bound, lit(default))
            for bound, default in zip(BOUNDS[name], (-math.inf, math.inf))
        )
        point_cells_df = point_cells_df.withColumn(
            f"_{name}", _grid_cell_index(col(name), axis_range, grid_size)
        )
        leaf_cells_df = leaf_cells_df.withColumn(
            f"_{name}",
            explode(
                sequence(
                    _grid_cell_index(lower, axis_range, grid_size),
                    _grid_cell_index(upper, axis_range, grid_size),
                )
            ),
        )
    join_keys = [f"_{name}" for name in _GRID_AXES]
    return (
        leaf_cells_df.join(point_cells_df, join_keys)
        .filter(reduce(and_, map(_within_bounds, FEATURE_COLUMNS)))
        .drop(*join_keys)
    )


def count_rows_per_leaf(picks_df: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Add each leaf's count of matching pick board rows (``board_rows``) and of predicted hits among them (``hit_picks``)."""
    count_exprs = {
        "board_rows": count("*"),
        "hit_picks": count_if(col("prediction") == 1),
    }
    points_df = scratch_table(
        picks_df.groupBy(*FEATURE_COLUMNS).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    leaf_counts_df = (
        match_leaves(points_df, leaves_df)
        .groupBy("leaf_id")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    return leaves_df.join(leaf_counts_df, "leaf_id", "left").fillna(
        0, list(count_exprs)
    )


def _within_bounds(feature: str) -> Column:
    lower_col, upper_col = BOUNDS[feature]
    in_range = f"({lower_col} IS NULL OR {lower_col} < {feature}) AND ({upper_col} IS NULL OR {feature} <= {upper_col})"
    return F.expr(
        f"NOT isnan({feature}) AND {in_range} OR {lower_col} IS NULL AND {upper_col} IS NULL"
    )


def _percentile_range(rate: str) -> Column:
    return percentile_approx(
        when(col(rate).between(0, 100), col(rate)), [0.01, 0.99], 1000
    )


def _grid_cell_index(
    value: Column, axis_range: list[float] | None, grid_size: int
) -> Column:
    """Bucket a value into one of ``grid_size`` equal-width cells. Out-of-range values are clamped to the first or last cell."""
    start, end = axis_range or (0, 100)
    return least(
        greatest((value - start) * (grid_size / max(end - start, 1)), lit(0)),
        lit(grid_size - 1),
    ).cast("int")
