"""A random forest with unlimited depth and exact splits, trained directly into a leaf table.

Spark ML caps depth at 30, splits only at bin boundaries and keeps its model on the driver. Here the model stays a
DataFrame throughout:

1. Each tree gets a full-size bootstrap sample of the games, represented as counts on the distinct examples.
2. Large nodes are split with distributed aggregations, one level at a time across all trees.
3. The subtree of each remaining node is grown in a single task. The size threshold does not affect the result.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    get,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from goose_egg.ml import gini
from goose_egg.ml.examples import Examples
from goose_egg.ml.leaves import BOUND_COLUMNS, BOUNDS, GROWN_LEAF_SCHEMA
from goose_egg.ml.splits import SEED
from goose_egg.operators.skew import join_lookup
from goose_egg.schemas import FEATURE_COLUMNS
from goose_egg.session import scratch_table, get_shuffle_partitions

# Serialise the module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(gini)

# A leaf's vote is (hit rate - 0.5) * VOTE_SCALE.
VOTE_SCALE = 10_000
# Nodes with up to this many distinct feature vectors are grown in a single task.
MAX_POINTS_PER_TASK = 200_000

_NODE_KEY = ["tree_no", "node"]
# Examples are sampled in blocks. The block count is capped because the block totals are collected to the driver.
_POINTS_PER_BLOCK = 2_000
_MAX_BLOCKS = 10_000


def grow_forest(
    examples: Examples,
    trees: int = 100,
    seed: int = SEED,
    task_points: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Train ``trees`` trees and return their leaves. Any feature vector falls in exactly one leaf per tree.

    Each node picks one random non-constant feature and splits it at the midpoint between two values that minimises
    Gini impurity. A node becomes a leaf once its sample is pure or all its features are constant. Examples with a
    null or NaN feature are dropped. The same examples and seed produce the same forest on any cluster.
    """
    count_exprs = [
        F.sum("weight").alias("games"),
        F.sum(col("weight") * col("label")).alias("hits"),
    ]
    points_df = (
        examples.rows.dropna(subset=FEATURE_COLUMNS)
        .groupBy(*FEATURE_COLUMNS)
        .agg(*count_exprs)
    )
    samples_df = _bootstrap_sample(
        points_df,
        min(math.ceil(examples.distinct / _POINTS_PER_BLOCK), _MAX_BLOCKS),
        trees,
        seed,
    )
    root_columns = {
        "node": lit(0).cast("long"),
        "draw": pmod(xxhash64(lit(seed), "tree_no"), gini.SEED_MODULUS),
    }
    samples_df = samples_df.withColumns(
        root_columns | dict.fromkeys(BOUND_COLUMNS, lit(None).cast("double"))
    )
    subtree_dfs = []
    while examples.distinct > task_points:
        samples_df = scratch_table(samples_df)
        splits_df = scratch_table(_find_best_splits(samples_df, task_points))
        if splits_df.isEmpty():
            break
        subtree_dfs.append(
            join_lookup(
                samples_df, splits_df.select(*_NODE_KEY), _NODE_KEY, "left_anti"
            )
        )
        samples_df = _assign_child_nodes(
            join_lookup(samples_df, splits_df, _NODE_KEY, "inner")
        )
    return _grow_subtrees(reduce(DataFrame.unionByName, subtree_dfs, samples_df))


def _bootstrap_sample(
    points_df: DataFrame, num_blocks: int, trees: int, seed: int
) -> DataFrame:
    """Draw a bootstrap sample per tree. The driver allocates draws to blocks, then each task samples within its block."""
    blocks_df = scratch_table(
        points_df.withColumn(
            "block", pmod(xxhash64(*FEATURE_COLUMNS), max(num_blocks, 1)).cast("int")
        )
    )
    block_sizes = np.zeros(num_blocks, np.int64)
    for block, games in blocks_df.groupBy("block").sum("games").collect():
        block_sizes[block] = games
    if not block_sizes.any():
        raise ValueError("There are no examples to fit.")
    sample_sizes = np.random.default_rng(seed).multinomial(
        block_sizes.sum(), block_sizes / block_sizes.sum(), trees
    )
    features = FEATURE_COLUMNS

    def sample_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in features]
        )
        block = key[0].as_py()
        games = table["games"].to_numpy()
        hits = table["hits"].to_numpy()
        probabilities = np.concatenate([hits, games - hits]) / games.sum()
        nonzero_idx = np.flatnonzero(probabilities)
        for tree_no, sample_size in enumerate(sample_sizes[:, block], 1):
            counts = np.zeros(len(probabilities), np.int64)
            counts[nonzero_idx] = np.random.default_rng(
                [seed, tree_no, block]
            ).multinomial(sample_size, probabilities[nonzero_idx])
            hit_counts, miss_counts = np.split(counts, 2)
            sample = {name: table[name].to_numpy() for name in features} | {
                "games": hit_counts + miss_counts,
                "hits": hit_counts,
            }
            yield pa.record_batch(
                sample | {"tree_no": np.full(len(hit_counts), tree_no, np.int32)}
            ).filter(hit_counts + miss_counts > 0)

    schema = f"{', '.join(f'{name} double' for name in FEATURE_COLUMNS)}, games long, hits long, tree_no int"
    return (
        blocks_df.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(sample_block, schema)
    )


def _find_best_splits(samples_df: DataFrame, task_points: int) -> DataFrame:
    """Return the split ``feature`` and threshold (``cut``) for each impure node that is too large for a single task.

    The window partitions stay small: they have one row per distinct feature value, and rates have two decimal places.
    """
    varying_features = array_compact(
        array(
            *(
                when(F.min(name) < F.max(name), i)
                for i, name in enumerate(FEATURE_COLUMNS)
            )
        )
    )
    needs_split = (count("*") > max(task_points, 1)) & F.sum("hits").between(
        1, F.sum("games") - 1
    )
    nodes_df = (
        samples_df.groupBy(*_NODE_KEY, "draw")
        .agg(varying_features.alias("varying"), needs_split.alias("is_open"))
        .where("is_open")
    )
    split_features_df = scratch_table(
        nodes_df.selectExpr(*_NODE_KEY, "varying[int(draw % size(varying))] AS feature")
    )
    values_df = join_lookup(
        samples_df, split_features_df, _NODE_KEY, "inner"
    ).withColumn("value", get(array(*FEATURE_COLUMNS), "feature"))
    sum_exprs = [F.sum(name).cast("double").alias(name) for name in ("games", "hits")]
    histogram_df = values_df.groupBy(*_NODE_KEY, "feature", "value").agg(*sum_exprs)

    node_window = Window.partitionBy(*_NODE_KEY)
    ordered_window = node_window.orderBy("value")
    totals = (
        F.sum(name).over(window)
        for window in (ordered_window, node_window)
        for name in ("games", "hits")
    )
    value = col("value")
    next_value = lead("value").over(ordered_window)
    midpoint = value / 2 + next_value / 2
    candidates_df = histogram_df.withColumns(
        {
            "impurity": when(next_value.isNotNull(), -gini.split_purity(*totals)),
            "cut": when(midpoint < next_value, midpoint).otherwise(value),
        }
    )
    best_threshold = F.min(struct("impurity", "cut"))["cut"].alias("cut")
    return (
        candidates_df.where("impurity IS NOT NULL")
        .groupBy(*_NODE_KEY, "feature")
        .agg(best_threshold)
    )


def _assign_child_nodes(samples_df: DataFrame) -> DataFrame:
    """Assign each row to a child node, using the ``feature`` and ``cut`` columns of its current node's split."""
    side = (get(array(*FEATURE_COLUMNS), "feature") > col("cut")).cast("long")
    updates = {
        "node": xxhash64("node", side),
        "draw": gini.derive_child_seed(col("draw"), side),
    }
    for feature_idx, (lower_col, upper_col) in enumerate(BOUNDS.values()):
        for bound_col, child_side in ((upper_col, 0), (lower_col, 1)):
            updates[bound_col] = when(
                (col("feature") == feature_idx) & (side == child_side), col("cut")
            ).otherwise(col(bound_col))
    return samples_df.withColumns(updates).drop("feature", "cut")


def _grow_subtrees(samples_df: DataFrame) -> DataFrame:
    features = FEATURE_COLUMNS
    bound_columns = BOUND_COLUMNS
    vote_scale = VOTE_SCALE

    def grow_leaves(table: pa.Table) -> pa.Table:
        values = np.column_stack([table[name].to_numpy() for name in features])
        first_row = table.slice(0, 1).to_pylist()[0]
        node_bounds = np.array(
            [first_row[name] for name in bound_columns], float
        ).reshape(-1, 2)
        counts = table["games"].to_numpy(), table["hits"].to_numpy()
        leaf_bounds, games, hits = gini.grow_subtree(
            values, *counts, node_bounds, first_row["draw"]
        )
        bound_arrays = (
            pa.array(bound, from_pandas=True)
            for bound in leaf_bounds.reshape(len(leaf_bounds), -1).T
        )
        votes = np.rint(vote_scale * hits / games - vote_scale / 2).astype(np.int32)
        tree_no = np.full(len(votes), first_row["tree_no"], np.int32)
        return pa.table(
            [tree_no, *bound_arrays, votes, games.astype(np.int64)],
            ["tree_no", *bound_columns, "vote", "games"],
        )

    node_groups = samples_df.repartition(
        get_shuffle_partitions(samples_df.sparkSession), *_NODE_KEY
    ).groupBy(*_NODE_KEY)
    return node_groups.applyInArrow(grow_leaves, GROWN_LEAF_SCHEMA)
