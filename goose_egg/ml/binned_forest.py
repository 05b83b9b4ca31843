"""Train a Spark ML random forest from a histogram of games, so the cost per tree is independent of the game count.

Trees split only at bin boundaries, so each tree needs only its bootstrap counts of hits and misses per combination
of bins. Spark ML samples each game Poisson(1) times, which for n games is equivalent to one Poisson(n) draw.
A single aggregation over all examples therefore serves every tree, and the number of bins bounds task memory.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from goose_egg.ml import gini
from goose_egg.ml.boosting import bin_sql, compute_quantile_thresholds
from goose_egg.ml.examples import Examples
from goose_egg.session import new_scratch_path
from goose_egg.sources import files

cloudpickle.register_pickle_by_value(gini)

_NODE_SCHEMA = "tree int, id int, games double, hits double, impurity double, gain double, lower int, feature int, cut double"
# A tree node in Spark ML's persistence format.
_NODE_DATA_SQL = """struct(
    id, double(2 * hits > games) AS prediction, impurity, array(games - hits, hits) AS impurityStats,
    bigint(games) AS rawCount, gain, lower AS leftChild, if(lower < 0, -1, lower + 1) AS rightChild,
    struct(
        feature AS featureIndex, if(lower < 0, array(), array(cut)) AS leftCategoriesOrThreshold, -1 AS numCategories
    ) AS split
) AS nodeData"""


def refit_forest(
    template: RandomForestClassificationModel, examples: Examples
) -> RandomForestClassificationModel:
    """Train a random forest on all ``examples`` using the hyperparameters of ``template``."""
    spark = examples.rows.sparkSession
    num_trees = template.getNumTrees
    thresholds = compute_quantile_thresholds(examples, template.getMaxBins())
    bin_cols = [
        expr(bin_sql(name, feature_thresholds)).alias(name)
        for name, feature_thresholds in zip(examples.features, thresholds)
    ]
    count_aggs = [expr("sum(weight) AS games"), expr("sum(weight * label) AS hits")]
    histogram_df = (
        examples.rows.select(*bin_cols, "label", "weight")
        .groupBy(*examples.features)
        .agg(*count_aggs)
    )
    per_tree_df = histogram_df.withColumn(
        "tree", explode(sequence(lit(0), lit(num_trees - 1)))
    )
    partitioned_df = per_tree_df.repartition(
        min(num_trees, 2 * spark.sparkContext.defaultParallelism), "tree"
    )
    nodes_df = _grow_trees(
        partitioned_df,
        list(examples.features),
        thresholds,
        template.getMaxDepth(),
        template.getSeed(),
    )

    # Spark ML accepts externally trained trees only by loading a saved model.
    scratch_dir = new_scratch_path(spark, "forest")
    try:
        template.save(f"{scratch_dir}/template")
        nodes_df.selectExpr("tree AS treeID", _NODE_DATA_SQL).write.parquet(
            f"{scratch_dir}/grown/data"
        )
        for metadata_dir in ("metadata", "treesMetadata"):
            files.rename(
                spark,
                f"{scratch_dir}/template/{metadata_dir}",
                f"{scratch_dir}/grown/{metadata_dir}",
            )
        return RandomForestClassificationModel.load(f"{scratch_dir}/grown")
    finally:
        files.delete_dir(spark, scratch_dir)


def _grow_trees(
    histogram_df: DataFrame,
    features: list[str],
    thresholds: Sequence[list[float]],
    max_depth: int,
    seed: int,
) -> DataFrame:
    """Train each ``tree`` on its own bootstrap sample of the games in ``histogram_df`` and return the nodes."""
    flat_thresholds = np.concatenate([[], *thresholds])
    feature_offsets = np.cumsum([0, *map(len, thresholds)])

    def fit_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in features])
        tree_id = table["tree"][0].as_py()
        games = table["games"].to_numpy()
        hits = table["hits"].to_numpy()
        rng = np.random.default_rng([seed % 2**64, tree_id])
        bootstrap_counts = np.zeros(1)
        while not bootstrap_counts.any():
            bootstrap_counts = rng.poisson([hits, games - hits])
        bins = np.column_stack(table.select(features).columns)
        counts = np.column_stack([bootstrap_counts.sum(axis=0), bootstrap_counts[0]])
        is_sampled = bootstrap_counts.any(axis=0)
        games, hits, feature, split_bin = gini.grow_histogram_tree(
            bins[is_sampled], counts[is_sampled], max_depth, rng
        )

        is_split = feature >= 0
        impurity = 2 * hits * (games - hits) / games**2
        left_child = np.where(is_split, 2 * np.cumsum(is_split) - 1, -1)
        gain, threshold = np.full((2, len(games)), -1.0)
        gain[is_split] = (
            impurity[is_split]
            - (games * impurity)[1:].reshape(-1, 2).sum(axis=1) / games[is_split]
        )
        threshold[is_split] = flat_thresholds[
            (feature_offsets[feature] + split_bin)[is_split]
        ]
        int_columns = {
            "tree": np.full(len(games), tree_id),
            "id": np.arange(len(games)),
            "lower": left_child,
            "feature": feature,
        }
        double_columns = {
            "games": games,
            "hits": hits,
            "impurity": impurity,
            "gain": gain,
            "cut": threshold,
        }
        return pa.table(
            {name: values.astype(np.int32) for name, values in int_columns.items()}
            | double_columns
        )

    return histogram_df.groupBy("tree").applyInArrow(fit_tree, _NODE_SCHEMA)
