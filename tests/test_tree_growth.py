"""Test leaf-wise boosting and the deep forest against per-game reference implementations, and test model promotion."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from goose_egg.ml import gini
from goose_egg.ml.boosting import fit_boosted
from goose_egg.ml.classifiers import fit_forest, fit_logistic
from goose_egg.ml.deep_forest import grow_forest
from goose_egg.ml.examples import aggregate_examples
from goose_egg.ml.leaves import BOUND_COLUMNS, BOUNDS, with_votes
from goose_egg.plans import promotion, training
from goose_egg.queries import dashboard_sql, models, models_sql
from goose_egg.queries.forecasts import graded_warehouse
from goose_egg.schemas import FEATURE_COLUMNS, MODEL_LEAVES
from goose_egg.sources.inputs import SCHEMAS, Inputs
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_dicts,
    run_duckdb_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def games():
    """Generate features and noisy labels for games, a tenth of which have identical features."""
    rng, rows = random.Random(2), []
    for i in range(1500):
        batting, pitching = (
            (50.0, 50.0)
            if i % 10 == 0
            else (rng.randint(80, 190) / 2, rng.randint(8, 19) * 5.0)
        )
        probability = round(batting * pitching / 100, 2)
        rows.append(
            (probability, batting, pitching, int(rng.random() < probability / 100))
        )
    return rows


@pytest.fixture(scope="module")
def examples(spark, games):
    return aggregate_examples(spark.createDataFrame(games, [*FEATURE_COLUMNS, "label"]))


def leaf_membership_mask(leaves, features):
    """Return a (leaves, rows) boolean mask of which rows of ``features`` fall within each leaf's bounds."""
    bounds = np.array(
        [[leaf[name] for name in BOUND_COLUMNS] for leaf in leaves], float
    ).reshape(-1, 1, 3, 2)
    return (~(features <= bounds[..., 0]) & ~(features > bounds[..., 1])).all(axis=2)


def group_leaves_by_tree(leaves):
    tree_numbers = sorted({leaf["tree_no"] for leaf in leaves})
    assert tree_numbers == list(range(1, len(tree_numbers) + 1))
    return [
        [leaf for leaf in leaves if leaf["tree_no"] == tree_no]
        for tree_no in tree_numbers
    ]


def reference_boosting(features, labels, trees):
    """Yield each tree's per-game votes, evaluating every candidate split on the unaggregated games."""
    num_games = len(labels)
    base_log_odds = math.log(labels.mean() / (1 - labels.mean()))
    quantile_ranks = [math.ceil(k * num_games / 255) - 1 for k in range(1, 255)]
    left_masks = np.vstack(
        [
            column <= np.unique(np.sort(column)[quantile_ranks])[:, None]
            for column in features.T
        ]
    )
    log_odds = np.full(num_games, base_log_odds)
    for tree_idx in range(trees):
        probs = 1 / (1 + np.exp(-log_odds))
        gradient, hessian, leaves = (
            labels - probs,
            probs * (1 - probs),
            [np.ones(num_games, bool)],
        )
        while len(leaves) < 31:
            gains = []
            for leaf in leaves:
                masks = (
                    left_masks[:, leaf],
                    ~left_masks[:, leaf],
                    np.ones((1, leaf.sum())),
                )
                left, right, parent = (
                    (mask @ gradient[leaf]) ** 2 / (mask @ hessian[leaf] + 1e-300)
                    for mask in masks
                )
                gains.append(
                    (left + right - parent)
                    * (np.minimum(masks[0].sum(1), masks[1].sum(1)) >= 20)
                )
            leaf_idx, split_idx = np.unravel_index(np.argmax(gains), np.shape(gains))
            if gains[leaf_idx][split_idx] <= 1e-10:
                break
            leaves[leaf_idx : leaf_idx + 1] = (
                leaves[leaf_idx] & left_masks[split_idx],
                leaves[leaf_idx] & ~left_masks[split_idx],
            )
        step = sum(
            leaf * 0.1 * gradient[leaf].sum() / hessian[leaf].sum() for leaf in leaves
        )
        log_odds += step
        yield 100_000 * (step + base_log_odds * (tree_idx == 0))


def test_boosting_matches_brute_force_reference(examples, games):
    features = np.array(games)[:, :3]
    labels = np.array(games)[:, 3]
    trees = group_leaves_by_tree(collect_dicts(fit_boosted(examples, trees=8).leaves))
    assert [len(tree) for tree in trees] == [31] * 8
    for tree, expected in zip(trees, reference_boosting(features, labels, 8)):
        mask = leaf_membership_mask(tree, features)
        assert (mask.sum(axis=0) == 1).all() and mask.sum(axis=1).tolist() == [
            leaf["games"] for leaf in tree
        ]
        assert np.abs([leaf["vote"] for leaf in tree] @ mask - expected).max() <= 0.51


def reference_tree(rows, bounds, seed):
    """Recursively split a node by Gini impurity and return each leaf's bounds, game count and positive count."""
    candidate_features = [
        feature for feature in range(3) if len({row[feature] for row in rows}) > 1
    ]
    if not candidate_features or len({row[3] for row in rows}) == 1:
        return [(*bounds, len(rows), sum(row[3] for row in rows))]
    feature = candidate_features[seed % len(candidate_features)]
    distinct_values = sorted({row[feature] for row in rows})

    def split_rows(threshold):
        return [row for row in rows if row[feature] <= threshold], [
            row for row in rows if row[feature] > threshold
        ]

    def impurity(threshold):
        child_stats = [
            (len(child), Fraction(sum(row[3] for row in child), len(child)))
            for child in split_rows(threshold)
        ]
        return sum(
            size * positive_rate * (1 - positive_rate)
            for size, positive_rate in child_stats
        )

    threshold = min(
        (
            (lower + upper) / 2
            for lower, upper in zip(distinct_values, distinct_values[1:])
        ),
        key=impurity,
    )
    leaves = []
    for side, child in enumerate(split_rows(threshold)):
        child_bounds = [
            threshold if i == 2 * feature + 1 - side else bound
            for i, bound in enumerate(bounds)
        ]
        leaves += reference_tree(
            child, child_bounds, gini.derive_child_seed(seed, side)
        )
    return leaves


def test_grow_subtree_matches_recursive_reference(games):
    data = np.array(games[:150])
    unique_features, inverse_idx = np.unique(data[:, :3], axis=0, return_inverse=True)
    counts = np.bincount(inverse_idx), np.bincount(inverse_idx, data[:, 3])
    bounds, sizes, positives = gini.grow_subtree(
        unique_features, *counts, np.full((3, 2), -1.0), draw=7
    )
    leaves = sorted(
        map(tuple, np.column_stack([bounds.reshape(-1, 6), sizes, positives]).tolist())
    )
    assert leaves == sorted(reference_tree(games[:150], [-1.0] * 6, 7))


def test_distributed_and_task_local_splits_produce_the_same_forest(examples, games):
    task_local_leaves = collect_dicts(grow_forest(examples, trees=4))
    assert_same_rows(grow_forest(examples, trees=4, task_points=350), task_local_leaves)
    assert collect_tuples(grow_forest(examples, trees=4, seed=1)) != collect_tuples(
        grow_forest(examples, trees=4)
    )
    data = np.array(games)
    test_points = np.vstack(
        [data[:, :3], np.random.default_rng(0).uniform(-10, 110, (500, 3))]
    )
    for tree in group_leaves_by_tree(task_local_leaves):
        mask = leaf_membership_mask(tree, test_points)
        assert (mask.sum(axis=0) == 1).all() and sum(
            leaf["games"] for leaf in tree
        ) == len(games)
        for leaf, in_leaf in zip(tree, mask[:, : len(games)]):
            # A leaf can be impure only if games with identical features have different labels.
            has_label_conflict = len(np.unique(data[in_leaf], axis=0)) > len(
                np.unique(data[in_leaf, :3], axis=0)
            )
            assert abs(leaf["vote"]) == 5000 or has_label_conflict


def test_freezing_saved_forest_preserves_scores(warehouse, examples):
    forest = fit_forest(examples, trees=5)
    forest.save(warehouse.model("forest"))
    scored = with_votes(
        forest.score_each(examples.rows),
        promotion.promote_saved_model(warehouse, "forest", None),
    ).toPandas()
    assert (0.5 + scored["votes"] / 50_000).to_numpy() == pytest.approx(
        scored["score"].to_numpy(), abs=1e-4
    )
    fit_logistic(examples, max_iterations=1).save(warehouse.model("logistic"))
    with pytest.raises(ValueError, match="no forest"):
        promotion.promote_saved_model(warehouse, "logistic", None)


def test_promoted_leaves_override_supplied_leaves(spark, sample_dir, tmp_path):
    warehouse = graded_warehouse(spark, sample_dir)
    supplied = Inputs(spark, sample_dir).read("model_leaves")
    labelled = training.store_training_set(warehouse)
    assert promotion.promote_forest(warehouse, labelled.limit(0), supplied).isEmpty()
    assert promotion.promote_boosted(
        warehouse, labelled.where("label = 1"), supplied
    ).isEmpty()
    assert not warehouse.table(promotion.LEAVES_TABLE).exists()

    promotion.promote_forest(warehouse, labelled, supplied, trees=5)
    stored = promotion.read_current_leaves(warehouse).select(*MODEL_LEAVES.names)
    assert_same_rows(
        *(leaves.where("model_name != 'forest'") for leaves in (stored, supplied))
    )
    assert stored.select("leaf_id").distinct().count() == stored.count()
    assert [
        promotion.is_promoted(warehouse, name) for name in ("forest", "boosted")
    ] == [True, False]
    assert (
        0
        < training.metrics_table(warehouse, "frozen_forest").read().first().accuracy
        < 1
    )
    tables = {name: read_dicts(sample_dir, name) for name in SCHEMAS} | {
        "model_leaves": collect_dicts(stored)
    }
    expected = run_duckdb_sql(write_tables(tmp_path, tables), dashboard_sql.PICK_BOARD)
    assert_same_rows(promotion.rebuild_board(warehouse, "forest"), expected)


def test_promoted_forest_fits_training_set_and_counts_board_rows_per_leaf(
    spark, sample_dir
):
    trees = group_leaves_by_tree(
        collect_dicts(models.promote_retrained_forest(spark, sample_dir))
    )
    board = run_duckdb_sql(sample_dir, dashboard_sql.OUTCOME_BOARD)
    features = np.array([[row[name] for name in BOUNDS] for row in board])
    masks = [leaf_membership_mask(tree, features) for tree in trees]
    picks = (
        sum([leaf["vote"] for leaf in tree] @ mask for tree, mask in zip(trees, masks))
        > 0
    )
    assert len(trees) == 100
    for tree, mask in zip(trees, masks):
        assert (mask.sum(axis=0) == 1).all()
        assert [leaf["board_rows"] for leaf in tree] == mask.sum(axis=1).tolist()
        assert [leaf["hit_picks"] for leaf in tree] == (mask & picks).sum(
            axis=1
        ).tolist()
    labels_by_features = {}
    for row in run_duckdb_sql(sample_dir, models_sql.TRAINING_SET):
        labels_by_features.setdefault(tuple(row[name] for name in BOUNDS), []).append(
            row["label"]
        )
    pick_by_features = dict(zip(map(tuple, features.tolist()), picks))
    correct = [
        pick_by_features[key] == label
        for key, labels in labels_by_features.items()
        if len(set(labels)) == 1
        for label in labels
    ]
    assert np.mean(correct) > 0.85


def test_frozen_boosted_model_has_100_trees_fit_on_all_labelled_games(
    spark, sample_dir
):
    labelled = run_duckdb_sql(sample_dir, models_sql.TRAINING_SET)
    features = np.array([[row[name] for name in BOUNDS] for row in labelled])
    labels = np.array([row["label"] for row in labelled])
    trees = group_leaves_by_tree(
        collect_dicts(models.freeze_boosted_leaves(spark, sample_dir))
    )
    base_log_odds = math.log(labels.mean() / (1 - labels.mean()))
    log_odds = np.full(len(labels), base_log_odds)
    assert len(trees) == 100
    for tree_idx, tree in enumerate(trees):
        mask = leaf_membership_mask(tree, features)
        probs = 1 / (1 + np.exp(-log_odds))
        steps = 0.1 * (mask @ (labels - probs)) / (mask @ (probs * (1 - probs)))
        assert [leaf["games"] for leaf in tree] == mask.sum(
            axis=1
        ).tolist() and mask.sum(axis=1).min() >= 20
        assert [leaf["vote"] for leaf in tree] == pytest.approx(
            100_000 * (steps + base_log_odds * (tree_idx == 0)), abs=0.51
        )
        log_odds += steps @ mask
