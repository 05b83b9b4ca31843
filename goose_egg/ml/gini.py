"""Executor-side forest training: derive node seeds and grow trees from nodes that fit in memory."""

import numpy as np

# Each node has a pseudo-random seed (``draw``) below this prime, which determines its split feature and its children's seeds.
# The arithmetic cannot overflow a long, so Spark and NumPy grow the same tree.
SEED_MODULUS = 2**31 - 1


def derive_child_seed(draw, side):
    """Return the seed of the left (0) or right (1) child. Accepts NumPy arrays or Spark columns."""
    return (
        (draw + side + 1) * (draw + side + 1) % SEED_MODULUS * 48_271 + 11
    ) % SEED_MODULUS


def split_purity(left_games, left_hits, games, hits):
    """Return a split's purity: the hits minus half the count-weighted Gini impurity. Accepts arrays or columns of doubles."""
    right_hits = hits - left_hits
    return left_hits * left_hits / left_games + right_hits * right_hits / (
        games - left_games
    )


def grow_subtree(
    values: np.ndarray,
    games: np.ndarray,
    hits: np.ndarray,
    bounds: np.ndarray,
    draw: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a node level by level until every leaf is pure or contains a single row of ``values``.

    ``bounds`` has a lower and upper bound per feature, with NaN for unbounded. Returns the bounds, games and hits of the leaves.
    """
    counts = np.column_stack([games, hits]).astype(float)
    node = np.zeros(len(values), np.int64)
    bounds = bounds[None]
    seeds = np.array([draw])
    leaves = []
    while True:
        offsets = np.flatnonzero(np.diff(node, prepend=-1))
        totals = np.add.reduceat(counts, offsets)
        is_varying = np.maximum.reduceat(values, offsets) > np.minimum.reduceat(
            values, offsets
        )
        can_split = (
            is_varying.any(axis=1) & (0 < totals[:, 1]) & (totals[:, 1] < totals[:, 0])
        )
        leaves.append((bounds[~can_split], *totals[~can_split].T))
        if not can_split.any():
            return tuple(map(np.concatenate, zip(*leaves)))
        values = values[can_split[node]]
        counts = counts[can_split[node]]
        node = (np.cumsum(can_split) - 1)[node[can_split[node]]]
        bounds = bounds[can_split]
        seeds = seeds[can_split]
        totals = totals[can_split]
        is_varying = is_varying[can_split]

        feature = (
            is_varying.cumsum(axis=1) > (seeds % is_varying.sum(axis=1))[:, None]
        ).argmax(axis=1)
        feature_values = values[np.arange(len(node)), feature[node]]
        order = np.lexsort((feature_values, node))
        values = values[order]
        counts = counts[order]
        feature_values = feature_values[order]
        split_idx = _find_best_split_indices(node, feature_values, counts, totals)
        left_max = feature_values[split_idx]
        right_min = feature_values[split_idx + 1]
        midpoint = left_max / 2 + right_min / 2

        left_child = 2 * np.arange(len(feature))
        bounds = np.repeat(bounds, 2, axis=0)
        bounds[left_child, feature, 1] = bounds[left_child + 1, feature, 0] = np.where(
            midpoint < right_min, midpoint, left_max
        )
        seeds = derive_child_seed(seeds[:, None], np.arange(2)).ravel()
        node = 2 * node + (np.arange(len(node)) > split_idx[node])


def grow_histogram_tree(
    bins: np.ndarray, counts: np.ndarray, max_depth: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Grow a tree on histogram cells, given each cell's ``bins`` and its ``counts`` of games and hits.

    Returns each node's games, hits, split feature (-1 for a leaf) and the last bin of its left child, in level order.
    The children of the n-th internal node are therefore at indices 2n - 1 and 2n.
    """
    node = np.zeros(len(bins), np.int64)
    counts = counts.astype(float)
    levels = []
    while True:
        offsets = np.flatnonzero(np.diff(node, prepend=-1))
        totals = np.add.reduceat(counts, offsets)
        is_varying = np.maximum.reduceat(bins, offsets) > np.minimum.reduceat(
            bins, offsets
        )
        can_split = (
            is_varying.any(axis=1)
            & (0 < totals[:, 1])
            & (totals[:, 1] < totals[:, 0])
            & (len(levels) < max_depth)
        )
        feature, threshold_bin = np.full((2, len(offsets)), -1)
        levels.append((*totals.T, feature, threshold_bin))
        if not can_split.any():
            return list(map(np.concatenate, zip(*levels)))
        bins = bins[can_split[node]]
        counts = counts[can_split[node]]
        node = (np.cumsum(can_split) - 1)[node[can_split[node]]]

        feature[can_split] = np.where(
            is_varying, rng.random(is_varying.shape), -1
        ).argmax(axis=1)[can_split]
        feature_values = bins[np.arange(len(node)), feature[can_split][node]]
        order = np.lexsort((feature_values, node))
        bins = bins[order]
        counts = counts[order]
        feature_values = feature_values[order]
        split_idx = _find_best_split_indices(
            node, feature_values, counts, totals[can_split]
        )
        threshold_bin[can_split] = (
            feature_values[split_idx] + feature_values[split_idx + 1] - 1
        ) // 2
        node = 2 * node + (np.arange(len(node)) > split_idx[node])


def _find_best_split_indices(
    node: np.ndarray, feature_values: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the index of the last row left of each node's best split, taking the first on ties.

    Rows must be sorted by node and feature value.
    """
    left_counts = counts.cumsum(axis=0) - (totals.cumsum(axis=0) - totals)[node]
    candidates = np.flatnonzero(
        (node[:-1] == node[1:]) & (feature_values[:-1] < feature_values[1:])
    )
    ranked = candidates[
        np.lexsort(
            (
                -split_purity(*left_counts[candidates].T, *totals[node[candidates]].T),
                node[candidates],
            )
        )
    ]
    return ranked[np.flatnonzero(np.diff(node[ranked], prepend=-1))]
