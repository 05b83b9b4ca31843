"""Test hard negative mining against a brute-force, all-pairs Python reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from goose_egg.llm import queries, queries_sql
from goose_egg.llm.inner_products import (
    Bucket,
    Vectors,
    limit_duplicate_vectors,
    bucket_by_norm,
)
from goose_egg.llm.negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

ANCHOR_FILTER = "vec_id % 10 = 0"


def mine_triplets(spark, rows, config=MiningConfig()):
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )
    return collect_tuples(mine_hard_negatives(embeddings, expr(ANCHOR_FILTER), config))


def brute_force_triplets(rows):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (row for row in vectors if row[0] % 10 == 0):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in vectors
        )
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ][:5]:
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 80 * positive_score <= 100 * score <= 100 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(hard_negatives[:5], 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(task_values=700, focus=1)],
    ids=["one_tile", "many_tiles"],
)
def test_triplets_match_brute_force(spark, mining):
    rng = random.Random(1)

    def make_vector(i):
        """Return a fixed vector for every third index, otherwise a random one with a widely varying norm."""
        scale = rng.choice([0, 0.02, 0.5, 1, 1, 3])
        return (
            [1, 0.5, 0, -1] if i % 3 == 0 else [rng.gauss(0, scale) for _ in range(4)]
        )

    rows = [
        (
            i - 100,
            [float(x) for x in make_vector(i)],
            rng.choice([0, 0, 1, 2, 3 + i % 90]),
        )
        for i in range(900)
    ]
    expected = brute_force_triplets(rows)
    assert len(expected) > 1000
    assert mine_triplets(spark, rows, mining) == expected


def test_coordinate_ranges_prune_most_vectors_without_false_negatives():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(1100, 6))
    vectors = Vectors.of(
        np.floor(256 * values / np.linalg.norm(values, axis=1)[:, None]).astype(
            np.int64
        )
    )
    anchors = vectors[np.arange(100)]
    bucket = Bucket(vectors[np.arange(100, 1100)])
    scores = anchors.values @ bucket.vectors.values.T
    focus_dims = np.argsort(-np.abs(anchors.directions), axis=1)[:, :4]
    for rank, max_candidate_ratio in ((-5, 0.2), (5, 1)):
        min_scores = np.sort(scores)[:, rank]
        min_cosines = bucket.cosines_needed(anchors.lengths, min_scores)
        candidates = bucket.candidates(
            focus_dims,
            np.take_along_axis(anchors.directions, focus_dims, axis=1),
            min_cosines,
        )
        assert (
            candidates[scores >= min_scores[:, None]].all()
            and candidates.mean() <= max_candidate_ratio
        )


def test_buckets_partition_vectors_by_descending_norm():
    norms = np.random.default_rng(0).exponential(size=20_000)
    buckets = list(bucket_by_norm(norms, np.arange(len(norms))))
    assert np.concatenate(buckets).tolist() == np.argsort(-norms).tolist()
    assert all(
        len(indices) <= 32 or norms[indices].min() >= 0.9 * norms[indices].max()
        for indices in buckets
    )


def test_duplicate_vectors_are_limited_to_smallest_ids_per_label():
    ids = np.random.default_rng(0).permutation(300)
    values = np.where(ids[:, None] < 200, 7, ids[:, None] * [1, -1])
    assert sorted(ids[limit_duplicate_vectors(values, ids % 2, ids, 3)]) == [
        *range(6),
        *range(200, 300),
    ]
    assert not len(limit_duplicate_vectors(values[:0], ids[:0], ids[:0], 3))


@pytest.mark.parametrize("size", [2**10, 2**12, 2**24, 2**29])
def test_scores_are_exact_across_component_magnitudes(size):
    vectors = Vectors.of(np.random.default_rng(0).integers(-size, size, (50, 7)))
    expected = vectors.values @ vectors.values.T
    min_scores = np.sort(expected)[:, 25]
    anchor_indices, row_indices, scores = Bucket(vectors).verify(
        vectors, np.ones(expected.shape, bool), min_scores
    )
    assert (
        scores.tolist()
        == expected[anchor_indices, row_indices].tolist()
        == expected[expected >= min_scores[:, None]].tolist()
    )


def test_score_bounds_are_inclusive_and_ties_break_by_smallest_id(spark):
    rows = [(0, [1 / 256], 0), (1, [100 / 256], 0), (2, [-1.0], 0)]
    rows += [
        (vec_id, [value / 256], 1)
        for vec_id, value in ((3, 101), (5, 100), (4, 100), (6, 80), (7, 79), (8, -256))
    ]
    assert mine_triplets(spark, rows) == [
        (0, 1, 1, 4, 100, 100),
        (0, 1, 2, 5, 100, 100),
        (0, 1, 3, 6, 100, 80),
    ]


def test_handles_edge_case_rows(spark):
    large_value = 2.0**22 + 1 / 256
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [1.0], 0),
        (2, [0.9] + [0.0] * 50_000, 1),
        (3, [], 0),
        (4, [0.0, 0.0], 1),
    ]
    valid_rows += [
        (10, [large_value, 1.0], 2),
        (11, [large_value, 1.0], 2),
        (12, [large_value, 1 - 1 / 256], 3),
        (20, [1.0], 9),
    ]
    invalid_rows = [
        (30, None, 0),
        (40, [1.0], None),
        (None, [1.0], 1),
        (5, [1.0, None], 1),
        (6, [1e300], 0),
    ]
    invalid_rows += [
        (7, [1.0, math.nan], 1),
        (8, [math.inf], 0),
        (9, [1.0, -math.inf], 1),
    ]
    assert (
        mine_triplets(
            spark, [*valid_rows, *valid_rows[:3], (1, [1.0], 1), *invalid_rows]
        )
        == brute_force_triplets(valid_rows)
        != []
    )
    assert mine_triplets(spark, invalid_rows) == mine_triplets(spark, []) == []
    with pytest.raises(ValueError, match="percent"):
        MiningConfig(min_pct=101)


def test_query_matches_reference_sql(spark, larger_dir):
    assert_same_rows(
        queries.hard_negatives(spark, larger_dir),
        run_sql(larger_dir, queries_sql.HARD_NEGATIVES),
    )
