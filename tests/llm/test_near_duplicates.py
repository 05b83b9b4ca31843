"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goose_egg.llm import queries, queries_sql
from goose_egg.llm.components import connected_components, union_find
from goose_egg.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from goose_egg.llm.sketches import (
    required_band_count,
    pairwise_intersection_sizes,
    super_minhash,
)
from goose_egg.session import scratch_table
from tests.llm.corpus import (
    make_documents,
    make_words,
    run_sql,
    make_sentence,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


def connected_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_duplicate_groups(texts, shingle_size, threshold_pct):
    shingles = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        shingles.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    labels = connected_component_labels(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def apply_random_edits(words, edit_count, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{rng.random()}"
    return words


def random_sets(*sizes):
    rng = np.random.default_rng(sizes)
    return [rng.integers(0, 2**64, size, np.uint64) for size in sizes]


@pytest.mark.parametrize("block_docs", [256, 4], ids=["one_block", "many_blocks"])
def test_groups_match_brute_force_for_clusters_chains_and_shared_passages(
    spark, block_docs
):
    rng = random.Random(1)
    chain = [make_words("chain", 120)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    cluster = [
        apply_random_edits(make_words("family", 150), rng.randint(1, 5), rng)
        for _ in range(40)
    ]
    outlier_variants = [apply_random_edits(words, 1, rng) for words in cluster[:10]]
    shared_passage_docs = [
        make_words("passage", 80) + make_words(seed, rng.randint(5, 30))
        for seed in range(40)
    ]
    texts = [
        " ".join(words)
        for words in chain
        + cluster
        + outlier_variants
        + shared_passage_docs
        + cluster[:1] * 30
    ]
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(texts, 5, 80)
    assert 10 < sum(is_representative for *_, is_representative in expected) < 70
    assert (
        collect_tuples(
            group_near_duplicates(
                make_documents(spark, texts), SimilarityConfig(block_docs=block_docs)
            )
        )
        == expected
    )


def test_rare_shingles_find_all_unequal_length_matches_with_single_document_blocks(
    spark,
):
    rng = random.Random(4)
    spans = [
        (seed, rng.randint(0, 12), rng.randint(25, 70))
        for seed in range(25)
        for _ in range(8)
    ]
    texts = [
        " ".join(
            apply_random_edits(make_words(seed, 70)[start:end], rng.randint(0, 1), rng)
        )
        for seed, start, end in spans
    ]
    expected = brute_force_duplicate_groups(texts, 3, 85)
    assert 100 < sum(is_representative for *_, is_representative in expected) < 190
    assert (
        collect_tuples(
            group_near_duplicates(
                make_documents(spark, texts), SimilarityConfig(3, 85, block_docs=1)
            )
        )
        == expected
    )


def test_handles_threshold_boundary_letter_case_and_extreme_text_lengths(spark):
    base_words = make_words("base", 22)
    long_words = make_words("long", 200_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "One",
        "one\x0b",
        "one two",
        "ONE\n two",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        " ".join(words)
        for words in (
            base_words,
            base_words[:19],
            make_words("other", 22),
            make_words("other", 18),
        )
    ]
    texts += [
        " ".join(words)
        for words in (
            long_words,
            long_words[:150_000] + make_words("end", 50_000),
            long_words[1:],
        )
    ]
    groups = collect_tuples(
        group_near_duplicates(make_documents(spark, texts), SimilarityConfig(3, 85))
    )
    assert groups == brute_force_duplicate_groups(texts, 3, 85)
    assert [row[2] for row in groups[12:]] == [12, 12, 14, 15, 16, 17, 16]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        {"doc_id": doc_id, "text": "the same words"} for doc_id in (-5, -5, None, 2**62)
    ]
    groups = collect_tuples(group_near_duplicates(make_documents(spark, rows)))
    assert groups == [
        (None, 1, None, False),
        (-5, 1, -5, True),
        (-5, 1, -5, True),
        (2**62, 1, -5, False),
    ]
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()


def test_heavily_duplicated_row_is_compared_only_once(spark):
    rows = [{"doc_id": 1, "text": " ".join(make_words(1, 30))}] * 100_000 + [
        {"doc_id": 2, "text": " ".join(make_words(1, 29))}
    ]
    counts_df = (
        group_near_duplicates(make_documents(spark, rows))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert collect_tuples(counts_df) == [(1, 1, 100_000), (2, 1, 1)]


def test_deduplication_preserves_unique_texts_with_duplicate_or_null_ids(
    spark, configure
):
    unique_rows = [
        (None, make_sentence("a")),
        (None, make_sentence("b")),
        (1, make_sentence("c", 40)),
        (2, make_sentence("d")),
        (3, None),
    ]
    duplicate_rows = [
        (2, make_sentence("c", 40)),
        (4, make_sentence("c", 39)),
        unique_rows[0],
        *[unique_rows[2]] * 80_000,
    ]
    docs_df = scratch_table(
        make_documents(
            spark,
            [
                {"doc_id": doc_id, "text": text}
                for doc_id, text in duplicate_rows + unique_rows
            ],
        )
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        *sorted(unique_rows[:2], key=lambda row: row[1]),
        *unique_rows[2:],
    ]
    plan = get_executed_plan(deduplicated_df)
    assert (
        plan.count("Exchange hashpartitioning(identity") == 2
        and "partial_first(doc" in plan
    )


def test_query_matches_sql_reference(spark, larger_dir):
    expected = run_sql(larger_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, larger_dir), expected)


def test_finds_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(2).sample(range(1000, 1400), 400)
    edges = [
        *zip(path, path[1:]),
        *((0, leaf) for leaf in range(300)),
        *((leaf, 999) for leaf in range(500, 800)),
    ]
    labels = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "child long, parent long"), links_per_task=100
    )
    assert collect_tuples(components_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_find_returns_smallest_reachable_node(edges):
    assert union_find(20, *np.array(edges).T).tolist() == list(
        connected_component_labels(range(20), edges).values()
    )


def test_early_termination_does_not_change_signature():
    for elements in random_sets(1, 7, 150, 3000):
        # Hashing a singleton set never terminates early, since its only element must fill every slot.
        singleton_signatures = super_minhash(list(elements[:, None]), 64)
        assert (np.sort(singleton_signatures >> 32) == np.arange(64)).all()
        assert (
            super_minhash([elements], 64)[0] == singleton_signatures.min(axis=0)
        ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    unions = random_sets(*[40] * 3000)
    left_signatures, right_signatures = (
        super_minhash([union[span] for union in unions], 128)
        for span in (slice(30), slice(10, 40))
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.25 / 128


def test_band_count_is_minimal_for_target_false_negative_rate():
    band_count = required_band_count(0.85, 5, 1e-6)
    assert (1 - 0.85**5) ** band_count <= 1e-6 < (1 - 0.85**5) ** (band_count - 1)


def test_intersection_sizes_are_exact_across_chunks():
    rng = np.random.default_rng(3)
    sets = [
        np.unique(rng.integers(0, 9000, size, np.uint64))
        for size in (1, 50, 4000, 6000, 6000)
    ]
    intersection_sizes = pairwise_intersection_sizes(sets)
    assert all(
        intersection_sizes[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for a, b in combinations(range(5), 2)
    )
