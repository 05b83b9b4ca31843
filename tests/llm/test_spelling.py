"""Test spelling variant grouping against a brute-force, all-pairs reference. The misspellings are synthetic."""

import random
from itertools import permutations

import numpy as np
import pytest

from goose_egg.llm import queries, queries_sql
from goose_egg.llm.letter_trees import Axes, KdTree, letter_counts
from goose_egg.llm.spelling import count_words, group_variants, split_words
from tests.llm.corpus import make_documents, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(counts):
    rows = {}
    for word, n in counts.items():
        neighbors = [
            candidate for candidate in counts if is_one_edit_apart(word, candidate)
        ]
        correction = min(
            (candidate for candidate in neighbors if counts[candidate] >= 5 * n),
            key=lambda w: (-counts[w], w),
            default=None,
        )
        rows[word] = {
            "word": word,
            "form": correction,
            "root": word,
            "n": n,
            "n_near": len(neighbors),
            "form_n": counts.get(correction),
        }
    for row in rows.values():
        while rows[row["root"]]["form"]:
            row["root"] = rows[row["root"]]["form"]
    return list(rows.values())


def make_vocabulary_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "word string, n long")
    )


@pytest.mark.parametrize(
    "cell_letters", [1_000_000, 150], ids=["one_cell", "many_cells"]
)
def test_variant_groups_match_brute_force(spark, cell_letters):
    rng = random.Random(1)
    # "š" and "a" share a letter-count bin, and the anagrams (a third of the words) all have the same vector.
    words = {"".join(rng.choices("abcéš😀", k=rng.randint(1, 6))) for _ in range(2500)}
    words |= set(map("".join, permutations("abcdeé")))
    counts = {word: 5 ** rng.randint(0, 6) for word in sorted(words)}
    expected = brute_force_corrections(counts)
    assert sum(row["root"] not in (row["word"], row["form"]) for row in expected) > 50
    assert_same_rows(
        group_variants(
            make_vocabulary_df(spark, counts.items()), cell_letters=cell_letters
        ),
        expected,
    )


@pytest.mark.parametrize("longer", [False, True])
def test_range_search_prunes_most_words_but_keeps_all_within_distance_two(longer):
    rng = np.random.default_rng(0)
    indexed_vectors, query_vectors = (
        letter_counts(rng.integers(97, 113, size))
        for size in ((3000, 8), (200, 8 + longer))
    )
    axes = Axes.dividing(indexed_vectors)
    chunks = KdTree.build(axes.codes(indexed_vectors), 4).words_in_reach(
        axes.codes(query_vectors), longer
    )
    candidate_pairs = [
        pair
        for query_indices, candidate_indices in chunks
        for pair in zip(query_indices, candidate_indices)
    ]
    distances = np.abs(
        query_vectors[:, None, 97:113].astype(int) - indexed_vectors[:, 97:113]
    ).sum(axis=2)
    assert set() < set(zip(*np.nonzero(distances <= 2))) <= set(candidate_pairs)
    assert len(set(candidate_pairs)) == len(candidate_pairs) < distances.size / 20


def test_handles_ties_ratio_boundary_and_long_chains(spark):
    chain = [("z" * (size + 3), 5**size) for size in range(20)]
    rows = [("cat", 10), ("cbt", 50), ("Cat", 50), ("dog", 10), ("dot", 49), *chain]
    grouped = {
        row[0]: row[1:]
        for row in collect_tuples(group_variants(make_vocabulary_df(spark, rows)))
    }
    assert grouped["cat"] == ("Cat", "Cat", 10, 2, 50)
    assert grouped["dog"] == (None, "dog", 10, 1, None)
    assert {grouped[word][1] for word, _ in chain} == {chain[-1][0]}
    with pytest.raises(ValueError, match="ratio"):
        group_variants(make_vocabulary_df(spark, rows), ratio=1)


def test_tokenizes_latin_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        None,
        "",
        "ÉCOLES écoles,ÉCOLES9short Łódź",
        *[{"doc_id": None, "text": "Écoles " * 100_000}] * 2,
    ]
    counts = count_words(
        split_words(make_documents(spark, texts)), min_length=2, min_count=1
    )
    assert collect_tuples(counts) == [
        ("short", 1),
        ("Écoles", 200_002),
        ("écoles", 1),
        ("ód", 1),
    ]
    assert collect_tuples(
        count_words(split_words(make_documents(spark, texts), 6))
    ) == [("Écoles", 200_002)]


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 100_000
    rows = [
        (None, 9),
        ("", 9),
        ("x", None),
        ("y", 0),
        ("one", 2),
        ("one", 3),
        ("ona", 1),
        (long_word, 5),
        (long_word[1:], 1),
    ]
    assert collect_tuples(
        group_variants(make_vocabulary_df(spark, rows), cell_letters=1000),
        "word",
        "form",
        "n",
    ) == [
        (long_word, None, 5),
        (long_word[1:], long_word, 1),
        ("ona", "one", 1),
        ("one", None, 5),
    ]
    assert group_variants(count_words(split_words(make_documents(spark, [])))).isEmpty()


def test_query_matches_reference_sql(spark, larger_dir):
    assert_same_rows(
        queries.spelling_variants(spark, larger_dir),
        run_sql(larger_dir, queries_sql.SPELLING_VARIANTS),
    )
