"""Test quality counts against a Python reference, and line filters against handwritten cases and labels."""

import random
import re
from collections import Counter

from goose_egg.llm import queries
from goose_egg.llm.quality import clean_lines
from goose_egg.llm.tables import read_table
from tests.llm.corpus import collect_by_id, make_documents, make_sentence, split_words
from tests.support import assert_same_rows, collect_tuples


def reference_quality_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "A\t",
        "😀\xa0é ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "#| ",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += [
        None,
        "",
        "\n\n \n ",
        "x " * 8,
        "x " * 9,
        make_sentence("long", 300_000) + "\n" + make_sentence("long", 40),
    ]
    expected = [
        reference_quality_counts(doc_id, text) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        clean_lines(make_documents(spark, texts)).select(*expected[0]), expected
    )


def test_filters_lines_by_rule_and_rejects_heavily_filtered_documents(spark):
    body = [f"{make_sentence(1, 40)} Jo Doe", "", f'"{make_sentence(2, 30)}"\r']
    noise_lines = [
        "Home | News | About us",
        "Read more",
        "© 2025. All rights reserved.",
        "no stop",
        "BUY!! NOW!!",
        "a$$ b##.",
    ]
    texts = [
        "\n".join([noise_lines[0], *body, *noise_lines[1:]]),
        "\n".join([make_sentence(3, 15), *noise_lines]),
        f"{body[0]}\nOk.\nOk.",
    ]
    cleaned = collect_by_id(clean_lines(make_documents(spark, texts)))
    assert cleaned[0]["clean_text"] == "\n".join(body)
    assert [
        cleaned[0][f"n_{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ] == [2, 1, 3]
    assert [
        (cleaned[doc_id]["base_failed"], cleaned[doc_id]["kept"]) for doc_id in (0, 1)
    ] == [(False, True), (False, False)]
    assert cleaned[2]["clean_text"] == f"{body[0]}\nOk."


def test_handles_edge_case_rows(spark):
    rows = [
        None,
        {"doc_id": None, "text": make_sentence(1, 20)},
        *[{"doc_id": 7, "text": make_sentence(1, 19)}] * 2,
    ]
    actual = collect_tuples(
        clean_lines(make_documents(spark, rows)),
        "doc_id",
        "n_words",
        "n_repeat_words",
        "kept",
    )
    assert actual == [
        (None, 20, 0, True),
        (0, 0, 0, False),
        (7, 19, 0, False),
        (7, 19, 0, False),
    ]
    assert clean_lines(make_documents(spark, [])).isEmpty()


def test_quality_filter_agrees_with_labels(spark, larger_dir):
    labeled_df = queries.quality_verdicts(spark, larger_dir).join(
        read_table(spark, larger_dir, "labels"), "doc_id"
    )
    labeled_pdf = labeled_df.where("NOT base_failed").toPandas()
    assert labeled_pdf[labeled_pdf["quality"] == 1]["kept"].mean() >= 0.98
    assert labeled_pdf[labeled_pdf["quality"] == 0]["kept"].mean() <= 0.2
