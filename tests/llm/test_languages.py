"""Test language identification, including accuracy on a holdout set."""

import random
import re
from collections import defaultdict

import pytest

from goose_egg.llm import queries
from goose_egg.llm.languages import fit_dictionaries, identify_languages
from goose_egg.llm.tables import read_table
from tests.llm.corpus import collect_by_id, make_documents, make_words
from tests.support import read_dicts, collect_tuples

# Three synthetic languages. The last one uses a different script (Cyrillic).
VOCABULARIES = {
    "aa": make_words("aa", 80),
    "bb": make_words("bb", 80),
    "cc": [
        word.translate(str.maketrans("bcdfgjklmnpqrtvwxz", "бвгджзклмнпрстфхцч"))
        for word in make_words("cc", 80)
    ],
}


def generate_text(lang, word_count, seed=0):
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=word_count))


def detect_languages(spark, rows, dictionaries):
    predictions_df = identify_languages(make_documents(spark, rows), dictionaries)
    assert predictions_df.where("score NOT BETWEEN 0 AND 1").isEmpty()
    return [
        row[1:] for row in collect_tuples(predictions_df, "doc_id", "best_lang", "lang")
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        {"lang": lang, "text": generate_text(lang, 100, seed)}
        for lang in ("aa", "bb", "bb", "cc")
        for seed in range(1, 6)
    ]
    edge_cases = [
        {"lang": None, "text": "no language"},
        {"lang": "aa", "text": None},
        {"lang": "dd", "text": "123"},
    ]
    return fit_dictionaries(make_documents(spark, rows + edge_cases))


def test_detection_uses_full_text_and_ignores_case(spark, dictionaries):
    mostly_bb = f"{generate_text('aa', 5000)} {generate_text('bb', 200_000)}"
    texts = [
        generate_text("aa", 3),
        generate_text("bb", 30).upper().replace(" ", "!! "),
        generate_text("cc", 1).upper(),
        mostly_bb,
    ]
    assert detect_languages(spark, texts, dictionaries) == [
        (lang, lang) for lang in ("aa", "bb", "cc", "bb")
    ]


def test_rejects_low_margin_and_breaks_ties_by_language_frequency(spark, dictionaries):
    assert list(dictionaries) == ["bb", "aa", "cc"]
    identical_dictionaries = {"bb": dictionaries["aa"], "aa": dictionaries["aa"]}
    assert detect_languages(
        spark, [generate_text("aa", 50)], identical_dictionaries
    ) == [("bb", "und")]
    assert (
        detect_languages(spark, [" ".join(make_words("unknown", 500))], dictionaries)[
            0
        ][1]
        == "und"
    )


def test_handles_edge_case_rows_and_empty_input(spark, dictionaries):
    rows = [{"doc_id": None, "text": generate_text("aa", 9)}, None, "", "12 $ 😀"]
    rows += [{"doc_id": 9, "text": generate_text("cc", 9)}] * 2
    assert detect_languages(spark, rows, dictionaries) == [
        ("aa", "aa"),
        *[("und", "und")] * 3,
        *[("cc", "cc")] * 2,
    ]
    assert detect_languages(spark, [], dictionaries) == []


def test_handles_zero_or_one_dictionary(spark, dictionaries):
    texts = [generate_text("aa", 50), generate_text("cc", 500)]
    assert detect_languages(spark, texts, {"aa": dictionaries["aa"]}) == [
        ("aa", "aa"),
        ("aa", "und"),
    ]
    assert (
        detect_languages(spark, texts, fit_dictionaries(make_documents(spark, [])))
        == [("und", "und")] * 2
    )


def test_holdout_accuracy_meets_threshold(spark, larger_dir):
    predictions_df = queries.predicted_languages(spark, larger_dir).where("held_out")
    results_pdf = predictions_df.join(
        read_table(spark, larger_dir, "documents"), "doc_id"
    ).toPandas()
    assert (results_pdf["lang_pred"] == results_pdf["lang"]).mean() >= 0.98


def test_noisy_labels_do_not_affect_other_dictionaries(spark):
    rows = [
        {"lang": lang, "text": generate_text(lang, 200, seed)}
        for lang in ("aa", "bb")
        for seed in range(3)
    ]
    noisy_rows = [{"lang": f"stray {i}", "text": "two words"} for i in range(5)]
    clean_dictionaries, noisy_dictionaries = (
        fit_dictionaries(make_documents(spark, train_rows))
        for train_rows in (rows, rows + noisy_rows)
    )
    assert clean_dictionaries.items() <= noisy_dictionaries.items()
    assert detect_languages(
        spark, [generate_text("aa", 20), generate_text("bb", 20)], noisy_dictionaries
    ) == [("aa", "aa"), ("bb", "bb")]


def test_query_agrees_with_vocabulary_overlap_baseline(spark, larger_dir):
    docs = read_dicts(larger_dir, "documents")
    predictions = collect_by_id(queries.predicted_languages(spark, larger_dir))
    words_by_doc = {
        doc["doc_id"]: set(re.findall(r"[^\W\d_]+", doc["text"].lower()))
        for doc in docs
    }
    vocabularies = defaultdict(set)
    for doc in docs:
        if not predictions[doc["doc_id"]]["held_out"]:
            vocabularies[doc["lang"]] |= words_by_doc[doc["doc_id"]]
    expected = {
        doc_id: max(vocabularies, key=lambda lang: len(words & vocabularies[lang]))
        for doc_id, words in words_by_doc.items()
    }
    assert sum(
        predictions[doc_id]["lang_pred"] == lang for doc_id, lang in expected.items()
    ) >= 0.99 * len(docs)
