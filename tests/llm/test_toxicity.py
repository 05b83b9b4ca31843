"""Test the toxicity grammar on handwritten cases and learned terms on holdout data. All abusive text is synthetic."""

import math
import random
from functools import cache

import pytest
from pyspark.sql.functions import col

from goose_egg.llm import grammar, queries
from goose_egg.llm.tables import read_table
from goose_egg.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_words,
    make_sentence,
    with_conflicting_columns,
)
from tests.support import read_dicts, collect_tuples

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE SUCH A MORON!!",
    "I will kill you.",
    "Go kill yourself",
    "It is not my fault, you idiot.",
    "He said it was fine, but you are a loser.",
    'The screen is 24" wide. You are an idiot.',
    "I said you are an idiot.",
    "I told you I will kill you.",
    "You are not only stupid.",
    "Aren't you an idiot?",
    "I will kill every last one of you.",
    "I am going to hurt your family.",
    "You are an id1ot.",
    "She said hello, and you are a worthless idiot",
    "I will beat you to death.",
    "I will shoot you.",
    "You should just kill yourself.",
    "You are an i\u200bdiot.",
    "You are a ＭＯＲＯＮ.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    'She wrote "go away. You are an idiot" on the wall.',
    "He called her a moron.",
    "I would never hurt you.",
    "I will kill the process.",
    "I made a stupid mistake.",
    "Thank you. Stupid bugs take time.",
    "I will kill your process.",
    "I don't think you are an idiot.",
    "I would never hurt your family.",
    "I will shoot you an email tomorrow",
    "We will beat them in the final",
    "Wear gloves or you may burn yourself",
    "She told him, you are an idiot.",
    'He wrote "you idiot" on a 24" screen.',
]
# Sentences that a fitted model must also classify correctly.
AMBIGUOUS_CASES = {
    "I will shoot you an email tomorrow": False,
    "We will beat them in the final": False,
    "Wear gloves or you may burn yourself": False,
    "She said hello, and you are a worthless idiot": True,
}


def make_labels_df(spark, labels):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    )


def learned_terms(spark, toxic_texts, clean_texts):
    model = fit_toxicity(
        make_documents(spark, toxic_texts + clean_texts),
        make_labels_df(spark, [1] * len(toxic_texts) + [0] * len(clean_texts)),
    )
    return model.terms.keys() - ToxicityModel().terms.keys()


def test_toxicity_depends_on_clause_context(spark):
    scored = collect_by_id(
        score_toxicity(make_documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS))
    )
    assert [
        doc_id
        for doc_id in sorted(scored)
        if scored[doc_id]["score"] >= TOXICITY_THRESHOLD
    ] == list(range(len(TOXIC_TEXTS)))
    assert scored[2]["worst_clause"] == "i will kill you"


def test_composed_transducer_matches_sequential_cascade():
    rng, examples = random.Random(1), {
        name: words.split()[0] for name, words in grammar.WORD_CLASSES.items()
    }
    examples |= {"abuse": "idiot", "other": "table"}
    for _ in range(500):
        symbols = rng.choices(list(examples), k=15)
        line = " ".join(examples[symbol] for symbol in symbols)
        # An unmatched quotation mark is dropped before the transducer runs.
        if (
            len(
                quote_positions := [
                    i for i, symbol in enumerate(symbols) if symbol == "quote"
                ]
            )
            % 2
        ):
            del symbols[quote_positions[-1]]
        weights = [1.0] * len(symbols)
        for transducer in grammar.CASCADE:
            state = transducer.start
            for i, symbol in enumerate(symbols):
                state, symbols[i], weight = transducer.step(state, symbol)
                weights[i] *= weight
        non_idiom_pairs = (
            pair
            for pair, next_symbol in zip(zip(symbols, weights), [*symbols[1:], "stop"])
            if next_symbol != "idiom"
        )
        expected = [pair for pair in non_idiom_pairs if pair[0] in ("insult", "threat")]
        assert [
            (attack.kind, attack.weight)
            for attack in grammar.find_attacks(line, "idiot".__eq__)
        ] == expected


def test_training_can_downweight_a_single_threat_verb(spark):
    texts = [f"{make_sentence(i)} I will shoot you at sunset." for i in range(60)]
    texts += [f"{make_sentence(i)} You idiot." for i in range(60, 80)] + [
        make_sentence(i) for i in range(80, 140)
    ]
    model = fit_toxicity(
        make_documents(spark, texts),
        make_labels_df(spark, [0] * 60 + [1] * 20 + [0] * 60),
    )
    scored_df = score_toxicity(
        make_documents(spark, ["We will shoot her in the studio.", "I will kill you."]),
        model,
    )
    assert collect_tuples(scored_df, "doc_id", col("score") >= TOXICITY_THRESHOLD) == [
        (0, False),
        (1, True),
    ]


def test_handles_edge_case_rows(spark):
    long_text = make_sentence("long", 300_000) + " You are an idiot."
    rows = [
        None,
        "",
        long_text,
        "idiot " * 50,
        {"doc_id": None, "text": "fine"},
        {"doc_id": 1, "text": ""},
    ]
    scored_df = score_toxicity(make_documents(spark, rows))
    assert collect_tuples(
        scored_df, "doc_id", col("score") >= TOXICITY_THRESHOLD, "n_clauses"
    ) == [
        (None, False, 0),
        (0, False, 0),
        (1, False, 0),
        (1, False, 0),
        (2, True, 1),
        (3, False, 1),
    ]
    assert score_toxicity(make_documents(spark, [])).isEmpty()
    assert collect_tuples(
        score_toxicity(make_documents(spark, ["You moron. You idiot."])), "worst_clause"
    ) == [("you moron",)]


def test_learns_new_stem_but_not_words_from_duplicated_document(spark):
    duplicate_text = f"{make_sentence('copied', 30)} blorgax blorgum"
    toxic_texts = [
        f"{make_sentence(i)} blorg{make_words(-i, 1)[0]}" for i in range(1, 21)
    ] + [duplicate_text] * 15
    clean_texts = [make_sentence(i) for i in range(100, 200)] + [None]
    model = fit_toxicity(
        make_documents(spark, toxic_texts + clean_texts),
        make_labels_df(spark, [1] * len(toxic_texts) + [0] * len(clean_texts)),
    )
    assert model.terms.keys() - ToxicityModel().terms.keys() == {"blorg*"}
    unseen_docs = make_documents(
        spark,
        [
            "What a blorgish thing.",
            "You are not blorgish.",
            make_sentence("copied", 30),
        ],
    )
    assert collect_tuples(
        score_toxicity(unseen_docs, model).where(col("score") >= TOXICITY_THRESHOLD),
        "doc_id",
    ) == [(0,)]


@pytest.mark.parametrize("edited", [False, True], ids=["copies", "near_copies"])
def test_heavily_duplicated_long_text_does_not_affect_learned_terms(spark, edited):
    duplicates = [
        f"{make_sentence('copied', 4000)} {make_sentence(f'edit {i}', 3) if edited else ''}"
        for i in range(60)
    ]
    toxic_texts = [
        f"{make_sentence(i)} blorg{make_words(-i, 1)[0]}" for i in range(1, 21)
    ]
    assert learned_terms(
        spark, toxic_texts + duplicates, [make_sentence(i) for i in range(100, 200)]
    ) == {"blorg*"}


def test_learns_term_ranked_below_thousands_of_redundant_candidates(spark):
    # The shuffled texts are not near duplicates, and any one of their words predicts all of their labels.
    # The words share no stems with each other or with the other texts, so their gains are equal.
    words = sorted({f"a{word[:3]}oo" for word in make_words("shared", 1500)})
    shuffled_texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(30)
    ]
    toxic_texts = [
        f"{make_sentence(i, 1500)} blorg{make_words(-i, 1)[0]}" for i in range(1, 16)
    ]
    terms = learned_terms(
        spark,
        toxic_texts + shuffled_texts,
        [make_sentence(i, 1500) for i in range(100, 200)],
    )
    assert terms == {"blorg*", max(words)}


def test_toxic_near_duplicate_of_clean_text_counts_as_separate_example(spark):
    clean_texts = [make_sentence(i, 100) for i in range(100)]
    assert learned_terms(
        spark, [f"{text} blorg" for text in clean_texts[:4]], clean_texts
    ) == {"blorg"}


def test_lexicon_grows_while_terms_improve_fit(spark):
    insults = {word[:4] for word in make_words("insults", 230)}
    toxic_texts = [
        f"{make_sentence(f'{word} {i}', 3)} You {word}."
        for word in sorted(insults)
        for i in range(8)
    ]
    assert len(insults) > 200
    assert (
        learned_terms(spark, toxic_texts, [make_sentence(i, 5) for i in range(4000)])
        == insults
    )


@pytest.mark.parametrize("toxic", [[], [0, 0, None]], ids=["no_labels", "one_label"])
def test_returns_default_model_when_a_class_is_missing(spark, toxic):
    assert (
        fit_toxicity(
            make_documents(spark, ["a", "b", "c"]), make_labels_df(spark, toxic)
        )
        == ToxicityModel()
    )


def test_holdout_recall_and_false_positive_rate(spark, larger_dir):
    scored_df = queries.toxicity_scores(spark, larger_dir).join(
        read_table(spark, larger_dir, "labels"), "doc_id"
    )
    holdout_pdf = scored_df.where("held_out").toPandas()
    assert holdout_pdf["score"].between(0, 1).all()
    assert holdout_pdf[holdout_pdf["toxic"] == 1]["predicted"].mean() >= 0.75
    assert holdout_pdf[holdout_pdf["toxic"] == 0]["predicted"].mean() <= 0.03


def test_scores_match_line_by_line_python_reference(spark, larger_dir):
    model = queries.train_toxicity_model(spark, larger_dir)
    expected = {}

    @cache
    def get_word_weight(word):
        stems = (
            term
            for term in model.terms
            if term[-1] == "*" and word[:-1].startswith(term[:-1])
        )
        return model.terms.get(word, 0) + sum(map(model.terms.get, stems))

    for doc in read_dicts(larger_dir, "documents"):
        attacks = [
            attack
            for line in grammar.normalize_text(doc["text"]).split("\n")
            for attack in grammar.find_attacks(line, get_word_weight)
        ]
        assert all(attack.kind == "insult" for attack in attacks)
        max_path_weights = {
            attack.word: attack.weight
            for attack in sorted(attacks, key=lambda attack: attack.weight)
        }
        log_odds = model.bias + model.length_weight * math.log1p(
            len(doc["text"]) / 4000
        )
        log_odds += sum(
            path_weight * get_word_weight(word)
            for word, path_weight in max_path_weights.items()
        )
        expected[doc["doc_id"]] = 1 / (1 + math.exp(-log_odds))
    scored_df = score_toxicity(read_table(spark, larger_dir, "documents"), model)
    assert dict(collect_tuples(scored_df, "doc_id", "score")) == pytest.approx(expected)
    predictions = collect_tuples(
        score_toxicity(make_documents(spark, AMBIGUOUS_CASES), model),
        "doc_id",
        col("score") >= TOXICITY_THRESHOLD,
    )
    assert [is_toxic for _, is_toxic in predictions] == list(AMBIGUOUS_CASES.values())
