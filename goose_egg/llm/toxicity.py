"""Toxicity scoring based on the clauses matched by :mod:`goose_egg.llm.grammar`.

The grammar weights an abusive word by its context. The lexicon of abusive terms and their weights is
learned from labelled documents, so it adapts to the corpus and its languages. A lexicon term is either
a word or a stem such as ``idiot*``.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, inline, xxhash64

from goose_egg.llm import grammar
from goose_egg.llm.near_duplicates import group_near_duplicates
from goose_egg.llm.stepwise import fit_stepwise, sigmoid
from goose_egg.llm.text import map_texts
from goose_egg.session import repartition_if_small, scratch_table

# Common English insults, included in the lexicon even without labels.
SEED_INSULTS = (
    "asshole bastard bitch cretin dimwit disgusting dumb dumbass idiot idiotic idiots imbecile jerk loser losers "
    "moron moronic morons pathetic scum scumbag stupid vermin worthless"
).split()

TOXICITY_THRESHOLD = 0.3

_STEM_LENGTHS = range(4, 9)
_TYPICAL_CHARS = 4000
# Default log odds of a short text containing a threat with intent. Training on labels can adjust it.
_THREAT_MARGIN = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model. The log odds are ``bias`` + ``length_weight`` * log length + the clause scores.

    A clause's score sums each attack's path weight times the weight of its ``terms``. Each abusive word
    counts once per text, in its highest-weighted clause, as does a repeated threat. ``threats`` maps each
    verb to the log odds of a short text with a full-weight threat using it. The defaults need no labels.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1.5)
    )
    bias: float = -3.0
    length_weight: float = 0.0
    threats: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(grammar.THREAT_VERBS, _THREAT_MARGIN)
    )

    def assess(self, text: Column) -> Column:
        """Return a struct of ``score`` (0 to 1), ``n_clauses`` (clauses scored) and the lowercased ``worst_clause``.

        Texts are never truncated. A null or empty text has no clauses and is scored from the bias alone.
        """
        result_type = pa.struct(
            {
                "score": pa.float64(),
                "n_clauses": pa.int32(),
                "worst_clause": pa.string(),
            }
        )

        def assess_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _Matcher(self.terms)
            for texts in batches:
                yield pa.array(
                    [self._assess(doc_text, matcher) for doc_text in texts.to_pylist()],
                    result_type,
                )

        return map_texts(
            text, assess_batches, "score double, n_clauses int, worst_clause string"
        )

    def _assess(self, text: str, matcher: "_Matcher") -> tuple[float, int, str | None]:
        clause_scores = Counter()
        for attack in matcher.strongest_attacks(text):
            if attack.kind == "threat":
                clause_scores[attack.clause] += attack.weight * max(
                    self.threats[attack.word] - self.bias, 0
                )
            else:
                clause_scores[attack.clause] += attack.weight * sum(
                    map(self.terms.get, matcher.terms_of(attack.word))
                )
        log_odds = (
            self.bias + self.length_weight * _log_length(text) + clause_scores.total()
        )
        return (
            float(sigmoid(log_odds)),
            len(clause_scores),
            max(clause_scores, key=clause_scores.get, default=None),
        )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id`` and the :meth:`ToxicityModel.assess` fields for every row, including duplicates and null ids.

    Ties for the worst clause go to the first one.
    Other columns are ignored regardless of name, and empty input returns an empty DataFrame.
    """
    return docs_df.select("doc_id", model.assess(col("text")).alias("toxicity")).select(
        "doc_id", "toxicity.*"
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, leaving their columns unchanged."""
    return docs_df.filter(model.assess(col("text"))["score"] < threshold)


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Learn terms and weights from the documents labelled 1 or 0 in ``labels_df`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled documents are sampled by id hash. Exact and near duplicates with the same
    label count once, which keeps incidental words in a heavily duplicated toxic document out of the lexicon.
    Every word and stem associated with toxic texts is a candidate, and is selected if it explains labels
    that the previously selected terms do not.

    Null labels and ids are ignored, and conflicting labels for an id resolve to 1. Returns the default model
    unless both classes are present.
    """
    doc_labels_df = (
        labels_df.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = _deduplicate_examples(
        sample_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    features_df = examples_df.select(
        "doc_id", "toxic", _feature_column().alias("features")
    )
    features_df = scratch_table(features_df.select("doc_id", "toxic", "features.*"))
    table = features_df.drop("uses").toArrow().sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    is_toxic = table["toxic"].to_numpy()
    default_model = ToxicityModel()
    if is_toxic.all() or not is_toxic.any():
        return default_model

    # A threat replaces the bias with its verb's log odds, so its weight is subtracted from the intercept column.
    threats = np.array(table["threats"].to_pylist())
    fixed_features = np.column_stack(
        [
            1 - threats.sum(axis=1),
            table["length"].to_numpy(),
            table["seeds"].to_numpy(),
            threats,
        ]
    )
    prior = [
        default_model.bias,
        default_model.length_weight,
        default_model.terms[SEED_INSULTS[0]],
        *default_model.threats.values(),
    ]
    (bias, length_weight, seed_weight, *verb_weights), learned_terms = fit_stepwise(
        ids, is_toxic, fixed_features, prior, _select_candidate_term_uses(features_df)
    )
    terms = dict.fromkeys(SEED_INSULTS, seed_weight) | learned_terms
    return ToxicityModel(
        terms, bias, length_weight, dict(zip(default_model.threats, verb_weights))
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Keep one ``text`` per near-duplicate group and label, with a new ``doc_id``.

    Each label is deduplicated separately, since adding a single insult to a clean text creates a toxic near duplicate.
    """
    distinct_df = (
        sample_df.select("toxic", "text")
        .distinct()
        .withColumn("doc_id", xxhash64("toxic", "text"))
    )
    distinct_df = repartition_if_small(scratch_table(distinct_df))
    groups_df = group_near_duplicates(distinct_df).join(
        distinct_df.select("doc_id", "toxic"), "doc_id"
    )
    representatives_df = scratch_table(
        groups_df.groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )
    return distinct_df.join(broadcast(representatives_df.select("doc_id")), "doc_id")


def _select_candidate_term_uses(features_df: DataFrame) -> DataFrame:
    """Return all uses of terms that occur in at least two toxic examples and whose examples are at least 30% toxic."""
    term_uses_df = features_df.select("doc_id", "toxic", inline("uses"))
    term_counts_df = term_uses_df.groupBy("term").agg(
        count_if("toxic").alias("toxic"), count("*").alias("docs")
    )
    candidate_terms_df = scratch_table(
        term_counts_df.filter("toxic >= 2 AND toxic >= 0.3 * docs").select("term")
    )
    return term_uses_df.join(candidate_terms_df, "term").selectExpr(
        "doc_id AS id", "term AS feature", "weight AS value"
    )


def _feature_column() -> Column:
    """Extract a text's log length and its path weights for the seed insults, each threat verb and every other term.

    A word's path weight does not depend on which other words are abusive, so a single grammar pass is enough.
    """
    term_use_type = pa.struct({"term": pa.string(), "weight": pa.float64()})
    fixed_fields = {
        "length": pa.float64(),
        "seeds": pa.float64(),
        "threats": pa.list_(pa.float64()),
    }
    result_type = pa.struct(fixed_fields | {"uses": pa.list_(term_use_type)})

    def featurize(
        text: str,
    ) -> tuple[float, float, list[float], list[tuple[str, float]]]:
        max_word_weights = defaultdict(float)
        term_weights = defaultdict(float)
        threats = defaultdict(tuple)
        for line in grammar.normalize_text(text).split("\n"):
            for attack in grammar.find_attacks(line, lambda word: True):
                if attack.kind == "insult":
                    max_word_weights[attack.word] = max(
                        max_word_weights[attack.word], attack.weight
                    )
                else:
                    threats[attack.clause] = max(
                        threats[attack.clause], (attack.weight, attack.word)
                    )
        verb_weights = [
            sum(weight for weight, word in threats.values() if word == verb)
            for verb in grammar.THREAT_VERBS
        ]
        for word, weight in max_word_weights.items():
            for term in _word_and_stems(word):
                term_weights[term] += weight
        seed_weight = sum(term_weights.pop(seed, 0.0) for seed in SEED_INSULTS)
        return _log_length(text), seed_weight, verb_weights, list(term_weights.items())

    def featurize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([featurize(text) for text in texts.to_pylist()], result_type)

    schema = "length double, seeds double, threats array<double>, uses array<struct<term string, weight double>>"
    return map_texts(col("text"), featurize_batches, schema)


class _Matcher:
    """Runs the grammar only on lines where a word starts with a lexicon term or a threat verb."""

    def __init__(self, terms: Collection[str]):
        self._terms = terms
        self._triggers = ahocorasick.Automaton()
        for trigger in [
            *(term.removesuffix("*") for term in terms),
            *grammar.THREAT_VERBS,
        ]:
            self._triggers.add_word(trigger, len(trigger))
        self._triggers.make_automaton()

    def terms_of(self, word: str) -> list[str]:
        return [term for term in _word_and_stems(word) if term in self._terms]

    def strongest_attacks(self, text: str) -> Collection[grammar.Attack]:
        strongest_by_key = {}
        for line in grammar.normalize_text(text).split("\n"):
            if any(
                end < length or not line[end - length].isalpha()
                for end, length in self._triggers.iter(line)
            ):
                for attack in grammar.find_attacks(line, self.terms_of):
                    key = attack.word if attack.kind == "insult" else attack.clause
                    if (
                        key not in strongest_by_key
                        or attack.weight > strongest_by_key[key].weight
                    ):
                        strongest_by_key[key] = attack
        return strongest_by_key.values()


def _word_and_stems(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length < len(word)),
    ]


def _log_length(text: str) -> float:
    return math.log1p(len(text) / _TYPICAL_CHARS)
