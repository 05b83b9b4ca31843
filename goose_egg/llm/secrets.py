"""Scan text for credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates: assigned values of any length, passwords in URLs, and long tokens
that mix letters with digits or capitals. Most are words, hashes, identifiers or placeholders.
A random forest trained on labelled findings separates these from real secrets. Its trees are compiled to
``CASE`` expressions, so a scan runs entirely in Spark SQL.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    xxhash64,
)

from goose_egg.session import materialize, new_scratch_path

# Words commonly found in identifiers and placeholders.
DICTIONARY = (
    "access account add admin api app array auth base bean buffer build cache change check class client code "
    "config connect content context control create data default delete demo dummy element enter env error event "
    "example factory fake field file find format get handler here host http image index info input insert item "
    "java json key lib list load local log main manager message model module name new node none null number object "
    "option output page param parse pass path place holder port private process project property provider public "
    "query read replace request resource response result sample secret server service session set setting source "
    "src static status store stream string system table test text the this time token type update url user util "
    "value version view word write your"
).split()
# Context keywords that indicate a credential, and those that indicate a false positive.
CREDENTIAL_WORDS = "auth|bearer|credential|key|passw|pwd|secret|token"
NON_SECRET_WORDS = r"checksum|commit|digest|etag|example|hash|\bid\b|_id\b|integrity|md5|order|revision|sha\d|uuid"
# Path categories: config files, samples, and generated or third-party files.
PATH_PATTERNS = {
    "settings": r"\.env|config|credential|deploy|secret|settings",
    "sample": r"\bdocs?\b|example|fixture|mock|sample|test",
    "generated": r"lock\b|\.min\.|\.sum$|node_modules|vendor",
}

_ASSIGNMENT_PATTERN = r"""[=:][ \t]*+["']?"""
# A quoted value is a single candidate, unless it is a phrase or URL that contains a nested candidate.
_QUOTED_VALUE_PATTERN = "|".join(
    rf"[=:][ \t]*+{quote}(?!(?=[^{quote}\n]*?(?:\s|://))[^{quote}\n]*?(?:[=:]|[\w+/-]{{16}}))"
    rf"(?:[^{quote}\\\n]++|\\.)++(?={quote})"
    for quote in "\"'"
)
_URL_PASSWORD_PATTERN = r""":[^\s"'/:@]++(?=@[\w-]++[.:/])"""
_UNQUOTED_VALUE_PATTERN = rf"""(?!://){_ASSIGNMENT_PATTERN}[^\s"'<>,;()]++"""
_MIXED_TOKEN_PATTERN = r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++(?:={1,2}(?![\w\x22']))?"
_CANDIDATE_PATTERN = f"(?=[=:])(?:{_QUOTED_VALUE_PATTERN}|{_URL_PASSWORD_PATTERN}|(?!{_ASSIGNMENT_PATTERN}[\\w+]++://){_UNQUOTED_VALUE_PATTERN})|{_MIXED_TOKEN_PATTERN}"
_CONTEXT_CHARS = 32
_UNMASKED_CHARS = 4


@dataclass(frozen=True)
class SecretForest:
    """A random forest as SQL over :func:`candidate_features`, with its ``dictionary`` and Spark ML model ``folder``."""

    trees: Sequence[str]
    dictionary: Sequence[str]
    folder: str | None = None

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add a ``score`` column: the fraction of secrets in the candidate's leaf, averaged over all trees."""
        features_df = candidates.select(
            struct("*").alias("candidate"), *candidate_features(self.dictionary)
        )
        mean_score = expr(f"({' + '.join(self.trees)}) / {len(self.trees)}")
        return features_df.select(
            col("candidate").withField("score", mean_score).alias("scored")
        ).select("scored.*")


def find_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """Extract candidate secrets from ``docs`` (``doc_id``, ``text``), with their surrounding context.

    Return ``doc_id``, ``path``, ``start``, ``value``, ``before`` and ``after``. ``start`` is a 1-based character
    offset. ``before`` and ``after`` hold the adjacent text on the same line, up to the neighbouring candidate.
    Null and empty texts have no candidates, a null ``path`` matches no category, and null IDs are passed through.
    Candidates from duplicate rows are deduplicated. Texts are never truncated.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    path = (lit(None) if path is None else path).cast("string").alias("path")
    # Splitting yields the gaps between matches. Keep only each gap's length and the context at either end.
    gaps = transform(
        split("text", _CANDIDATE_PATTERN),
        lambda gap: struct(
            F.length(gap).alias("length"),
            substring_index(F.left(gap, lit(_CONTEXT_CHARS)), "\n", 1).alias("head"),
            substring_index(F.right(gap, lit(_CONTEXT_CHARS)), "\n", -1).alias("tail"),
        ),
    )
    split_df = docs.select("doc_id", path, "text").filter(
        col("text").rlike(_CANDIDATE_PATTERN)
    )
    split_df = split_df.withColumns(
        {"gap": gaps, "match": regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)}
    )
    segments = arrays_zip(
        "gap", "match", F.slice("gap", 2, size("match")).alias("next")
    )
    text_hash = xxhash64("text").alias("version")
    matches_df = split_df.select(
        "doc_id", "path", text_hash, posexplode(segments).alias("no", "piece")
    )
    matches_df = (
        matches_df.select("doc_id", "path", "version", "no", "piece.*")
        .dropna(subset="match")
        .distinct()
    )

    doc_window = Window.partitionBy("doc_id", "path", "version").orderBy("no")
    end_offset = F.sum(col("gap.length") + F.length("match")).over(doc_window)
    assignment_prefix = regexp_extract("match", f"^{_ASSIGNMENT_PATTERN}", 0)
    value = substr("match", F.length(assignment_prefix) + 1)
    return matches_df.select(
        "doc_id",
        "path",
        (end_offset - F.length(value) + 1).alias("start"),
        value.alias("value"),
        concat("gap.tail", assignment_prefix).alias("before"),
        col("next.head").alias("after"),
    )


def candidate_features(dictionary: Sequence[str] = DICTIONARY) -> list[Column]:
    """Build feature columns for a candidate's length, character transitions, dictionary coverage, path and context."""
    value, before, after, path = (
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))
    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "length": length,
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "symbols": match_rate("[^A-Za-z0-9]"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        **{
            f"{category}_path": lower(path).rlike(pattern)
            for category, pattern in PATH_PATTERNS.items()
        },
        "assigned": before.rlike(f"{_ASSIGNMENT_PATTERN}$"),
        "in_link": before.rlike(r"://[^\s/:@]*:$") & after.startswith("@"),
        "credential_before": lower(before).rlike(CREDENTIAL_WORDS),
        "lookalike_nearest": lower(before).rlike(
            f"(?:{NON_SECRET_WORDS})(?!.*(?:{CREDENTIAL_WORDS}))"
        ),
        "lookalike_after": lower(after).rlike(NON_SECRET_WORDS),
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]


def fit_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = 50_000,
    trees: int = 20,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on ``findings``: :func:`find_candidates` rows with an ``is_secret`` label.

    At most ``max_examples`` distinct findings are used, sampled by hash. Unlabelled rows are ignored. Without
    any labelled rows no candidate can be ruled out, so the forest gives every candidate a score of 1.
    """
    labelled_df = (
        findings.select("value", "before", "after", "path", "is_secret")
        .dropna(subset="is_secret")
        .distinct()
    )
    sample_df = labelled_df.orderBy(xxhash64(*labelled_df.columns)).limit(max_examples)
    label = col("is_secret").cast("int").alias("label")
    train_df = materialize(sample_df.select(label, *candidate_features(dictionary)))
    if train_df.isEmpty():
        return SecretForest(["1D"], dictionary)
    assembled_df = VectorAssembler(
        inputCols=train_df.columns[1:], outputCol="features"
    ).transform(train_df)
    model_path = new_scratch_path(findings.sparkSession, "forest")
    RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
    ).fit(assembled_df).save(model_path)
    nodes_by_tree = defaultdict(dict)
    for tree_id, node in (
        findings.sparkSession.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData")
        .collect()
    ):
        nodes_by_tree[tree_id][node.id] = node
    tree_exprs = [
        _tree_to_sql(nodes_by_tree[tree_id], 0, train_df.columns[1:])
        for tree_id in sorted(nodes_by_tree)
    ]
    return SecretForest(tree_exprs, dictionary, model_path)


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: Column | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every :func:`find_candidates` row, and set ``is_secret`` where ``score`` is at least ``threshold``.

    To avoid leaking secrets, the output includes only the span (``start``, ``length``) and a short ``preview``.
    """
    return forest.score(find_candidates(docs, path)).select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        expr(f"left(value, least({_UNMASKED_CHARS}, length(value) div 4))").alias(
            "preview"
        ),
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )


def _tree_to_sql(
    tree: dict[int, Row], node_id: int, feature_names: Sequence[str]
) -> str:
    node = tree[node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)!r}D"
    left, right = (
        _tree_to_sql(tree, child, feature_names)
        for child in (node.leftChild, node.rightChild)
    )
    condition = f"{feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    return f"CASE WHEN {condition} THEN {left} ELSE {right} END"
