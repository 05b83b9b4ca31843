"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    length,
    sha2,
    size,
)

from goose_egg.llm import (
    boilerplate,
    decontamination,
    extraction,
    languages,
    mixing,
    negatives,
    pseudonyms,
    quality,
    secrets,
    spelling,
    toxicity,
)
from goose_egg.llm.archives import WarcArchive, resolve_revisits
from goose_egg.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from goose_egg.llm.starter_findings import generate_synthetic_findings
from goose_egg.llm.tables import (
    has_table,
    held_out,
    is_anchor,
    read_documents,
    read_table,
)
from goose_egg.session import repartition_if_small, new_scratch_path, scratch_table

# Spark config that holds the pseudonymization key, and the fallback key for demo runs.
PSEUDONYM_KEY_SETTING = "spark.gooseEgg.pseudonyms.secret"
DEMO_KEY = "trial key, not for real data"

# Weights assigned round-robin to sources sorted by name.
WEIGHT_CYCLE = (1, 2, 3)
# Shorter words have too many neighbours at edit distance 1 to distinguish misspellings from distinct words.
MIN_WORD_LENGTH = 6


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using an 85% Jaccard similarity threshold on three-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and most toxic clause."""
    scored_df = toxicity.score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id", held_out(), "score", predicted, "n_clauses", "worst_clause"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every candidate secret, training on the ``findings`` table if present or else on synthetic findings."""
    has_findings = has_table(spark, data_dir, "findings")
    forest = secrets.fit_forest(
        read_table(spark, data_dir, "findings")
        if has_findings
        else generate_synthetic_findings(spark)
    )
    return secrets.scan_secrets(
        read_documents(spark, data_dir), forest, path=col("source")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each record's payload size and digest."""
    archive = WarcArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"), captured_at=datetime.now(UTC))
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "digest_read": sha2("payload", 256),
    }
    records_df = scratch_table(
        archive.records().withColumns(payload_stats).drop("payload", "url")
    )
    return resolve_revisits(records_df, *payload_stats).selectExpr(
        "page_id",
        "payload_bytes",
        "digest_read AS payload_digest",
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and removed-line counts, and its ``kept`` flag."""
    return quality.clean_lines(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_chars",
        ),
    )


def cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that pass the quality filters, with failing lines removed."""
    return (
        quality.clean_lines(read_documents(spark, data_dir))
        .filter("kept")
        .selectExpr("doc_id", "clean_text AS text")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned_df = boilerplate.remove_boilerplate(
        read_documents(spark, data_dir), host=col("source")
    )
    return cleaned_df.select("doc.doc_id", "text", "n_lines", "n_dropped")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of the item's words."""
    return decontamination.flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language (``lang_pred``) and flag low-margin predictions as ``rejected``."""
    dictionaries = languages.fit_dictionaries(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )
    return languages.identify_languages(
        read_documents(spark, data_dir), dictionaries
    ).select(
        "doc_id",
        held_out(),
        col("best_lang").alias("lang_pred"),
        "score",
        (col("lang") == languages.UNDETERMINED).alias("rejected"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a corpus-sized mix, at most three epochs per source."""
    docs = read_documents(spark, data_dir)
    plan_df = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms. Set :data:`PSEUDONYM_KEY_SETTING` for real data."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    pseudonymized_df = pseudonyms.pseudonymize(read_documents(spark, data_dir), key)
    pii_kinds = array_join(array_sort(array_distinct("replaced.kind")), ",")
    return pseudonymized_df.select(
        "doc_id", "text", size("replaced").alias("n_replaced"), pii_kinds.alias("kinds")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as one line of ``text``, without menus, ads, comments or other boilerplate."""
    articles_df = extraction.extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    text = array_join("blocks", " ")
    return articles_df.select(
        "page_id",
        "url",
        text.alias("text"),
        length(text).cast("long").alias("n_chars"),
        "container",
        "score",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least six letters and five occurrences to the common ``form`` it may misspell."""
    words_df = spelling.split_words(read_documents(spark, data_dir), MIN_WORD_LENGTH)
    return spelling.group_variants(spelling.count_words(words_df, MIN_WORD_LENGTH))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets, using 1% of the vectors as anchors."""
    return negatives.mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), is_anchor()
    )
