"""Readers for the corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

==========  ===========================================================
documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality, toxic: 0/1 labels for a subset of documents
benchmark   item_id, text: evaluation items that must not be trained on
pages       page_id, url, html: raw web pages
findings    value, before, after, path, is_secret; optional table
embeddings  vec_id, embedding, label: vectors and their class labels
==========  ===========================================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from goose_egg.session import repartition_if_small
from goose_egg.sources import files


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in the corpus."""
    return files.exists(spark, f"{data_dir}/{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for the scan to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """Flag the holdout set: a deterministic 25% of ``doc_id`` values excluded from all training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False)).alias(
        "held_out"
    )


def is_anchor() -> Column:
    """Flag the 1% of ``vec_id`` values used as anchors for negative mining."""
    return col("vec_id") % 100 == 0
