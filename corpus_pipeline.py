"""Five-stage pipeline from raw documents to a training mix. Each stage's output is written as Parquet.

Each stage takes the session, the previous stage's output, and the corpus table directory.
All but the last preserve the input columns, regardless of their names. Empty input produces
empty output. See the operators' docstrings for more on edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from goose_egg.llm import (
    boilerplate,
    decontamination,
    mixing,
    near_duplicates,
    toxicity,
)
from goose_egg.llm.queries import WEIGHT_CYCLE, train_toxicity_model
from goose_egg.llm.tables import read_table
from goose_egg.llm.text import WORD
from goose_egg.session import repartition_if_small, new_scratch_path, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Null and empty texts are kept, as are non-toxic duplicate rows. Long texts are not truncated.
    """
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``.

    Boilerplate-only documents are dropped. Texts that were already null or empty are kept, as are duplicate rows.
    Exact and near duplicates of a page count once, so their text is not removed before the next stage deduplicates them.
    Long texts are not truncated, and a line exactly at the ratio threshold is kept.
    """
    cleaned_df = boilerplate.remove_boilerplate(
        docs, host=col("source"), copies_once=True
    )
    filtered_df = cleaned_df.filter((col("n_dropped") == 0) | col("text").rlike(WORD))
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return filtered_df.select(
        *(
            updated_columns.get(name, col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, based on five-word shingles.

    Texts without words and rows without an id are always kept. Rows with the same id and text are deduplicated.
    Long texts are not truncated, and documents are linked at a similarity of 80% or more.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item of any length, within its maximum edit distance (inclusive).

    Null and empty texts are kept, as are uncontaminated duplicate rows. Long texts are not truncated.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row for each time a document is sampled, numbered by ``epoch``.

    Texts without words are excluded. Long texts are counted in full and never partially sampled.
    Duplicate rows tied at a source's cutoff are sampled as long as they fit its target. Rows do not need an id.
    """
    return mixing.mix_documents(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is kept under its name in the session's scratch directory. Its temporary tables are dropped.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with temporary_tables(spark):
            stage(spark, repartition_if_small(docs), sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
