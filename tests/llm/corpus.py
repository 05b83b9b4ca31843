"""Helpers for building and querying small synthetic corpora."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score kept size key weight copies epoch site doc lines boilerplate component_id n_shingles hub tile path "
    "value start payload digest item_id distance target toxic margin no word count n_words replaced identity lot "
    "page article blocks container n form root cell length other vector version is_anchor windows shard rank"
).split()


def make_words(seed, count):
    """Generate ``count`` random words. Different seeds share no word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfgjklmnpqrtvwxz", k=6)) for _ in range(count)]


def make_sentence(seed, count=12):
    return " ".join(make_words(seed, count)) + "."


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, rows, partitions=3):
    """Build a documents DataFrame from strings or dicts, adding default sequential IDs and conflicting columns."""
    rows = [
        {"doc_id": index, **(row if isinstance(row, dict) else {"text": row})}
        for index, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)).repartition(
            partitions
        )
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def run_sql(data_dir, query):
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                connection.read_parquet(str(path)).create_view(table)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
