"""Append-only updates. A patch holds the replacement rows for a set of keys, plus one marker row per key.

A marker without replacement rows is a tombstone that deletes the key. If several patches contain the same
key, the one with the highest ``_part`` takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from goose_egg.operators.skew import join_lookup

PART_COLUMN = "_part"
# True for key marker rows, null for data rows.
IS_KEY_COLUMN = "_is_key"


def build_patch(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Build a patch that replaces the data for ``keys`` with ``rows``. The keys must be distinct."""
    return rows.unionByName(
        keys.withColumn(IS_KEY_COLUMN, lit(True)), allowMissingColumns=True
    )


def get_patched_keys(
    patches: DataFrame, key: Sequence[str], *, several: bool
) -> DataFrame:
    """Return the distinct patched keys. Set ``several`` if the input holds more than one patch."""
    patched_keys = patches.filter(IS_KEY_COLUMN).select(*key)
    return patched_keys.distinct() if several else patched_keys


def get_latest_rows(
    patches: DataFrame, key: Sequence[str], *, several: bool
) -> DataFrame:
    """Return the data rows from each key's latest patch. Set ``several`` if the input holds more than one patch."""
    data_rows = patches.filter(col(IS_KEY_COLUMN).isNull())
    if not several:
        return data_rows
    latest_parts = (
        patches.filter(IS_KEY_COLUMN)
        .groupBy(*key)
        .agg(F.max(PART_COLUMN).alias(PART_COLUMN))
    )
    return join_lookup(data_rows, latest_parts, [*key, PART_COLUMN], "left_semi")
