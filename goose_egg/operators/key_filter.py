"""Semi and anti joins that filter a large table by a set of keys without shuffling the whole table.

Keys small enough to broadcast are joined directly. Otherwise, two filters are applied during the scan, and only
rows that pass both reach the join:

- a filter on the keys' dates, or on the range of their first column, which also prunes partitions and files;
- a size-bounded Bloom filter, built with an aggregate and distributed to tasks as a scalar subquery.

Neither filter has false negatives, so join results are exact even if the Bloom filter is saturated.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    lit,
    sort_array,
    struct,
)

from goose_egg.operators.games import is_on_days
from goose_egg.operators.skew import join_lookup
from goose_egg.session import estimate_size_bytes, fits_broadcast

# Sized for a false positive rate of about 0.5%. The filter is capped at 16 MB.
BITS_PER_KEY = 16
MAX_WORDS = 1 << 21

# Each key sets four bits in one 64-bit word. The hash bits at these offsets select them; the low bits select the word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class KeyBloomFilter:
    """Filter rows by distinct, non-null ``keys``. Key column names and types must match those of the filtered rows."""

    def __init__(self, keys: DataFrame):
        self._keys, self._columns = keys, keys.columns

    @property
    def is_empty(self) -> bool:
        """Whether there are no keys."""
        return not self._summary["count"]

    def near(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows using only the dates or min/max range of the first key column."""
        return rows.filter(self._is_near(rows))

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return matching rows, possibly with false positives. Rows are never shuffled, which suits large payloads."""
        if fits_broadcast(self._keys):
            return (
                self.near(rows)
                .join(self._keys, self._columns, "left_semi")
                .select(*rows.columns)
            )
        return rows.filter(self.passes(rows))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key (semi join)."""
        if fits_broadcast(self._keys):
            return self.likely(rows)
        return join_lookup(
            self.likely(rows), self._keys, self._columns, "left_semi"
        ).select(*rows.columns)

    def drop(self, rows: DataFrame, *, set_aside: bool = False) -> DataFrame:
        """Return the rows that match no key (anti join). No filter is built if Spark knows ``rows`` is empty.

        Use ``set_aside`` for rows that have already passed the filters, to join them without filtering again.
        """
        if fits_broadcast(self._keys) or not estimate_size_bytes(rows):
            return rows.join(self._keys, self._columns, "left_anti").select(
                *rows.columns
            )
        if set_aside:
            return join_lookup(rows, self._keys, self._columns, "left_anti").select(
                *rows.columns
            )
        might_match = self.passes(rows)
        false_positives = join_lookup(
            rows.filter(might_match), self._keys, self._columns, "left_anti"
        )
        return rows.filter(~might_match.eqNullSafe(True)).unionByName(false_positives)

    def passes(self, rows: DataFrame) -> Column:
        """Combine both filters into one predicate on ``rows``, for callers that do their own join."""
        return self._is_near(rows) & self._in_bloom_filter()

    def _is_near(self, rows: DataFrame) -> Column:
        if self._columns[0] == "game_date":
            return is_on_days(rows, self._summary["span"])
        return col(self._columns[0]).between(*map(lit, self._summary["span"]))

    def _in_bloom_filter(self) -> Column:
        num_words = min(
            1 << (self._summary["count"] * BITS_PER_KEY // 64).bit_length(), MAX_WORDS
        )
        hash_sql = f"xxhash64({', '.join(self._columns)})"
        word_index = expr(f"int({hash_sql} & {num_words - 1})").alias("word")
        bit_mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
                for shift in _HASH_BIT_OFFSETS
            )
        )
        zero_words = self._keys.sparkSession.range(
            num_words, numPartitions=1
        ).selectExpr("int(id)", "0L")
        word_masks = self._keys.select(word_index, bit_mask.alias("bits")).union(
            zero_words
        )
        merged_words = word_masks.groupBy("word").agg(bit_or("bits").alias("bits"))
        bitset = merged_words.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"]
        ).scalar()
        return bit_mask.bitwiseAND(bitwise_not(get(bitset, word_index))) == 0

    @cached_property
    def _summary(self) -> Row:
        """The key ``count`` and the first column's ``span``: its min/max, or its dates (few enough to collect)."""
        first_column = self._columns[0]
        span = (
            collect_set(first_column)
            if first_column == "game_date"
            else array(F.min(first_column), F.max(first_column))
        )
        return self._keys.agg(count("*").alias("count"), span.alias("span")).first()
