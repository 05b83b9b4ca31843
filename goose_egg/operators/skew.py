"""Skew-aware join, sort, repeat and deduplication for tables dominated by one key or one duplicated row."""

import threading
from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from goose_egg.session import (
    fits_broadcast,
    estimate_partition_count,
    get_shuffle_partitions,
)

# A key with more rows than this is considered hot and is split across tasks.
HOT_KEY_MIN_ROWS = 50_000
# Maximum number of hot keys tracked individually.
MAX_HOT_KEYS = 2_000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 100


class HotKeys:
    """Detect hot keys: the values of ``keys`` that occur in ``rows`` approximately ``hot_rows`` times or more.

    Hot keys only affect the execution strategy, never the result, so sampling is accurate enough.
    The sample is taken lazily, once, and can be reused by any number of joins on keys of the same types.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_MIN_ROWS
    ):
        self._rows = rows
        self._keys = keys
        self._hot_rows = hot_rows
        self._share = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / hot_rows)

    @property
    def found(self) -> bool:
        """Whether any key is hot."""
        return bool(self._hashes)

    @property
    def complete(self) -> bool:
        """Whether every hot key is tracked individually."""
        return len(self._hashes) <= MAX_HOT_KEYS

    @property
    def row_count(self) -> int:
        """Estimated row count across all keys; 0 if there are too few rows for any key to be hot."""
        return round(self._sampled.get(None, 0) / self._share)

    def listed(self, keys: Sequence[str]) -> Column:
        """Return a predicate for whether the ``keys`` columns match one of the top :data:`MAX_HOT_KEYS` hot keys."""
        return expr(
            f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, self._hashes[:MAX_HOT_KEYS]))})"
        )

    def pieces(self, keys: Sequence[str], num_partitions: int) -> Column:
        """Return the number of salt buckets for each key, up to ``num_partitions``.

        An untracked key has less than 1 / :data:`MAX_HOT_KEYS` of the rows, so it needs only a few buckets.
        """
        default_salt_count = (
            1
            if self.complete
            else min(2 + num_partitions // MAX_HOT_KEYS, num_partitions)
        )
        return when(self.listed(keys), num_partitions).otherwise(default_salt_count)

    @property
    def _hashes(self) -> list[int]:
        return [key_hash for key_hash in self._sampled if key_hash is not None]

    @cached_property
    def _sampled(self) -> dict[int | None, int]:
        """Sampled row counts by hot key hash, in descending order. The None entry is the total across all keys."""
        sample = self._rows.select(*self._keys).sample(self._share, seed=0)
        counts = (
            sample.select(xxhash64(*self._keys).alias("digest"))
            .rollup("digest")
            .count()
        )
        hot_counts = counts.filter(col("count") > self._hot_rows * self._share).orderBy(
            desc("count")
        )
        return dict(hot_counts.take(MAX_HOT_KEYS + 2))


class SharedHotKeys(HotKeys):
    """Thread-safe :class:`HotKeys` for concurrent steps: one thread takes the sample while the others block."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        super().__init__(rows, keys)
        self._sampling = threading.Lock()

    @cached_property
    def _sampled(self) -> dict[int | None, int]:
        with self._sampling:
            return super()._sampled


class PrecountedHotKeys(HotKeys):
    """:class:`HotKeys` built from pre-aggregated ``counts`` (one row per key), avoiding a scan of the source rows."""

    def __init__(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        count_col: str,
        hot_rows: int = HOT_KEY_MIN_ROWS,
    ):
        super().__init__(counts, keys, hot_rows)
        self._count, self._share = col(count_col), 1.0

    @cached_property
    def _sampled(self) -> dict[int | None, int]:
        """Row counts by hot key hash. All other keys are aggregated into one group, so only hot keys are shuffled."""
        key_hash = when(self._count > self._hot_rows, xxhash64(*self._keys)).alias(
            "digest"
        )
        counts = (
            self._rows.select(key_hash, self._count)
            .rollup("digest")
            .agg(F.sum(self._count).alias("count"))
        )
        hot_counts = counts.filter(
            "digest IS NOT NULL OR grouping(digest) = 1"
        ).orderBy(desc("count"))
        return dict(hot_counts.take(MAX_HOT_KEYS + 2))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    *,
    resize: bool = False,
) -> DataFrame:
    """Run a skew-tolerant ``rows.join(lookup, keys, how)`` against a ``lookup`` with one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise the join is salted: lookup rows for
    hot keys are replicated, and each task sends its rows for such a key to one of the replicas.
    The salt comes from the task's partition ID, so it is deterministic on retry regardless of row order.
    Adaptive query execution alone is not enough: it detects skew by compressed size, and duplicate rows
    compress to almost nothing. A salted join's partition count scales with the row count. With ``resize``
    this also applies when there are no hot keys, which suits input not yet partitioned by the join keys.

    ``hot`` may be computed from a DataFrame with the same keys that is cheaper to sample. The join keys must
    have the same types on both sides, and ``how`` must not keep unmatched lookup rows.
    """
    keys = list(keys)
    hot = hot or HotKeys(rows, keys)
    if fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    num_partitions = estimate_partition_count(rows.sparkSession, hot.row_count)
    if not (
        hot.found
        or resize
        and num_partitions > get_shuffle_partitions(rows.sparkSession)
    ):
        return rows.join(lookup, keys, how)
    salt_count = hot.pieces(keys, num_partitions) if hot.found else lit(1)

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        """Assign a key's salt buckets to consecutive partitions. Hashing the salt could cause collisions."""
        partition_id = pmod(
            F.hash(*keys).cast("long") + col("_salt"), num_partitions
        ).cast("int")
        salted = (
            df.withColumn("_salt", salt).withColumn("_slot", partition_id).drop("_salt")
        )
        return salted.repartitionById(num_partitions, "_slot")

    salted_lookup = repartition_with_salt(
        lookup, explode(sequence(lit(0), salt_count - 1))
    )
    return (
        repartition_with_salt(rows, spark_partition_id() % salt_count)
        .join(salted_lookup, [*keys, "_slot"], how)
        .drop("_slot")
    )


def sort_skewed(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort like ``rows.orderBy(*order_by)``, but allow rows with equal sort keys to span multiple partitions."""
    return (
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, piece: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 1 in ``index_col``.

    A row with more than ``piece`` copies is first split into chunks that are distributed across tasks.
    """
    columns = [name for name in df.columns if name != count_col]
    num_copies = col(count_col)
    chunk_start = col("_first")
    single_chunk = df.filter(num_copies <= piece).withColumn(
        "_first", lit(1).cast("long")
    )
    multi_chunk = df.filter(num_copies > piece).withColumn(
        "_first", explode(sequence(lit(1), num_copies, lit(piece)))
    )
    chunks = single_chunk.unionByName(
        multi_chunk.repartition(
            get_shuffle_partitions(df.sparkSession), *columns, chunk_start
        )
    )
    return chunks.select(
        *columns,
        explode(
            sequence(chunk_start, least(chunk_start + (piece - 1), num_copies))
        ).alias(index_col),
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Run ``stream.dropDuplicates()`` with a map-side deduplication pass before the shuffle.

    Spark skips that pass for streaming queries, which would send every duplicate of a hot row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
