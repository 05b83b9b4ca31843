"""Physical layout of a table's Parquet files, using Spark's native partitioning and bucketing.

Each write creates one directory, whose name is a partition value that identifies the write::

    data/_part=00000001-5f0c.../_month=202504/part-00000-..._00003.c000.snappy.parquet
    data/_part=00000002-9ab2.../_month=202508/...

Filters on the month therefore benefit from partition pruning. A bucketed base is registered in the session
catalog as an external table, which lets Spark join two such tables without a shuffle.
"""

import math
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, substring_index, when
from pyspark.sql.types import StructType

from goose_egg.functions.dates import year_month_key
from goose_egg.operators.patches import IS_KEY_COLUMN, PART_COLUMN
from goose_egg.operators.skew import HOT_KEY_MIN_ROWS, HotKeys
from goose_egg.schemas import MONTH_PARTITION_COLUMN
from goose_egg.session import get_shuffle_partitions, small_tasks, smaller_scans
from goose_egg.sources import files

# Fixed bucket count for every new base. If unset, the count is derived from the size of the base.
BUCKETS_SETTING = "spark.gooseEgg.buckets"
# One task joins a whole bucket, so limiting rows per bucket bounds its input size and memory use.
BUCKET_ROWS_SETTING = "spark.gooseEgg.bucketRows"
DEFAULT_BUCKET_ROWS = 500_000
# With more buckets, team names repeat less within a file, so dictionary encoding and Snappy save little.
_BUCKET_CODEC = "zstd"
# No date maps to this month, so its partition can stage the rows that still need to be merged.
_SENTINEL_MONTH = 0

# Keeps a thread from reading a table that another has registered but whose partitions are not yet recovered.
_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class Layout:
    """A file layout sorted by ``order_by``, and partitioned by the month of ``game_date`` if ``by_month``.

    With ``bucket_by``, the base is also hashed on those columns into ``buckets``. Patches are too small to bucket.
    """

    order_by: Sequence[str] = ()
    by_month: bool = False
    bucket_by: Sequence[str] = ()
    buckets: int = 0

    def for_base(self, rows: DataFrame, expected_rows: int | None = None) -> "Layout":
        """Return this layout with a bucket count for a new base, or the default layout if columns are missing.

        Bases with the same ``expected_rows`` get the same bucket count. Without that estimate, the rows are counted.
        """
        if not {*self.order_by, *self.bucket_by} <= set(rows.columns):
            return Layout()
        num_buckets = _choose_bucket_count(rows, expected_rows) if self.bucket_by else 0
        return Layout(self.order_by, self.by_month, self.bucket_by, num_buckets)

    def write(
        self,
        rows: DataFrame,
        path: str,
        part_number: int,
        *,
        is_base: bool,
        even: bool = False,
    ) -> tuple[str, int]:
        """Write a base or a patch to a new subdirectory of ``path``. Return it with the observed row count.

        Set ``even`` if the rows have no hot key. Each bucket is then written by a single task.
        """
        subdir = f"data/{PART_COLUMN}={part_number:08d}-{uuid.uuid4().hex}"
        output_dir = f"{path}/{subdir}"
        observation = Observation()
        is_bucketed = is_base and self.buckets
        partition_columns = [MONTH_PARTITION_COLUMN] if self.by_month else []
        rows = (
            rows.withColumn(MONTH_PARTITION_COLUMN, year_month_key("game_date"))
            if self.by_month
            else rows
        )
        if is_bucketed and even:
            # Spark skips this shuffle if the rows are already partitioned by bucket.
            rows = rows.repartition(self.buckets, *self.bucket_by)
        elif is_bucketed or self.by_month and not is_base:
            # Rebalance to avoid many small files per task. A skewed month or bucket is still split across tasks.
            bucket_id = (
                pmod(F.hash(*self.bucket_by), self.buckets) if is_bucketed else lit(0)
            )
            rows = (
                rows.withColumn("_bucket", bucket_id)
                .hint("rebalance", *partition_columns, "_bucket")
                .drop("_bucket")
            )
        rows = rows.observe(
            observation,
            count_if(lit(True) if is_base else col(IS_KEY_COLUMN).isNull()).alias(
                "rows"
            ),
        )
        if is_bucketed:
            writer = (
                rows.write.partitionBy(*partition_columns)
                .bucketBy(self.buckets, *self.bucket_by)
                .sortBy(*self.order_by)
            )
            writer = writer.option("compression", _BUCKET_CODEC)
            writer.saveAsTable(
                _get_catalog_table_name(output_dir),
                "parquet",
                path=files.qualify_path(rows.sparkSession, output_dir),
            )
        elif self.order_by:
            with small_tasks(rows.sparkSession):
                rows.sortWithinPartitions(
                    *partition_columns, *self.order_by
                ).write.partitionBy(*partition_columns).parquet(output_dir)
        else:
            rows.write.partitionBy(*partition_columns).parquet(output_dir)
        return subdir, observation.get.get("rows", 0)

    def write_merged(
        self,
        rows: DataFrame,
        needs_merge: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        path: str,
        part_number: int,
    ) -> tuple[str, int]:
        """:meth:`write` an unbucketed base by month, passing the rows that match ``needs_merge`` through ``merge_fn``.

        Two filters would scan ``rows`` twice, so the write itself routes the matching rows to a staging partition.
        """
        spark = rows.sparkSession
        subdir = f"data/{PART_COLUMN}={part_number:08d}-{uuid.uuid4().hex}"
        output_dir = f"{path}/{subdir}"
        month = year_month_key("game_date")

        def append_rows(df: DataFrame) -> int:
            observation = Observation()
            observed_df = df.observe(
                observation,
                count_if(
                    ~col(MONTH_PARTITION_COLUMN).eqNullSafe(_SENTINEL_MONTH)
                ).alias("rows"),
            )
            observed_df.sortWithinPartitions(
                MONTH_PARTITION_COLUMN, *self.order_by
            ).write.mode("append").partitionBy(MONTH_PARTITION_COLUMN).parquet(
                output_dir
            )
            return observation.get.get("rows", 0)

        # These rows are unfiltered, so each task sorts everything it scans.
        with smaller_scans(spark):
            row_count = append_rows(
                rows.withColumn(
                    MONTH_PARTITION_COLUMN,
                    when(needs_merge, _SENTINEL_MONTH).otherwise(month),
                )
            )
        staging_dir = f"{output_dir}/{MONTH_PARTITION_COLUMN}={_SENTINEL_MONTH}"
        staged_df = (
            spark.read.schema(rows.schema).parquet(staging_dir)
            if files.exists(spark, staging_dir)
            else rows.limit(0)
        )
        with small_tasks(spark):
            row_count += append_rows(
                merge_fn(staged_df).withColumn(MONTH_PARTITION_COLUMN, month)
            )
        files.delete_dir(spark, staging_dir)
        return subdir, row_count

    def scan(
        self,
        spark: SparkSession,
        schema: StructType,
        directories: Sequence[str],
        *,
        is_base: bool,
    ) -> DataFrame:
        """Read ``directories`` in a single scan, adding ``_month`` and a ``_part`` that increases with each write."""
        read_schema = StructType(list(schema.fields))
        if self.by_month:
            read_schema.add(MONTH_PARTITION_COLUMN, "integer")
        if not directories or is_base and self.buckets:
            df = (
                self._bucketed(spark, read_schema, *directories)
                if directories
                else spark.createDataFrame([], read_schema).limit(0)
            )
            return df.withColumns(
                {IS_KEY_COLUMN: lit(None).cast("boolean"), PART_COLUMN: lit(0)}
            )
        reader = spark.read.schema(
            read_schema.add(IS_KEY_COLUMN, "boolean").add(PART_COLUMN, "string")
        )
        df = reader.option("basePath", directories[0].rsplit("/", 1)[0]).parquet(
            *directories
        )
        return df.withColumn(
            PART_COLUMN, substring_index(PART_COLUMN, "-", 1).cast("int")
        )

    def like_base(
        self, rows: DataFrame, max_row_count: int, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Repartition ``rows`` to match the base's buckets, unless a hot key would overload one task.

        ``max_row_count`` is an upper bound on the number of rows. Small inputs skip the skew check.
        """
        if (
            not self.buckets
            or max_row_count > HOT_KEY_MIN_ROWS
            and (hot_keys or HotKeys(rows, self.bucket_by)).found
        ):
            return rows
        return rows.repartition(self.buckets, *self.bucket_by)

    def _bucketed(
        self, spark: SparkSession, schema: StructType, directory: str
    ) -> DataFrame:
        """Read a bucketed base, re-registering it if needed because the catalog may be session-scoped."""
        table_name = _get_catalog_table_name(directory)
        with _CATALOG_LOCK:
            if not spark.catalog.tableExists(table_name):
                location = (
                    files.qualify_path(spark, directory)
                    .replace("\\", "\\\\")
                    .replace("'", "\\'")
                )
                spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({MONTH_PARTITION_COLUMN}) "
                    f"CLUSTERED BY ({', '.join(self.bucket_by)}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
                )
                spark.catalog.recoverPartitions(table_name)
        return spark.table(table_name)


def _choose_bucket_count(rows: DataFrame, expected_rows: int | None) -> int:
    """Return the configured bucket count, or derive one from the row count.

    Start at half the cores or shuffle partitions, whichever is fewer, and double until the rows fit, so that
    tables of a similar size get the same count.
    """
    spark = rows.sparkSession
    if configured_buckets := spark.conf.get(BUCKETS_SETTING, None):
        return int(configured_buckets)
    row_count = rows.count() if expected_rows is None else expected_rows
    max_bucket_rows = max(
        int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))), 1
    )
    num_buckets = math.ceil(
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)) / 2
    )
    while num_buckets * max_bucket_rows < row_count:
        num_buckets *= 2
    return num_buckets


def _get_catalog_table_name(directory: str) -> str:
    return f"goose_egg_{uuid.uuid5(uuid.NAMESPACE_URL, directory).hex}"
