"""Spark session setup, shared scratch storage, and helpers for task sizing and concurrent jobs."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from goose_egg.sources import files

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default minimum split size for a scan task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Spark sizes tasks by compressed bytes, but a game row grows about 30x once it is sorted or hashed.
SMALL_TASK_BYTES = 16 * 1024 * 1024
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Maximum rows per task. Shuffles of known size use more partitions than the session default to stay within it.
TASK_ROWS_SETTING = "spark.gooseEgg.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Per session: the reference count of open small_tasks blocks, and the original settings to restore.
_task_size_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_TASK_SIZE_LOCK = threading.Lock()

# Directories written within the innermost temporary_tables block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single home team can account for a third of all games, so always split skewed join partitions.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark averages block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("goose-egg").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then falls back to a temporary directory, which is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="goose-egg-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        shared_dir = f"file:{temp_dir}"
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, prefixed with ``purpose``."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back.

    Unlike :func:`materialize`, this allows column pruning and gives the join planner the table's actual size.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    _temporary_folders.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete each :func:`scratch_table` written within the block, and nothing else.

    This includes tables written by its :func:`run_concurrently` steps, but not by other threads. Any
    result derived from these tables must be written elsewhere before the block exits.
    """
    table_paths = []
    token = _temporary_folders.set(table_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in table_paths:
            files.delete_dir(spark, path)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap scan and coalesced shuffle partitions at :data:`SMALL_TASK_BYTES`, for steps that buffer rows in memory.

    This lowers two session-wide settings until the last open block in any thread exits.
    """
    with _TASK_SIZE_LOCK:
        ref_count, original_settings = _task_size_overrides.get(spark) or (
            0,
            _lower_task_sizes(spark),
        )
        _task_size_overrides[spark] = ref_count + 1, original_settings
    try:
        yield
    finally:
        with _TASK_SIZE_LOCK:
            ref_count, original_settings = _task_size_overrides.pop(spark)
            if ref_count > 1:
                _task_size_overrides[spark] = ref_count - 1, original_settings
            else:
                _restore_settings(spark, original_settings)


@contextmanager
def smaller_scans(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`small_tasks`, and further cap scan partitions at half of :data:`SMALL_TASK_BYTES`."""
    key = "spark.sql.files.maxPartitionBytes"
    max_bytes = SMALL_TASK_BYTES // 2
    with small_tasks(spark):
        with _TASK_SIZE_LOCK:
            if spark._jconf.filesMaxPartitionBytes() > max_bytes:
                _, original_settings = _task_size_overrides[spark]
                original_settings.setdefault(key, spark.conf.get(key, None))
                spark.conf.set(key, str(max_bytes))
        yield


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a conservative estimate after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(
    rows: DataFrame, batch_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a table whose scan would leave most cores idle. Larger tables are never shuffled.

    For a stream, pass a batch read of the same files as ``batch_df`` to estimate the size.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(rows if batch_df is None else batch_df)
        < num_cores * _MIN_SPLIT_BYTES / 2
    )
    return rows.repartition(num_cores) if is_small else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, for shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per task for a shuffle of known size."""
    return max(int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))), 1)


def estimate_partition_count(spark: SparkSession, count: int) -> int:
    """Return :func:`get_shuffle_partitions`, increased if ``count`` rows would exceed the per-task row limit."""
    return max(
        get_shuffle_partitions(spark), math.ceil(count / get_max_task_rows(spark))
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], at_once: int = 4
) -> list[T]:
    """Run independent steps on up to ``at_once`` threads and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def _lower_task_sizes(spark: SparkSession) -> dict[str, str | None]:
    """Cap the task size settings and return the original values of those changed (None if unset)."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    keys_to_lower = [
        key
        for key in _TASK_SIZE_SETTINGS
        if parse_bytes(spark.conf.get(key)) > SMALL_TASK_BYTES
    ]
    original_settings = {key: spark.conf.get(key, None) for key in keys_to_lower}
    for key in keys_to_lower:
        spark.conf.set(key, str(SMALL_TASK_BYTES))
    return original_settings


def _restore_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
