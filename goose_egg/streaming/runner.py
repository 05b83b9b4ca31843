"""Run streaming queries that write to a warehouse.

No stream here uses a watermark, because corrections must be applied however late they arrive.
Checkpoints are stored in the warehouse, so rerunning a stream resumes it, and tables detect batches
that are replayed after a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from goose_egg.plans.upkeep import compact_if_needed
from goose_egg.session import temporary_tables
from goose_egg.sources.tables import MicroBatch, Table
from goose_egg.sources.warehouse import Warehouse


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], list[Table] | object],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream_df``, dropping its scratch tables after each batch.

    If ``process_batch`` returns a list of the tables it patches, they are compacted between batches as needed,
    which keeps the number of parts bounded in a long-running stream.

    Returns once all available files are processed. If ``every`` is set to a trigger interval (such as
    "1 minute"), the query keeps polling for new files until it is stopped.
    """
    empty_df = empty_batch_like(warehouse, stream_df)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream disables adaptive query execution in its own session, which also disables
        # skew handling. The union rebinds the batch to the caller's session.
        with temporary_tables(warehouse.spark):
            patched_tables = process_batch(
                empty_df.union(batch_df), MicroBatch(name, batch_id)
            )
            if isinstance(patched_tables, list):
                compact_if_needed(warehouse, patched_tables)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start(checkpointLocation=warehouse.checkpoint(name)).awaitTermination()


def empty_batch_like(warehouse: Warehouse, stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of ``stream_df``, for deriving output table schemas."""
    return warehouse.spark.createDataFrame([], stream_df.schema).limit(0)
