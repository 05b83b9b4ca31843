"""Stateful streaming queries that consume only the feed and use Spark's state store.

State is never evicted, so for a long-running feed use the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``), which stores it off-heap.
"""

from pyspark.sql import DataFrame

from goose_egg.operators import feed
from goose_egg.operators.board import Scorer, with_picks
from goose_egg.operators.predictions import with_forecast
from goose_egg.operators.skew import deduplicate_stream
from goose_egg.schemas import GAME_KEY
from goose_egg.session import materialize
from goose_egg.sources.tables import MicroBatch, Table
from goose_egg.sources.warehouse import Warehouse
from goose_egg.streaming.runner import empty_batch_like, run_stream

PICKS = "picks"
SETTLEMENT = "settlement"
FETCH_ACTIVITY = "fetch_activity"


def publish_picks(
    warehouse: Warehouse,
    updates: DataFrame,
    snapshot: DataFrame,
    scorer: Scorer,
    every: str | None = None,
) -> DataFrame:
    """Write one pick per matchup when it first appears in the feed, and return all picks."""
    picks_table = warehouse.table(PICKS)
    matchups_df = deduplicate_stream(updates.select(*GAME_KEY))

    def compute_picks(new_matchups_df: DataFrame) -> DataFrame:
        return with_picks(with_forecast(new_matchups_df, snapshot), scorer)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> list[Table]:
        # The batch is read more than once, so materialize it to query the state store only once.
        batch_df = materialize(batch_df)
        picks_table.patch(compute_picks(batch_df), batch_df, batch)
        return [picks_table]

    picks_table.create_like(compute_picks(empty_batch_like(warehouse, matchups_df)))
    run_stream(warehouse, "picks", matchups_df, process_batch, every=every)
    return picks_table.read()


def track_settlement(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert each game's :func:`~goose_egg.operators.feed.game_settlement` and return all settlement rows."""
    settlement_table = warehouse.table(SETTLEMENT)
    settlement_df = feed.game_settlement(updates)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> list[Table]:
        batch_df = materialize(batch_df)
        settlement_table.patch(batch_df, batch_df.select("game_id"), batch)
        return [settlement_table]

    settlement_table.create_like(empty_batch_like(warehouse, settlement_df))
    run_stream(warehouse, "settlement", settlement_df, process_batch, "update", every)
    return settlement_table.read()


def track_activity(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain and return the :func:`~goose_egg.operators.feed.hourly_activity` table, which has 24 rows per day."""
    activity_table = warehouse.table(FETCH_ACTIVITY)
    hourly_df = feed.hourly_activity(updates)
    activity_table.create_like(empty_batch_like(warehouse, hourly_df))
    run_stream(
        warehouse,
        "activity",
        hourly_df,
        lambda batch_df, _: activity_table.replace(batch_df),
        "complete",
        every,
    )
    return activity_table.read()
