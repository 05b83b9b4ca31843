"""Incrementally update the history table and its derived tables from a stream.

The history table serves as the stream's state. Each micro-batch upserts only the game keys it contains.
Each materialized *view* is then refreshed from those keys alone by an updater that returns its table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from goose_egg.operators import board, grading, merge, predictions, rates, records
from goose_egg.operators.key_filter import KeyBloomFilter
from goose_egg.plans import upkeep
from goose_egg.plans.history import merge_micro_batch, seed_history, initialize_history
from goose_egg.schemas import GAME_KEY
from goose_egg.session import fits_broadcast, run_concurrently, scratch_table
from goose_egg.sources.tables import Changes, MicroBatch, Table
from goose_egg.sources.warehouse import PICK_BOARD, Warehouse
from goose_egg.streaming import landing
from goose_egg.streaming.runner import empty_batch_like, run_stream

ViewUpdater = Callable[[Warehouse], Table]

LIVE_TEAM_RATES = upkeep.LIVE_TEAM_RATES
DAILY_RECORD = "daily_record"


def run_history_stream(
    warehouse: Warehouse,
    updates: DataFrame,
    views: Sequence[ViewUpdater] = (),
    initial: DataFrame | None = None,
    every: str | None = None,
) -> None:
    """Merge a stream of parsed fetches into the history and refresh each view after every batch.

    For each game key, the rows with the highest fetch ID replace all others, regardless of arrival
    order or batching. Fetches already merged by a batch job are skipped. If the history does not exist,
    it is seeded with the games in ``initial``.
    """
    initial = empty_batch_like(warehouse, updates) if initial is None else initial

    def refresh_tables() -> list[Table]:
        seed_history(warehouse, initial)
        return _update_views(warehouse, views)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> list[Table]:
        merge_micro_batch(warehouse, batch_df, batch, initial)
        return refresh_tables()

    # The tables must be populated even if no batch ever arrives.
    if every:
        refresh_tables()
    run_stream(warehouse, "history", updates, process_batch, every=every)
    refresh_tables()


def run_payload_streams(
    warehouse: Warehouse,
    scoreboards: DataFrame,
    pages: DataFrame,
    initial: DataFrame,
    views: Sequence[ViewUpdater] = (),
    every: str | None = None,
) -> None:
    """Update the history and its views from streams of raw scoreboards and pages.

    The history always equals ``initial`` upserted with the latest parsed fetch for each game key.
    A rejected retry retracts a game, so a key can fall back to an older fetch or to ``initial``,
    which therefore must not change. For the same reason, no other job may write to this history.
    """
    history = warehouse.history
    initial_df = merge.to_history_schema(initial)
    null_digest = lit(None).cast("long")

    def upsert_games(
        existing_df: DataFrame,
        parsed_df: DataFrame,
        latest_fetch_ids: DataFrame | None = None,
    ) -> DataFrame:
        return merge.upsert_streamed_games(
            existing_df, merge.to_history_schema(parsed_df), latest_fetch_ids
        ).withColumn(merge.DIGEST_COLUMN, null_digest)

    def bootstrap_history(games_table: Table) -> None:
        parsed_df = games_table.read()
        latest_part = list(games_table.current().parts)[-1]
        combined_df = initial_df.unionByName(
            merge.to_history_schema(parsed_df), allowMissingColumns=True
        )
        existing_df = (
            combined_df.limit(0)
            .unionByName(initial_df, allowMissingColumns=True)
            .withColumn(merge.DIGEST_COLUMN, null_digest)
        )
        latest_fetch_ids = merge.get_latest_fetch_ids(combined_df)
        upsert_parsed = partial(
            upsert_games, parsed_df=parsed_df, latest_fetch_ids=latest_fetch_ids
        )
        initialize_history(
            warehouse,
            existing_df,
            latest_fetch_ids.select(*GAME_KEY),
            upsert_parsed,
            follows=latest_part,
            recipe="",
        )

    def recompute_changed_games(changes: Changes) -> tuple[DataFrame, DataFrame]:
        changed_keys = scratch_table(
            predictions.distinct_matchups(changes.before().union(changes.after()))
        )
        return (
            upsert_games(
                KeyBloomFilter(changed_keys).keep(initial_df),
                changes.table.read(changed_keys),
            ),
            changed_keys,
        )

    def refresh_tables(games_table: Table) -> list[Table]:
        if not history.exists():
            bootstrap_history(games_table)
        elif not history.current().details["follows"]:
            raise ValueError(
                f"{history.path} is kept by another job, whose changes this stream would undo."
            )
        history.follow(
            games_table, partial(upsert_games, initial_df), recompute_changed_games
        )
        return _update_views(warehouse, views)

    landing.follow_pages(warehouse, scoreboards, pages, every, then=refresh_tables)


def team_rates_view(warehouse: Warehouse) -> Table:
    """Refresh the counts and rates for each team."""
    return upkeep.refresh_team_rates(warehouse)


def daily_record_view(warehouse: Warehouse) -> Table:
    """Refresh the win-loss record for each game date."""
    return upkeep.update_totals_incrementally(
        warehouse, DAILY_RECORD, records.history_counts, records.with_losses
    )


def predictions_view(
    snapshot: DataFrame, fingerprint: str | None = None
) -> ViewUpdater:
    """Return an updater that maintains one prediction per matchup in the history."""
    predict = partial(predictions.predict_snapshot, snapshot=snapshot)
    recipe = fingerprint or rates.fingerprint_snapshot(snapshot)
    return lambda warehouse: warehouse.predictions.derive_from(
        warehouse.history, predict, recipe, in_buckets=True
    )


def results_view(snapshot: DataFrame, fingerprint: str | None = None) -> ViewUpdater:
    """Return an updater that inserts, updates and deletes graded results as games change."""
    grade = partial(grading.grade_snapshot, snapshot=snapshot)
    recipe = fingerprint or rates.fingerprint_snapshot(snapshot)
    is_broadcastable = fits_broadcast(snapshot)
    return lambda warehouse: warehouse.results.derive_from(
        warehouse.history, grade, recipe, in_buckets=is_broadcastable
    )


def build_pick_board_view(
    snapshot: DataFrame,
    scorer: board.Scorer,
    model_name: str,
    fingerprint: str | None = None,
) -> ViewUpdater:
    """Return an updater for the pick board, with each row's ``fetch_id``. Changing ``model_name`` forces a rebuild."""

    def compute_picks(games_df: DataFrame) -> DataFrame:
        outcomes_df = grading.outcome_board(
            games_df,
            snapshot,
            carry=["fetch_id"],
            pending_first=not fits_broadcast(games_df),
        )
        return board.pick_board(outcomes_df, scorer)

    recipe = f"{fingerprint or rates.fingerprint_snapshot(snapshot)}:{model_name}"
    return lambda warehouse: warehouse.table(PICK_BOARD).derive_from(
        warehouse.history, compute_picks, recipe
    )


def build_forecast_views(
    snapshot: DataFrame, scorer: board.Scorer, model_name: str
) -> list[ViewUpdater]:
    """Return updaters for the predictions, results and pick board, fingerprinting ``snapshot`` only once."""
    fingerprint = rates.fingerprint_snapshot(snapshot)
    return [
        predictions_view(snapshot, fingerprint),
        results_view(snapshot, fingerprint),
        build_pick_board_view(snapshot, scorer, model_name, fingerprint),
    ]


def _update_views(warehouse: Warehouse, views: Sequence[ViewUpdater]) -> list[Table]:
    """Refresh the views concurrently and return the history table followed by the view tables."""
    return [
        warehouse.history,
        *run_concurrently(
            warehouse.spark, [partial(view, warehouse) for view in views]
        ),
    ]
