"""Jobs that build and update the stored game history.

An update writes only the game keys that changed. All jobs are idempotent: data that is already stored
is detected, and partial writes are never visible. If the warehouse has no history yet, it is initialized
from the ``initial`` games, or starts empty.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size

from goose_egg.operators import ingest, merge, quality
from goose_egg.operators.key_filter import KeyBloomFilter
from goose_egg.operators.skew import join_lookup
from goose_egg.schemas import GAME_KEY
from goose_egg.session import (
    fits_broadcast,
    materialize,
    run_concurrently,
    scratch_table,
    small_tasks,
)
from goose_egg.sources.tables import Transform, MicroBatch
from goose_egg.sources.warehouse import Warehouse

PARSED_GAMES = "parsed_games"
INGEST_REJECTS = "ingest_rejects"
LOADED_FETCHES = "loaded_fetches"
CLEAN_GAMES = "clean_boxscores"
QUARANTINED_GAMES = "quarantined_boxscores"


def seed_history(warehouse: Warehouse, games: DataFrame) -> None:
    """Write ``games`` as the history, unless the warehouse already has one."""
    if not warehouse.history.exists():
        warehouse.history.replace(_with_null_digest(games))


def initialize_history(
    warehouse: Warehouse,
    games: DataFrame,
    keys: DataFrame,
    merge_fn: Transform,
    **details: str
) -> DataFrame:
    """Write ``merge_fn(games)`` as the history in one scan of ``games``, for a merge that replaces only ``keys``.

    Keys small enough to broadcast are joined during that scan, so their rows need not be staged separately.
    """
    if fits_broadcast(keys):
        return warehouse.history.replace(merge_fn(games), **details)
    return warehouse.history.replace_merged(games, keys, merge_fn, **details)


def upsert_history(
    warehouse: Warehouse, fetched_games: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert complete parsed fetches into the history and return it. A batch with no changes writes nothing."""
    return merge_ranked(
        warehouse, merge.to_history_schema(fetched_games), col("fetch_id"), initial
    )


def merge_ranked(
    warehouse: Warehouse,
    batch: DataFrame,
    rank: Column,
    initial: DataFrame | None = None,
    *,
    ranked: bool = False
) -> DataFrame:
    """Upsert each game key's highest-``rank`` rows from ``batch``, replacing stored rows of equal or lower rank.

    Batch rows of any rank override the ``initial`` games, unless ``ranked`` is set. In that case the initial games
    must have the batch's schema and all share the same rank, and they are ranked as part of the batch.
    """
    history = warehouse.history
    if not history.exists():
        return _merge_initial_batch(
            warehouse, batch, rank, initial, ranked and initial is not None
        )
    with small_tasks(warehouse.spark):
        candidates = scratch_table(merge.get_best_candidates(batch, rank))
    existing = history.read(candidates.select(*GAME_KEY), bookkeeping=True)
    changes = scratch_table(
        merge.filter_changed_candidates(
            candidates,
            existing.unionByName(batch.limit(0), allowMissingColumns=True),
            rank,
        )
    )
    if not changes.isEmpty():
        history.patch(
            merge.get_candidate_rows(batch, changes, rank), changes.select(*GAME_KEY)
        )
    return history.read()


def merge_micro_batch(
    warehouse: Warehouse,
    updates: DataFrame,
    batch: MicroBatch,
    initial: DataFrame,
    **details: str
) -> None:
    """Merge one micro-batch, appending its rows to any previously received for the same fetch.

    Rows from a fetch that :func:`upsert_history` has already merged in full are skipped.
    Any ``details`` are recorded as commit metadata.
    """
    history = warehouse.history
    games = _with_null_digest(updates)
    if not history.exists():
        history.replace(
            merge.upsert_streamed_games(_with_null_digest(initial), games),
            batch,
            **details
        )
    elif not history.has_taken(batch):
        keys = scratch_table(games.select(*GAME_KEY).distinct())
        join_keys = [*GAME_KEY, "fetch_id"]
        existing = scratch_table(
            history.read(keys, bookkeeping=True).dropna(subset="fetch_id")
        )
        new_games = join_lookup(
            games,
            existing.dropna(subset=merge.DIGEST_COLUMN).select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        history.patch(
            merge.upsert_streamed_games(existing, new_games), keys, batch, **details
        )


def update_history(
    warehouse: Warehouse,
    scoreboards: DataFrame,
    pages: DataFrame,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Parse the landed daily fetches, quarantine invalid entries and merge the rest into the history.

    A loaded fetch is reparsed only when a new page has landed for it. If that retry cannot be parsed,
    it is quarantined, and a game key with no other games keeps its existing rows.
    """
    return _load_fetches(
        warehouse, ingest.daily_scoreboards(scoreboards), pages, initial
    )


def backfill_history(
    warehouse: Warehouse,
    scoreboards: DataFrame,
    pages: DataFrame,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Load every fetch for the dates from ``start`` to ``end``, including late ones, as :func:`update_history` does.

    Date ranges may overlap and be loaded in any order. Only pages for those dates are parsed.
    """
    return _load_fetches(
        warehouse,
        ingest.filter_scoreboards_by_date(scoreboards, start, end),
        pages,
        None,
    )


def ingest_boxscores(
    warehouse: Warehouse, scoreboards: DataFrame, pages: DataFrame
) -> DataFrame:
    """Upsert these fetches' parsed listings into the parsed games table and return it. Rejects are quarantined."""
    matched = materialize(ingest.match_pages(scoreboards, pages))
    games_table = warehouse.table(PARSED_GAMES)
    run_concurrently(
        warehouse.spark,
        [
            lambda: games_table.patch(
                ingest.accepted_games(matched), scoreboards.select("fetch_id")
            ),
            lambda: quarantine_rejects(warehouse, scoreboards, matched),
        ],
    )
    return games_table.read()


def quarantine_rejects(
    warehouse: Warehouse, scoreboards: DataFrame, matched: DataFrame
) -> DataFrame:
    """Replace these fetches' quarantined rows with the rejects in ``matched``, and return the quarantine table."""
    rejects_table = warehouse.table(INGEST_REJECTS)
    rejects_table.patch(
        ingest.rejected_entries(matched), scoreboards.select("fetch_id")
    )
    return rejects_table.read()


def validate_history(warehouse: Warehouse, games: DataFrame) -> DataFrame:
    """Write valid rows to the clean table and invalid rows to the quarantine table, and return the latter."""
    validated = materialize(quality.with_validation_errors(games))
    is_valid = size("problems") == 0
    tables = {
        CLEAN_GAMES: validated.filter(is_valid).drop("problems"),
        QUARANTINED_GAMES: validated.filter(~is_valid),
    }
    return warehouse.replace_tables(tables)[QUARANTINED_GAMES]


def _with_null_digest(games: DataFrame) -> DataFrame:
    return merge.to_history_schema(games).withColumn(
        merge.DIGEST_COLUMN, lit(None).cast("long")
    )


def _merge_initial_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    rank: Column,
    initial: DataFrame | None,
    ranked: bool,
) -> DataFrame:
    """Handle :func:`merge_ranked` for the initial load, when there is no history and so no digests to compare."""
    history, candidates = warehouse.history, merge.get_best_candidates(
        batch, rank, digests=False
    )
    # With no existing rows to replace, a key with a single row needs no candidate.
    starts_empty = initial is None
    with small_tasks(warehouse.spark):
        candidates = scratch_table(
            merge.filter_multi_row_candidates(candidates)
            if starts_empty
            else candidates
        )
    base_games = _with_null_digest(
        batch.limit(0) if starts_empty or ranked else initial
    )

    def merge_rows(
        incoming: DataFrame, incoming_candidates: DataFrame, existing: DataFrame
    ) -> DataFrame:
        unchanged = merge.exclude_fetched_keys(
            existing, candidates, distinct=True, set_aside=True
        )
        top_ranked = merge.best_rows(
            incoming, incoming_candidates, rank, shared=starts_empty
        )
        return top_ranked.unionByName(unchanged, allowMissingColumns=True)

    def resolve_conflicts(conflicting: DataFrame) -> DataFrame:
        conflicting = conflicting.drop(merge.DIGEST_COLUMN)
        return merge_rows(
            batch.unionByName(conflicting),
            merge.extend_candidates(candidates, conflicting, rank),
            base_games,
        )

    if starts_empty:
        return history.replace(merge_rows(batch, candidates, base_games))
    keys = candidates.select(*GAME_KEY)
    if ranked:
        games = batch.limit(0).unionByName(initial).dropna(subset=GAME_KEY)
        return history.replace_merged(
            merge.with_digest(games, rank), keys, resolve_conflicts
        )
    games = batch.limit(0).unionByName(base_games, allowMissingColumns=True)
    return initialize_history(
        warehouse, games, keys, partial(merge_rows, batch, candidates)
    )


def _load_fetches(
    warehouse: Warehouse,
    scoreboards: DataFrame,
    pages: DataFrame,
    initial: DataFrame | None,
) -> DataFrame:
    """Parse and merge the fetches that are new or have new pages.

    They are marked as loaded last, so an interrupted run only causes reprocessing.
    """
    loaded = warehouse.table(LOADED_FETCHES)
    pending = ingest.compute_page_checksums(scoreboards, pages)
    pending = scratch_table(
        pending.join(loaded.read(), pending.columns, "left_anti")
        if loaded.exists()
        else pending
    )
    fetch_filter = KeyBloomFilter(pending.select("fetch_id"))
    if fetch_filter.is_empty and loaded.exists():
        return warehouse.history.read()
    # Filter pages before parsing, without a shuffle. Bloom filter false positives match no listing.
    scoreboards, pages = fetch_filter.keep(scoreboards), fetch_filter.likely(pages)
    matched = materialize(ingest.match_pages(scoreboards, pages))
    history, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: upsert_history(warehouse, ingest.accepted_games(matched), initial),
            lambda: quarantine_rejects(warehouse, scoreboards, matched),
        ],
    )
    loaded.patch(pending, pending.select("fetch_id"))
    return history
