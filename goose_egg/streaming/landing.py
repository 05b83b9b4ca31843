"""Parse scoreboards, game pages and starter grids as they arrive.

Each stream stores the latest document per key even if it is invalid or empty, so that a late-arriving
older document cannot take its place. These rows are excluded from the published table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from goose_egg.operators import ingest, starters
from goose_egg.session import run_concurrently, scratch_table
from goose_egg.sources.pages import parse_pages
from goose_egg.sources.scoreboards import parse_scoreboard_entries
from goose_egg.sources.starter_grids import parse_grid_blocks
from goose_egg.sources.tables import Transform, MicroBatch, Table
from goose_egg.sources.warehouse import Warehouse
from goose_egg.streaming.runner import empty_batch_like, run_stream

PARSED_PAYLOADS = "parsed_payloads"
STREAMED_GAMES = "streamed_games"
STREAMED_REJECTS = "streamed_rejects"
NEWEST_PROJECTIONS = "newest_projections"
CURRENT_STARTERS = "current_starters"


def follow_pages(
    warehouse: Warehouse,
    scoreboards: DataFrame,
    pages: DataFrame,
    every: str | None = None,
    then: Callable[[Table], list[Table]] | None = None,
) -> DataFrame:
    """Maintain one parsed game per listing from its latest downloaded page, and quarantine all other listings.

    Both inputs are streams; a page that arrives before its scoreboard is retained until it can be matched. ``then`` is
    called with the games table after each refresh and must return the tables it maintains. Returns the games.
    """
    entries_df = parse_scoreboard_entries(scoreboards.drop("fetched_at"))
    parsed_pages_df = parse_pages(pages)
    payloads_table, games_table, rejects_table = map(
        warehouse.table, (PARSED_PAYLOADS, STREAMED_GAMES, STREAMED_REJECTS)
    )

    def refresh_from_payloads(table: Table, select_rows: Transform) -> Table:
        def join_entries_to_pages(payloads_df: DataFrame) -> DataFrame:
            is_page = col("page_id").isNotNull()
            stored_entries_df = payloads_df.filter(~is_page).select(*entries_df.columns)
            return select_rows(
                ingest.match_parsed_pages(
                    stored_entries_df,
                    payloads_df.filter(is_page).select(*parsed_pages_df.columns),
                )
            )

        return table.derive_from(payloads_table, join_entries_to_pages)

    def refresh_tables() -> list[Table]:
        refresh_tasks = [
            partial(refresh_from_payloads, games_table, ingest.accepted_games),
            partial(refresh_from_payloads, rejects_table, ingest.rejected_entries),
        ]
        return run_concurrently(warehouse.spark, refresh_tasks) + (
            then(games_table) if then else []
        )

    payload_stream = entries_df.unionByName(parsed_pages_df, allowMissingColumns=True)
    get_latest_payloads = partial(
        ingest.latest_pages, key=[*ingest.DOWNLOAD_KEY, "event_no"]
    )
    _upsert_latest_records(
        warehouse,
        "payloads",
        payload_stream,
        payloads_table,
        ["fetch_id"],
        get_latest_payloads,
        refresh_tables,
        every,
    )
    return games_table.read()


def run_starter_grid_stream(
    warehouse: Warehouse, grids: DataFrame, every: str | None = None
) -> DataFrame:
    """Update the projected starters for each team and date from a stream of grids, and return them."""
    key_cols = ["game_date", "team_code"]
    projections_df = starters.parse_projections(parse_grid_blocks(grids)).dropna(
        subset=key_cols
    )
    projections_table = warehouse.table(NEWEST_PROJECTIONS)
    starters_table = warehouse.table(CURRENT_STARTERS)

    def refresh_tables() -> list[Table]:
        return [starters_table.derive_from(projections_table, starters.number_starters)]

    _upsert_latest_records(
        warehouse,
        "grids",
        projections_df,
        projections_table,
        key_cols,
        starters.newest_projections,
        refresh_tables,
        every,
    )
    return starters_table.read()


def _upsert_latest_records(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    table: Table,
    key: list[str],
    newest: Transform,
    refresh_tables: Callable[[], list[Table]],
    every: str | None,
) -> None:
    """Upsert each micro-batch into ``table`` by ``key``, using ``newest`` to deduplicate stored and incoming rows."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> list[Table]:
        if not table.exists():
            table.replace(newest(batch_df), batch)
        elif not table.has_taken(batch):
            batch_df = scratch_table(batch_df)
            batch_keys = batch_df.select(*key).distinct()
            table.patch(
                newest(table.read(batch_keys).unionByName(batch_df)), batch_keys, batch
            )
        return [table, *refresh_tables()]

    run_stream(warehouse, name, stream_df, process_batch, every=every)
    table.create_like(empty_batch_like(warehouse, stream_df))
    refresh_tables()
