"""Consolidate all game sources into a single history with row-level lineage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, isnull, lit, struct, when

from goose_egg.operators.games import normalize_first_inning
from goose_egg.plans.exchange import store_history_lines
from goose_egg.plans.history import ingest_boxscores, merge_ranked
from goose_egg.schemas import GAME_COLUMNS
from goose_egg.sources.archives import parse_history_files
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.warehouse import Warehouse

# In ascending priority: CSV archives, a previously stored history, parsed pages and parsed fetches.
SOURCES = ("archive", "stored", "pages", "updates")

_PARSED_SOURCES = {"stored": "boxscores", "updates": "boxscore_updates"}


def consolidate(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge games from any of the :data:`SOURCES` into the history, and return it with ``source`` and ``source_id``.

    Each game key keeps all its rows from the latest fetch of the highest-priority source that contains it.
    ``source_id`` is the row's ``file_id`` or ``fetch_id``. Loading is idempotent, and sources may be loaded
    together or separately, in any order.
    """
    if not sources or not set(sources) <= set(SOURCES):
        raise ValueError(f"Name one or more of the sources {SOURCES}.")
    games_by_source = {name: _with_origin(df, name) for name, df in sources.items()}
    initial = None
    stored_lacks_fetch_id = (
        "stored" in sources and "fetch_id" not in sources["stored"].columns
    )
    if stored_lacks_fetch_id and len(sources) > 1 and not warehouse.history.exists():
        # These games all have the same priority, so only keys that also appear in another source need comparing.
        initial = normalize_first_inning(games_by_source.pop("stored"))
    batch = reduce(DataFrame.unionByName, games_by_source.values())
    return merge_ranked(
        warehouse,
        normalize_first_inning(batch),
        _source_priority(),
        initial,
        ranked=True,
    )


def consolidate_inputs(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Run :func:`consolidate` on all available sources. Invalid lines and rejected payloads are quarantined."""
    sources = {
        name: inputs.read(table)
        for name, table in _PARSED_SOURCES.items()
        if inputs.has(table)
    }
    if inputs.has("history_files"):
        sources["archive"] = store_history_lines(
            warehouse, parse_history_files(inputs.read("history_files"))
        )
    if inputs.has("scoreboards") and inputs.has("boxscore_pages"):
        sources["pages"] = ingest_boxscores(
            warehouse, inputs.read("scoreboards"), inputs.read("boxscore_pages")
        )
    return consolidate(warehouse, sources)


def _with_origin(games: DataFrame, source: str) -> DataFrame:
    missing_columns = {"game_id", "fetch_id", "file_id"}.difference(games.columns)
    filled = games.withColumns(
        {name: lit(None).cast("long") for name in missing_columns}
    )
    lineage_columns = [
        lit(source).alias("source"),
        coalesce("fetch_id", "file_id").alias("source_id"),
    ]
    return filled.select(*lineage_columns, "fetch_id", *GAME_COLUMNS)


def _source_priority() -> Column:
    """Rank rows by source, then by fetch.

    Rows merged by other jobs have no source: they rank as "updates" if they have a ``fetch_id``, else as "stored".
    """
    source = coalesce("source", when(isnull("fetch_id"), "stored").otherwise("updates"))
    return struct(
        array_position(lit(list(SOURCES)), source).alias("strength"), "fetch_id"
    )
