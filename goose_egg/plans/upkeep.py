"""Table maintenance: patch compaction and incremental history aggregates, with cost proportional to the changes."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from goose_egg.operators import rates
from goose_egg.session import run_concurrently, scratch_table
from goose_egg.sources.tables import Transform, Changes, Table
from goose_egg.sources.warehouse import Warehouse

LIVE_TEAM_RATES = "live_team_rates"

# Maximum number of patches a table may have before its writer compacts them.
MAX_PATCHES_CONF_KEY = "spark.gooseEgg.maxPatches"
DEFAULT_MAX_PATCHES = 16
# Rewrite the base only when the patches total at least this fraction of its row count.
_REWRITE_FRACTION = 0.1


def compact_if_needed(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Compact any of ``tables`` that exceed the patch limit. Called by their single writer between writes.

    Compaction is an atomic write, so an interruption loses no data and readers are unaffected.
    """
    max_patches = max(
        int(warehouse.spark.conf.get(MAX_PATCHES_CONF_KEY, str(DEFAULT_MAX_PATCHES))), 1
    )
    tasks = []
    for table in tables:
        base_row_count, *patch_row_counts = table.current().details.get("written") or [
            0
        ]
        if len(patch_row_counts) > max_patches:
            tasks.append(
                partial(
                    table.compact,
                    keep_base=sum(patch_row_counts)
                    < _REWRITE_FRACTION * base_row_count,
                )
            )
    run_concurrently(warehouse.spark, tasks)


def refresh_team_rates(warehouse: Warehouse) -> Table:
    """Incrementally update every team's counts and rates from the history table."""
    return update_totals_incrementally(
        warehouse, LIVE_TEAM_RATES, rates.tally_teams, _with_rates
    )


def update_totals_incrementally(
    warehouse: Warehouse, name: str, tally: Transform, finalize: Transform
) -> Table:
    """Maintain a table of counts keyed by its first column, adding changed games and subtracting their old versions."""
    table = warehouse.table(name)

    def compute_updates(changes: Changes) -> tuple[DataFrame, DataFrame]:
        additions = tally(changes.after())
        key_col, *count_cols = additions.columns
        retractions = tally(changes.before()).select(
            key_col, *(-col(count_col) for count_col in count_cols)
        )
        deltas = scratch_table(additions.union(retractions))
        changed_keys = deltas.select(key_col).distinct()
        totals = (
            table.read(changed_keys)
            .select(*deltas.columns)
            .union(deltas)
            .groupBy(key_col)
            .sum(*count_cols)
            .toDF(*deltas.columns)
        )
        return finalize(totals.filter(greatest(*count_cols) > 0)), changed_keys

    return table.follow(
        warehouse.history, lambda games: finalize(tally(games)), compute_updates
    )


def _with_rates(tally: DataFrame) -> DataFrame:
    return tally.withColumns(rates.rate_columns())
