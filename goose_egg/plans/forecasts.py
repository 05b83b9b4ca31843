"""Incrementally keep the stored predictions and results in sync with the history and a team rates snapshot.

Either input may change between runs without requiring a full rewrite of the tables. Changed games are recomputed
by key. For rate changes, the last applied snapshot is stored, and only rows for teams whose rates differ from it
are patched. Each write records its snapshot's fingerprint as the table's ``recipe``, so an interrupted run can be
resumed with the same snapshot or a different one.
"""

from functools import partial

from pyspark.sql import DataFrame

from goose_egg.operators import grading, predictions, rates, revisions
from goose_egg.schemas import TEAM_RATES
from goose_egg.session import fits_broadcast, scratch_table
from goose_egg.sources.tables import Table
from goose_egg.sources.warehouse import Warehouse

APPLIED_RATES = "applied_team_rates"

# Above this fraction of a table's rows, a full rebuild is cheaper than a patch that every reader must join.
_REBUILD_FRACTION = 0.25


def update_forecasts(warehouse: Warehouse, snapshot: DataFrame) -> None:
    """Update the predictions and then the results to match the history and ``snapshot``."""
    applied_rates = warehouse.table(APPLIED_RATES)
    fingerprint = rates.fingerprint_snapshot(snapshot)
    is_new_snapshot = _get_recipe(applied_rates) != fingerprint
    changed_teams = (
        scratch_table(revisions.find_changed_teams(applied_rates.read(), snapshot))
        if is_new_snapshot and applied_rates.exists()
        else None
    )
    steps = (
        (warehouse.predictions, predictions.predict_snapshot),
        (warehouse.results, grading.grade_snapshot),
    )
    for table, compute in steps:
        if changed_teams is not None and _get_recipe(table) == _get_recipe(
            applied_rates
        ):
            _patch_rates(table, warehouse.history, changed_teams, snapshot, fingerprint)
        transform = partial(compute, snapshot=snapshot)
        # Deduplicating matchups already requires a shuffle by game key.
        in_buckets = table is warehouse.predictions or fits_broadcast(snapshot)
        table.derive_from(
            warehouse.history, transform, fingerprint, in_buckets=in_buckets
        )
    if is_new_snapshot:
        applied_rates.replace(snapshot.select(*TEAM_RATES.names), recipe=fingerprint)


def revise_forecasts(
    warehouse: Warehouse, snapshot: DataFrame, *, fill_missing: bool = False
) -> DataFrame:
    """Apply a new ``snapshot`` to the stored forecasts, and return the predictions whose probability changed.

    With ``fill_missing``, missing rates are computed from the team's completed games instead of using the default.
    """
    previous_predictions = warehouse.predictions.read()
    previous_version = warehouse.predictions.current()
    if fill_missing:
        snapshot = scratch_table(
            rates.fill_missing_rates(snapshot, warehouse.history.read())
        )
    update_forecasts(warehouse, snapshot)
    return revisions.compare_predictions(
        previous_predictions, warehouse.predictions.read_since(previous_version)
    )


def _patch_rates(
    table: Table,
    history: Table,
    changed_teams: DataFrame,
    snapshot: DataFrame,
    fingerprint: str,
) -> None:
    """Patch the forecasts of ``changed_teams``, unless a full rebuild is preferable.

    In that case the table keeps its old ``recipe``, which triggers a rebuild in :meth:`Table.derive_from`.
    """
    upstream_part = table.current().details["follows"]
    if upstream_part not in history.current().parts:
        return
    candidates = revisions.prefilter_stale_forecasts(table.read(), changed_teams)
    if candidates.count() <= _REBUILD_FRACTION * table.row_count():
        revised = scratch_table(revisions.recompute_forecasts(candidates, snapshot))
        table.patch(
            revised,
            predictions.distinct_matchups(revised),
            follows=upstream_part,
            recipe=fingerprint,
        )


def _get_recipe(table: Table) -> str | None:
    return table.current().details.get("recipe")
