"""The forecast ledger: a point-in-time record of each forecast as published before its game, with the outcome.

The daily refresh overwrites its predictions using rates that already include the outcomes. The ledger avoids this
look-ahead bias and can be evaluated fairly: later fetches update a row's outcome but never its forecast.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from goose_egg.functions.dates import REFRESH_DAYS_AHEAD
from goose_egg.operators import board, ledger
from goose_egg.operators.games import is_on_days
from goose_egg.plans import upkeep
from goose_egg.plans.history import merge_micro_batch, seed_history
from goose_egg.schemas import GAME_KEY
from goose_egg.session import run_concurrently, scratch_table, small_tasks
from goose_egg.sources.tables import MicroBatch, Table
from goose_egg.sources.warehouse import LEDGER, Warehouse

LEDGER_SCHEMA = (
    "run_date date, game_date date, away_team string, home_team string, away_batting_rate double, "
    "home_pitching_rate double, probability double, tier int, prediction int, confidence string, "
    "graded_games long, hits long"
)


def run_ledger(
    warehouse: Warehouse,
    updates: DataFrame,
    scorer: board.Scorer,
    end_date: date | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Process every unprocessed day that has fetches, up to and including ``end_date``, and return the ledger.

    All of a day's fetches must have landed before it is processed. Daily runs, multi-day catch-up runs and reruns
    produce the same tables. The ledger is written before the history, and each records its last processed day, so
    a run interrupted between the two writes is completed by the next. A new history is seeded from ``initial``.
    No other job may merge fetches into the history, or future data would leak into the forecasts.
    """
    history = warehouse.history
    ledger_table = warehouse.table(LEDGER)
    seed_history(warehouse, updates.limit(0) if initial is None else initial)
    _require_ledger_owns_history(history)
    ledger_table.create_like(warehouse.spark.createDataFrame([], LEDGER_SCHEMA))
    fetch_date = to_date("fetched_at")
    last_published_date = _get_last_run_date(ledger_table)
    watermark, cutoff = (
        lit(str(bound)).cast("date")
        for bound in (
            _get_last_run_date(history),
            max(end_date or date.max, last_published_date),
        )
    )
    new_updates = updates.filter((watermark < fetch_date) & (fetch_date <= cutoff))
    run_dates = sorted(
        run_date for run_date, in new_updates.select(fetch_date).distinct().collect()
    )
    if run_dates:
        batch = MicroBatch(LEDGER, run_dates[-1].toordinal())
        with small_tasks(warehouse.spark):
            if not ledger_table.has_taken(batch):
                _publish(
                    warehouse,
                    new_updates,
                    scorer,
                    [
                        run_date
                        for run_date in run_dates
                        if run_date > last_published_date
                    ],
                    batch,
                )
            merge_micro_batch(
                warehouse,
                new_updates,
                batch,
                initial,
                ledger_edition=str(history.current().number + 1),
            )
        upkeep.compact_if_needed(
            warehouse, [upkeep.refresh_team_rates(warehouse), history, ledger_table]
        )
    return ledger_table.read()


def _publish(
    warehouse: Warehouse,
    updates: DataFrame,
    scorer: board.Scorer,
    run_dates: list[date],
    batch: MicroBatch,
) -> None:
    """Add the forecasts for ``run_dates`` and update the outcomes of all fetched keys in a single write."""
    history = warehouse.history
    ledger_table = warehouse.table(LEDGER)
    forecast_dates = {
        run_date + timedelta(offset)
        for run_date in run_dates
        for offset in range(REFRESH_DAYS_AHEAD + 1)
    }
    upcoming_games = history.read(
        days=lambda games: games.filter(is_on_days(games, forecast_dates))
    )
    keys = scratch_table(
        updates.select(*GAME_KEY).union(upcoming_games.select(*GAME_KEY)).distinct()
    )
    key_states, team_totals = run_concurrently(
        warehouse.spark,
        [
            lambda: scratch_table(ledger.build_key_states(history.read(keys), updates)),
            lambda: upkeep.refresh_team_rates(warehouse).read(),
        ],
    )
    existing_forecasts = ledger_table.read(keys).drop(*ledger.OUTCOME_COLUMNS)
    new_forecasts = board.with_picks(
        ledger.daily_forecasts(key_states, team_totals, run_dates), scorer
    )
    ledger_table.patch(
        ledger.settle_forecasts(
            existing_forecasts.union(new_forecasts.select(*existing_forecasts.columns)),
            key_states,
        ),
        keys,
        batch,
    )


def _get_last_run_date(table: Table) -> date:
    return date.fromordinal(table.current().details["last_batches"].get(LEDGER, 1))


def _require_ledger_owns_history(history: Table) -> None:
    version = history.current()
    if version.details.get("ledger_edition") != list(version.parts)[-1]:
        if not history.read().filter("fetch_id IS NOT NULL").isEmpty():
            raise ValueError(
                f"Another job merges fetches into {history.path}, so forecasts could know the future."
            )
