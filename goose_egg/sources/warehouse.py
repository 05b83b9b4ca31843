"""The storage root for tables, models, exports and stream checkpoints."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from goose_egg.schemas import GAME_KEY, HISTORY_ORDER
from goose_egg.session import run_concurrently, new_scratch_path
from goose_egg.sources import files
from goose_egg.sources.layouts import Layout
from goose_egg.sources.tables import Table
from goose_egg.sources.versions import VersionedFolder

HISTORY = "boxscores"
PREDICTIONS = "predictions"
RESULTS = "results"
PICK_BOARD = "pick_board"
LEDGER = "forecast_ledger"

# Tables queried by date are partitioned by month. The two that the dashboard joins are bucketed on the same key.
LAYOUTS = {
    **dict.fromkeys(
        (HISTORY, PICK_BOARD, LEDGER), Layout(HISTORY_ORDER, by_month=True)
    ),
    **dict.fromkeys(
        (PREDICTIONS, RESULTS), Layout(GAME_KEY, by_month=True, bucket_by=GAME_KEY)
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables, models, exports and checkpoints under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @cached_property
    def history(self) -> Table:
        """The history table, with one row per game."""
        return self.table(HISTORY)

    @cached_property
    def predictions(self) -> Table:
        """The predictions table, with the rates and probability for each matchup."""
        return self.table(PREDICTIONS)

    @cached_property
    def results(self) -> Table:
        """The results table, with the prediction and result for each graded game."""
        return self.table(RESULTS)

    def table(self, name: str) -> Table:
        """Return the named table, which may not exist yet."""
        return Table(
            self.spark, f"{self.root}/tables/{name}", LAYOUTS.get(name, Layout())
        )

    def replace_tables(
        self, dfs_by_table: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return their stored rows. Each table commits independently."""
        write_tasks = [
            partial(self.table(name).replace, df) for name, df in dfs_by_table.items()
        ]
        return dict(zip(dfs_by_table, run_concurrently(self.spark, write_tasks)))

    def compact(self) -> None:
        """Compact every table's patches into its base. Run only while no other job is writing."""
        tables = map(self.table, files.list_dir(self.spark, f"{self.root}/tables"))
        run_concurrently(
            self.spark, [table.compact for table in tables if table.exists()]
        )

    def model(self, name: str) -> VersionedFolder:
        """Return the versioned folder for a fitted model."""
        return VersionedFolder(self.spark, f"{self.root}/models/{name}")

    def export(self, name: str) -> VersionedFolder:
        """Return the versioned folder for a table's CSV export."""
        return VersionedFolder(self.spark, f"{self.root}/exports/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"
