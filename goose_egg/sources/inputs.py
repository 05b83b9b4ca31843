"""The landed input tables, each a Parquet file or directory named ``<table>.parquet``.

==================  =====================================================================
boxscores           game history to date, one row per game
boxscore_updates    parsed fetches that are not merged yet, one row per game and fetch
scoreboards         raw JSON game lists, one row per fetch
boxscore_pages      raw HTML game pages, one row per download
history_files       archived CSV exports of older seasons, one row per file
starter_grids       seven-day CSV grids of projected starting pitchers, one row per file
team_rates          a supplied snapshot of each team's first-inning rates
team_codes          lookup table from the team codes used in grids to team names
model_leaves        frozen tree models, one row per leaf
==================  =====================================================================
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from goose_egg import schemas
from goose_egg.session import repartition_if_small
from goose_egg.sources import files

SCHEMAS = {
    "boxscores": schemas.BOXSCORES,
    "boxscore_updates": schemas.BOXSCORE_UPDATES,
    "scoreboards": schemas.SCOREBOARDS,
    "boxscore_pages": schemas.BOXSCORE_PAGES,
    "history_files": schemas.HISTORY_FILES,
    "starter_grids": schemas.STARTER_GRIDS,
    "team_rates": schemas.TEAM_RATES,
    "team_codes": schemas.TEAM_CODES,
    "model_leaves": schemas.MODEL_LEAVES,
}

# Tables of raw documents, which cost far more to parse than their compressed size suggests.
_DOCUMENT_TABLES = {"scoreboards", "boxscore_pages", "history_files", "starter_grids"}


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in ``folder``, using their declared schemas."""

    spark: SparkSession
    folder: str

    def has(self, table: str) -> bool:
        """Return whether an input table exists."""
        return files.exists(self.spark, f"{self.folder}/{table}.parquet")

    def read(self, table: str, *, heavy_work: bool = False) -> DataFrame:
        """Read a table. Set ``heavy_work`` to repartition a small table across all cores for costly per-row work."""
        df = self._scan(table)
        return (
            repartition_if_small(df) if heavy_work or table in _DOCUMENT_TABLES else df
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, which also picks up files that land in its directory later."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can be either a single file or a directory.
        stream_df = reader.parquet(f"{self.folder}/{{{table}.parquet}}")
        return (
            repartition_if_small(stream_df, self._scan(table))
            if table in _DOCUMENT_TABLES
            else stream_df
        )

    def _scan(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )
