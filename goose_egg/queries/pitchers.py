"""Queries for projected starting pitchers."""

from pyspark.sql import DataFrame, SparkSession

from goose_egg.operators import starters
from goose_egg.plans import exchange
from goose_egg.schemas import FIRST_INNING_COLUMNS
from goose_egg.session import new_scratch_path
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.starter_grids import parse_grid_blocks
from goose_egg.sources.warehouse import Warehouse
from goose_egg.streaming.landing import CURRENT_STARTERS


def starter_grid_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each grid into one row per team block and date, containing the block's five cells."""
    return _load_grid_blocks(spark, data_dir).drop("received_at")


def normalize_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the grids to a directory of CSV files and import them as one row per projected starter."""
    grid_dir = new_scratch_path(spark, "grids")
    exchange.unpack_grids(Inputs(spark, data_dir).read("starter_grids"), grid_dir)
    return exchange.import_grid_folder(Warehouse.scratch(spark), grid_dir)


def latest_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starters from the latest grid for each team and game date."""
    current_starters = starters.latest_starters(_load_grid_blocks(spark, data_dir))
    return Warehouse.scratch(spark).table(CURRENT_STARTERS).replace(current_starters)


def starter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in the projected starter between successive grids for each team and game date."""
    return starters.starter_changes(_load_grid_blocks(spark, data_dir))


def games_with_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to both teams' current projected starters."""
    return first_innings_with_starters(spark, data_dir).drop("away_1", "home_1")


def pitcher_first_inning_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each projected starter's rate of first innings with no runs allowed."""
    return starters.pitcher_rates(first_innings_with_starters(spark, data_dir))


def first_innings_with_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`games_with_starters`, including the ``away_1`` and ``home_1`` first-inning columns."""
    inputs = Inputs(spark, data_dir)
    current_starters = starters.latest_starters(_load_grid_blocks(spark, data_dir))
    return starters.attach_starters(
        inputs.read("boxscores").select(*FIRST_INNING_COLUMNS),
        current_starters,
        inputs.read("team_codes"),
    )


def _load_grid_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_grid_blocks(Inputs(spark, data_dir).read("starter_grids"))
