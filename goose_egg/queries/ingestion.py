"""Queries that ingest raw scoreboards and box score pages into the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goose_egg.operators import ingest
from goose_egg.plans import consolidation, history
from goose_egg.schemas import GAME_HEADER_COLUMNS, INNING_CELLS
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.pages import parse_pages
from goose_egg.sources.scoreboards import extract_listed_games
from goose_egg.sources.warehouse import Warehouse


def scoreboard_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the games listed on each scoreboard."""
    listed_games = extract_listed_games(Inputs(spark, data_dir).read("scoreboards"))
    return listed_games.select("fetch_id", "event_no", "game_date", "game_id")


def parse_game_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the teams, records and scores from each page; ``status`` gives the reason if a page is invalid."""
    return parse_pages(Inputs(spark, data_dir).read("boxscore_pages")).select(
        "page_id", "status", *GAME_HEADER_COLUMNS
    )


def parse_linescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 18 inning cells from each page."""
    return parse_pages(Inputs(spark, data_dir).read("boxscore_pages")).select(
        "page_id", *INNING_CELLS
    )


def ingest_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed game row for each scoreboard listing whose latest page is valid."""
    scoreboards, pages = map(
        Inputs(spark, data_dir).read, ["scoreboards", "boxscore_pages"]
    )
    return history.ingest_boxscores(Warehouse.scratch(spark), scoreboards, pages).drop(
        "page_id"
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoreboards and listings rejected during ingestion, with the rejection reason."""
    inputs = Inputs(spark, data_dir)
    scoreboards = inputs.read("scoreboards")
    matched_listings = ingest.match_pages(scoreboards, inputs.read("boxscore_pages"))
    return history.quarantine_rejects(
        Warehouse.scratch(spark), scoreboards, matched_listings
    )


def update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw daily fetches into the history table and return the updated table."""
    scoreboards, pages, games = map(
        Inputs(spark, data_dir).read, ["scoreboards", "boxscore_pages", "boxscores"]
    )
    return history.update_history(
        Warehouse.scratch(spark), scoreboards, pages, initial=games
    ).drop("fetch_id")


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty history table over the date range covered by the scoreboards."""
    inputs = Inputs(spark, data_dir)
    scoreboards = inputs.read("scoreboards")
    start_date, end_date = scoreboards.agg(
        F.min("game_date"), F.max("game_date")
    ).first()
    return history.backfill_history(
        Warehouse.scratch(spark),
        scoreboards,
        inputs.read("boxscore_pages"),
        start_date,
        end_date,
    )


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed fetches into the history table, keeping the latest fetch for each game key."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history.seed_history(warehouse, inputs.read("boxscores"))
    return history.upsert_history(warehouse, inputs.read("boxscore_updates"))


def consolidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV archives, stored games, pages and parsed fetches into one history, recording each row's source."""
    return consolidation.consolidate_inputs(
        Warehouse.scratch(spark), Inputs(spark, data_dir)
    ).drop("fetch_id")
