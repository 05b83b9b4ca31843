"""Joining scoreboard entries to their parsed game pages."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    desc,
    lit,
    nullif,
    row_number,
    to_date,
    xxhash64,
)

from goose_egg.functions.dates import in_refresh_window
from goose_egg.schemas import GAME_COLUMNS
from goose_egg.sources.pages import STATUS_OK, parse_pages
from goose_egg.sources.scoreboards import parse_scoreboard_entries

# Join key linking a page to the scoreboard entry that triggered its download.
DOWNLOAD_KEY = ["fetch_id", "event_id"]

_MATCH_COLUMNS = ["fetch_id", "event_no", "page_id", *GAME_COLUMNS]


def daily_scoreboards(scoreboards: DataFrame) -> DataFrame:
    """Return the scoreboards from daily runs, excluding refetches of dates outside the refresh window."""
    return scoreboards.filter(
        in_refresh_window(col("game_date"), to_date("fetched_at"))
    )


def filter_scoreboards_by_date(
    scoreboards: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the scoreboards dated ``start`` to ``end`` inclusive, or no rows if ``start`` is after ``end``."""
    return scoreboards.filter(col("game_date").between(lit(start), lit(end)))


def latest_pages(pages: DataFrame, key: list[str]) -> DataFrame:
    """Keep the row with the highest ``page_id`` per key. Spark drops earlier attempts before the shuffle."""
    attempt_rank = row_number().over(Window.partitionBy(*key).orderBy(desc("page_id")))
    return (
        pages.withColumn("try_no", attempt_rank)
        .filter(col("try_no") == 1)
        .drop("try_no")
    )


def match_pages(scoreboards: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join each scoreboard entry to its latest parsed page, setting a rejection ``reason`` if it is invalid.

    The reasons are "bad_scoreboard", "bad_id", "no_page", "no_teams" and "one_score".
    """
    return match_parsed_pages(
        parse_scoreboard_entries(scoreboards),
        latest_pages(parse_pages(pages), DOWNLOAD_KEY),
    )


def match_parsed_pages(entries: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Like :func:`match_pages`, but for already parsed inputs with one page per download key."""
    matched = entries.join(parsed_pages, DOWNLOAD_KEY, "left")
    return matched.select(
        *_MATCH_COLUMNS, coalesce("reason", _page_reject_reason()).alias("reason")
    )


def compute_page_checksums(scoreboards: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each scoreboard's ``fetch_id`` with a ``checksum`` of its page IDs, without reading payloads."""
    checksums = pages.groupBy("fetch_id").agg(
        bit_xor(xxhash64("page_id")).alias("checksum")
    )
    return scoreboards.select("fetch_id").join(checksums, "fetch_id", "left").fillna(0)


def accepted_games(matched: DataFrame) -> DataFrame:
    """Return the valid, typed game rows from the output of :func:`match_pages`."""
    return matched.filter(col("reason").isNull()).drop("reason")


def rejected_entries(matched: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of :func:`match_pages`, with their reason."""
    rejected = matched.filter(col("reason").isNotNull())
    return rejected.select(
        "fetch_id", "event_no", "game_date", "game_id", "page_id", "reason"
    )


def _page_reject_reason() -> Column:
    return nullif(coalesce("status", lit("no_page")), lit(STATUS_OK))
