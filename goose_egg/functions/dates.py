"""Column expressions for date parsing and formatting, seasons and the daily refresh window."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    datediff,
    month,
    sequence,
    when,
    year,
)

# A daily refresh fetches from one day before to two days after its run date.
REFRESH_DAYS_BACK = 1
REFRESH_DAYS_AHEAD = 2

# Placeholder for all seasons, sides or tiers in a subtotal row.
ALL_SEASONS = "all"


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def scoreboard_key(day: Column | str) -> Column:
    """Format a date as yyyyMMdd, the format used in scoreboard requests."""
    return date_format(day, "yyyyMMdd")


def season_label(day: Column | str) -> Column:
    """Return the calendar year as a string, so it can share a column with :data:`ALL_SEASONS`."""
    return year(day).cast("string")


def year_month_key(day: Column | str) -> Column:
    """Return the year and month as an integer key that sorts chronologically, such as 202504."""
    return year(day) * 100 + month(day)


def refresh_window(run_date: Column) -> Column:
    """Return an array of the dates fetched by a refresh on ``run_date``."""
    return date_spine(
        date_sub(run_date, REFRESH_DAYS_BACK), date_add(run_date, REFRESH_DAYS_AHEAD)
    )


def in_refresh_window(day: Column, run_date: Column) -> Column:
    """Return whether ``day`` falls within the refresh window for ``run_date``."""
    return datediff(day, run_date).between(-REFRESH_DAYS_BACK, REFRESH_DAYS_AHEAD)


def before_refresh_window(day: Column, run_date: Column) -> Column:
    """Return whether ``day`` falls before the refresh window for ``run_date``."""
    return datediff(run_date, day) > REFRESH_DAYS_BACK


def date_spine(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` to ``end`` inclusive, or null if ``start`` is after ``end``."""
    return when(start <= end, sequence(start, end))
