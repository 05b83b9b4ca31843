"""Column expressions for ratios, percentages and consistent rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, rint, try_divide


def round2(value: Column) -> Column:
    """Round to two decimals by scaling by 100, rounding half to even and scaling back.

    ``F.round`` and ``F.bround`` round the decimal string representation instead and differ in the last
    digit for some products, which is enough to move a game into another tier.
    """
    return rint(value * 100) / 100


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null when ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return :func:`percent` rounded to two decimals."""
    return round2(percent(numerator, denominator))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 when ``denominator`` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or 0 when ``denominator`` is 0."""
    return safe_divide(numerator, denominator) * 100


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null, since Spark orders NaN above every other number."""
    return nanvl(value, lit(None))
