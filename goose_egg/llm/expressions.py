"""Helpers for native column expressions that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, struct, transform, when


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per reference."""
    return transform(array(value), lambda bound: func(bound))[0]


def null_safe_key(value: Column) -> Column:
    """Build a null-safe join key. Null values form their own group and sort last."""
    return struct(
        value.isNull().alias("is_null"),
        coalesce(value.cast("string"), lit("")).alias("name"),
    )


def decode_null_safe_key(key: Column) -> Column:
    """Return the value encoded in a :func:`null_safe_key`, as a nullable string."""
    return when(~key["is_null"], key["name"])
