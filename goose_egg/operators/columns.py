"""Column selection and validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` naming the first missing column."""
    existing_columns = set(df.columns)
    for name in columns:
        if name not in existing_columns:
            raise ValueError(f"The required column {name!r} is absent.")
    return df


def project(
    df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the required ``columns`` in the given order, optionally renaming them."""
    return (
        require_columns(df, columns)
        .select(*columns)
        .withColumnsRenamed(dict(rename or {}))
    )
