"""Reproducible random splits that do not depend on row order or partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from goose_egg.operators.skew import HotKeys, repeat_rows
from goose_egg.schemas import GAME_KEY

SEED = 42
TEST_FRACTION = 0.2

_RANDOM_RESOLUTION = 2**53


def split_train_test(
    examples_df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    *,
    games: DataFrame | None = None
) -> DataFrame:
    """Add ``subset``: "test" for about ``test_fraction`` of the rows and "train" for the rest.

    Pass the stored ``games`` table the examples were derived from to check it for skew. If no matchup is a hot
    key, the same split takes one shuffle and one sort instead of two of each.
    """
    subset = when(col("_draw") < test_fraction, "test").otherwise("train")
    return _with_random_value(examples_df, seed, games).select(
        *examples_df.columns, subset.alias("subset")
    )


def assign_folds(examples_df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, from 1 to ``num_folds``, dividing the rows into folds of roughly equal size."""
    fold = (col("_draw") * num_folds).cast("int") + 1
    return _with_random_value(examples_df, seed).select(
        *examples_df.columns, fold.alias("fold")
    )


def is_test_row() -> Column:
    """Return a predicate for the rows that :func:`split_train_test` assigned to the test set."""
    return col("subset") == "test"


def _with_random_value(
    examples_df: DataFrame, seed: int, games: DataFrame | None = None
) -> DataFrame:
    """Add ``_draw``, a uniform value in [0, 1) hashed from the seed, the game's key and the row number within the game.

    Each row of a game gets its own value, because a heavily duplicated row would otherwise unbalance the split.
    Labels do not affect how many rows are held out. They only affect which row gets which value, through the
    sort order, when rows of the same game have conflicting labels.
    """
    columns = examples_df.columns
    key_columns = [name for name in ("game_id", *GAME_KEY) if name in columns]
    if not key_columns:
        raise ValueError("Examples need a game id or a game key to be split by.")
    game_window = Window.partitionBy(*key_columns).orderBy(
        *sorted(columns, key=lambda name: (name == "label", name))
    )
    if games is None or HotKeys(games, GAME_KEY).found:
        # Collapse duplicates into a count before the window, so they do not all land in one task.
        counts_df = examples_df.groupBy(*columns).agg(count("*").alias("_copies"))
        offsets_df = counts_df.withColumn(
            "_before", F.sum("_copies").over(game_window) - col("_copies")
        )
        numbered_df = repeat_rows(offsets_df, "_copies", "_copy_no").withColumn(
            "_number", expr("_before + _copy_no")
        )
    else:
        numbered_df = examples_df.withColumn(
            "_number", row_number().over(game_window).cast("long")
        )
    random_value = (
        pmod(xxhash64(lit(seed), *key_columns, "_number"), _RANDOM_RESOLUTION)
        / _RANDOM_RESOLUTION
    )
    return numbered_df.withColumn("_draw", random_value)
