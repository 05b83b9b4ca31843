"""Aggregate training rows into weighted examples before fitting.

Rates have two decimal places, so there are few distinct feature vectors regardless of the number of games.
Training makes hundreds of passes. Running them over one weighted row per distinct example instead of one row
per game gives the same losses and split statistics while scanning the games only once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, xxhash64

from goose_egg.operators.columns import require_columns
from goose_egg.operators.skew import repeat_rows
from goose_egg.schemas import FEATURE_COLUMNS
from goose_egg.session import materialize, small_tasks

# Training launches hundreds of jobs, so task size grows with task count: n tasks each get n times this many rows.
_ROWS_PER_TASK_UNIT = 3_000


@dataclass(frozen=True)
class Examples:
    """Weighted training data: ``distinct`` rows of ``features``, ``label`` and ``weight`` representing ``games`` input rows."""

    rows: DataFrame
    features: Sequence[str]
    games: int
    distinct: int
    hits: int

    @classmethod
    def of(cls, counts_df: DataFrame, features: Sequence[str]) -> "Examples":
        """Build an instance from the output of :func:`count_examples`."""
        games, distinct, hits = counts_df.selectExpr(
            "sum(weight)", "count(*)", "sum(weight * label)"
        ).first()
        return cls(
            counts_df.select(*features, "label", "weight"),
            list(features),
            games or 0,
            distinct,
            hits or 0,
        )

    @property
    def has_both_labels(self) -> bool:
        """Whether there is at least one hit and one miss."""
        return 0 < self.hits < self.games

    def weighted(self) -> DataFrame:
        """Return the distinct rows, for estimators that treat ``weight`` as a frequency weight."""
        return self._in_fixed_order(self.rows, self.distinct)

    def single_games(self, max_games: int, seed: int) -> DataFrame:
        """Return one row of weight 1 per game, for estimators that resample rows.

        If there are more than ``max_games`` games, randomly downsample to approximately that many.
        """
        fraction = min(1.0, max_games / max(self.games, 1))
        random_value = pmod(
            xxhash64(lit(seed), *self.features, "label"), lit(1 << 52)
        ) / (1 << 52)
        sampled_df = self.rows.withColumn(
            "weight", floor(col("weight") * fraction + random_value)
        ).filter("weight > 0")
        games_df = repeat_rows(sampled_df, "weight", "copy_no").withColumn(
            "weight", lit(1)
        )
        return self._in_fixed_order(games_df, min(self.games, max_games))

    def _in_fixed_order(self, df: DataFrame, row_count: int) -> DataFrame:
        """Partition and sort deterministically. Spark seeds each partition separately, so cluster size must not affect placement."""
        if not self.games:
            raise ValueError("There are no examples to fit.")
        num_partitions = math.ceil(math.sqrt(row_count / _ROWS_PER_TASK_UNIT))
        sorted_df = df.repartition(num_partitions, *df.columns).sortWithinPartitions(
            *df.columns
        )
        return sorted_df.select(*self.features, "label", "weight")


def count_examples(
    df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Group by ``by``, the features and the label, and return each group's row count as ``weight``.

    If the input already has a ``weight`` column, it is summed instead.
    """
    require_columns(df, [*features, "label"])
    weight = F.sum("weight") if "weight" in df.columns else count("*")
    with small_tasks(df.sparkSession):
        return materialize(
            df.groupBy(*by, *features, "label").agg(weight.alias("weight"))
        )


def aggregate_examples(
    df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> Examples:
    """Aggregate labelled rows into :class:`Examples`. Raises ``ValueError`` naming the first missing column."""
    return Examples.of(count_examples(df, features), features)
