"""Gradient-boosted trees with leaf-wise growth, which Spark ML's level-wise trees do not support.

Features are discretized into at most 255 bins at exact quantiles. Spark stores the log-odds of the binned examples
and, in each round, aggregates their gradients and Hessians into one joint histogram over all three features. Every
leaf's histogram is a subset of it, so each tree takes a single job rather than one per split. The histogram size
is bounded by the number of bins regardless of the number of games. Because the probability feature is derived from
the two rates, it has at most about 100,000 entries in practice.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit, posexplode

from goose_egg.ml.examples import Examples
from goose_egg.ml.leaves import BOUND_COLUMNS, GROWN_LEAF_SCHEMA, with_votes
from goose_egg.operators.columns import require_columns
from goose_egg.schemas import FEATURE_COLUMNS
from goose_egg.session import materialize, scratch_table
from goose_egg.sources.versions import VersionedFolder

# Fixed-point scale: a leaf's vote is its log-odds times this factor, rounded.
VOTE_SCALE = 100_000

_BIN_COLUMNS = [f"bin_{i}" for i in range(len(FEATURE_COLUMNS))]
# Materialize the log-odds after this many trees. In between, each new tree is a term in a SQL expression.
_TREES_PER_CHECKPOINT = 5
_ROWS_PER_TASK = 25_000
# Smaller gains are treated as rounding error.
_MIN_GAIN = 1e-10
# The initial hit rate is clipped to stay this far from 0 and 1.
_PROBABILITY_EPSILON = 1e-9


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model, stored as a table of ``leaves`` whose votes sum to the scaled log-odds of a hit."""

    leaves: DataFrame

    @classmethod
    def load(cls, folder: VersionedFolder) -> "BoostedTrees":
        """Load the latest model saved in ``folder``."""
        return cls(
            folder.spark.read.schema(GROWN_LEAF_SCHEMA).parquet(folder.location())
        )

    def save(self, folder: VersionedFolder) -> None:
        """Save the model to ``folder``. The previous version stays active until the write completes."""
        folder.replace_with(self.leaves.write.parquet, kind="leaves")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of a hit, and ``prediction``, which is 1 if the score exceeds 0.5."""
        votes_df = with_votes(require_columns(df, FEATURE_COLUMNS), self.leaves)
        scored_df = votes_df.withColumn(
            "score", 1 / (1 + exp(-col("votes") / VOTE_SCALE))
        ).drop("votes")
        return scored_df.withColumn("prediction", (col("score") > 0.5).cast("int"))

    score_each = score


def fit_boosted(
    examples: Examples,
    trees: int = 100,
    learning_rate: float = 0.1,
    max_leaves: int = 31,
    min_leaf_games: int = 20,
    bins: int = 255,
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss. The first tree's votes include the base log-odds of the mean label.

    Each tree repeatedly takes the split, across all its leaves, that most increases the sum of G^2/H while keeping
    at least ``min_leaf_games`` on each side. Growth stops at ``max_leaves`` or when no split has a positive gain.
    """
    if not examples.games:
        raise ValueError("There are no examples to fit.")
    if (
        list(examples.features) != FEATURE_COLUMNS
        or not 1 <= max_leaves <= 63
        or not 2 <= bins <= 255
    ):
        raise ValueError(
            f"Boosting takes the features {FEATURE_COLUMNS}, up to 63 leaves and 2 to 255 bins."
        )
    thresholds = compute_quantile_thresholds(examples, bins)
    hit_rate = min(
        max(examples.hits / examples.games, _PROBABILITY_EPSILON),
        1 - _PROBABILITY_EPSILON,
    )
    base_log_odds = math.log(hit_rate / (1 - hit_rate))
    bin_cols = [
        expr(bin_sql(*bin_args)).alias(name)
        for name, *bin_args in zip(_BIN_COLUMNS, FEATURE_COLUMNS, thresholds)
    ]
    bin_counts_df = examples.rows.groupBy(*bin_cols, "label").agg(
        F.sum("weight").alias("weight")
    )
    checkpoint_df = materialize(
        bin_counts_df.withColumn("log_odds", lit(base_log_odds))
    )
    num_partitions = math.ceil(checkpoint_df.count() / _ROWS_PER_TASK)
    log_odds_terms = ["log_odds"]
    leaf_rows = []
    for tree_no in range(1, trees + 1 if examples.has_both_labels else 2):
        current_df = checkpoint_df.withColumn(
            "log_odds", expr(" + ".join(log_odds_terms))
        )
        if len(log_odds_terms) > _TREES_PER_CHECKPOINT:
            checkpoint_df = current_df = materialize(current_df)
            log_odds_terms = log_odds_terms[:1]
        leaves = _grow_tree(
            _Leaf.root(
                _build_histogram(current_df, num_partitions), thresholds, min_leaf_games
            ),
            max_leaves,
        )
        leaf_values = [learning_rate * leaf.newton_step for leaf in leaves]
        log_odds_terms.append(_tree_sql(leaves, leaf_values, thresholds))
        leaf_rows += [
            leaf.row(tree_no, value + base_log_odds * (tree_no == 1), thresholds)
            for leaf, value in zip(leaves, leaf_values)
        ]
    leaves_df = checkpoint_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(leaf_rows), GROWN_LEAF_SCHEMA
    )
    return BoostedTrees(scratch_table(leaves_df.coalesce(1)))


def compute_quantile_thresholds(examples: Examples, bins: int) -> list[list[float]]:
    """Return each feature's distinct values at the ranks ceil(k * games / bins), for k from 1 to bins - 1.

    The window stays small because it runs over one row per distinct value, and rates have two decimal places.
    """
    values_df = examples.rows.select(
        posexplode(array(*examples.features)).alias("feature", "value"), "weight"
    )
    value_counts_df = values_df.groupBy("feature", "value").agg(
        F.sum("weight").alias("weight")
    )
    ranked_df = value_counts_df.withColumn(
        "rank", F.sum("weight").over(Window.partitionBy("feature").orderBy("value"))
    )
    quantile_index_sql = (
        f"least(({{}}) * {bins} div {examples.games}, {bins - 1})".format
    )
    threshold_rows = (
        ranked_df.filter(
            f"{quantile_index_sql('rank')} > {quantile_index_sql('rank - weight')}"
        )
        .dropna()
        .collect()
    )
    return [
        sorted(row.value for row in threshold_rows if row.feature == feature)
        for feature in range(len(examples.features))
    ]


def _build_histogram(df: DataFrame, num_partitions: int) -> pa.Table:
    """Sum the gradients, Hessians and game counts for each non-empty combination of bins."""
    probabilities_df = df.selectExpr(
        *_BIN_COLUMNS, "label", "weight", "1 / (1 + exp(-log_odds)) AS chance"
    )
    sum_terms = (
        "weight * (label - chance)",
        "weight * chance * (1 - chance)",
        "double(weight)",
    )
    histogram_df = (
        probabilities_df.repartition(num_partitions, *_BIN_COLUMNS)
        .groupBy(*_BIN_COLUMNS)
        .agg(*(expr(f"sum({term})") for term in sum_terms))
    )
    return histogram_df.toArrow().sort_by(
        [(name, "ascending") for name in _BIN_COLUMNS]
    )


@dataclass(frozen=True)
class _Leaf:
    """A leaf covering bins ``first`` to ``last`` (inclusive) of each feature, with its subset of the histogram.

    ``bins`` has one row per feature. ``sums`` has one row each for gradients, Hessians and game counts.
    """

    first: tuple[int, ...]
    last: tuple[int, ...]
    bins: np.ndarray
    sums: np.ndarray
    min_games: int

    @classmethod
    def root(
        cls, histogram: pa.Table, thresholds: Sequence[Sequence[float]], min_games: int
    ) -> "_Leaf":
        columns = [column.to_numpy() for column in histogram.columns]
        bins = np.array(columns[: len(thresholds)], np.int64)
        sums = np.array(columns[len(thresholds) :])
        return cls(
            (0,) * len(thresholds),
            tuple(map(len, thresholds)),
            bins,
            sums,
            max(min_games, 1),
        )

    @property
    def newton_step(self) -> float:
        gradient, hessian, _ = self.sums.sum(axis=1).tolist()
        return gradient / hessian if hessian else 0.0

    @cached_property
    def best_split(self) -> tuple[float, int, int]:
        """The best split as (gain, feature index, last bin of the left child). Ties go to the first split."""
        num_bins = max(self.last) + 1
        left = np.array(
            [
                [np.bincount(bins, sums, num_bins) for bins in self.bins]
                for sums in self.sums
            ]
        ).cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        is_valid = (np.minimum(left[2], right[2]) >= self.min_games) & (
            np.minimum(left[1], right[1]) > 0
        )
        with np.errstate(all="ignore"):
            gains = (
                left[0] ** 2 / left[1]
                + right[0] ** 2 / right[1]
                - total[0] ** 2 / total[1]
            )
        gains = np.where(is_valid, gains, 0)
        return float(gains.max()), *divmod(int(gains.argmax()), num_bins)

    def halves(self) -> list["_Leaf"]:
        _, feature, split_bin = self.best_split
        is_left = self.bins[feature] <= split_bin
        left_last = list(self.last)
        right_first = list(self.first)
        left_last[feature], right_first[feature] = split_bin, split_bin + 1
        return [
            replace(
                self,
                last=tuple(left_last),
                bins=self.bins[:, is_left],
                sums=self.sums[:, is_left],
            ),
            replace(
                self,
                first=tuple(right_first),
                bins=self.bins[:, ~is_left],
                sums=self.sums[:, ~is_left],
            ),
        ]

    def row(
        self, tree_no: int, log_odds: float, thresholds: Sequence[Sequence[float]]
    ) -> dict:
        bin_edges = [
            [None, *feature_thresholds, None] for feature_thresholds in thresholds
        ]
        bounds = [
            bound
            for edges, low, high in zip(bin_edges, self.first, self.last)
            for bound in (edges[low], edges[high + 1])
        ]
        stats = {"vote": round(VOTE_SCALE * log_odds), "games": int(self.sums[2].sum())}
        return {"tree_no": tree_no, **dict(zip(BOUND_COLUMNS, bounds)), **stats}


def _grow_tree(root: _Leaf, max_leaves: int) -> list[_Leaf]:
    leaves = [root]
    while len(leaves) < max_leaves:
        best = max(range(len(leaves)), key=lambda i: leaves[i].best_split[0])
        if leaves[best].best_split[0] <= _MIN_GAIN:
            break
        leaves[best : best + 1] = leaves[best].halves()
    return leaves


def _tree_sql(
    leaves: Sequence[_Leaf],
    leaf_values: Sequence[float],
    thresholds: Sequence[Sequence[float]],
) -> str:
    """Build SQL for a tree's output. Each bin has a bitmask of its leaves; ANDing a row's three masks finds its leaf."""
    leaf_bits = 1 << np.arange(len(leaves))
    mask_exprs = []
    first_bins = np.array([leaf.first for leaf in leaves]).T
    last_bins = np.array([leaf.last for leaf in leaves]).T
    for feature, name in enumerate(_BIN_COLUMNS):
        bins = np.arange(len(thresholds[feature]) + 1)[:, None]
        bitmasks = (
            (first_bins[feature] <= bins) & (bins <= last_bins[feature])
        ) @ leaf_bits
        mask_exprs.append(f"{_array_sql(bitmasks.tolist(), 'LONG')}[{name}]")
    return f"{_array_sql(leaf_values, 'DOUBLE')}[bit_count(({' & '.join(mask_exprs)}) - 1)]"


def bin_sql(column: str, thresholds: Sequence[float]) -> str:
    """Build SQL for a column's bin index: the number of ascending ``thresholds`` below its value, by binary search."""
    if not len(thresholds):
        return "0"
    strides = _array_sql(
        (1 << power for power in reversed(range(len(thresholds).bit_length()))), "INT"
    )
    is_below = (
        f"get({_array_sql(thresholds, 'DOUBLE')}, _passed + _stride - 1) < {column}"
    )
    return f"aggregate({strides}, 0, (_passed, _stride) -> if({is_below}, _passed + _stride, _passed))"


def _array_sql(values: Iterable[float], element_type: str) -> str:
    """Build a SQL array literal. One string parses far faster than hundreds of numbers and is still constant-folded."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"
