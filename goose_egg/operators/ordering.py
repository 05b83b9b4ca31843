"""Row numbers, running totals and lag/lead over ordered groups of any size.

A window function processes each group in a single task, and an unpartitioned window does the same
for the whole table. That is fine for a team with a few hundred games, but not for a team that hosts
a third of all games or for a trend over every game. Such inputs are range-partitioned into
consecutive slices. Each slice gets its own window, and one summary row per slice propagates state
across slice boundaries.

Write the calculation once, against the :class:`GroupWindow` interface::

    def number_games(games, window):
        return window.numbered(games, "game_no")

    apply_group_window(team_games, ["team"], ["game_date", "game_id"], number_games)
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from goose_egg.operators.skew import HOT_KEY_MIN_ROWS, HotKeys
from goose_egg.session import (
    materialize,
    estimate_partition_count,
    get_shuffle_partitions,
)

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"
_TAIL_FACTOR = 4


class GroupWindow:
    """Window functions over ordered groups that each fit in a single task."""

    def __init__(self, group_cols: Sequence[str], order_by: Sequence[Column | str]):
        self._window = Window.partitionBy(*group_cols).orderBy(*order_by)

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group, as a bigint."""
        return self.running_sums(rows, **{output_col: lit(1)})

    def running_sums(self, rows: DataFrame, **measures: Column) -> DataFrame:
        """Add the running sum of each measure, including the current row. Measures must not be null."""
        running_frame = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumns(
            {
                name: F.sum(measure).over(running_frame)
                for name, measure in measures.items()
            }
        )

    def previous(self, rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the previous row's ``value_col`` (lag); null for the first row of a group."""
        return self._neighbour(rows, value_col, output_col, 1)

    def following(self, rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the next row's ``value_col`` (lead); null for the last row of a group."""
        return self._neighbour(rows, value_col, output_col, -1)

    def trailing_means(
        self, rows: DataFrame, row_number_col: str, window_size: int, **values: Column
    ) -> DataFrame:
        """Add each value's rolling mean over ``window_size`` rows. ``row_number_col`` must start at 1 in each group."""
        return _with_rolling_means(rows, self._window, window_size, values)

    def _neighbour(
        self, rows: DataFrame, value_col: str, output_col: str, offset: int
    ) -> DataFrame:
        return rows.withColumn(output_col, lag(value_col, offset).over(self._window))


class _SlicedWindow(GroupWindow):
    """A :class:`GroupWindow` over rows that were range-partitioned by :func:`_assign_range_slices`.

    There is one summary row per slice plus at most one per group, so with ``few_groups`` the
    summaries are small enough to broadcast.
    """

    def __init__(
        self,
        sliced: DataFrame,
        group_cols: Sequence[str],
        bucket_rows: int,
        few_groups: bool,
    ):
        super().__init__([_SLICE_COLUMN, *group_cols], [_POSITION_COLUMN])
        self._sliced = sliced
        self._groups = list(group_cols)
        self._slice_key = [_SLICE_COLUMN, *group_cols]
        self._bucket_rows = bucket_rows
        self._few_groups = few_groups
        # This window sees one summary row per slice, so its size is bounded by the partition count.
        self._across_slices = Window.partitionBy(*group_cols).orderBy(_SLICE_COLUMN)

    def run(self, calculate: "Calculation") -> DataFrame:
        return calculate(self._sliced, self).drop(_SLICE_COLUMN, _POSITION_COLUMN)

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        if rows is not self._sliced:
            return super().numbered(rows, output_col)
        # No rows have been filtered out, so positions are contiguous and adding an offset avoids a shuffle.
        slice_stats = rows.groupBy(*self._slice_key).agg(
            F.count("*").alias("size"), F.min(_POSITION_COLUMN).alias("start")
        )
        offsets = slice_stats.select(
            *self._slice_key,
            (self._before_slice("size") + 1 - col("start")).alias(output_col),
        )
        return self._carry(rows, offsets).withColumn(
            output_col, col(output_col) + col(_POSITION_COLUMN)
        )

    def running_sums(self, rows: DataFrame, **measures: Column) -> DataFrame:
        totals = rows.groupBy(*self._slice_key).agg(
            *(F.sum(measure).alias(name) for name, measure in measures.items())
        )
        offsets = struct(*(self._before_slice(name).alias(name) for name in measures))
        local_sums = super().running_sums(_repartition_by_slice(rows), **measures)
        return (
            self._carry(
                local_sums, totals.select(*self._slice_key, offsets.alias("_carried"))
            )
            .withColumns({name: col(name) + col("_carried")[name] for name in measures})
            .drop("_carried")
        )

    def trailing_means(
        self, rows: DataFrame, row_number_col: str, window_size: int, **values: Column
    ) -> DataFrame:
        # Bucket by row number, and replicate each bucket's trailing rows into the next so that its frames are complete.
        bucket_size = max(self._bucket_rows, window_size)
        primary_bucket = expr(f"({row_number_col} - 1) div {bucket_size}")
        last_bucket = expr(
            f"({row_number_col} - 1 + {window_size - 1}) div {bucket_size}"
        )
        bucketed = rows.withColumn(
            "_bucket", explode(sequence(primary_bucket, last_bucket))
        )
        window = Window.partitionBy("_bucket", *self._groups).orderBy(row_number_col)
        return (
            _with_rolling_means(bucketed, window, window_size, values)
            .filter(col("_bucket") == primary_bucket)
            .drop("_bucket")
        )

    def _neighbour(
        self, rows: DataFrame, value_col: str, output_col: str, offset: int
    ) -> DataFrame:
        boundary_agg = max_by if offset > 0 else min_by
        boundaries = rows.groupBy(*self._slice_key).agg(
            boundary_agg(value_col, _POSITION_COLUMN).alias("_carried")
        )
        adjacent_values = boundaries.withColumn(
            "_carried", lag("_carried", offset).over(self._across_slices)
        )
        local_lags = super()._neighbour(
            _repartition_by_slice(rows), value_col, output_col, offset
        )
        is_boundary = lag(_POSITION_COLUMN, offset).over(self._window).isNull()
        return (
            self._carry(local_lags.withColumn("_at_cut", is_boundary), adjacent_values)
            .withColumn(
                output_col,
                when(col("_at_cut"), col("_carried")).otherwise(col(output_col)),
            )
            .drop("_at_cut", "_carried")
        )

    def _before_slice(self, total_col: str) -> Column:
        return zeroifnull(
            F.sum(total_col).over(
                self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
            )
        )

    def _carry(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        return rows.join(
            broadcast(summaries) if self._few_groups else summaries,
            self._slice_key,
            "left",
        )


WindowCalculation = Callable[[DataFrame, GroupWindow], DataFrame]


def apply_global_window(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    calculate: WindowCalculation,
    max_rows: int = HOT_KEY_MIN_ROWS,
    *,
    expected_rows: int = 0,
) -> DataFrame:
    """Apply ``calculate`` over a global ordering of all rows. Tied rows get distinct positions.

    Uses at most one slice per shuffle partition, unless ``expected_rows`` requires more.
    """
    return _SlicedWindow(
        _assign_range_slices(rows, order_by, expected_rows),
        [],
        max_rows,
        few_groups=True,
    ).run(calculate)


def apply_group_window(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    calculate: WindowCalculation,
    max_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Apply ``calculate`` over each ordered group. The ``group_cols`` columns must not be null.

    Groups of up to about ``max_rows`` rows use a regular window, so only larger groups incur the
    cost of range partitioning.
    """
    group_cols, window = list(group_cols), GroupWindow(group_cols, order_by)

    def apply_sliced_window(df: DataFrame, few_groups: bool) -> DataFrame:
        return _SlicedWindow(
            _assign_range_slices(df, [*group_cols, *order_by]),
            group_cols,
            max_rows,
            few_groups,
        ).run(calculate)

    hot_keys = HotKeys(rows, group_cols, max_rows)
    if not hot_keys.found:
        return calculate(rows, window)
    if not hot_keys.complete:
        return apply_sliced_window(rows, few_groups=False)
    hot_rows = rows.filter(hot_keys.listed(group_cols))
    cold_rows = rows.filter(~hot_keys.listed(group_cols))
    return calculate(cold_rows, window).unionByName(
        apply_sliced_window(hot_rows, few_groups=True)
    )


def make_row_numberer(output_col: str) -> WindowCalculation:
    """Return a window calculation that adds a 1-based row number."""
    return lambda rows, window: window.numbered(rows, output_col)


def with_lookback(
    numbered_rows: DataFrame,
    row_number_col: str,
    lookback: int,
    calculate: Callable[[DataFrame, WindowSpec], DataFrame],
    **measures: str,
) -> DataFrame:
    """Add running sums of ``measures``, then apply ``calculate`` over each row and the ``lookback`` preceding rows.

    Both steps share one shuffle. The table is split into one contiguous bucket per task, each overlapping the
    trailing rows of the previous one. Buckets are partitioned by id, since hashing would give some tasks several.
    """
    row_count = numbered_rows.count()
    num_partitions = estimate_partition_count(numbered_rows.sparkSession, row_count)
    bucket_size = max(-(-row_count // num_partitions), lookback, 1)
    primary_bucket, last_bucket = (
        expr(f"int(({row_number_col} - 1 + {shift}) div {bucket_size})")
        for shift in (0, lookback)
    )
    totals = (
        numbered_rows.groupBy(last_bucket)
        .sum(*measures.values())
        .toDF("_run", *measures)
    )
    preceding_frame = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumns(
        {name: zeroifnull(F.sum(name).over(preceding_frame)) for name in measures}
    )
    bucketed = numbered_rows.withColumn(
        "_run", explode(sequence(primary_bucket, last_bucket))
    )
    bucketed = bucketed.repartitionById(num_partitions, "_run").join(
        broadcast(offsets), "_run", "left"
    )
    bucket_window = Window.partitionBy("_run").orderBy(row_number_col)
    running_sums = {
        name: zeroifnull(name) + F.sum(measure).over(bucket_window)
        for name, measure in measures.items()
    }
    result = calculate(
        bucketed.withColumns(running_sums),
        bucket_window.rowsBetween(-lookback, Window.currentRow),
    )
    return result.filter(col("_run") == primary_bucket).drop("_run")


def first_rows(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows in ascending order, with a 1-based row number in ``place``."""
    return _with_row_number(rows.orderBy(*order_by).limit(count), order_by)


def last_rows(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the last ``count`` rows in ascending order, with a 1-based row number in ``place``."""
    return _with_row_number(rows.orderBy(*map(desc, order_by)).limit(count), order_by)


def last_distinct_rows(
    rows: DataFrame, order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the :func:`last_rows` of the distinct ``order_by`` values.

    Duplicates are usually rare, so this first checks the tail of the table, which needs no shuffle
    to find. The full table is deduplicated only if the tail has too few distinct values.
    """
    values = rows.select(*order_by)
    tail = materialize(
        values.orderBy(*map(desc, order_by)).limit(count * _TAIL_FACTOR).distinct()
    )
    return last_rows(
        tail if tail.count() >= count else values.distinct(), order_by, count
    )


def _with_row_number(top_rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def _assign_range_slices(
    rows: DataFrame, order_by: Sequence[Column | str], expected_rows: int = 0
) -> DataFrame:
    """Range-partition the rows and add each row's slice id and position.

    The source partition id breaks ties, so duplicate rows can also be split across slices. Range
    boundaries depend on sampling; the checkpoint keeps them consistent across readers and retries.
    """
    required_partitions = estimate_partition_count(rows.sparkSession, expected_rows)
    # Spark only coalesces small partitions when no explicit partition count is given.
    partition_args = (
        [required_partitions]
        if required_partitions > get_shuffle_partitions(rows.sparkSession)
        else []
    )
    partitioned = rows.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *partition_args, *order_by, "_origin"
    )
    slice_columns = {
        _SLICE_COLUMN: spark_partition_id(),
        _POSITION_COLUMN: monotonically_increasing_id(),
    }
    return materialize(
        partitioned.drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(slice_columns)
    )


def _repartition_by_slice(rows: DataFrame) -> DataFrame:
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), _SLICE_COLUMN
    )


def _with_rolling_means(
    rows: DataFrame, window: WindowSpec, window_size: int, values: dict[str, Column]
) -> DataFrame:
    frame = window.rowsBetween(1 - window_size, Window.currentRow)
    return rows.withColumns(
        {name: avg(value).over(frame) for name, value in values.items()}
    )
