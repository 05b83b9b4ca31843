"""Build the dashboard for a given day from the stored predictions and results and a saved model."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from goose_egg.operators import board, grading, records, trends
from goose_egg.operators.games import on_date, through_date
from goose_egg.session import materialize
from goose_egg.sources.warehouse import Warehouse

_DISPLAY_COLUMNS = [
    "game_id",
    "away_team",
    "home_team",
    "probability",
    "tier_label",
    "model_pick",
    "confidence",
    "actual_runs",
    "result",
]


@dataclass(frozen=True)
class Dashboard:
    """Dashboard as of ``day``, with one method per panel. No panel includes later games.

    ``high_tier_only`` filters every panel to tiers 3 to 5. ``settled_only`` excludes pending
    games, which otherwise count as losses.
    """

    warehouse: Warehouse
    scorer: board.Scorer
    day: date
    high_tier_only: bool = False
    settled_only: bool = False

    PANELS = (
        "slate",
        "best_bets",
        "daily_record",
        "daily_by_confidence",
        "cumulative_record",
        "cumulative_by_confidence",
        "trend",
        "status",
        "pick_share",
    )

    def publish(self) -> DataFrame:
        """Write the dashboard for both scopes to the ``dashboard_<panel>`` tables, and return the ``overview``.

        The overview contains the sections of :func:`~goose_egg.operators.records.record_as_of` and a "trend"
        section with one row per game. The other tables are ``slate``, ``best_bets`` and ``status``.
        """
        trend = _union_per_scope(self._so_far, self._win_trend).selectExpr(
            "scope",
            "'trend' AS section",
            "running_games AS line_no",
            "game_date",
            "running_games AS total",
            "running_wins AS wins",
            "running_win_pct AS win_pct",
            "smoothed_win_pct",
        )
        daily_picks = on_date(self._so_far, self.day)
        panels = {
            "overview": trend.unionByName(
                records.record_as_of(self._so_far, self.day), allowMissingColumns=True
            ),
            "slate": _union_per_scope(
                daily_picks,
                lambda df: board.day_slate(df, self.day).select(
                    "slate_no", *_DISPLAY_COLUMNS
                ),
            ),
            "best_bets": _union_per_scope(
                board.best_bets(daily_picks),
                lambda bets: bets.select("bet_no", *_DISPLAY_COLUMNS),
            ),
            "status": records.final_win_status(self._so_far),
        }
        tables = self.warehouse.replace_tables(
            {f"dashboard_{name}": df for name, df in panels.items()}
        )
        return tables["dashboard_overview"]

    def slate(self) -> DataFrame:
        """Return the day's games, most confident first."""
        return (
            board.day_slate(self._narrow(self._on_day), self.day)
            .select("slate_no", *_DISPLAY_COLUMNS)
            .orderBy("slate_no")
        )

    def best_bets(self) -> DataFrame:
        """Return the day's games with a probability of 70 or more."""
        return (
            board.best_bets(self._on_day)
            .select("bet_no", *_DISPLAY_COLUMNS)
            .orderBy("bet_no")
        )

    def daily_record(self) -> DataFrame:
        """Return the day's wins and losses."""
        return self._in_scope(records.daily_record(self._on_day))

    def daily_by_confidence(self) -> DataFrame:
        """Return the day's wins and losses per confidence label."""
        return self._in_scope(records.daily_by_confidence(self._on_day)).orderBy(
            "confidence_no"
        )

    def cumulative_record(self) -> DataFrame:
        """Return cumulative wins and losses as of ``day``."""
        return self._in_scope(records.cumulative_record(self._as_one_day))

    def cumulative_by_confidence(self) -> DataFrame:
        """Return cumulative wins and losses per confidence label as of ``day``."""
        return self._in_scope(
            records.cumulative_by_confidence(self._as_one_day)
        ).orderBy("confidence_no")

    def trend(self) -> DataFrame:
        """Return the running and smoothed win percentages through ``day``, latest game first."""
        return self._win_trend(self._narrow(self._so_far)).orderBy(
            desc("running_games")
        )

    def status(self) -> DataFrame:
        """Report whether the win percentage is on track as of ``day``."""
        return self._in_scope(records.final_win_status(self._so_far))

    def pick_share(self) -> DataFrame:
        """Return the daily and cumulative percentage of graded games predicted scoreless, latest day first."""
        return records.daily_pick_percentages(
            board.settled(self._narrow(self._so_far)), by=()
        ).orderBy(desc("game_date"))

    @cached_property
    def _on_day(self) -> DataFrame:
        return self._pick_board(on_date)

    @cached_property
    def _so_far(self) -> DataFrame:
        return self._pick_board(through_date)

    @cached_property
    def _win_trend(self) -> Callable[[DataFrame], DataFrame]:
        return partial(trends.win_trend, expected_rows=self._so_far.count())

    @property
    def _as_one_day(self) -> DataFrame:
        """All rows to date with ``game_date`` set to ``day``, which may have no games of its own."""
        return self._so_far.withColumn("game_date", lit(self.day))

    def _pick_board(
        self, date_filter: Callable[[DataFrame, date], DataFrame]
    ) -> DataFrame:
        """Materialize the pick board of the selected dates once for all panels, reading only those months' files."""
        tables = (self.warehouse.predictions, self.warehouse.results)
        joined = grading.join_results_left(
            *(table.read(days=partial(date_filter, day=self.day)) for table in tables)
        )
        return materialize(
            board.pick_board(
                board.settled(joined) if self.settled_only else joined, self.scorer
            )
        )

    def _narrow(self, df: DataFrame) -> DataFrame:
        return board.high_tier(df) if self.high_tier_only else df

    def _in_scope(self, df: DataFrame) -> DataFrame:
        all_tiers_scope, high_tier_scope = records.SCOPES
        return df.filter(
            col("scope")
            == (high_tier_scope if self.high_tier_only else all_tiers_scope)
        )


def _union_per_scope(
    picks: DataFrame, build_panel: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    scoped_picks = zip(records.SCOPES, (picks, board.high_tier(picks)))
    return reduce(
        DataFrame.union,
        (
            build_panel(df).select(lit(scope).alias("scope"), "*")
            for scope, df in scoped_picks
        ),
    )
