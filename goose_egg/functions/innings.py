"""Column expressions for parsing inning cells and deriving a game's first-inning status and outcome.

A cell is *numeric* ("2", "2.0"), exactly "Pending", or *missing* (null or any other text).
A game is *pending* if either first-inning cell is "Pending" and *graded* otherwise; it is
*completed* if both are numeric. A *hit* is a graded game without a first-inning run.

Functions that take no arguments read the columns ``away_1`` and ``home_1``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

# Published labels for an unknown inning or result, a scoreless first inning, and a first inning with runs.
PENDING = "Pending"
HIT = "✅ HIT"
MISS = "❌ MISS"

_NUMBER_PATTERN = r"\A[0-9]{1,4}(?:\.[0-9]+)?\z"


def inning_runs(cell: Column | str) -> Column:
    """Parse the runs in a cell (its integer part), returning null if it is not numeric."""
    cell = col(cell) if isinstance(cell, str) else cell
    # Fast path: most cells are zero, so skip the regex for them.
    return when(cell.isin("0", "0.0"), 0).when(
        cell.rlike(_NUMBER_PATTERN), substring_index(cell, ".", 1).try_cast("int")
    )


def runs_or_zero(cell: Column | str) -> Column:
    """Parse the runs in a cell, treating pending and missing cells as 0."""
    return coalesce(inning_runs(cell), lit(0))


def scored_flag(cell: Column | str) -> Column:
    """Return 1 if the half-inning is known to have had a run, else 0."""
    return (runs_or_zero(cell) > 0).cast("int")


def is_pending() -> Column:
    """Return whether either first-inning cell is pending. Never null: a missing cell is not pending."""
    return col("away_1").eqNullSafe(PENDING) | col("home_1").eqNullSafe(PENDING)


def known_runs() -> Column:
    """Return both teams' total first-inning runs, or null if the game is not completed."""
    return inning_runs("away_1") + inning_runs("home_1")


def is_completed() -> Column:
    """Return whether both first-inning cells are numeric."""
    return known_runs().isNotNull()


def first_inning_runs() -> Column:
    """Return both teams' total first-inning runs, treating non-numeric cells as 0."""
    return runs_or_zero("away_1") + runs_or_zero("home_1")


def is_hit() -> Column:
    """Return whether the game is graded and has no first-inning run. A game without inning data counts as a hit."""
    return ~is_pending() & (first_inning_runs() == 0)


def yrfi_flag() -> Column:
    """Return 1 if the first inning had a run (YRFI), 0 if it did not, or null if the game is not completed."""
    return (known_runs() > 0).cast("int")


def scoreless_flag() -> Column:
    """Return 1 for a completed game without a first-inning run, else 0."""
    return known_runs().eqNullSafe(0).cast("int")


def result_label(runs: Column) -> Column:
    """Return the result label for a graded game. It describes the inning, not whether the forecast was correct."""
    return when(runs == 0, HIT).otherwise(MISS)


def outcome_label(runs: Column) -> Column:
    """Return the training label: 1 for a scoreless first inning, else 0."""
    return (runs == 0).cast("int")
