"""Column expressions that derive probabilities, tiers and confidence labels from team rates."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, format_string, lit, repeat, when

from goose_egg.functions.arithmetic import nan_to_null, round2
from goose_egg.functions.innings import HIT, MISS

# Minimum probability for each tier. Anything lower is tier 0.
TIER_THRESHOLDS = {5: 70, 4: 65, 3: 55, 2: 50, 1: 45}
# Lowest tier that counts as a high tier.
MIN_HIGH_TIER = 3
# Confidence labels, most confident first.
CONFIDENCE_LABELS = ["Strong", "Medium", "Caution", "Weak"]
# Target win percentage for picks, and the minimum for a record to count as on track.
TARGET_WIN_PCT = 55
ON_TRACK_WIN_PCT = 60


def matchup_probability(batting_rate: Column, pitching_rate: Column) -> Column:
    """Return the probability (0 to 100) that the batting team does not score against the pitching team."""
    return round2(batting_rate * pitching_rate / 100)


def both_halves_probability(
    away_batting: Column,
    home_pitching: Column,
    home_batting: Column,
    away_pitching: Column,
) -> Column:
    """Return the probability that both half-innings are scoreless, averaging each half's batting and pitching rates."""
    return round2(
        (away_batting + home_pitching) / 2 * ((home_batting + away_pitching) / 2) / 100
    )


def tier(probability: Column) -> Column:
    """Bucket a probability into a tier from 0 to 5. Null and NaN map to tier 0."""
    probability = nan_to_null(probability)
    tier_expr = when(probability.isNull(), 0)
    for tier_no, min_probability in TIER_THRESHOLDS.items():
        tier_expr = tier_expr.when(probability >= min_probability, tier_no)
    return tier_expr.otherwise(0)


def is_high_tier(probability: Column) -> Column:
    """Return whether the probability falls in tiers 3 to 5."""
    return (nan_to_null(probability) >= TIER_THRESHOLDS[MIN_HIGH_TIER]).eqNullSafe(True)


def tier_label(tier_no: Column) -> Column:
    """Return one flame emoji per tier level, or "no value" for tier 0."""
    return when(tier_no > 0, repeat(lit("🔥"), tier_no)).otherwise("no value")


def model_pick_label(prediction: Column) -> Column:
    """Map a predicted class to the ``HIT`` or ``MISS`` result label."""
    return when(prediction == 1, HIT).otherwise(MISS)


def confidence_label(tier_no: Column, prediction: Column) -> Column:
    """Return a label for how strongly the tier and the model agree on a scoreless first inning."""
    strong, medium, caution, weak = CONFIDENCE_LABELS
    return (
        when(tier_no < 2, weak)
        .when(prediction == 0, caution)
        .when(tier_no == 2, medium)
        .otherwise(strong)
    )


def confidence_no(confidence: Column) -> Column:
    """Return the rank of a confidence label, from 1 (Strong) to 4 (Weak)."""
    return array_position(lit(CONFIDENCE_LABELS), confidence).cast("int")


def model_correct(prediction: Column, result: Column) -> Column:
    """Return 1 for a correctly predicted hit (true positive). True negatives do not count."""
    return ((prediction == 1) & (result == HIT)).cast("int")


def pseudo_label(probability: Column, threshold: float = 50) -> Column:
    """Return a proxy label for an unknown outcome: 1 if the probability is at least ``threshold``, else 0."""
    return (probability >= threshold).cast("int")


def format_record(wins: Column, losses: Column, win_pct: Column) -> Column:
    """Format a win-loss record, such as "3 Wins / 4 Losses (42.86% Win Rate)"."""
    return format_string("%d Wins / %d Losses (%.2f%% Win Rate)", wins, losses, win_pct)
