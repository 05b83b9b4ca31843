"""Evaluation metrics for binary classification. A hit (1) is the positive class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, explode, expr, greatest, lit, log1p

from goose_egg.functions.arithmetic import safe_divide
from goose_egg.functions.dates import ALL_SEASONS, season_label
from goose_egg.ml.classifiers import Classifier
from goose_egg.ml.examples import Examples

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRIC_COLUMNS = ["accuracy", "hit_precision", "hit_recall"]


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, weighted by the ``weight`` column if present."""
    weight = "weight" if "weight" in scored_df.columns else "1"
    return scored_df.groupBy(*by).agg(
        *(
            expr(
                f"zeroifnull(sum({weight}) FILTER (WHERE label = {label} AND prediction = {prediction})) AS {cell}"
            )
            for cell, (label, prediction) in CONFUSION_CELLS.items()
        )
    )


def binary_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts with ``row_count``, accuracy, precision and recall. A zero denominator yields 0."""
    return _with_metrics(confusion_counts(scored_df, by))


def season_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute :func:`binary_metrics` per ``model_name`` and season, plus an "all" rollup across seasons."""
    season_counts_df = confusion_counts(
        scored_df.withColumn("season", season_label("game_date")),
        ["model_name", "season"],
    )
    exploded_df = season_counts_df.withColumn(
        "season", explode(array("season", lit(ALL_SEASONS)))
    )
    return _with_metrics(
        exploded_df.groupBy("model_name", "season").agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
        )
    )


def confusion_matrix(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Return one row per model and label, with the counts of games predicted 0 and 1. Empty cells are 0."""
    models_df = scored_df.sparkSession.tvf.explode(lit(list(model_names))).toDF(
        "model_name"
    )
    counts_df = models_df.join(
        confusion_counts(scored_df, ["model_name"]), "model_name", "left"
    ).fillna(0)
    return counts_df.selectExpr(
        "model_name",
        "stack(2, 0, tn, fp, 1, fn, tp) AS (label, predicted_0, predicted_1)",
    )


def logistic_objective(classifier: Classifier, examples: Examples) -> DataFrame:
    """Return one row with ``games`` and a logistic model's regularised log loss, ``intercept`` and ``weights``."""
    intercept = classifier.model.intercept
    coefficients = classifier.model.coefficients.toArray().tolist()
    margin = sum(
        (col(name) * coef for name, coef in zip(examples.features, coefficients)),
        lit(intercept),
    )
    # Compute ln(1 + e^margin) in a numerically stable form that cannot overflow.
    softplus = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    loss = F.sum(col("weight") * (softplus - col("label") * margin))
    return examples.rows.agg(
        F.sum("weight").alias("games"),
        (loss + sum(coef**2 for coef in coefficients) / 2).alias("objective"),
        lit(intercept).alias("intercept"),
        lit(coefficients).alias("weights"),
    )


def _with_metrics(counts_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    row_count = tp + fp + fn + tn
    return counts_df.withColumns(
        {
            "row_count": row_count,
            "accuracy": safe_divide(tp + tn, row_count),
            "hit_precision": safe_divide(tp, tp + fp),
            "hit_recall": safe_divide(tp, tp + fn),
        }
    )
