"""Promote a retrained tree model for use by the pick board by writing its leaves to the warehouse's leaves table.

The table is initialized from the supplied leaves. Promotion atomically replaces the leaves with that model name
and preserves those of other models. Reports and streams then score with the promoted model.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, zeroifnull

from goose_egg.ml import metrics, splits
from goose_egg.ml.boosting import BoostedTrees, fit_boosted
from goose_egg.ml.classifiers import load_forest_leaves
from goose_egg.ml.deep_forest import grow_forest
from goose_egg.ml.examples import Examples, aggregate_examples, count_examples
from goose_egg.ml.frozen import frozen_scorer
from goose_egg.operators import board, grading
from goose_egg.plans import training
from goose_egg.schemas import FEATURE_COLUMNS, MODEL_LEAVES
from goose_egg.sources.warehouse import PICK_BOARD, Warehouse

log = logging.getLogger(__name__)

LEAVES_TABLE = "model_leaves"


def promote_forest(
    warehouse: Warehouse,
    examples: DataFrame,
    supplied: DataFrame | None = None,
    trees: int = 100,
) -> DataFrame:
    """Train a full-depth forest on 80% of ``examples``, promote it as "forest" and return its leaves.

    Accuracy, precision and recall on the 20% holdout set are written to the ``frozen_forest_metrics`` table.
    If there are no training rows, nothing is replaced and an empty DataFrame is returned.
    """
    counts = count_examples(splits.split_train_test(examples), by=["subset"])
    train_examples = Examples.of(counts.filter(~splits.is_test_row()), FEATURE_COLUMNS)
    if not train_examples.games:
        return _empty_promotion_result(warehouse, "forest")
    promoted_leaves = promote_model(
        warehouse, "forest", grow_forest(train_examples, trees), supplied
    )
    report = metrics.binary_metrics(
        frozen_scorer(promoted_leaves, "forest")(counts.filter(splits.is_test_row()))
    )
    training.metrics_table(warehouse, "frozen_forest").replace(
        report.withColumnRenamed("row_count", "test_rows")
    )
    return promoted_leaves


def promote_boosted(
    warehouse: Warehouse,
    examples: DataFrame,
    supplied: DataFrame | None = None,
    trees: int = 100,
) -> DataFrame:
    """Train boosted trees on all ``examples``, promote the model as "boosted" and return its leaves.

    Unless both labels are present, nothing is replaced and an empty DataFrame is returned.
    """
    all_examples = aggregate_examples(examples)
    if not all_examples.has_both_labels:
        return _empty_promotion_result(warehouse, "boosted")
    return promote_model(
        warehouse, "boosted", fit_boosted(all_examples, trees).leaves, supplied
    )


def promote_saved_model(
    warehouse: Warehouse, name: str, supplied: DataFrame | None
) -> DataFrame:
    """Promote the forest or boosted model saved under ``name`` and return its leaves."""
    folder = warehouse.model(name)
    is_boosted = folder.current().details.get("kind") == "leaves"
    return promote_model(
        warehouse,
        name,
        BoostedTrees.load(folder).leaves if is_boosted else load_forest_leaves(folder),
        supplied,
    )


def promote_model(
    warehouse: Warehouse, name: str, new_leaves: DataFrame, supplied: DataFrame | None
) -> DataFrame:
    """Store ``new_leaves`` as model ``name``, with leaf IDs that no other model uses, and return the stored rows."""
    other_leaves = read_current_leaves(warehouse, supplied).filter(
        col("model_name") != name
    )
    min_id, max_id = other_leaves.agg(
        zeroifnull(F.min("leaf_id")), zeroifnull(F.max("leaf_id"))
    ).first()
    id_offset = monotonically_increasing_id() + 1
    leaf_id = max_id + id_offset if max_id < 2**62 else min_id - id_offset
    model_leaves = new_leaves.withColumns({"leaf_id": leaf_id, "model_name": lit(name)})
    all_leaves = other_leaves.unionByName(model_leaves, allowMissingColumns=True)
    stored_leaves = warehouse.table(LEAVES_TABLE).replace(
        all_leaves, **{f"promoted_{name}": True}
    )
    log.info("Promoted model %s in %s", name, warehouse.root)
    return stored_leaves.filter(col("model_name") == name)


def is_promoted(warehouse: Warehouse, name: str) -> bool:
    """Return whether the stored leaves of model ``name`` were promoted rather than copied from the supplied leaves."""
    return f"promoted_{name}" in warehouse.table(LEAVES_TABLE).current().details


def read_current_leaves(
    warehouse: Warehouse, supplied: DataFrame | None = None
) -> DataFrame:
    """Read the warehouse's leaves table, falling back to ``supplied`` if no model has been promoted yet."""
    if (table := warehouse.table(LEAVES_TABLE)).exists():
        return table.read()
    return (
        warehouse.spark.createDataFrame([], MODEL_LEAVES).limit(0)
        if supplied is None
        else supplied
    )


def rebuild_board(
    warehouse: Warehouse, name: str, supplied: DataFrame | None = None
) -> DataFrame:
    """Rebuild and overwrite the pick board from the stored predictions, results and leaves, without retraining."""
    outcomes = grading.join_results_left(
        warehouse.predictions.read(), warehouse.results.read()
    )
    scorer = frozen_scorer(read_current_leaves(warehouse, supplied), name)
    return warehouse.table(PICK_BOARD).replace(board.pick_board(outcomes, scorer))


def _empty_promotion_result(warehouse: Warehouse, name: str) -> DataFrame:
    log.warning(
        "There is too little to learn from, so the model %s stays as it is", name
    )
    return (
        read_current_leaves(warehouse).limit(0).withColumn("games", lit(0).cast("long"))
    )
