"""Spark ML logistic regression and random forest classifiers for predicting a scoreless first inning."""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from goose_egg.ml.binned_forest import refit_forest
from goose_egg.ml.deep_forest import VOTE_SCALE
from goose_egg.ml.examples import Examples
from goose_egg.ml.leaves import BOUND_COLUMNS, GROWN_LEAF_SCHEMA
from goose_egg.ml.splits import SEED
from goose_egg.operators.columns import require_columns
from goose_egg.operators.skew import join_lookup
from goose_egg.schemas import FEATURE_COLUMNS
from goose_egg.session import scratch_table
from goose_egg.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "weightCol": "weight",
    "predictionCol": "_class",
}
# Spark ML's default column name, "probability", would collide with one of our features.
_PROBABILITY_COLUMN = "_chances"
# Declares two classes to the forest, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Up to this many games, a histogram (2 labels, 3 features, 32 bins each) may be no smaller than one row per game.
_SMALL_DATASET_GAMES = 2 * 32**3

# Logistic regression has converged if no component of the mean loss gradient exceeds this in absolute value.
_GRADIENT_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark ML pipeline consisting of a feature assembler and a model."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, folder: VersionedFolder) -> "Classifier":
        """Load the latest classifier saved in ``folder``."""
        return cls(PipelineModel.load(folder.location()))

    def save(self, folder: VersionedFolder) -> None:
        """Save this classifier to ``folder``. The previous version stays active until the save completes."""
        folder.replace_with(self.pipeline.save, kind="pipeline")

    @property
    def model(self) -> Model:
        """The underlying Spark ML model."""
        return self.pipeline.stages[-1]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the probability of a hit from 0 to 1, and ``prediction``, which is 1 if the score exceeds 0.5.

        Traversing a hundred trees costs far more than a join, so tree models score each distinct
        feature vector only once.
        """
        features = self.pipeline.stages[0].getInputCols()
        require_columns(rows, features)
        if isinstance(self.model, LogisticRegressionModel):
            return self.score_each(rows)
        distinct_df = (
            rows.select(*features)
            .distinct()
            .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        )
        scores_df = scratch_table(self.score_each(distinct_df))
        return join_lookup(rows, scores_df, features, resize=True).select(
            *rows.columns, "score", "prediction"
        )

    def score_each(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`score`, but without a shuffle. Use it when few rows share a feature vector."""
        probabilities = vector_to_array(col(_PROBABILITY_COLUMN))
        scored_df = self.pipeline.transform(rows).select(
            *rows.columns, probabilities[1].alias("score")
        )
        return scored_df.withColumn("prediction", (col("score") > 0.5).cast("int"))


def no_scores(rows: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the output columns of :meth:`Classifier.score`, for when there is no training data."""
    return rows.limit(0).selectExpr("*", "0D AS score", "0 AS prediction")


def fit_logistic(examples: Examples, max_iterations: int = 1000) -> Classifier:
    """Fit an L2-regularised logistic regression on unscaled features, and warn if it does not converge.

    The objective is the total log loss plus half the sum of the squared coefficients.
    """
    estimator = LogisticRegression(
        family="binomial",
        maxIter=max_iterations,
        # Spark minimises the mean loss, so divide the penalty by the number of games.
        regParam=1 / max(examples.games, 1),
        standardization=False,
        # Rounding error in the total loss keeps the line search from detecting gradients much smaller than this.
        tol=1e-7,
        **_COLUMN_PARAMS,
    )
    classifier = _fit(estimator, examples, examples.weighted())
    if (
        max_gradient := _max_gradient_component(classifier, examples)
    ) > _GRADIENT_TOLERANCE:
        log.warning(
            "The logistic fit stopped short of the minimum, where the mean loss has a slope of %.2g",
            max_gradient,
        )
    return classifier


def fit_forest(
    examples: Examples, trees: int = 100, max_depth: int = 6, seed: int = SEED
) -> Classifier:
    """Fit a random forest that bootstraps individual games and considers a third of the features at each split.

    Trains on all games. Except on small datasets, they are sampled as counts; see :mod:`goose_egg.ml.binned_forest`.
    """
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        cacheNodeIds=True,
        seed=seed,
        **_COLUMN_PARAMS,
    )
    if examples.games <= _SMALL_DATASET_GAMES:
        games_df = examples.single_games(examples.games, seed)
        return _fit(
            estimator, examples, games_df.withMetadata("label", _BINARY_LABEL_METADATA)
        )
    dummy_exprs = [
        *(f"double(id) AS {name}" for name in examples.features),
        "0 AS label",
        "1 AS weight",
    ]
    dummy_df = examples.rows.sparkSession.range(2, numPartitions=1).selectExpr(
        *dummy_exprs
    )
    assembler, template = _fit(
        estimator, examples, dummy_df.withMetadata("label", _BINARY_LABEL_METADATA)
    ).pipeline.stages
    return Classifier(PipelineModel([assembler, refit_forest(template, examples)]))


def load_forest_leaves(folder: VersionedFolder) -> DataFrame:
    """Load the forest saved in ``folder`` as a leaf table. Each vote is ``(hit rate - 0.5) * VOTE_SCALE``, rounded."""
    bound_columns = BOUND_COLUMNS
    vote_scale = VOTE_SCALE

    def extract_leaves(tree: pa.Table) -> pa.Table:
        nodes = {node["id"]: node for node in tree["nodeData"].to_pylist()}
        leaves = []
        stack = [(nodes[0], {"tree_no": tree["treeID"][0].as_py() + 1})]
        while stack:
            node, bounds = stack.pop()
            if node["leftChild"] < 0:
                misses, hits = node["impurityStats"]
                vote = round(vote_scale / 2 * (hits - misses) / (hits + misses or 1))
                leaves.append({**bounds, "vote": vote, "games": round(hits + misses)})
                continue
            lower_col, upper_col = bound_columns[2 * node["split"]["featureIndex"] :][
                :2
            ]
            (threshold,) = node["split"]["leftCategoriesOrThreshold"]
            stack.append((nodes[node["rightChild"]], bounds | {lower_col: threshold}))
            stack.append((nodes[node["leftChild"]], bounds | {upper_col: threshold}))
        return pa.Table.from_pylist(leaves, schema)

    classifier = Classifier.load(folder)
    features = classifier.pipeline.stages[0].getInputCols()
    if (
        not isinstance(classifier.model, RandomForestClassificationModel)
        or features != FEATURE_COLUMNS
    ):
        raise ValueError(f"{folder.path} holds no forest over {FEATURE_COLUMNS}.")
    schema = to_arrow_schema(StructType.fromDDL(GROWN_LEAF_SCHEMA))
    nodes_df = folder.spark.read.parquet(
        f"{folder.location()}/stages/*_{classifier.model.uid}/data"
    )
    return nodes_df.groupBy("treeID").applyInArrow(extract_leaves, GROWN_LEAF_SCHEMA)


def _max_gradient_component(classifier: Classifier, examples: Examples) -> float:
    """Return the largest absolute gradient component of a logistic model's regularised loss, averaged over games."""
    gradient_exprs = [
        f"sum(weight * (score - label) * {name})" for name in ("1", *examples.features)
    ]
    gradients = classifier.score_each(examples.rows).selectExpr(*gradient_exprs).first()
    penalties = [0.0, *classifier.model.coefficients.toArray()]
    return (
        max(abs(gradient + penalty) for gradient, penalty in zip(gradients, penalties))
        / examples.games
    )


def _fit(estimator: Estimator, examples: Examples, rows: DataFrame) -> Classifier:
    assembler = VectorAssembler(
        inputCols=list(examples.features), outputCol=_COLUMN_PARAMS["featuresCol"]
    )
    classifier = Classifier(
        Pipeline(
            stages=[assembler, estimator.setProbabilityCol(_PROBABILITY_COLUMN)]
        ).fit(rows)
    )
    # Drop the training summary: it references the session, which Spark 4.1 cannot serialise once it has created an Observation.
    classifier.model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return classifier
