"""Forward selection of sparse features for logistic regression. Examples must fit in memory; features need not."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, sort_array, struct

from goose_egg.session import scratch_table

# L2 regularization strength (the precision of the Gaussian prior on each weight).
_L2_PENALTY = 0.15
# Minimum log-likelihood gain, at any of the candidate weights, for a feature to be selected.
_MIN_GAIN = 4.0
_CANDIDATE_WEIGHTS = (1.0, 2.0, 3.0, 5.0)
_NEWTON_STEPS = 30
# Number of features collected to the driver per batch. The rest are re-ranked for the next batch.
_FETCH_BATCH_SIZE = 500


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit_stepwise(
    ids: np.ndarray,
    labels: np.ndarray,
    fixed_features: np.ndarray,
    prior: Sequence[float],
    entries_df: DataFrame,
) -> tuple[list[float], dict[str, float]]:
    """Return the weights of ``fixed_features``, initialized from ``prior``, and of the selected features.

    The example ``ids`` must be sorted ascending. ``entries_df`` (``id``, ``feature``, ``value``) holds the
    candidate features as a sparse matrix. Spark ranks them by how well they explain the positive labels that
    the current model misses, and the top batch is collected. Each step selects the best feature in the batch
    and refits all weights. Once the batch no longer beats the uncollected features, all candidates are
    re-ranked. Selection stops when no feature reaches the minimum gain.
    """
    sparse_column = sort_array(collect_list(struct("id", "value"))).alias("column")
    features_df = scratch_table(entries_df.groupBy("feature").agg(sparse_column))
    labels = labels.astype(float)
    design = _Design(
        *np.nonzero(fixed_features),
        fixed_features[fixed_features != 0],
        *fixed_features.shape,
    )
    selected = []
    prior_mean = np.array(prior, float)
    weights = _fit_newton(design, labels, prior_mean, prior_mean)
    while len(
        candidates := _top_features_by_gain(
            features_df, selected, ids, labels, design.times(weights)
        )
    ):
        row_indices, col_indices, values = coo_arrays = _to_coo_arrays(
            candidates["column"].combine_chunks(), ids
        )
        gains = candidates["gain"].to_numpy()
        is_selected = np.zeros(len(candidates), bool)
        gain_threshold = (
            gains.min() if len(candidates) == _FETCH_BATCH_SIZE else _MIN_GAIN
        )
        while gains[best := int(gains.argmax())] >= gain_threshold:
            is_selected[best] = True
            selected.append(candidates["feature"][best].as_py())
            design = design.with_column(
                row_indices[col_indices == best], values[col_indices == best]
            )
            prior_mean = np.append(prior_mean, 0.0)
            weights = _fit_newton(design, labels, np.append(weights, 1.0), prior_mean)
            gains = np.where(
                is_selected,
                0.0,
                _log_likelihood_gains(labels, design.times(weights), *coo_arrays),
            )
    return weights[: len(prior)].tolist(), dict(
        zip(selected, weights[len(prior) :].tolist())
    )


def _top_features_by_gain(
    features_df: DataFrame,
    selected: list[str],
    ids: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
) -> pa.Table:
    """Return the top unselected features that reach the minimum gain, breaking ties by name descending."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                pc.invert(pc.is_in(batch["feature"], pa.array(selected, pa.string())))
            )
            gains = _log_likelihood_gains(
                labels, log_odds, *_to_coo_arrays(batch["column"], ids)
            )
            scored_batch = pa.record_batch(
                [*batch.columns, pa.array(gains)], [*batch.schema.names, "gain"]
            )
            yield scored_batch.filter(gains >= _MIN_GAIN)

    scored_df = features_df.mapInArrow(
        score_batches,
        "feature string, column array<struct<id long, value double>>, gain double",
    )
    return (
        scored_df.orderBy(desc("gain"), desc("feature"))
        .limit(_FETCH_BATCH_SIZE)
        .toArrow()
    )


def _to_coo_arrays(
    columns: pa.ListArray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse columns to COO format: row indices, column indices and values."""
    example_ids, values = (field.to_numpy() for field in columns.flatten().flatten())
    return (
        np.searchsorted(ids, example_ids),
        columns.value_parent_indices().to_numpy(),
        values,
    )


def _log_likelihood_gains(
    labels: np.ndarray,
    log_odds: np.ndarray,
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Return each column's log-likelihood gain at its best candidate weight, net of the L2 penalty."""

    def log_likelihood(weight: float) -> np.ndarray:
        new_log_odds = log_odds[row_indices] + weight * values
        return labels[row_indices] * new_log_odds - np.logaddexp(0.0, new_log_odds)

    baseline = log_likelihood(0.0)
    gains = [
        np.bincount(col_indices, log_likelihood(weight) - baseline)
        - _L2_PENALTY * weight**2 / 2
        for weight in _CANDIDATE_WEIGHTS
    ]
    return np.max(gains, axis=0)


class _Design(NamedTuple):
    """Sparse COO design matrix, so refit cost scales with the non-zeros rather than the feature count squared."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def with_column(self, row_indices: np.ndarray, values: np.ndarray) -> "_Design":
        new_entries = row_indices, np.full(len(row_indices), self.width), values
        return _Design(
            *map(np.append, self[:3], new_entries), self.height, self.width + 1
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )


def _fit_newton(
    design: _Design, labels: np.ndarray, weights: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design.times(weights))
        gradient = design.column_sums(labels - probabilities) - _L2_PENALTY * (
            weights - prior_mean
        )
        step = _solve_newton_step(design, probabilities * (1 - probabilities), gradient)
        max_abs_step = np.abs(step).max()
        weights = weights + step / max(1.0, max_abs_step)
        if max_abs_step < 1e-6:
            break
    return weights


def _solve_newton_step(
    design: _Design, variances: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve ``H @ step = gradient`` for the loss Hessian ``H`` using Jacobi-preconditioned conjugate gradients."""
    diagonal = (
        design._replace(values=design.values**2).column_sums(variances) + _L2_PENALTY
    )
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / diagonal
    error = initial_error = np.sum(residual**2 / diagonal)
    while error > 1e-12 * initial_error:
        hessian_product = (
            design.column_sums(variances * design.times(direction))
            + _L2_PENALTY * direction
        )
        step_size = error / np.sum(direction * hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = np.sum(residual**2 / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return step
