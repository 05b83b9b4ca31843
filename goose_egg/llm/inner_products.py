"""Exact top-k inner product search within score windows, using norm buckets and coordinate pruning.

This is the COORD method of LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). An inner product is the product
of the two norms and the cosine similarity. Vectors are bucketed by norm, so an anchor's score threshold becomes
a cosine threshold per bucket, which bounds every coordinate of any unit vector that can meet it. Each bucket
indexes its unit vectors in one sorted list per coordinate. Candidates must lie in the feasible range of each of
the anchor's *focus* coordinates, those with the largest magnitude. Only candidates can enter the result.

Buckets are scanned in descending norm order, and the score threshold rises as better matches are found.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# A bucket ends when it is full, or when it has the minimum size and norms drop below this ratio of its largest.
_BUCKET_SIZE_RANGE = (32, 2048)
_MIN_NORM_RATIO = 0.9
_ANCHOR_BATCH_SIZE = 256
# Widens the angle and norm bounds so that rounding never excludes a vector exactly on the boundary.
_TOLERANCE = 1e-6
# Above this candidate density, one matrix multiplication is cheaper than gathering the candidate vectors.
_DENSE_THRESHOLD = 1 / 64
# While the product of two norms stays below the limit, every partial sum of a score is exact in that dtype.
_EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52}


@dataclass(frozen=True)
class Vectors:
    """Integer row vectors (``values``) with their L2 norms (``lengths``) and unit or zero ``directions``."""

    values: np.ndarray
    lengths: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Vectors":
        """Decompose each row into its norm and direction."""
        norms = np.linalg.norm(values, axis=1)
        return cls(values, norms, values / np.maximum(norms, 1)[:, None])

    def __getitem__(self, rows: np.ndarray) -> "Vectors":
        return Vectors(self.values[rows], self.lengths[rows], self.directions[rows])


class Bucket:
    """Vectors of similar norm, with their directions indexed in one sorted list per coordinate."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        by_coordinate = np.ascontiguousarray(vectors.directions.T)
        order = np.argsort(by_coordinate, axis=1)
        self._lists = np.take_along_axis(by_coordinate, order, axis=1)
        self._places = np.empty(order.shape, np.int16)
        np.put_along_axis(self._places, order, np.arange(order.shape[1]), axis=1)

    def cosines_needed(
        self, anchor_norms: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cosine each anchor needs to reach ``scores`` in this bucket; above 1 is infeasible."""
        norms = self.vectors.lengths
        scale = anchor_norms * np.where(
            scores > 0, norms.max() * (1 + _TOLERANCE), norms.min() * (1 - _TOLERANCE)
        )
        return np.divide(
            scores, scale, out=np.where(scores > 0, np.inf, -1.0), where=scale > 0
        )

    def candidates(
        self, focus: np.ndarray, focus_values: np.ndarray, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return an anchor-by-vector mask of the vectors in the feasible range of every ``focus`` coordinate.

        ``focus_values`` are the anchors' directions at those coordinates. By the triangle inequality, the angles
        that a vector and an anchor make with an axis differ by at most the angle between the two.
        """
        axis_angle = np.arccos(np.clip(focus_values, -1, 1))
        max_angle = np.arccos(np.clip(min_cosines, -1, 1))[:, None] + _TOLERANCE
        low = np.cos(np.minimum(axis_angle + max_angle, np.pi))
        high = np.cos(np.maximum(axis_angle - max_angle, 0))
        starts = np.empty(focus.shape, np.int16)
        stops = np.empty(focus.shape, np.int16)
        for coordinate in np.unique(focus):
            mask = focus == coordinate
            starts[mask] = np.searchsorted(
                self._lists[coordinate], low[mask] - _TOLERANCE, "left"
            )
            stops[mask] = np.searchsorted(
                self._lists[coordinate], high[mask] + _TOLERANCE, "right"
            )
        feasible = np.ones((len(focus), self._places.shape[1]), bool)
        for coordinates, start, stop in zip(focus.T, starts.T, stops.T):
            narrowed = np.flatnonzero(stop - start < feasible.shape[1])
            ranks = self._places[coordinates[narrowed]]
            feasible[narrowed] &= (start[narrowed, None] <= ranks) & (
                ranks < stop[narrowed, None]
            )
        return feasible

    def verify(
        self, anchors: Vectors, candidates: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor index, vector index and exact score of each candidate that meets ``min_scores``."""
        score_bound = anchors.lengths.max() * self.vectors.lengths.max()
        exact_dtype = next(
            (
                dtype
                for dtype, limit in _EXACT_INTEGER_LIMITS.items()
                if score_bound < limit
            ),
            None,
        )
        if (
            exact_dtype
            and np.count_nonzero(candidates) > _DENSE_THRESHOLD * candidates.size
        ):
            products = (
                anchors.values.astype(exact_dtype)
                @ self.vectors.values.astype(exact_dtype).T
            )
            meets_threshold = candidates & (
                products >= min_scores.astype(exact_dtype)[:, None]
            )
            anchor_idx, row_idx = np.divmod(
                np.flatnonzero(meets_threshold), meets_threshold.shape[1]
            )
            return anchor_idx, row_idx, products[anchor_idx, row_idx].astype(np.int64)
        anchor_idx, row_idx = np.nonzero(candidates)
        scores = [
            self.vectors.values[mask] @ vector
            for mask, vector in zip(candidates, anchors.values)
        ]
        scores = np.concatenate(scores)
        meets_threshold = scores >= min_scores[anchor_idx]
        return (
            anchor_idx[meets_threshold],
            row_idx[meets_threshold],
            scores[meets_threshold],
        )


class TopK:
    """Running top ``k`` scores and their ids for each anchor and each of its score windows ``[low, high]``.

    Entries are sorted by descending score, with ties broken by smaller id. A window with ``low > high`` stays empty.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self._low, self._high = low, high
        self.scores, self.ids = (np.zeros((*low.shape, k), np.int64) for _ in range(2))
        self.filled = np.zeros((*low.shape, k), bool)

    def needed(self, anchors: np.ndarray) -> np.ndarray:
        """Return the minimum score that could still enter any of each anchor's windows."""
        thresholds = np.where(
            self.filled[anchors, :, -1], self.scores[anchors, :, -1], self._low[anchors]
        )
        return thresholds.min(
            axis=1,
            initial=np.iinfo(np.int64).max,
            where=thresholds <= self._high[anchors],
        )

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Insert each score into every window of its anchor where it ranks in the top k."""
        score = scores[:, None]
        kth_score = self.scores[anchors, :, -1]
        beats_kth = (score > kth_score) | (score == kth_score) & (
            ids[:, None] < self.ids[anchors, :, -1]
        )
        in_window = (self._low[anchors] <= score) & (score <= self._high[anchors])
        entry_idx, window_idx = np.nonzero(
            in_window & (beats_kth | ~self.filled[anchors, :, -1])
        )

        k = self.filled.shape[-1]
        all_scores, all_ids, filled = (
            field.reshape(-1, k) for field in (self.scores, self.ids, self.filled)
        )
        list_idx = anchors[entry_idx] * self._low.shape[1] + window_idx
        updated_lists = np.unique(list_idx)
        existing_idx, rank = np.nonzero(filled[updated_lists])
        list_idx = np.concatenate([list_idx, updated_lists[existing_idx]])
        scores = np.concatenate(
            [scores[entry_idx], all_scores[updated_lists[existing_idx], rank]]
        )
        ids = np.concatenate(
            [ids[entry_idx], all_ids[updated_lists[existing_idx], rank]]
        )
        order = np.lexsort((ids, -scores, list_idx))
        rank = np.arange(len(order)) - np.searchsorted(list_idx[order], list_idx[order])
        top_idx, rank = order[rank < k], rank[rank < k]
        all_scores[list_idx[top_idx], rank], all_ids[list_idx[top_idx], rank] = (
            scores[top_idx],
            ids[top_idx],
        )
        filled[list_idx[top_idx], rank] = True


def search(
    anchors: Vectors,
    rows: Vectors,
    ids: np.ndarray,
    top_k: TopK,
    is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    focus_size: int,
) -> None:
    """Update ``top_k`` from ``rows``. ``is_eligible`` maps anchor and row indices to a mask of allowed pairs."""
    focus = np.argsort(-np.abs(anchors.directions), axis=1)[:, :focus_size]
    focus_values = np.take_along_axis(anchors.directions, focus, axis=1)
    all_anchors = np.arange(len(focus))
    for members in bucket_by_norm(rows.lengths, ids):
        bucket = Bucket(rows[members])
        min_scores = top_k.needed(all_anchors)
        min_cosines = bucket.cosines_needed(anchors.lengths, min_scores)
        active_anchors = np.flatnonzero(min_cosines <= 1)
        for start in range(0, len(active_anchors), _ANCHOR_BATCH_SIZE):
            batch = active_anchors[start : start + _ANCHOR_BATCH_SIZE]
            mask = bucket.candidates(
                focus[batch], focus_values[batch], min_cosines[batch]
            ) & is_eligible(batch, members)
            anchor_idx, row_idx, scores = bucket.verify(
                anchors[batch], mask, min_scores[batch]
            )
            top_k.offer(batch[anchor_idx], ids[members[row_idx]], scores)


def limit_duplicate_vectors(
    values: np.ndarray, labels: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` rows with the smallest ids for each distinct vector and label.

    Duplicates tie for every anchor and ties go to the smaller id, so the dropped rows can never be in the top ``k``.
    Rows are sorted by checksum to make duplicates adjacent, then compared in full.
    """
    weights = np.random.default_rng(0).integers(1 << 62, size=values.shape[1])
    order = np.lexsort((ids, labels, values @ weights))
    positions = np.arange(len(ids))
    values = values[order]
    labels = labels[order]
    is_group_start = np.ones(len(ids), bool)
    is_group_start[1:] = (labels[1:] != labels[:-1]) | (values[1:] != values[:-1]).any(
        axis=1
    )
    return order[positions - np.maximum.accumulate(positions * is_group_start) < k]


def bucket_by_norm(norms: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the vector indices of each bucket, in descending norm order.

    Bucket capacity starts small and grows by up to a factor of four per bucket, so that the anchors' score
    thresholds tighten early.
    """
    order = np.lexsort((ids, -norms))
    negated_norms, (min_size, max_size) = -norms[order], _BUCKET_SIZE_RANGE
    start, capacity = 0, min_size
    while start < len(order):
        capacity = min(4 * capacity, max_size)
        similar_end = np.searchsorted(
            negated_norms, negated_norms[start] * _MIN_NORM_RATIO, "right"
        )
        end = int(np.clip(similar_end, start + min_size, start + capacity))
        yield order[start:end]
        start = end
