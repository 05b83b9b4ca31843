"""Compute shingle sets, SuperMinHash signatures and exact intersection sizes for the texts within a task."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from goose_egg.llm.text import Words, combine_hashes

_EMPTY_SLOT = np.iinfo(np.int64).max
_SHINGLES_PER_CHUNK = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles of ``shingle_size`` words, after ASCII lowercasing.

    A text with fewer words becomes a single shingle, and a text with no words gives an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    starts, hashes = words.windows(shingle_size)
    sets = []
    for text_idx, shingles in enumerate(
        np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
    ):
        if len(shingles):
            shingles.sort()
            shingles = shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
        elif len(word_hashes := words.of_text(text_idx)):
            shingles = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
            )
        sets.append(shingles)
    return sets


def super_minhash(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``num_slots`` values for each set (Ertl, 2017).

    Each element seeds its own permutation of the slots, and assigns the slot at rank ``j`` the value ``j``
    plus a random fraction; each slot keeps its minimum. An element that is the minimum in one slot is thus
    less likely to be so in another, which gives lower variance than independent hash functions. Once all
    slots of a set are filled, later ranks cannot lower them, so large sets terminate after the first rank.
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)

    def draw_swaps_and_values(
        active: np.ndarray | slice, rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = _splitmix64_finalize(elements[active] + np.uint64(rank))
        swap_idx = rank + ((bits >> 32) * np.uint64(num_slots - rank) >> 32).astype(
            np.int64
        )
        return swap_idx, (rank << 32) + (bits & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def has_empty_slots(ids: np.ndarray) -> np.ndarray:
        return (signatures == _EMPTY_SLOT).any(axis=1)[ids]

    swap_idx, values = draw_swaps_and_values(slice(None), 0)
    np.minimum.at(signatures.reshape(-1), set_ids * num_slots + swap_idx, values)

    # Continue the Fisher-Yates shuffle only for elements of sets that still have empty slots.
    active = np.flatnonzero(has_empty_slots(set_ids))
    rows = np.arange(len(active))
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), (len(active), 1)
    )
    permutations[rows, swap_idx[active]] = 0
    for rank in range(1, num_slots):
        if not len(active):
            break
        swap_idx, values = draw_swaps_and_values(active, rank)
        np.minimum.at(
            signatures.reshape(-1),
            set_ids[active] * num_slots + permutations[rows, swap_idx],
            values,
        )
        permutations[rows, swap_idx] = permutations[rows, rank]
        still_active = has_empty_slots(set_ids[active])
        active, rows = active[still_active], rows[still_active]
    return signatures


def required_band_count(similarity: float, band_size: int, max_miss_prob: float) -> int:
    """Return the number of LSH bands needed to miss a pair at ``similarity`` with probability <= ``max_miss_prob``."""
    band_miss_prob = 1 - similarity**band_size
    return (
        math.ceil(math.log(max_miss_prob) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )


def band_buckets(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` signature values to a 64-bit LSH bucket."""
    bands = signatures.view(np.uint64).reshape(len(signatures), -1, band_size)
    buckets = combine_hashes(bands[:, :, slot] for slot in range(band_size))
    return (
        _splitmix64_finalize(buckets) + np.arange(bands.shape[1], dtype=np.uint64)
    ).view(np.int64)


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a square matrix whose off-diagonal entries are the exact pairwise intersection sizes.

    Only elements shared by multiple sets are used. Their incidence matrix is multiplied in chunks, with
    elements ordered by the first set that contains them so that each chunk involves few sets.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    _, first_indices, element_ids, counts = np.unique(
        np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    _, columns = np.unique(first_indices[element_ids[is_shared]], return_inverse=True)
    order = np.argsort(columns)
    columns = columns[order]
    set_ids = set_ids[is_shared][order]
    chunk_bounds = np.flatnonzero(np.diff(columns // _SHINGLES_PER_CHUNK)) + 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for chunk_columns, chunk_set_ids in zip(
        np.split(columns, chunk_bounds), np.split(set_ids, chunk_bounds)
    ):
        unique_set_ids, rows = np.unique(chunk_set_ids, return_inverse=True)
        incidence = np.zeros((len(unique_set_ids), _SHINGLES_PER_CHUNK), np.float32)
        incidence[rows, chunk_columns % _SHINGLES_PER_CHUNK] = 1
        intersection_sizes[np.ix_(unique_set_ids, unique_set_ids)] += (
            incidence @ incidence.T
        ).astype(np.int64)
    return intersection_sizes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
