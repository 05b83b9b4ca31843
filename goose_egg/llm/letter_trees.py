"""K-d trees over the letter counts of words.

A single edit adds at most one letter and removes at most one, so words within one edit have count vectors
within an L1 distance of two. Counts are unary-encoded in one 64-bit code per word, where each bit means
"this letter occurs at least n times". Each tree split then tests one bit, the corners of a bounding box are the
bitwise AND and OR of its codes, and the distance from a word to a box is the number of bits outside its bounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ANY_COUNTS_MASK = np.uint64(2**64 - 1)

_CODE_BITS = 64
# Code points are counted modulo this size. Collisions can only reduce distances, so they cause no false negatives.
_ALPHABET_SIZE = 256
_MAX_LETTER_COUNT = 255
# Approximate number of (word, box) pairs that a search processes at a time.
_MAX_FRONTIER_SIZE = 1 << 16


def letter_counts(code_points: np.ndarray) -> np.ndarray:
    """Return the letter count vector for each row of ``code_points``."""
    row_offsets = np.arange(len(code_points))[:, None] * _ALPHABET_SIZE
    flat_idx, counts = np.unique(
        row_offsets + code_points % _ALPHABET_SIZE, return_counts=True
    )
    vectors = np.zeros(len(code_points) * _ALPHABET_SIZE, np.uint8)
    vectors[flat_idx] = np.minimum(counts, _MAX_LETTER_COUNT)
    return vectors.reshape(-1, _ALPHABET_SIZE)


@dataclass(frozen=True)
class Axes:
    """Bit layout of a code: bit ``n`` is set if the word contains ``letters[n]`` at least ``counts[n]`` times."""

    letters: np.ndarray
    counts: np.ndarray

    @classmethod
    def dividing(cls, vectors: np.ndarray) -> "Axes":
        """Select the 64 thresholds that split the count vectors most evenly."""
        rows, letters = np.nonzero(vectors)
        histogram = np.zeros((_ALPHABET_SIZE, _MAX_LETTER_COUNT + 1), np.int64)
        np.add.at(histogram, (letters, vectors[rows, letters]), 1)
        at_least = histogram[:, :0:-1].cumsum(axis=1)[:, ::-1]
        smaller_side = np.minimum(at_least, len(vectors) - at_least)
        letters, counts = np.unravel_index(
            np.argsort(-smaller_side, axis=None, kind="stable")[:_CODE_BITS],
            at_least.shape,
        )
        return cls(letters, counts + 1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode count vectors as 64-bit unary codes."""
        bits = np.packbits(
            vectors[:, self.letters] >= self.counts, axis=1, bitorder="little"
        )
        return np.ascontiguousarray(bits).view("<u8").ravel()


def within_one_edit_of_box(
    codes: np.ndarray, low: np.ndarray, high: np.ndarray, is_longer: bool
) -> np.ndarray:
    """Return a mask of the words that one edit could move into the bounding box ``[low, high]``.

    A word may have one extra letter. It may also be missing one, unless ``is_longer`` indicates that it is
    longer than the words in the box.
    """
    extra, missing = codes & ~high, low & ~codes
    return (extra & extra - 1) | (missing if is_longer else missing & missing - 1) == 0


@dataclass(frozen=True)
class KdTree:
    """Array-backed k-d tree in which node ``n`` holds the words ``order[start[n] : start[n] + size[n]]``.

    Its bounding box is ``[low[n], high[n]]`` and its children are ``child[n]`` and ``child[n] + 1``.
    For a leaf, ``child[n]`` is 0.
    """

    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    start: np.ndarray
    size: np.ndarray
    order: np.ndarray

    @classmethod
    def build(
        cls, codes: np.ndarray, leaf_size: float, *, fill_space: bool = False
    ) -> "KdTree":
        """Build the tree level by level, splitting each node on its most balanced bit.

        Splitting stops when a node has at most ``leaf_size`` words or all its codes are equal. Bounding boxes are
        tight by default. With ``fill_space``, the leaves partition the whole space, so any word is in exactly one.
        """
        order = np.arange(len(codes))
        levels = []
        num_nodes = 1
        start = np.array([0])
        size = np.array([len(codes)])
        low = np.zeros(1, np.uint64)
        high = np.full(1, ANY_COUNTS_MASK)
        while len(size):
            node, positions = expand_ranges(start, size)
            level_codes = codes[order[positions]]
            offsets = np.cumsum(size) - size
            bits = np.unpackbits(
                level_codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
            )
            bit_counts = np.add.reduceat(bits, offsets, dtype=np.int32)
            axis = np.minimum(bit_counts, size[:, None] - bit_counts).argmax(axis=1)
            n_right = bit_counts[np.arange(len(size)), axis]
            bit = np.uint64(1) << axis.astype(np.uint64)
            should_split = (size > leaf_size) & (0 < n_right) & (n_right < size)
            if not fill_space:
                low = np.bitwise_and.reduceat(level_codes, offsets)
                high = np.bitwise_or.reduceat(level_codes, offsets)
            levels.append(
                (
                    low,
                    high,
                    np.where(
                        should_split, num_nodes + 2 * np.cumsum(should_split) - 2, 0
                    ),
                    start,
                    size,
                )
            )
            order[positions] = order[
                positions[
                    np.argsort(2 * node + (level_codes & bit[node] > 0), kind="stable")
                ]
            ]
            children = (
                (low, low | bit),
                (high & ~bit, high),
                (start, start + size - n_right),
                (size - n_right, n_right),
            )
            low, high, start, size = (
                np.column_stack(pair)[should_split].ravel() for pair in children
            )
            num_nodes += len(size)
        return cls(*map(np.concatenate, zip(*levels)), order)

    def leaves_in_reach(
        self, codes: np.ndarray, is_longer: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Range search: yield chunks of (index into ``codes``, leaf) pairs that pass :func:`within_one_edit_of_box`."""
        stack = [(np.arange(len(codes)), np.zeros(len(codes), np.int64))]
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > _MAX_FRONTIER_SIZE:
                stack += zip(np.array_split(queries, 2), np.array_split(nodes, 2))
            elif len(queries):
                hits = np.flatnonzero(
                    within_one_edit_of_box(
                        codes[queries], self.low[nodes], self.high[nodes], is_longer
                    )
                )
                queries, nodes = queries[hits], nodes[hits]
                children = self.child[nodes]
                leaves = np.flatnonzero(children == 0)
                inner = np.flatnonzero(children)
                yield queries[leaves], nodes[leaves]
                stack.append(
                    (
                        np.tile(queries[inner], 2),
                        np.concatenate([children[inner], children[inner] + 1]),
                    )
                )

    def words_in_reach(
        self, codes: np.ndarray, is_longer: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded chunks of (index into ``codes``, tree word index) candidate pairs from the matching leaves."""
        for queries, leaves in self.leaves_in_reach(codes, is_longer):
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(self.size[leaves]) // _MAX_FRONTIER_SIZE)
                )
                + 1
            )
            for query_chunk, leaf_chunk in zip(
                np.split(queries, split_points), np.split(leaves, split_points)
            ):
                pair_idx, positions = expand_ranges(
                    self.start[leaf_chunk], self.size[leaf_chunk]
                )
                yield query_chunk[pair_idx], self.order[positions]


def expand_ranges(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` into parallel arrays of range indices and positions."""
    range_idx = np.repeat(np.arange(len(size)), size)
    return (
        range_idx,
        np.arange(len(range_idx)) + (start - np.cumsum(size) + size)[range_idx],
    )
