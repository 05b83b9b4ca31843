"""Word tokenization and memory-bounded batch processing of text columns."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Approximate slice size, which bounds the working memory of batch functions. A single text may exceed it.
SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ArrayBatches = Iterator[pa.Array]


def map_texts(
    text: Column, batch_fn: Callable[[ArrayBatches], ArrayBatches], return_type: str
) -> Column:
    """Apply ``batch_fn`` to the slices of each task's texts, producing one ``return_type`` value per text.

    Texts are never split across slices. Nulls become empty strings, and invalid UTF-8 becomes replacement characters.
    """

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return batch_fn(
            text_slice
            for texts in batches
            for text_slice in slice_by_bytes(texts, texts)
        )

    return map_slices(make_valid_utf8(coalesce(text, lit(""))))


def slice_by_bytes(
    rows: pa.Array | pa.RecordBatch, texts: pa.Array
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split ``rows`` into consecutive slices whose ``texts`` total about :data:`SLICE_BYTES`."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(start, end - start)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from arrays or lists of equal length."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def combine_hashes(hash_arrays: Iterator[np.ndarray]) -> np.ndarray:
    """Combine same-shaped arrays of 64-bit hashes element-wise into order-sensitive hashes."""
    combined = next(hash_arrays).copy()
    for hashes in hash_arrays:
        combined *= _HASH_MULTIPLIER
        combined += hashes
    return combined


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as a flat array of 64-bit hashes.

    ``owners`` holds each word's text index. ``bounds`` holds offsets: text ``n`` spans ``bounds[n]:bounds[n + 1]``.
    """

    hashes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace, hashing each distinct word once."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        words = tokens.filter(is_word).dictionary_encode()
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            hashes[words.indices.to_numpy()],
            text_indices,
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def of_text(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every n-gram of ``size`` words that lies within a single text."""
        num_windows = max(len(self.hashes) - size + 1, 0)
        hashes = combine_hashes(
            self.hashes[shift : shift + num_windows] for shift in range(size)
        )
        starts = np.flatnonzero(
            self.owners[:num_windows] == self.owners[size - 1 : size - 1 + num_windows]
        )
        return starts, hashes[starts]
