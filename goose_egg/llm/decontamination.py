"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

A benchmark item matches a document if the word-level edit distance (insertions, deletions and substitutions)
to some span of the document is within the item's edit budget. Case and punctuation are ignored. An item with
a budget of ``k`` is split into ``k + 1`` pieces, and any matching span must contain at least one of them
unchanged. Tasks therefore look up the pieces first, and compute the edit distance only around the hits,
using Myers' bit-parallel algorithm.

Items generated from the same template share pieces, so most hits can be false positives. A vectorized
prefilter discards hits with too few of the item's words nearby, without introducing false negatives.

Items in a script without word separators are also matched at the character level, against documents that
use such a script. See :class:`EditBudget`.

The benchmark is indexed once and broadcast in blocks of bounded size. The corpus is scanned
once per block and never shuffled.
"""

import logging
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from goose_egg.llm.text import Words, combine_hashes, map_texts
from goose_egg.session import scratch_table

# Target text size per block of items. For typical prose, the index is about twice this size.
BLOCK_BYTES = 32_000_000

_LOG = logging.getLogger(__name__)

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# Spreads code points over all 64 bits. The multiplier is odd, so distinct code points never collide.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Longer pieces are indexed by their prefix, since any span that contains a piece also contains its prefix.
_MAX_PIECE_LENGTH = 16
_FILTER_BITS = 24
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
# Maximum number of hits, or of their items' words, processed at a time.
_CHUNK_SIZE = 1 << 18
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "item_words": pa.int32(),
        "end_word": pa.int32(),
    }
)


@dataclass(frozen=True)
class EditBudget:
    """The maximum edit distance for a match: ``error_pct`` percent of an item's word count, rounded down.

    There is no minimum item length; by default, items under five words must match exactly. Such items can occur in
    ordinary text by chance, so each match includes the item's length. An item mostly in a script without spaces is
    also matched on its alphanumeric characters, with the same percentage of its unspaced characters as the budget.
    """

    error_pct: int = 20

    def __post_init__(self):
        if not 0 <= self.error_pct < 100:
            raise ValueError("The error budget must be 0 to 99 percent.")

    def edits(self, num_words: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum number of edits allowed for an item with ``num_words`` words."""
        return num_words * self.error_pct // 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair from ``docs`` (``doc_id``, ``text``) and ``benchmark`` (``item_id``, ``text``).

    Each row has both ids, the minimum edit ``distance``, the item length ``item_words``, and the 1-based
    ``end_word`` of the first best match. All three are measured in alphanumeric characters for an item that
    matches only at the character level. Each block of items has about ``block_bytes`` of text.

    Null and empty texts never match, on either side. Null ids are passed through. Duplicate items count
    once, while duplicate documents each produce their own rows. Texts are searched in full, regardless of length.
    Other columns are ignored, whatever their names. If either input is empty, the result is empty.
    """
    block_matches = []
    for block in _broadcast_index_blocks(benchmark, budget, block_bytes):
        block_matches.append(
            scratch_table(docs.select("doc_id", inline(_find_block_matches(block))))
        )
        block.destroy()
    return reduce(DataFrame.unionByName, block_matches)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    block_bytes: int = BLOCK_BYTES,
    min_item_words: int = 1,
) -> DataFrame:
    """Return the rows with no :func:`find_leaks` match, unchanged. Rows are filtered during the scan, without a join.

    Increase ``min_item_words`` to keep documents that match only very short items, such as "yes".
    Rows are evaluated independently, including duplicates and rows with a null id. Null and empty texts are kept.
    With multiple blocks of items, the intermediate result is materialized between blocks.
    """
    for block_idx, block in enumerate(
        _broadcast_index_blocks(benchmark, budget, block_bytes)
    ):
        longest_item_words = zeroifnull(
            array_max(_find_block_matches(block)["item_words"])
        )
        docs = (scratch_table(docs) if block_idx else docs).filter(
            longest_item_words < max(min_item_words, 1)
        )
    return docs


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched item count, closest item and longest item length.

    Ties for the closest item are broken by smallest id. Rows are evaluated independently, including those with
    a duplicate or null id. Other edge cases are handled as in :func:`find_leaks`.
    """
    df = docs.select("doc_id", "text", array().alias("found"))
    for block_idx, block in enumerate(
        _broadcast_index_blocks(benchmark, budget, block_bytes)
    ):
        df = (scratch_table(df) if block_idx else df).withColumn(
            "found", concat("found", _find_block_matches(block))
        )
    closest_expr = (
        "array_min(transform(found, one -> struct(one.distance, one.item_id)))"
    )
    return df.selectExpr(
        *(
            "doc_id",
            "size(found) > 0 AS contaminated",
            "bigint(size(array_distinct(found.item_id))) AS n_items",
        ),
        *(
            f"{closest_expr}.item_id AS closest_item",
            f"{closest_expr}.distance AS distance",
        ),
        "array_max(found.item_words) AS longest_item_words",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose id is in ``leaks``. The anti join is null-safe, so a null id drops all rows with a null id."""
    leaked_ids = leaks.select("doc_id")
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )


def myers_search(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span.

    Each column of the distance matrix is encoded as two bit vectors of its +1 and -1 deltas (Myers, 1999).
    Python integers have arbitrary precision, so the pattern length is not limited by the machine word size.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
        if distance < best[0]:
            best = distance, end
    return best


def _broadcast_index_blocks(
    benchmark: DataFrame, budget: EditBudget, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast each block's :func:`_build_indexes` result as dicts, which executors can load without this package."""
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    items = items.dropna(subset="text").distinct()
    num_blocks = (
        1 + (benchmark.agg(F.sum(octet_length("text"))).first()[0] or 0) // block_bytes
    )
    num_skipped = 0
    for block_idx in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).toArrow()
        word_index, char_index = _build_indexes(block_items, budget)
        num_skipped += len(block_items) - len(
            np.union1d(word_index.piece_items, char_index.piece_items)
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            (vars(word_index), vars(char_index))
        )
    if num_skipped:
        _LOG.warning(
            "Benchmark items without a letter or digit, which cannot be sought: %d",
            num_skipped,
        )


def _build_indexes(
    items: pa.Table, budget: EditBudget
) -> tuple["_PieceIndex", "_PieceIndex"]:
    """Build the word-level and character-level indexes. Both use the same numbering over all items."""
    ids, texts = (items[name].combine_chunks() for name in ("item_id", "text"))
    words = _tokenize_words(texts)
    normalized = _normalize_alphanumeric(texts)
    unspaced_counts = pc.count_substring_regex(
        normalized, _UNSPACED_SCRIPT_PATTERN
    ).to_numpy()
    use_chars = 2 * unspaced_counts > pc.utf8_length(normalized).to_numpy()
    # Skip word matching for items that are a single unspaced token, since character matching covers them.
    use_words = words.counts() > use_chars
    chars = _tokenize_chars(pc.if_else(use_chars, normalized, ""))
    return (
        _PieceIndex.of(ids, words, budget.edits(words.counts()), use_words),
        _PieceIndex.of(
            ids, chars, budget.edits(unspaced_counts.astype(np.int64)), use_chars
        ),
    )


def _find_block_matches(block: Broadcast) -> Column:
    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_index, char_index = (_PieceIndex(**fields) for fields in block.value)
        for texts in batches:
            text_matches = word_index.matches(_tokenize_words(texts))
            if len(char_index.pieces):
                chars = _tokenize_chars(
                    pc.if_else(
                        pc.match_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN),
                        texts,
                        "",
                    )
                )
                text_matches = [
                    char_matches | word_matches
                    for char_matches, word_matches in zip(
                        char_index.matches(chars), text_matches
                    )
                ]
            yield pa.array(
                [list(matches.values()) for matches in text_matches],
                pa.list_(_MATCH_TYPE),
            )

    return map_texts(
        col("text"),
        search_batches,
        "array<struct<item_id long, distance int, item_words int, end_word int>>",
    )


@dataclass(frozen=True)
class _PieceIndex:
    """An index over a block of items: the sorted hashes of their ``pieces``, each with its item and offset.

    Item ``n`` has the words ``words[bounds[n]:bounds[n + 1]]`` and an edit budget of ``edits[n]``. In a
    character-level index, each character is treated as a word.
    """

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    edits: np.ndarray
    piece_lengths: list[int]
    pieces: np.ndarray
    piece_items: np.ndarray
    piece_offsets: np.ndarray

    @classmethod
    def of(
        cls, ids: pa.Array, words: Words, edits: np.ndarray, include_mask: np.ndarray
    ) -> "_PieceIndex":
        item_lengths = words.counts()
        piece_counts = np.where(include_mask, edits + 1, 0)
        items = np.repeat(np.arange(len(item_lengths), dtype=np.int32), piece_counts)
        piece_idx = (
            np.arange(len(items)) - (np.cumsum(piece_counts) - piece_counts)[items]
        )
        offsets, ends = (
            item_lengths[items] * boundary // piece_counts[items]
            for boundary in (piece_idx, piece_idx + 1)
        )
        ends = np.minimum(ends, offsets + _MAX_PIECE_LENGTH)
        lengths = np.unique(ends - offsets).tolist()
        pieces = np.zeros(len(items), np.uint64)
        for length in lengths:
            length_mask = ends - offsets == length
            starts = words.bounds[items[length_mask]] + offsets[length_mask]
            pieces[length_mask] = combine_hashes(
                words.hashes[starts + shift] for shift in range(length)
            )
        order = np.argsort(pieces)
        return cls(
            ids,
            words.hashes,
            words.bounds,
            edits,
            lengths,
            pieces[order],
            items[order],
            offsets[order],
        )

    def matches(self, words: Words) -> list[dict[int, tuple]]:
        """Return the matches for each text, keyed by item index."""
        text_matches = [{} for _ in words.counts()]
        for (text, item), starts in self._likely_starts(words).items():
            pattern, sequence = self.words[
                self.bounds[item] : self.bounds[item + 1]
            ].tolist(), words.of_text(text)
            edits, results = int(self.edits[item]), []
            for low, high in _merge_ranges(
                (max(start - edits, 0), start + len(pattern) + edits)
                for start in sorted(starts)
            ):
                distance, end = myers_search(pattern, sequence[low:high].tolist())
                results.append((distance, low + end))
            distance, end = min(results)
            if distance <= edits:
                text_matches[text][item] = (
                    self.ids[item].as_py(),
                    distance,
                    len(pattern),
                    end,
                )
        return text_matches

    def _likely_starts(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Return the item's start positions, assuming no edits, for each candidate (text, item) pair."""
        candidates = defaultdict(set)
        occurrences = np.sort(
            _encode_occurrences(words.hashes, np.arange(len(words.hashes)))
        )
        for positions, pieces in self._piece_hits(words):
            texts = words.owners[positions]
            items = self.piece_items[pieces]
            starts = positions - self.piece_offsets[pieces]
            hits = np.column_stack([texts, items, starts - words.bounds[texts]])
            for text, item, start in hits[
                self._absent_words(occurrences, items, starts) <= self.edits[items]
            ].tolist():
                candidates[text, item].add(start)
        return candidates

    def _piece_hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of positions in ``words``, each paired with the index of a piece that starts there."""
        for length in self.piece_lengths:
            positions, hashes = words.windows(length)
            candidates = np.flatnonzero(self._may_be_piece[hashes >> 64 - _FILTER_BITS])
            low, high = (
                np.searchsorted(self.pieces, hashes[candidates], side)
                for side in ("left", "right")
            )
            for hit, offset in _iter_repeated_indices(high - low):
                yield positions[candidates[hit]], low[hit] + offset

    def _absent_words(
        self, occurrences: np.ndarray, items: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Count each item's words not found within its edit budget of their expected position. Each costs an edit."""
        missing_counts = np.zeros(len(items), np.int64)
        for hit, offset in _iter_repeated_indices(
            self.bounds[items + 1] - self.bounds[items]
        ):
            item, position = items[hit], starts[hit] + offset
            word = self.words[self.bounds[item] + offset]
            max_shift = self.edits[item]
            low = _encode_occurrences(word, position - max_shift)
            high = _encode_occurrences(word, position + max_shift)
            nearest = occurrences.take(np.searchsorted(occurrences, low), mode="clip")
            missing_counts += np.bincount(
                hit[(nearest < low) | (nearest > high)], minlength=len(items)
            )
        return missing_counts

    @cached_property
    def _may_be_piece(self) -> np.ndarray:
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[self.pieces >> 64 - _FILTER_BITS] = True
        return bitmap


def _encode_occurrences(word_hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack word hashes and positions into 64-bit keys that sort by word, then by position."""
    return word_hashes & _HIGH_32_BITS_MASK | np.maximum(positions, 0).astype(np.uint64)


def _iter_repeated_indices(
    counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each index ``i`` repeated ``counts[i]`` times, with 0-based repeat numbers, in chunks of bounded size."""
    ends, total = np.cumsum(counts), int(counts.sum())
    for chunk_start in range(0, total, _CHUNK_SIZE):
        positions = np.arange(chunk_start, min(chunk_start + _CHUNK_SIZE, total))
        indices = np.searchsorted(ends, positions, "right")
        yield indices, positions - ends[indices] + counts[indices]


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def _normalize_alphanumeric(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+", "")


def _tokenize_chars(texts: pa.Array) -> Words:
    """Tokenize the texts into one token per alphanumeric character."""
    normalized = _normalize_alphanumeric(texts)
    counts = pc.utf8_length(normalized).to_numpy()
    code_points = np.frombuffer(
        "".join(normalized.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    return Words(
        code_points * _HASH_MULTIPLIER,
        np.repeat(np.arange(len(counts)), counts),
        np.append(0, np.cumsum(counts)),
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping ranges, given in ascending order, so that no word is compared with an item twice."""
    merged = []
    for low, high in ranges:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
