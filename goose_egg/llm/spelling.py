"""Group rare spellings under a common word at edit distance 1, using k-d trees over letter-count vectors.

1. Word counts are partially aggregated in each task, so only the vocabulary is shuffled.
2. The words of each length form one k-d tree. Its top levels are built from a sample, and partition the
   letter-count space into *cells* sized for about one task each.
3. Each word is routed to its home cell, and replicated as a query to each cell within one edit of its
   letter counts, both for its own length and for words one letter shorter.
4. Each task builds the rest of its cell's tree, runs a range search for every word it receives, and verifies
   the candidates by exact edit distance.

The sample only affects load balancing. Every word falls in some cell, so no pair is missed for any sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    least,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from goose_egg.llm.letter_trees import (
    Axes,
    KdTree,
    letter_counts,
    expand_ranges,
    within_one_edit_of_box,
)
from goose_egg.operators.skew import join_lookup
from goose_egg.session import scratch_table, get_shuffle_partitions

# Letters used in Western European languages.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
# Approximate cell size in letters, equivalent to 100,000 words of typical length.
MAX_LETTERS_PER_CELL = 1_000_000
# Target number of sampled words per cell, and the cap on total letters in the sample.
_SAMPLES_PER_CELL = 200
_MAX_SAMPLE_LETTERS = 10_000_000
_WORDS_PER_LEAF = 4
_VERIFY_BATCH_LETTERS = 1 << 22

_TILE_KEYS = ["length", "cell", "piece"]
_PAIR_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "other": pa.string(), "other_n": pa.int64()}
)


def split_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into one (``doc_id``, ``word``) row per maximal run of ``letters``.

    Tokens shorter than ``min_length`` code points are dropped. Only ASCII letters are lowercased. Null and empty
    texts have no words, null IDs are passed through, and duplicate rows are not deduplicated. Texts are
    never truncated. Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    # With a plain explode, Spark would infer a filter and evaluate the regex twice per text.
    words_df = docs.select("doc_id", explode_outer(tokens).alias("word")).filter(
        col("word").isNotNull()
    )
    return words_df.withColumn("word", _lower_ascii(col("word")))


def count_words(
    words_df: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each distinct ``word`` of at least ``min_length`` code points whose count ``n`` is >= ``min_count``."""
    counts_df = words_df.groupBy("word").agg(count("*").alias("n"))
    # A single predicate prevents pushdown below the aggregate, which would compute every word twice.
    return counts_df.filter(
        least(F.length("word") - min_length, col("n") - min_count) >= 0
    ).dropna()


def group_variants(
    vocabulary: DataFrame, ratio: float = 5, cell_letters: int = MAX_LETTERS_PER_CELL
) -> DataFrame:
    """Map each word in ``vocabulary`` (``word``, ``n``) to the more frequent spelling it is a variant of.

    - ``n_near``: the number of words at edit distance 1 (one inserted, deleted or substituted code point);
    - ``form`` and ``form_n``: the most frequent of those and its count, if it occurs at least ``ratio`` times
      as often; otherwise null. Ties are broken by code point order;
    - ``root``: the last word in the chain of forms, or the word itself if it has no form.

    Rows with a null or empty word, or without a positive count, are ignored. Counts of duplicate words are summed.
    Words are never truncated. ``cell_letters`` bounds the input size per task, and does not affect
    the result. Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, so the ratio must be above 1."
        )
    valid_df = vocabulary.select(make_valid_utf8("word").alias("word"), "n").filter(
        "word != '' AND n > 0"
    )
    words_df = scratch_table(
        valid_df.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )
    symmetric_pairs_expr = "inline(array(struct(word, other, other_n), struct(other AS word, word AS other, n AS other_n)))"
    most_frequent = F.min(struct((-col("other_n")).alias("rank"), "other"))
    neighbours = (
        _find_one_edit_pairs(words_df, cell_letters)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word")
    )
    neighbours = neighbours.agg(
        count("*"), most_frequent["other"], -most_frequent["rank"]
    ).toDF("word", "n_near", "form", "form_n")
    meets_ratio = col("form_n") >= col("n") * ratio
    form_columns = [
        when(meets_ratio, col(name)).alias(name) for name in ("form", "form_n")
    ]
    forms_df = scratch_table(
        words_df.join(neighbours, "word", "left")
        .fillna(0, "n_near")
        .select("word", "n", "n_near", *form_columns)
    )
    resolved_df = join_lookup(forms_df, _resolve_root_forms(forms_df), ["form"])
    return resolved_df.select(
        "word",
        "form",
        coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_root_forms(forms_df: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``form`` that is itself a variant of another form.

    Counts grow by at least the ratio at each hop, so chains are short. Pointer jumping doubles the hops per iteration.
    """
    pointers_df = forms_df.dropna(subset="form").selectExpr(
        "word AS form", "form AS root"
    )
    pointers_df = scratch_table(
        pointers_df.join(forms_df.select("form").distinct(), "form", "left_semi")
    )
    while True:
        next_hop_df = scratch_table(
            join_lookup(pointers_df, pointers_df.toDF("root", "next"), ["root"])
        )
        if next_hop_df.dropna(subset="next").isEmpty():
            return pointers_df
        pointers_df = next_hop_df.select("form", coalesce("next", "root").alias("root"))


def _find_one_edit_pairs(words_df: DataFrame, cell_letters: int) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other``, ``other_n``. Words must be distinct."""
    cells_by_length = _plan_cells(words_df, cell_letters)

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _group_by_length(batch):
                vectors = letter_counts(_to_code_points(rows, length))
                for target_length in (length, length - 1):
                    yield from cells_by_length.get(target_length, _SINGLE_CELL).deal(
                        rows, vectors, target_length, longer=target_length < length
                    )

    routed_df = words_df.withColumn(
        "lot", F.abs(F.hash("word").cast("long"))
    ).mapInArrow(
        route_to_tiles,
        "word string, n long, length long, cell long, piece long, at_home boolean, is_held boolean",
    )
    tiles = routed_df.repartition(
        get_shuffle_partitions(words_df.sparkSession), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(
        _search_tile, "word string, n long, other string, other_n long"
    )


@dataclass(frozen=True)
class _Cells:
    """The top levels of the k-d tree for one word length.

    The tree cannot split a leaf of anagrams, so such a leaf is salted by word hash into ``pieces`` sub-partitions.
    """

    axes: Axes
    tree: KdTree
    pieces: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, samples_per_cell: float) -> "_Cells":
        vectors = letter_counts(sample)
        axes = Axes.dividing(vectors)
        tree = KdTree.build(axes.codes(vectors), samples_per_cell, fill_space=True)
        return cls(
            axes, tree, np.ceil(tree.size / max(samples_per_cell, 1)).astype(np.int64)
        )

    def deal(
        self, rows: pa.RecordBatch, vectors: np.ndarray, length: int, longer: bool
    ) -> Iterator[pa.RecordBatch]:
        """Emit each word once for every tile that indexes it or that it must query.

        Each pair of same-length cells only needs comparing once, so a word skips cells before its home cell.
        """
        codes = self.axes.codes(vectors)
        word_idx, cell_idx = map(
            np.concatenate, zip(*self.tree.leaves_in_reach(codes, longer))
        )
        home_cell = np.full(len(codes), -1)
        if not longer:
            in_cell = (codes[word_idx] & ~self.tree.high[cell_idx]) | (
                self.tree.low[cell_idx] & ~codes[word_idx]
            ) == 0
            home_cell[word_idx[in_cell]] = cell_idx[in_cell]
        pair_idx, salt = expand_ranges(
            np.zeros_like(cell_idx),
            np.where(cell_idx >= home_cell[word_idx], self.pieces[cell_idx], 0),
        )
        word_idx = word_idx[pair_idx]
        cell_idx = cell_idx[pair_idx]
        is_home_cell = cell_idx == home_cell[word_idx]
        yield pa.record_batch(
            {
                "word": rows["word"].take(word_idx),
                "n": rows["n"].take(word_idx),
                "length": np.full(len(word_idx), length),
                "cell": cell_idx,
                "piece": salt,
                "at_home": is_home_cell,
                "is_held": is_home_cell
                & (rows["lot"].to_numpy()[word_idx] % self.pieces[cell_idx] == salt),
            }
        )


_SINGLE_CELL = _Cells.of(np.zeros((1, 1), np.uint32), 1)


def _plan_cells(words_df: DataFrame, cell_letters: int) -> dict[int, _Cells]:
    """Return the cell partitioning for each word length that has too many words for a single cell."""
    n_words, n_letters = words_df.agg(
        count("*"), zeroifnull(F.sum(F.length("word")))
    ).first()
    if n_letters <= cell_letters:
        return {}
    fraction = min(
        _SAMPLES_PER_CELL * n_letters / cell_letters / n_words,
        _MAX_SAMPLE_LETTERS / n_letters,
        1,
    )
    sample = (
        words_df.filter(pmod(xxhash64("word"), 1 << 52) < fraction * (1 << 52))
        .select("word")
        .toArrow()
    )
    return {
        length: _Cells.of(
            _to_code_points(rows, length), fraction * cell_letters / length
        )
        for length, rows in _group_by_length(sample)
        if len(rows) * length > fraction * cell_letters
    }


def _search_tile(
    tile: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs at edit distance 1 between the tile's indexed words and all words routed to it."""
    rows = pa.Table.from_batches(batches).sort_by("word")
    length = tile[0].as_py()
    rows = (
        rows.append_column("place", [np.arange(len(rows))])
        .combine_chunks()
        .to_batches()[0]
    )
    indexed = rows.filter(rows["is_held"])
    if not len(indexed):
        return
    indexed_letters = _to_code_points(indexed, length)
    indexed_positions = indexed["place"].to_numpy()
    indexed_vectors = letter_counts(indexed_letters)
    axes = Axes.dividing(indexed_vectors)
    indexed_codes = axes.codes(indexed_vectors)
    tree = KdTree.build(indexed_codes, _WORDS_PER_LEAF)
    for query_length, queries in _group_by_length(rows):
        query_letters = _to_code_points(queries, query_length)
        longer = query_length > length
        query_codes = axes.codes(letter_counts(query_letters))
        # Two words in the same cell match each other, so only the earlier one emits the pair to avoid duplicates.
        position_cutoff = np.where(queries["at_home"], queries["place"], -1)
        pairs = [np.empty((2, 0), np.int64)]
        for query_idx, match_idx in tree.words_in_reach(query_codes, longer):
            point = indexed_codes[match_idx]
            candidates = np.flatnonzero(
                within_one_edit_of_box(query_codes[query_idx], point, point, longer)
                & (indexed_positions[match_idx] > position_cutoff[query_idx])
            )
            for chunk in np.array_split(
                candidates, 1 + len(candidates) * length // _VERIFY_BATCH_LETTERS
            ):
                verified = chunk[
                    _is_one_edit_apart(
                        query_letters[query_idx[chunk]],
                        indexed_letters[match_idx[chunk]],
                    )
                ]
                pairs.append(np.stack([query_idx[verified], match_idx[verified]]))
        query_idx, match_idx = np.hstack(pairs)
        columns = [
            side[name].take(indices)
            for side, indices in ((queries, query_idx), (indexed, match_idx))
            for name in ("word", "n")
        ]
        yield pa.record_batch(columns, _PAIR_SCHEMA.names)


def _is_one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check each pair of code point rows for edit distance 1. ``left`` is the same width as ``right``, or one wider."""
    if left.shape == right.shape:
        return np.count_nonzero(left != right, axis=1) == 1
    past_common_prefix = np.logical_or.accumulate(left[:, :-1] != right, axis=1)
    return ~(past_common_prefix & (left[:, 1:] != right)).any(axis=1)


def _group_by_length(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    lengths = pc.utf8_length(rows["word"]).to_numpy()
    return (
        (length, rows.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _to_code_points(rows: pa.RecordBatch | pa.Table, length: int) -> np.ndarray:
    return np.frombuffer(
        "".join(rows["word"].to_pylist()).encode("utf-32-le"), "<u4"
    ).reshape(-1, length)


def _lower_ascii(word: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate``, but also changes non-ASCII letters."""
    translated = translate(
        word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(word) == F.length(word), lower(word)).otherwise(translated)
