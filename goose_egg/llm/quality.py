"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

Each removed line is attributed to the first rule it matches:

===========  ================================================================================
navigation   a list of short items between separators, or only a common link label
boilerplate  a short legal, cookie or sign-up notice, or a duplicate of an earlier line
punctuation  no terminal punctuation near the end, or too many symbols and exclamation marks
===========  ================================================================================
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from goose_egg.llm.text import Words, map_texts, to_struct_array

SYMBOL_PATTERN = r"[#*$%&|<>]"
SEPARATOR_PATTERN = r"[|•·›]| [>/] "
# Allow a few trailing words after the last sentence, such as a name or a number, so the paragraph is not dropped.
SENTENCE_END_PATTERN = r"""[.!?…:。！？؟।]["'”’»)\]]*(\s+\S+){0,3}[\s\v]*$"""
# Navigation link labels common to most sites.
LINK_LABEL_PATTERN = (
    "about us|back to top|contact|contact us|home|log in|login|menu|next|previous|read more|search|share|"
    "sign in|sign up|skip to content"
)
# Phrases found in legal, cookie and sign-up notices.
NOTICE_PATTERN = (
    "all rights reserved|cookie policy|enable javascript|licensed under|lorem ipsum|privacy policy|"
    "released under the|subscribe to our|terms of service|terms of use|uses cookies|we use cookies|©"
)

_LINE_RULE_NAMES = ("navigation", "boilerplate", "punctuation")
_COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *(f"n_{rule}_lines" for rule in _LINE_RULE_NAMES),
    "lost_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level and line-level quality filters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_pct: int = 30
    max_lost_pct: int = 40
    max_words_per_menu_item: int = 4
    max_notice_words: int = 25
    max_marks_per_word: float = 0.5


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Clean each row's ``text`` and compute quality metrics, in one scan without a shuffle. Return ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an n-gram of ``repeat_window`` words that occurs more than once;
    - ``n_<rule>_lines``, ``lost_chars`` and ``clean_text``: what the line rules removed, and the remaining text;
    - ``base_failed``: the original text has too few words, or too many words in repeated n-grams;
    - ``kept``: not ``base_failed``, and cleaning removed at most ``max_lost_pct`` percent of the word characters.

    Blank lines are never removed. Null text is treated as empty: all counts are 0 and ``kept`` is false.
    Texts are never truncated. Duplicate rows and rows with a null ID each produce an output row.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """

    def clean_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_clean_batch(texts, rules) for texts in batches)

    result_schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "clean_text string"]
    )
    cleaned_df = docs.select(
        "doc_id", map_texts(col("text"), clean_batches, result_schema).alias("cleaned")
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_pct * n_words
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_pct * col(
        "word_chars"
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & within_loss_limit,
    }
    return cleaned_df.select("doc_id", "cleaned.*").withColumns(flag_columns)


def _clean_batch(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()

    def sum_by_text(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, line_values, len(texts)).astype(np.int64)

    line_words = Words.of(lines)
    word_counts = line_words.counts()
    words = Words(
        line_words.hashes,
        text_indices[line_words.owners],
        line_words.bounds[line_lists.offsets.to_numpy()],
    )
    char_counts = _count_word_chars(lines)
    symbol_counts = _count(lines, SYMBOL_PATTERN)
    is_duplicate = _flag_duplicate_lines(lines, text_indices) & (word_counts > 0)

    keep_mask = np.ones(len(lines), bool)
    removed_counts = {}
    for rule, rule_mask in zip(
        _LINE_RULE_NAMES,
        _evaluate_line_rules(lines, word_counts, symbol_counts, is_duplicate, rules),
    ):
        drop_mask = rule_mask & keep_mask & (word_counts > 0)
        removed_counts[f"n_{rule}_lines"] = sum_by_text(drop_mask)
        keep_mask &= ~drop_mask
    retained_lines = pa.ListArray.from_arrays(
        np.cumsum([0, *sum_by_text(keep_mask)], dtype=np.int32), lines.filter(keep_mask)
    )
    return to_struct_array(
        n_words=words.counts(),
        word_chars=sum_by_text(char_counts),
        n_symbols=sum_by_text(symbol_counts),
        n_dup_lines=sum_by_text(is_duplicate),
        n_repeat_words=_count_repeated_ngram_words(words, rules.repeat_window),
        **removed_counts,
        lost_chars=sum_by_text(char_counts * ~keep_mask),
        clean_text=pc.binary_join(retained_lines, pa.scalar("\n", lines.type)),
    )


def _evaluate_line_rules(
    lines: pa.Array,
    word_counts: np.ndarray,
    symbol_counts: np.ndarray,
    is_duplicate: np.ndarray,
    rules: QualityRules,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return boolean masks of the lines matching the navigation, boilerplate and punctuation rules."""
    n_separators = _count(lines, SEPARATOR_PATTERN)
    is_menu = (n_separators >= 2) & (
        word_counts - n_separators <= rules.max_words_per_menu_item * (n_separators + 1)
    )
    is_notice = _matches_regex(lines, f"(?i){NOTICE_PATTERN}") & (
        word_counts <= rules.max_notice_words
    )
    is_noisy = (
        symbol_counts + _count(lines, "[!?]{2,}")
        > rules.max_marks_per_word * word_counts
    )
    return (
        is_menu
        | _matches_regex(lines, rf"(?i)^[^\pL\pN]*({LINK_LABEL_PATTERN})[^\pL\pN]*$"),
        is_notice | is_duplicate,
        is_noisy | ~_matches_regex(lines, SENTENCE_END_PATTERN),
    )


def _count_word_chars(lines: pa.Array) -> np.ndarray:
    tokens = pc.ascii_split_whitespace(lines)
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    return np.bincount(pc.list_parent_indices(tokens).to_numpy(), lengths, len(lines))


def _flag_duplicate_lines(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    _, first_indices = np.unique(
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def _count_repeated_ngram_words(words: Words, ngram_size: int) -> np.ndarray:
    starts, hashes = words.windows(ngram_size)
    keys = hashes + words.owners[starts].astype(np.uint64)
    _, key_indices, key_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[key_counts[key_indices] > 1]
    in_repeat = np.zeros(len(words.hashes), bool)
    for offset in range(ngram_size):
        in_repeat[repeat_starts + offset] = True
    return np.bincount(words.owners[in_repeat], minlength=len(words.bounds) - 1)


def _count(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()


def _matches_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
