"""Compression-based language identification: a text compresses best with the dictionary of its own language.

Each language has a Zstandard raw-content dictionary built from its most common words. Texts are normalized
to lowercase letters and compressed with every dictionary.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from goose_egg.llm.text import map_texts

UNDETERMINED = "und"

# Compress texts in chunks of this size. In one long frame, matches would come from earlier text, not the dictionary.
_CHUNK_BYTES = 2048
_COMPRESSION_LEVEL = 5
# Very short inputs are stored uncompressed, so all dictionaries would tie. Padding makes them worth compressing.
_TAIL_PADDING = bytes(48)


def fit_dictionaries(
    labelled_df: DataFrame,
    max_examples: int = 500,
    dictionary_bytes: int = 64 * 1024,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` in ``labelled_df`` (``doc_id``, ``text``, ``lang``), most frequent first.

    Each dictionary is built from at most ``max_examples`` of the language's documents, sampled by id hash.
    It contains their most common words, up to ``dictionary_bytes``, and is independent of the other languages.
    Rows with a null in any of the three columns are ignored, as are languages whose examples contain
    no letters. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    valid_df = labelled_df.select("doc_id", "lang", "text").dropna(
        subset=["doc_id", "lang"]
    )
    lang_counts = dict(
        valid_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    if not lang_counts:
        return {}

    # Only the lowest sample keys can be selected, so prefilter in the scan to about twice the documents needed.
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    doc_count = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )[col("lang")]
    sampled_df = valid_df.filter(sample_key * doc_count <= 2 * max_examples).dropna()
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(sample_key, "doc_id", "text")
    )
    examples_df = sampled_df.withColumn("place", rank).filter(
        col("place") <= max_examples
    )
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"\p{L}[\p{L}\p{M}]*"), 0)
    )
    counts_df = (
        examples_df.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    by_frequency = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word"), "word"
    )
    sized_df = counts_df.select(
        "lang",
        "word",
        F.sum(octet_length("word") + 1).over(by_frequency).alias("bytes"),
    )
    top_words_df = sized_df.filter(col("bytes") <= dictionary_bytes)
    # Matches near the end of a dictionary cost the fewest bits, so the most common words go last.
    content = array_join(
        sort_array(collect_list(struct("bytes", "word")), asc=False)["word"], " "
    )
    dictionaries = {
        lang: f" {text} ".encode()
        for lang, text in top_words_df.groupBy("lang").agg(content).collect()
    }
    return {lang: dictionaries[lang] for lang in lang_counts if lang in dictionaries}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify the language of each row of ``docs`` (``doc_id``, ``text``) in one scan, without a shuffle.

    - ``best_lang``: the language with the smallest compressed size; ties go to the first dictionary;
    - ``margin``: the gap between the best and second-best sizes, as a fraction of the second-best;
    - ``lang``: ``best_lang``, or ``und`` if the margin is below ``min_margin``;
    - ``score``: the margin rescaled to between 0 and 1, with ``min_margin`` mapping to 0.5.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if there are no dictionaries.
    With a single dictionary, the baseline is compression without a dictionary. Texts are never truncated.
    Duplicate rows and rows with a null id each get their own result.
    Other columns are ignored regardless of their names, and empty input produces empty output.
    """

    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        langs = list(dictionaries)
        encoders = [
            _build_compressor(content)
            for content in [*dictionaries.values(), *[b""] * (len(langs) == 1)]
        ]

        def classify_text(text: bytes | None) -> tuple[str, float]:
            if not text or not langs:
                return UNDETERMINED, 0.0
            chunks = [
                text[start : start + _CHUNK_BYTES]
                for start in range(0, len(text), _CHUNK_BYTES)
            ]
            sizes = [
                sum(len(encoder.compress(chunk + _TAIL_PADDING)) for chunk in chunks)
                for encoder in encoders
            ]
            best_idx = min(range(len(langs)), key=sizes.__getitem__)
            return langs[best_idx], max(1 - sizes.pop(best_idx) / min(sizes), 0.0)

        for texts in batches:
            predictions = [
                classify_text(text) for text in _normalize_texts(texts).to_pylist()
            ]
            yield pa.array(
                predictions,
                pa.struct({"best_lang": pa.string(), "margin": pa.float64()}),
            )

    best_df = docs.select(
        "doc_id",
        map_texts(
            col("text"), classify_batches, "best_lang string, margin double"
        ).alias("best"),
    )
    margin = col("margin")
    output_columns = {
        "lang": when(margin >= min_margin, col("best_lang")).otherwise(UNDETERMINED),
        "score": zeroifnull(try_divide(margin, margin + min_margin)),
    }
    return best_df.select("doc_id", "best.*").withColumns(output_columns)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Return each text's lowercase words as bytes, separated and padded by spaces; null if it has no letters."""
    padded = pc.binary_join_element_wise(
        ".", pc.utf8_lower(texts.cast(pa.string())), ".", ""
    )
    normalized = pc.replace_substring_regex(
        padded, r" ?[^\pL\pM ][^\pL\pM]*| [^\pL\pM]+", " "
    ).cast(pa.binary())
    return pc.if_else(pc.match_substring_regex(texts, r"\pL"), normalized, None)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(dictionary),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)
