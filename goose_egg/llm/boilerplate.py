"""Per-site line deduplication: a line is boilerplate if it appears on many pages of the same host.

Lines are counted by their 64-bit hashes, with partial aggregation in each task before the shuffle. Each
host then gets a sorted array of its boilerplate hashes. Regardless of page count, the array size is bounded
by the host's mean lines per page divided by the ratio, since each line must appear on that fraction of pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    floor,
    get,
    inline,
    lit,
    log2,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from goose_egg.llm.expressions import null_safe_key, let
from goose_egg.operators.skew import join_lookup
from goose_egg.session import scratch_table

MAX_RATIO = 0.02
MIN_PAGES = 3
DUPLICATE_PAGE_RATIO = 0.8

_TRIM_CHARS = " \t\x0b\x0c\r"


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL without the ``www.`` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def find_boilerplate_lines(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    copies_once: bool = False,
) -> DataFrame:
    """Return ``site``, ``line_hash``, ``pages`` and ``ratio`` for lines on more than ``max_ratio`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages; otherwise a host with few pages would lose all its text.
    With ``copies_once``, a host's pages with identical lines count as one page. So do near-duplicates: pages that
    would lose at least :data:`DUPLICATE_PAGE_RATIO` of their text and have the same longest removed line. This keeps
    heavily duplicated text from being classified as boilerplate, so document deduplication can retain one copy.
    """
    site = null_safe_key(host).alias("site")
    if not copies_once:
        hashes = array_distinct(transform(_lines(), _line_hash)).alias("line_hashes")
        return _find_frequent_lines(docs.select(site, hashes), max_ratio, min_pages)
    pages = docs.select(site, transform(_lines(), _line_size_and_hash).alias("lines"))
    pages = pages.withColumn("line_hashes", array_distinct("lines.hash"))
    pages = scratch_table(
        pages.groupBy("site", "line_hashes").agg(F.min("lines").alias("lines"))
    )
    joined = join_lookup(
        pages,
        _collect_hashes_by_site(_find_frequent_lines(pages, max_ratio, min_pages)),
        ["site"],
    )
    joined = joined.withColumn(
        "lost",
        F.filter(
            "lines",
            lambda line: _sorted_array_contains(col("boilerplate"), line["hash"]),
        ),
    )
    dropped_bytes, total_bytes = (
        expr(f"aggregate({column}.bytes, 0L, (sum, bytes) -> sum + bytes)")
        for column in ("lost", "lines")
    )
    near_duplicate_key = when(
        dropped_bytes >= DUPLICATE_PAGE_RATIO * total_bytes, array_max("lost")["hash"]
    )
    duplicate_groups = joined.groupBy(
        "site", coalesce(near_duplicate_key, xxhash64("line_hashes"))
    )
    deduplicated_pages = duplicate_groups.agg(
        F.min("line_hashes").alias("line_hashes")
    ).select("site", "line_hashes")
    return _find_frequent_lines(scratch_table(deduplicated_pages), max_ratio, min_pages)


def remove_boilerplate(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    copies_once: bool = False,
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate_lines` from the ``text`` of each host's pages.

    Each output row has ``doc`` (the input row as a struct), the cleaned ``text``, ``n_lines`` and ``n_dropped``.
    Text is split on line feeds, and lines are compared with surrounding whitespace trimmed. Blank lines are
    always kept, and a line counts once per page even if the page repeats it.

    Pages with a null host are grouped as one site. Null text stays null and has no lines, but counts as a page,
    as does each duplicate row unless ``copies_once`` is set. A page containing only boilerplate becomes empty.
    Texts are never truncated. A line at exactly ``max_ratio`` is kept. Other columns are preserved in ``doc``,
    and empty input produces empty output.
    """
    hashes_by_site = _collect_hashes_by_site(
        find_boilerplate_lines(docs, host, max_ratio, min_pages, copies_once)
    )
    pages = join_lookup(
        docs.select(null_safe_key(host).alias("site"), struct("*").alias("doc")),
        hashes_by_site,
        ["site"],
    )
    boilerplate_hashes = col("boilerplate")

    def build_result(lines: Column, kept_lines: Column) -> Column:
        counts = {
            "n_lines": array_size(lines),
            "n_dropped": array_size(lines) - array_size(kept_lines),
        }
        text = array_join(kept_lines, "\n").alias("text")
        return struct(
            text,
            *(coalesce(count, lit(0)).alias(name) for name, count in counts.items()),
        )

    def clean_lines(lines: Column) -> Column:
        filtered = F.filter(
            lines,
            lambda line: boilerplate_hashes.isNull()
            | ~_sorted_array_contains(boilerplate_hashes, _line_hash(line)),
        )
        return let(filtered, lambda kept_lines: build_result(lines, kept_lines))

    return pages.select(
        "doc", inline(transform(array(_lines("doc.text")), clean_lines))
    )


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals = scratch_table(
        pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    # Use explode_outer: with explode, Spark would infer a filter and hash every line twice.
    occurrences = pages.select("site", explode_outer("line_hashes").alias("line_hash"))
    occurrences = occurrences.filter(col("line_hash") != _line_hash(lit("")))
    counts = (
        occurrences.groupBy("site", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    line_stats = join_lookup(scratch_table(counts), site_totals, ["site"], "inner")
    line_stats = line_stats.selectExpr(
        "site", "line_hash", "pages", "pages / site_pages AS ratio"
    )
    return line_stats.filter(col("ratio") > max_ratio)


def _collect_hashes_by_site(frequent_lines: DataFrame) -> DataFrame:
    return scratch_table(
        frequent_lines.groupBy("site").agg(
            sort_array(collect_list("line_hash")).alias("boilerplate")
        )
    )


def _line_size_and_hash(line: Column) -> Column:
    return struct(octet_length(line).alias("bytes"), _line_hash(line).alias("hash"))


def _lines(text_col: str = "text") -> Column:
    return split(text_col, "\n")


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Evaluate ``array_contains`` by binary search, avoiding quadratic time on long pages of boilerplate."""
    exponents = sequence(floor(log2(size(sorted_array))).cast("int"), lit(0), lit(-1))

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), exponent)
            return when(get(sorted_array, next_index) <= target, next_index).otherwise(
                index
            )

        return get(sorted_array, aggregate(exponents, lit(0), advance)) == target

    return let(value, binary_search)
