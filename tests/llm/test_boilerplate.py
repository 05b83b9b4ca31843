"""Test per-host boilerplate removal against hand-computed results and SQL and Python references."""

from collections import Counter

from pyspark.sql.functions import col

from goose_egg.llm import queries, queries_sql
from goose_egg.llm.boilerplate import remove_boilerplate, url_host
from tests.llm.corpus import make_documents, run_sql
from tests.support import (
    assert_same_rows,
    apply_column_function,
    read_dicts,
    collect_tuples,
)


def run_boilerplate_removal(spark, rows, **options):
    pages_df = make_documents(
        spark, [{"source": host, "text": text} for host, text in rows]
    )
    result_df = remove_boilerplate(pages_df, col("source"), **options)
    return [
        row[1:]
        for row in collect_tuples(
            result_df, "doc.doc_id", "text", "n_lines", "n_dropped"
        )
    ]


def test_removes_line_only_when_per_host_frequency_exceeds_max_ratio(spark):
    small_host = [
        ("small", "Menu\none"),
        ("small", " Menu\r\n\ntwo\nMenu"),
        ("small", "Menu"),
        ("small", "menu\n"),
    ]
    large_host = [("large", "Menu\n")] * 3 + [
        ("large", "again\nagain\nagain\nagain"),
        ("large", None),
        ("large", ""),
    ]
    assert run_boilerplate_removal(spark, small_host + large_host, max_ratio=0.5) == [
        ("one", 2, 1),
        ("\ntwo", 4, 2),
        ("", 1, 1),
        ("menu\n", 2, 0),
        *[("Menu\n", 2, 0)] * 3,
        ("again\nagain\nagain\nagain", 4, 0),
        (None, 0, 0),
        ("", 1, 0),
    ]


def test_handles_null_hosts_small_hosts_and_long_duplicate_pages(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (None, long_text),
        (None, long_text),
        (None, f"{long_text}\nown"),
        ("", "line 1"),
        ("", "line 1"),
    ]
    assert run_boilerplate_removal(spark, rows) == [
        *[("", 30_000, 30_000)] * 2,
        ("own", 30_001, 30_000),
        *[("line 1", 1, 0)] * 2,
    ]
    assert run_boilerplate_removal(spark, []) == []


def test_counting_duplicate_pages_once_keeps_content_and_removes_boilerplate(spark):
    rows = [("web", "Menu\nstory")] * 6 + [
        ("web", "Menu\none"),
        ("web", "Menu\ntwo"),
        ("web", None),
    ]
    assert run_boilerplate_removal(spark, rows, max_ratio=0.5)[0] == ("", 2, 2)
    actual = run_boilerplate_removal(spark, rows, max_ratio=0.5, copies_once=True)
    assert actual == [
        *[("story", 2, 1)] * 6,
        ("one", 2, 1),
        ("two", 2, 1),
        (None, 0, 0),
    ]


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "https://WWW.Example.com:8080/a?b",
        "http://m.example.com",
        "not a url",
        None,
    ]
    assert apply_column_function(spark, url_host, urls) == [
        "example.com",
        "m.example.com",
        None,
        None,
    ]


def test_query_matches_sql_reference(spark, larger_dir):
    expected = run_sql(larger_dir, queries_sql.TEXTS_WITHOUT_BOILERPLATE)
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(queries.texts_without_boilerplate(spark, larger_dir), expected)


def test_query_matches_python_reference(spark, larger_dir):
    docs = [
        (doc["doc_id"], doc["source"], doc["text"].split("\n"))
        for doc in read_dicts(larger_dir, "documents")
    ]
    page_counts = Counter(source for _, source, _ in docs)
    doc_frequencies = Counter(
        (source, line)
        for _, source, lines in docs
        for line in set(map(str.strip, lines))
        if line
    )
    boilerplate = {
        key
        for key, count in doc_frequencies.items()
        if count >= 3 and count / page_counts[key[0]] > 0.02
    }
    expected = [
        (
            doc_id,
            "\n".join(
                line for line in lines if (host, line.strip()) not in boilerplate
            ),
        )
        for doc_id, host, lines in docs
    ]
    assert collect_tuples(
        queries.texts_without_boilerplate(spark, larger_dir), "doc_id", "text"
    ) == sorted(expected)
