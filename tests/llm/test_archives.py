"""Test WARC bundles with exact round trips and against a standard Zstandard decoder."""

import io
import re
import struct
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from goose_egg.llm import queries, queries_sql
from goose_egg.llm.archives import WarcArchive, resolve_revisits
from goose_egg.llm.bundles import BundleReader
from goose_egg.session import scratch_table
from tests.llm.corpus import run_sql, make_sentence, with_conflicting_columns
from tests.support import assert_same_rows, read_dicts, collect_tuples

DUPLICATE_TEXT = "é" * 50
# Synthetic pages. One payload mimics a WARC record, and one URL mimics a WARC header.
PAGES = [
    (9, "http://b.example/9", DUPLICATE_TEXT),
    (-2, "http://a.example/x y\r\nWARC-Type: revisit", DUPLICATE_TEXT),
    (4, None, DUPLICATE_TEXT),
    (5, "http://a.example/5", "a" * 99),
    (6, "http://a.example/6", "a" * 99),
    (7, "http://a.example/7", None),
    (8, "", ""),
    (
        10,
        "http://a.example/10",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0\r\n\r\n",
    ),
    (11, "http://a.example/11", make_sentence("long", 400_000)),
    *(
        (page_id, f"http://c.example/{page_id}", make_sentence(page_id, 60))
        for page_id in range(100, 160)
    ),
]


def write_test_archive(spark, output_dir, rows):
    archive = WarcArchive(spark, str(output_dir))
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    archive.write(
        pages_df, datetime(2025, 1, 2, tzinfo=UTC), frame_bytes=2000, bundle_bytes=3000
    )
    return archive


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_test_archive(
        spark, tmp_path_factory.mktemp("archive") / "with space", PAGES
    )


def read_bundle_bytes(archive):
    return [
        path.read_bytes() for path in Path(archive.folder).glob("bundles/*.warc.zst")
    ]


def test_round_trip_preserves_all_payloads(archive):
    records_df = scratch_table(archive.records())
    assert collect_tuples(
        records_df.filter("record_type = 'revisit'"),
        "page_id",
        "refers_to",
        "url",
        "payload",
    ) == [
        (4, -2, "about:blank", b""),
        (9, -2, "http://b.example/9", b""),
    ]
    expected = sorted((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    assert (
        collect_tuples(resolve_revisits(records_df, "payload"), "page_id", "payload")
        == expected
    )


def test_standard_decoder_reads_bundles_as_warc_files(archive):
    record_count = 0
    for bundle in read_bundle_bytes(archive):
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle, read_across_frames=True)
            .read()
        )
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"\r\nWARC-Date: 2025-01-02T00:00:00Z" in header
            )
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
            record_count = record_count + 1
    assert record_count == len(PAGES)


def test_seek_table_lists_independent_frames(archive):
    assert len(read_bundle_bytes(archive)) > 4
    for bundle in read_bundle_bytes(archive):
        frame_count, _, magic = struct.unpack("<IBI", bundle[-9:])
        assert magic == 0x8F92EAB1
        offset = 0
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", bundle[-9 - 8 * frame_count : -9]
        ):
            assert (
                not decompressed_size
                or len(zstandard.decompress(bundle[offset : offset + compressed_size]))
                == decompressed_size
            )
            offset += compressed_size
        assert struct.unpack_from("<II", bundle, offset) == (
            0x184D2A5E,
            8 * frame_count + 9,
        )


def test_fetches_individual_records_via_index(spark, archive):
    page_ids_df = spark.createDataFrame(
        [(10,), (10,), (130,), (999,), (None,)], "page_id long"
    )
    expected = [
        (page_id, html.encode()) for page_id, _, html in PAGES if page_id in (10, 130)
    ]
    assert collect_tuples(archive.fetch(page_ids_df), "page_id", "payload") == expected


def test_rejects_truncated_bundle(archive):
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(read_bundle_bytes(archive)[0][:-3]))


def test_handles_duplicate_rows_null_ids_and_orphaned_bundles(spark, tmp_path):
    archive = write_test_archive(
        spark,
        tmp_path,
        [
            (None, "u", DUPLICATE_TEXT),
            (1, "u", DUPLICATE_TEXT),
            (1, "u", DUPLICATE_TEXT),
            (None, "u", "x"),
        ],
    )
    (tmp_path / "bundles" / "lost.warc.zst").write_bytes(b"made-up half of a bundle")
    records_df = resolve_revisits(scratch_table(archive.records()), "payload")
    assert collect_tuples(records_df, "page_id", "record_type", "payload") == [
        (None, "response", b"x"),
        (None, "revisit", DUPLICATE_TEXT.encode()),
        *[(1, "response", DUPLICATE_TEXT.encode())] * 2,
    ]


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd_pages", "no_pages"])
def test_query_matches_sql_reference(spark, tmp_path, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    pages = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        run_sql(tmp_path, queries_sql.ARCHIVED_PAGES),
    )


def test_query_matches_python_reference(spark, larger_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_dicts(larger_dir, "pages"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *record_fields)
        )
    assert collect_tuples(queries.archived_pages(spark, larger_dir)) == expected
