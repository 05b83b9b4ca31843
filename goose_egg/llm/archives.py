"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

::

    <folder>/bundles/<name>.warc.zst    see :mod:`goose_egg.llm.bundles`
    <folder>/index/                     Parquet: record_id, frame, offset, length, bundle

Tasks write the bundles and Spark commits the index. Every task attempt uses new file names, and only
bundles listed in the index belong to the archive, so failed or retried tasks cannot corrupt it.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    replace,
    sha2,
    struct,
    when,
)

from goose_egg.llm.bundles import BundleReader, BundleWriter, RecordLocation
from goose_egg.operators.skew import HotKeys, join_lookup
from goose_egg.session import scratch_table
from goose_egg.sources import files

_ID_PREFIX = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"

_INDEX_SCHEMA = "record_id string, frame long, offset long, length long, bundle string"
_RAW_RECORD_SCHEMA = "header string, payload binary"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive in ``folder``, which must be on a file system accessible to both Spark and Arrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 100,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 128 << 20,
    ) -> None:
        """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new archive.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
        as a ``response``, and its duplicates as ``revisit`` records that refer to it and have no payload.

        Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Duplicate rows each get a
        record, with the same id. A page with a null id is never the target of a revisit. Records are never
        split, regardless of size. Empty input produces an archive with no bundles. Other columns are ignored.
        """
        payload = coalesce("html", lit("")).cast("binary")
        hashed = pages.select(
            col("page_id").cast("long"),
            _target_uri(),
            payload.alias("payload"),
            sha2(payload, 256).alias("digest"),
        )
        dedup_candidates = hashed.filter(length("payload") >= min_revisit_bytes)
        digests = scratch_table(dedup_candidates.select("digest", "page_id", "uri"))
        original = min_by(struct("page_id", "uri"), "page_id").alias("original")
        duplicates = (
            digests.groupBy("digest")
            .agg(original, count("*").alias("pages"))
            .filter("pages > 1")
        )
        joined = join_lookup(
            hashed,
            scratch_table(duplicates),
            ["digest"],
            hot=HotKeys(digests, ["digest"]),
        )

        records = joined.select(_record_id(col("page_id")), _record(captured_at))
        files.create_dir(self.spark, f"{self.folder}/bundles")
        folder = self._bundle_folder()
        index = records.mapInArrow(
            lambda batches: _write_bundles(batches, folder, frame_bytes, bundle_bytes),
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Read the index of record locations."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self) -> DataFrame:
        """Read all records as ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload``.

        Each task reads one bundle, using that bundle's record map and seek table.
        """
        bundles = scratch_table(self.index().select("bundle").distinct())
        folder = self._bundle_folder()

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle in batch["bundle"].to_pylist():
                    yield from _read_bundle(folder, bundle)

        return _parse_records(
            bundles.repartition(max(bundles.count(), 1)).mapInArrow(
                read_partition, _RAW_RECORD_SCHEMA
            )
        )

    def fetch(self, page_ids: DataFrame) -> DataFrame:
        """Read the :meth:`records` for the ``page_id`` values in ``page_ids``, decompressing only their frames."""
        record_ids = page_ids.select(_record_id(col("page_id")))
        folder = self._bundle_folder()
        locations = (
            self.index()
            .join(record_ids, "record_id", "left_semi")
            .select("bundle", *RecordLocation._fields)
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle, rows in groupby(_rows(batches), itemgetter(0)):
                yield from _read_bundle(
                    folder, bundle, (RecordLocation(*row[1:]) for row in rows)
                )

        sorted_locations = locations.repartition("bundle").sortWithinPartitions(
            "bundle", "frame"
        )
        return _parse_records(
            sorted_locations.mapInArrow(read_partition, _RAW_RECORD_SCHEMA)
        )

    def _bundle_folder(self) -> str:
        return files.to_arrow_uri(self.spark, f"{self.folder}/bundles")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's ``columns``, such as ``payload`` or a column derived from it, from its response.

    ``records`` is scanned several times, so it should be materialized first.
    """
    join_keys = ["refers_to", "payload_digest"]
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.select(
        col("page_id").alias("refers_to"), "payload_digest", *columns
    ).dropDuplicates(join_keys)
    return responses.unionByName(
        join_lookup(revisits.drop(*columns), originals, join_keys)
    )


def _target_uri() -> Column:
    """Return the page URL, percent-encoding any whitespace that would break a header."""
    uri = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri.alias("uri")


def _record_id(page_id: Column) -> Column:
    return concat(
        lit(_ID_PREFIX), coalesce(page_id.cast("string"), lit("unknown"))
    ).alias("record_id")


def _record(captured_at: datetime) -> Column:
    """Serialize a page as a binary WARC record."""
    is_revisit = col("original.page_id").isNotNull() & ~col(
        "original.page_id"
    ).eqNullSafe(col("page_id"))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": concat(lit("<"), _record_id(col("page_id")), lit(">")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, concat(lit("<"), _record_id(col("original.page_id")), lit(">"))
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length(http_header) + length(body)).cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(
        header,
        lit(_HEADER_TERMINATOR),
        http_header.cast("binary"),
        body,
        lit(_HEADER_TERMINATOR),
    ).alias("record")


def _parse_records(raw_records: DataFrame) -> DataFrame:
    def extract_field(name: str, pattern: str = r"([^\r]*)") -> Column:
        return regexp_extract("header", rf"\n{name}: {pattern}", 1)

    page_id_pattern = rf"<{_ID_PREFIX}(-?\d+)>"
    return raw_records.select(
        extract_field("WARC-Record-ID", page_id_pattern)
        .try_cast("long")
        .alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Type").alias("record_type"),
        nullif(extract_field("WARC-Refers-To", page_id_pattern), lit(""))
        .cast("long")
        .alias("refers_to"),
        extract_field("WARC-Payload-Digest", r"sha256:(\w+)").alias("payload_digest"),
        "payload",
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(cell.as_py() for cell in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    records = _rows(batches)
    for first_record in records:
        name = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{path}/{name}", compression=None) as stream:
            writer = BundleWriter(stream, frame_bytes)
            for record_id, record in chain([first_record], records):
                writer.add(record_id, record)
                if stream.tell() >= bundle_bytes:
                    break
            locations = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [{**location._asdict(), "bundle": name} for location in locations]
        )


def _read_bundle(
    folder: str, bundle: str, locations: Iterable[RecordLocation] | None = None
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{path}/{bundle}") as file:
        reader, rows, buffered_bytes = BundleReader(file), [], 0
        for location in reader.locations() if locations is None else locations:
            header, _, payload = (
                reader.record(location)
                .removesuffix(_HEADER_TERMINATOR)
                .split(_HEADER_TERMINATOR, 2)
            )
            rows.append({"header": header.decode(errors="replace"), "payload": payload})
            buffered_bytes += location.length
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
