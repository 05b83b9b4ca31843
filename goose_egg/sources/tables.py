"""Merge-on-read Parquet tables with atomic commits and updates whose cost is proportional to the change.

A table consists of a base directory and the patches written after it. A patch lists a set of keys and holds all their
current rows. Reads join only the rows that may have been patched, and :meth:`Table.compact` merges the patches.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from goose_egg.operators.key_filter import KeyBloomFilter
from goose_egg.operators.patches import (
    IS_KEY_COLUMN,
    build_patch,
    get_latest_rows,
    get_patched_keys,
)
from goose_egg.operators.skew import HotKeys, SharedHotKeys
from goose_egg.session import small_tasks
from goose_egg.sources.layouts import Layout
from goose_egg.sources.versions import Version, VersionedFolder

Transform = Callable[[DataFrame], DataFrame]
IncrementalUpdate = Callable[["Changes"], tuple[DataFrame, DataFrame]]


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch so that writes can be made idempotent."""

    stream: str
    number: int


class Table(VersionedFolder):
    """A table stored according to a ``layout``. Each part is named after the version that last changed it."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        super().__init__(spark, path)
        self._layout = layout
        # Cached by version and key columns, so all tables rebuilt from the same version share one sample.
        self._hot_keys: dict[tuple, HotKeys] = {}

    def read(
        self,
        keys: DataFrame | None = None,
        *,
        days: Transform | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        """Return a snapshot of the current rows, optionally limited to distinct ``keys``. Later writes do not affect it.

        ``days`` is a date filter that is applied first, such as :func:`~goose_egg.operators.games.on_date`.
        Set ``bookkeeping`` to include the writer's internal columns, whose names start with an underscore.
        """
        version = self._published()
        return self._resolve(version, list(version.parts), keys, days, bookkeeping)

    def read_since(self, since_version: Version) -> DataFrame:
        """Return the rows patched after ``since_version``, or all rows if the table has been rewritten since."""
        version = self._published()
        previous_parts = list(since_version.parts.items())
        is_incremental = (
            previous_parts
            and list(version.parts.items())[: len(previous_parts)] == previous_parts
        )
        return Changes(
            self, version, len(previous_parts) if is_incremental else 0
        ).after()

    def row_count(self) -> int:
        """Return the row count recorded when the base was written, adjusted by counting only the patched keys' rows."""
        version = self._published()
        base_count, *patch_counts = version.details["written"] or [0]
        if not patch_counts:
            return base_count
        changes = Changes(self, version, 1)
        return (
            base_count
            - changes.before().count()
            + (changes.after().count() if patch_counts[1:] else patch_counts[0])
        )

    def replace(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        *,
        expected_rows: int | None = None,
        **details: Any,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows.

        A bucketed table is sized from the ``expected_rows`` estimate. If that is omitted, the rows are counted first.
        """
        previous = self.current()
        self._write(
            previous,
            0,
            rows,
            expected_rows=expected_rows,
            **_build_version_metadata(previous, rows, None, batch) | details,
        )
        return self.read()

    def replace_from(
        self,
        source_df: DataFrame,
        estimated_rows: int,
        transform: Transform,
        *,
        in_buckets: bool = False,
        hot: HotKeys | None = None,
        **details: Any,
    ) -> DataFrame:
        """Overwrite the table with a per-key ``transform`` of ``source_df``, which has about ``estimated_rows`` rows.

        Unless ``hot`` reports a skewed key, output that is already bucketed is written without another shuffle. With
        ``in_buckets`` the source is bucketed first, which suits a ``transform`` that would shuffle only by the key.
        """
        previous = self.current()
        bucketed_df = self._layout.for_base(source_df, estimated_rows).like_base(
            source_df, estimated_rows, hot
        )
        rows = transform(bucketed_df if in_buckets else source_df)
        metadata = _build_version_metadata(previous, rows, None, None) | details
        # Keep tasks small: a task that shuffles into more than 200 partitions buffers every row it has scanned.
        with small_tasks(self.spark):
            self._write(
                previous,
                0,
                rows,
                expected_rows=estimated_rows,
                even=bucketed_df is not source_df,
                **metadata,
            )
        return self.read()

    def replace_merged(
        self, rows: DataFrame, keys: DataFrame, merge: Transform, **details: Any
    ) -> DataFrame:
        """Overwrite the table with ``merge(rows)``, where ``merge`` preserves the schema and affects only ``keys``.

        An unbucketed table partitioned by month scans ``rows`` once and merges only those that may match the keys.
        """
        previous = self.current()
        layout = self._layout.for_base(rows)
        if layout.buckets or not layout.by_month:
            return self.replace(merge(rows), **details)
        is_merge_candidate = coalesce(KeyBloomFilter(keys).passes(rows), lit(True))
        subfolder, row_count = layout.write_merged(
            rows, is_merge_candidate, merge, self.path, previous.number + 1
        )
        parts = {str(previous.number + 1): subfolder}
        metadata = _build_version_metadata(previous, rows, None, None) | details
        self._publish(
            previous, parts, layout=asdict(layout), written=[row_count], **metadata
        )
        return self.read()

    def create_like(self, rows: DataFrame) -> None:
        """Create an empty table with the schema of ``rows`` if the table does not exist."""
        if not (previous := self.current()).number:
            self._publish(
                previous,
                {},
                **_build_version_metadata(previous, rows, None, None),
                layout={},
                written=[],
            )

    def patch(
        self,
        rows: DataFrame,
        keys: DataFrame,
        batch: MicroBatch | None = None,
        **details: Any,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for the distinct ``keys``. Keys without new rows are deleted.

        Every row must match one of the keys, which must not be null. No existing data is read or rewritten.
        """
        if not (previous := self.current()).parts:
            self.replace(rows, batch, **details)
            return
        if previous.details["key"] not in (None, keys.columns):
            raise ValueError(
                f"{self.path} is patched by {previous.details['key']}, not by {keys.columns}."
            )
        rows = self._resolve(previous, [], bookkeeping=True).unionByName(
            rows, allowMissingColumns=True
        )
        metadata = (
            _build_version_metadata(previous, rows, keys.columns, batch) | details
        )
        self._write(previous, len(previous.parts), build_patch(rows, keys), **metadata)

    def has_taken(self, batch: MicroBatch) -> bool:
        """Check whether ``batch`` is already committed, which means the stream is replaying it after a restart."""
        last_batch_id = (
            self.current().details.get("last_batches", {}).get(batch.stream, -1)
        )
        if batch.number < last_batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of the checkpoint of stream {batch.stream!r}."
            )
        return batch.number == last_batch_id

    def compact(self, *, keep_base: bool = False) -> None:
        """Merge all patches into a new base, or into one patch with ``keep_base``. Derived tables are not rebuilt."""
        previous, kept = self._published(), int(keep_base)
        if len(parts_to_compact := list(previous.parts)[kept:]) > 1:
            rows = self._resolve(previous, parts_to_compact, bookkeeping=True)
            rows = (
                build_patch(rows, Changes(self, previous, 1).keys()) if kept else rows
            )
            self._write(
                previous,
                kept,
                rows,
                parts_to_compact[-1],
                sum(previous.details["written"]),
            )

    def follow(
        self,
        source: "Table",
        rebuild: Transform,
        incremental_update: IncrementalUpdate,
        recipe: str = "",
        *,
        in_buckets: bool = False,
    ) -> "Table":
        """Keep this table equal to ``rebuild(source)`` by upserting the rows and keys from ``incremental_update``.

        ``recipe`` is a fingerprint of all other inputs. The table is fully rebuilt when it changes, when
        the source is overwritten, or when the source has compacted patches this table has not yet processed.
        For ``in_buckets``, see :meth:`replace_from`.
        """
        source_version = source._published()
        metadata = self.current().details
        source_parts = list(source_version.parts) or ["empty"]
        last_synced_part = (
            metadata.get("follows") if metadata.get("recipe") == recipe else None
        )
        if last_synced_part not in source_parts:
            rows = source._resolve(source_version, list(source_version.parts))
            estimated_rows = sum(source_version.details["written"])
            key = self._layout.bucket_by
            hot_keys = (
                source._hot_keys.setdefault(
                    (source_version.number, *key), SharedHotKeys(rows, key)
                )
                if key
                else None
            )
            self.replace_from(
                rows,
                estimated_rows,
                rebuild,
                in_buckets=in_buckets,
                hot=hot_keys,
                follows=source_parts[-1],
                recipe=recipe,
            )
        elif last_synced_part != source_parts[-1]:
            self.patch(
                *incremental_update(
                    Changes(
                        source, source_version, source_parts.index(last_synced_part) + 1
                    )
                ),
                follows=source_parts[-1],
                recipe=recipe,
            )
        return self

    def derive_from(
        self,
        source: "Table",
        transform: Transform,
        recipe: str = "",
        *,
        in_buckets: bool = False,
    ) -> "Table":
        """Call :meth:`follow` with a ``transform`` that handles each source key independently and keeps the key columns."""
        return self.follow(
            source,
            transform,
            lambda changes: (transform(changes.after()), changes.keys()),
            recipe,
            in_buckets=in_buckets,
        )

    def _write(
        self,
        previous: Version,
        kept: int,
        rows: DataFrame,
        name: str = "",
        expected_rows: int | None = None,
        even: bool = False,
        **details: Any,
    ) -> None:
        """Write ``rows`` as a new part and commit a version with the first ``kept`` parts followed by the new one."""
        layout = (
            Layout(**previous.details["layout"])
            if kept
            else self._layout.for_base(rows, expected_rows)
        )
        subfolder, row_count = layout.write(
            rows, self.path, previous.number + 1, is_base=not kept, even=even
        )
        parts = dict(
            [
                *list(previous.parts.items())[:kept],
                (name or str(previous.number + 1), subfolder),
            ]
        )
        row_counts = [*previous.details.get("written", [])[:kept], row_count]
        self._publish(
            previous, parts, layout=asdict(layout), written=row_counts, **details
        )

    def _scan(self, version: Version, parts: Sequence[str]) -> DataFrame:
        part_paths = [f"{self.path}/{version.parts[part]}" for part in parts]
        is_base = parts == list(version.parts)[:1]
        schema = StructType.fromJson(version.details["schema"])
        return Layout(**version.details["layout"]).scan(
            self.spark, schema, part_paths, is_base=is_base
        )

    def _resolve(
        self,
        version: Version,
        parts: list[str],
        keys: DataFrame | None = None,
        days: Transform | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        """Merge ``parts`` on read, dropping the rows that a later part in the list supersedes."""
        df = self._scan(version, parts[:1]).filter(col(IS_KEY_COLUMN).isNull())
        key_filter = None if keys is None else KeyBloomFilter(keys)
        if len(parts) > 1:
            key_cols = version.details["key"]
            patches_df = self._scan(version, parts[1:])
            has_multiple_patches = len(parts) > 2
            if days and "game_date" in key_cols:
                df, patches_df = days(df), days(patches_df)
            if key_filter and keys.columns[0] in key_cols:
                df = key_filter.near(df)
                patches_df = key_filter.near(patches_df)
            layout = Layout(**version.details["layout"])
            patch_row_count = sum(version.details["written"][1:])
            unchanged_df = KeyBloomFilter(
                get_patched_keys(patches_df, key_cols, several=has_multiple_patches)
            ).drop(df)
            # Union order matters: only in this order does Spark recognize that the base's bucketing is preserved.
            df = layout.like_base(
                get_latest_rows(patches_df, key_cols, several=has_multiple_patches),
                patch_row_count,
            ).unionByName(unchanged_df)
        df = days(df) if days else df
        output_cols = [
            name
            for name in StructType.fromJson(version.details["schema"]).names
            if bookkeeping or name[0] != "_"
        ]
        return (key_filter.keep(df) if key_filter else df).select(*output_cols)


@dataclass(frozen=True)
class Changes:
    """The changes made to a table after its first ``seen`` parts."""

    table: Table
    version: Version
    seen: int

    def keys(self) -> DataFrame:
        """Return the changed keys."""
        new_parts = list(self.version.parts)[self.seen :]
        return get_patched_keys(
            self.table._scan(self.version, new_parts),
            self.version.details["key"],
            several=len(new_parts) > 1,
        )

    def before(self) -> DataFrame:
        """Return the previous rows for the changed keys."""
        return self.table._resolve(
            self.version, list(self.version.parts)[: self.seen], self.keys()
        )

    def after(self) -> DataFrame:
        """Return the current rows for the changed keys, reading only the new patches."""
        return self.table._resolve(self.version, list(self.version.parts)[self.seen :])


def _build_version_metadata(
    previous: Version, rows: DataFrame, key: list[str] | None, batch: MicroBatch | None
) -> dict[str, Any]:
    last_batches = {
        **previous.details.get("last_batches", {}),
        **({batch.stream: batch.number} if batch else {}),
    }
    return {
        "schema": rows.schema.toNullable().jsonValue(),
        "key": key,
        "follows": None,
        "last_batches": last_batches,
    }
