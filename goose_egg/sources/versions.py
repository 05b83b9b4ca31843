"""Atomically replace a folder's contents without overwriting files in place.

Overwriting a Parquet folder deletes it first, so a job that fails midway loses the table, and a
job cannot read the table it is replacing. Instead, every write goes to a new subfolder, and a small
numbered manifest then records which subfolders are current::

    history/
        data/5f0c.../            written by the first job
        data/9ab2.../            written by the second
        versions/00000001.json
        versions/00000002.json   readers use the highest-numbered manifest

If a job fails before committing its manifest, the previous version stays current. Data from earlier runs is never
deleted; :meth:`VersionedFolder.unused_folders` lists what a retention job may remove (never the manifests).
Only one writer per folder is supported at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from goose_egg.sources import files

# Subfolders written by this process through ``replace_with``, keyed by parent folder path.
_locally_written_parts: defaultdict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class Version:
    """A committed version. ``parts`` maps each part name to its subfolder; version 0 means no commits yet."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    details: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A folder whose contents are updated through atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen = Version()

    def current(self) -> Version:
        """Return the latest committed version. Manifests are numbered consecutively, which allows exponential search."""
        version_number, step = self._last_seen.number, 1
        while step:
            if files.exists(self.spark, self._note(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number > self._last_seen.number:
            self._last_seen = Version(
                **json.loads(
                    files.read_text_file(self.spark, self._note(version_number))
                )
            )
        return self._last_seen

    def exists(self) -> bool:
        """Check whether any version has been committed."""
        return self.current().number > 0

    def replace_with(
        self, write_fn: Callable[[str], dict | None], **details: Any
    ) -> None:
        """Call ``write_fn`` on a new subfolder and commit it as the entire contents. It may return extra metadata."""
        previous = self.current()
        subfolder = self._new_subfolder()
        details |= write_fn(f"{self.path}/{subfolder}") or {}
        _locally_written_parts[self.path].add(subfolder)
        self._publish(previous, {str(previous.number + 1): subfolder}, **details)

    def discard_replaced(self) -> None:
        """Delete the superseded subfolders that were written by this process."""
        for subfolder in _locally_written_parts[self.path] - set(
            self.current().parts.values()
        ):
            files.delete_dir(self.spark, f"{self.path}/{subfolder}")
            _locally_written_parts[self.path].remove(subfolder)

    def location(self) -> str:
        """Return the path of the subfolder most recently written by :meth:`replace_with`."""
        return f"{self.path}/{next(iter(self._published().parts.values()))}"

    def unused_folders(self) -> list[str]:
        """List unreferenced subfolders left by older versions and failed jobs. Call only while no job is writing."""
        referenced_dirs = {
            subfolder.split("/")[1] for subfolder in self.current().parts.values()
        }
        data_dirs = files.list_dir(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in data_dirs
            if name not in referenced_dirs
        ]

    def _published(self) -> Version:
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}.")
        return version

    def _note(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:08d}.json"

    def _new_subfolder(self) -> str:
        return f"data/{uuid.uuid4().hex}"

    def _publish(
        self, previous: Version, parts: dict[str, str], **details: Any
    ) -> None:
        version = Version(previous.number + 1, parts, {**previous.details, **details})
        files.write_text_atomically(
            self.spark, self._note(version.number), json.dumps(asdict(version))
        )
