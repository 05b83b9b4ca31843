"""Read and write bundles: files of records in the Zstandard seekable format.

::

    frame, frame, ...     independent frames, each containing whole records
    record map            a skippable frame: each record's id, frame, and offset and length within it
    seek table            a skippable frame: the size of every frame, then the footer

Any Zstandard decoder decompresses a bundle to the concatenation of its records. With the record map
and seek table, reading one record takes a single seek and decompresses a single frame.
"""

import json
import struct
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers and struct layouts of the seekable format.
_RECORD_MAP_MAGIC = 0x184D2A5C
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER_FORMAT = "<II"
_SEEK_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class RecordLocation(NamedTuple):
    """The location of a record within the decompressed bytes of its frame."""

    record_id: str
    frame: int
    offset: int
    length: int


class BundleWriter:
    """Writes records to ``stream``, flushing a frame once its uncompressed size reaches ``frame_bytes``."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame = bytearray()
        self._sizes: list[tuple[int, int]] = []
        self._locations: list[RecordLocation] = []

    def add(self, record_id: str, record: bytes) -> None:
        """Append one record."""
        self._locations.append(
            RecordLocation(record_id, len(self._sizes), len(self._frame), len(record))
        )
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()

    def finish(self) -> list[RecordLocation]:
        """Flush the last frame, write the record map and seek table, and return the record locations."""
        if self._frame:
            self._end_frame()
        self._write(
            _pack_skippable_frame(
                _RECORD_MAP_MAGIC,
                self._compressor.compress(json.dumps(self._locations).encode()),
            ),
            0,
        )
        entries = b"".join(
            struct.pack(_SEEK_ENTRY_FORMAT, *sizes) for sizes in self._sizes
        )
        footer = struct.pack(_FOOTER_FORMAT, len(self._sizes), 0, _FOOTER_MAGIC)
        self._stream.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer))
        return self._locations

    def _end_frame(self) -> None:
        self._write(self._compressor.compress(self._frame), len(self._frame))
        self._frame = bytearray()

    def _write(self, frame: bytes, decompressed_size: int) -> None:
        self._stream.write(frame)
        self._sizes.append((len(frame), decompressed_size))


class BundleReader:
    """Provides random access to a bundle's records using its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = max(file.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT), 0)
        footer = self._read(footer_start, struct.calcsize(_FOOTER_FORMAT))
        if not footer.endswith(_FOOTER_MAGIC.to_bytes(4, "little")):
            raise ValueError("The bundle has no seek table; it may be cut off.")
        table_bytes = struct.unpack(_FOOTER_FORMAT, footer)[0] * struct.calcsize(
            _SEEK_ENTRY_FORMAT
        )
        entries = self._read(footer_start - table_bytes, table_bytes)
        self._starts = [
            0,
            *accumulate(
                size for size, _ in struct.iter_unpack(_SEEK_ENTRY_FORMAT, entries)
            ),
        ]
        self._open_frame, self._content = None, b""

    def locations(self) -> list[RecordLocation]:
        """Return the locations from the record map, in file order."""
        compressed_map = self._frame(len(self._starts) - 2)[
            struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
        ]
        return [
            RecordLocation(*entry)
            for entry in json.loads(self._decompressor.decompress(compressed_map))
        ]

    def record(self, location: RecordLocation) -> bytes:
        """Read one record. The last frame read is cached, so consecutive reads from it decompress only once."""
        if location.frame != self._open_frame:
            self._open_frame, self._content = (
                location.frame,
                self._decompressor.decompress(self._frame(location.frame)),
            )
        return self._content[location.offset : location.offset + location.length]

    def _frame(self, index: int) -> bytes:
        return self._read(
            self._starts[index], self._starts[index + 1] - self._starts[index]
        )

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content
