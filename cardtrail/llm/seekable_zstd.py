"""The Zstandard seekable format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard tool can decompress these files sequentially, and the seek table allows random access to each frame.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from cardtrail.llm.support.arrays import lengths_to_offsets

# Magic numbers and binary layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class SeekableWriter:
    """Buffers records and flushes a frame once it reaches ``frame_bytes``. Records never span frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int = 3):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = bytearray()
        self._entries: list[tuple[int, int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        seek_table = np.array(self._entries, _ENTRY).tobytes() + footer
        self._sink.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(
                (len(frame), len(self._pending), _checksum(self._pending))
            )
            self._pending.clear()


class SeekableReader:
    """Reads individual frames written by ``SeekableWriter``. Raises ``ValueError`` for a truncated or corrupt file."""

    def __init__(self, source: pa.NativeFile):
        end = source.size() - _FOOTER.size
        count, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, end) if end >= 0 else bytes(_FOOTER.size)
        )
        table_bytes = count * _ENTRY.itemsize
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) or table_bytes > end:
            raise ValueError("the file does not end with a seek table")
        self._source = source
        self._entries = np.frombuffer(
            source.read_at(table_bytes, end - table_bytes), _ENTRY
        )
        self._offsets = lengths_to_offsets(self._entries["stored"])

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, number: int) -> bytes:
        """Return the decompressed content of a frame after verifying its checksum."""
        compressed_size, size, checksum = self._entries[number].tolist()
        try:
            content = zstandard.decompress(
                self._source.read_at(compressed_size, self._offsets[number]), size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {number} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {number} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
