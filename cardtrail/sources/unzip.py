"""Extract ZIP archives on the executors. This is the only loading step with no built-in Spark function."""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from tempfile import SpooledTemporaryFile
from typing import IO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cardtrail.sources.status import BAD_ARCHIVE, BAD_ENCODING

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBER = (
    StructType()
    .add("member_no", IntegerType())
    .add("member_name", StringType())
    .add("piece_no", LongType())
    .add("status", StringType())
    .add("reason", StringType())
    .add("content", StringType())
)

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

PIECE_BYTES = 2**19

_BATCH_CHARACTERS, _BATCH_ROWS = 8 * 2**20, 10_000

# Spark sends Python Arrow batches of 10,000 rows, so fragments must be small. Splitting in stages keeps the copy cost
# linear even when Spark duplicates the whole value for each exploded row.
_FRAGMENT_BYTES = (2**24, 2**17, 2**10)
_START, _IS_LAST = "_start", "_is_last"

# Archives above this size spill to the executor's disk during reassembly.
_MAX_HELD_BYTES = 4 * 2**20

# A corrupt central directory can report any size. Cap it so that summing sizes does not overflow.
_MAX_STATED_BYTES = 2**40


def unzip(
    archives: DataFrame, all_members: bool = False, piece_bytes: int | None = None
) -> DataFrame:
    """Extract each archive's first listed member, or all members, as one row per member with its text in ``content``.

    ``member_no`` is 1-based. An extraction failure produces a row with a ``status`` and ``reason`` instead. With
    ``piece_bytes``, Python never holds a whole large archive or member in memory. Each member is then emitted as
    line-aligned chunks of roughly that size, numbered by ``piece_no``. If a member turns out to be corrupt, its last
    row carries the ``status``.
    """
    schema = StructType([*archives.drop("content").schema, *_MEMBER])
    iter_members = partial(_members, all_members=all_members, piece_bytes=piece_bytes)
    input_df, iter_files = (
        (_split_into_fragments(archives), _reassemble_files)
        if piece_bytes
        else (archives, _iter_whole_files)
    )
    return input_df.mapInArrow(
        partial(
            _unpack,
            files=iter_files,
            members=iter_members,
            schema=to_arrow_schema(schema),
        ),
        schema,
    )


def uncompressed_size(content: Column, all_members: bool = False) -> Column:
    """Return an upper bound on the bytes ``unzip`` would extract, from the central directory alone; 0 if unreadable."""

    def read_size(archive: bytes | None) -> int:
        try:
            entries = zipfile.ZipFile(io.BytesIO(archive or b"")).infolist()
        except _DAMAGE:
            return 0
        return min(
            sum(entry.file_size for entry in (entries if all_members else entries[:1])),
            _MAX_STATED_BYTES,
        )

    @F.arrow_udf("long")
    def stated_size(archives: pa.Array) -> pa.Array:
        return pa.array(
            [read_size(archive.as_py()) for archive in archives], pa.int64()
        )

    return stated_size(content)


def _split_into_fragments(archives: DataFrame) -> DataFrame:
    """Split each archive into consecutive fragment rows and flag the last. Null or empty content produces one row."""
    fragments = archives.withColumn(_IS_LAST, F.lit(True))
    start = F.col(_START)
    length = F.greatest(F.octet_length("content"), F.lit(1))
    for size in _FRAGMENT_BYTES:
        columns = {
            "content": F.substring("content", start, size),
            _IS_LAST: F.col(_IS_LAST) & (length - start < size),
        }
        fragments = fragments.withColumn(
            _START, F.explode(F.sequence(F.lit(1), length, F.lit(size)))
        ).withColumns(columns)
    return fragments.drop(_START)


def _iter_whole_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, IO[bytes] | None]]:
    """Yield each row's metadata columns and its content as a file object."""
    for batch in batches:
        for metadata, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            yield metadata, io.BytesIO(content.as_py()) if content.is_valid else None


def _reassemble_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, IO[bytes] | None]]:
    """Reassemble the output of ``_split_into_fragments``, yielding each archive's metadata and file object.

    Each file is closed when the iterator advances.
    """
    segments = _split_at_archive_ends(batches)
    for first_segment in segments:
        (metadata,) = first_segment.slice(0, 1).to_pylist()
        del metadata[_IS_LAST]
        if metadata.pop("content") is None:
            yield metadata, None
            continue
        with SpooledTemporaryFile(_MAX_HELD_BYTES) as file:
            for segment in chain([first_segment], segments):
                for fragment in segment["content"]:
                    file.write(fragment.as_py())
                if segment[_IS_LAST][-1].as_py():
                    break
            yield metadata, file


def _split_at_archive_ends(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice record batches at archive boundaries."""
    for batch in batches:
        ends = (
            last_index + 1
            for last_index in pc.indices_nonzero(batch[_IS_LAST]).to_pylist()
        )
        yield from (
            batch[start:end] for start, end in pairwise(sorted({0, *ends, len(batch)}))
        )


def _unpack(
    batches: Iterable[pa.RecordBatch],
    files: Callable[
        [Iterable[pa.RecordBatch]], Iterator[tuple[dict, IO[bytes] | None]]
    ],
    members: Callable[[IO[bytes] | None], Iterator[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for metadata, file in files(batches):
        for member in members(file):
            buffer.append(metadata | member)
            size += len(member.get("content", ""))
            if size >= _BATCH_CHARACTERS or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _members(
    file: IO[bytes] | None, all_members: bool, piece_bytes: int | None
) -> Iterator[dict]:
    if file is None:
        yield {}
        return
    try:
        archive = zipfile.ZipFile(file)
    except _DAMAGE as error:
        yield {"status": BAD_ARCHIVE, "reason": str(error)}
        return
    entries = archive.infolist()
    if not entries:
        yield {"status": BAD_ARCHIVE, "reason": "the archive has no member"}
    for member_no, entry in enumerate(entries if all_members else entries[:1], start=1):
        for chunk_no, chunk in enumerate(
            _read_member_chunks(archive, entry, piece_bytes)
        ):
            yield {
                "member_no": member_no,
                "member_name": entry.filename,
                "piece_no": chunk_no,
                **chunk,
            }


def _read_member_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, size: int | None
) -> Iterator[dict]:
    try:
        with archive.open(entry) as member:
            try:
                while True:
                    yield {
                        "content": (
                            member.read(size or entry.file_size) + member.readline()
                        ).decode("utf-8")
                    }
                    if not member.peek(1):
                        return
            except UnicodeDecodeError as error:
                # Read to EOF: only the final CRC check distinguishes an encoding error from corruption.
                while member.read(PIECE_BYTES):
                    pass
                yield {"status": BAD_ENCODING, "reason": str(error)}
    except _DAMAGE as error:
        yield {"status": BAD_ARCHIVE, "reason": str(error) or "the member is cut off"}
