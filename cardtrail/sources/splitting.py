"""Split raw files into untyped records and assign each file a status.

A file is normally processed whole by the task that reads it. A file large enough to cause a straggler task is first
split into chunks at record boundaries, and the chunks are repartitioned across all cores.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtrail.skew.joins import broadcast_if_small, join_on_keys
from cardtrail.sources import unzip
from cardtrail.sources.status import BAD_RECORD, EMPTY, MISSING, OK, READABLE_STATUSES
from cardtrail.storage.scratch import materialize

# Files up to this size in bytes are never chunked. The session config overrides the default.
MIN_OVERSIZED_BYTES_SETTING = "spark.cardtrail.minOversizedBytes"
MIN_OVERSIZED_BYTES = 2**20
RECORDS_PER_PIECE = 2_000

VERDICT = ("status", "reason", "record_count")
OFFSET = "records_before"

# Files above this size are chunked regardless of the total scan size.
_MAX_WHOLE_BYTES = 2**25

# A scan with fewer partitions per core than this may be skewed, with most files in a few partitions.
_EVEN_PARTITIONS_PER_CORE = 16


class TextFormat(Protocol):
    """A text file format with zero or more header lines followed by records."""

    header_lines: int

    def lines(self, content: Column) -> Column:
        """Return the header and records as an array of strings, excluding blank lines."""

    def parse(self, files: DataFrame, lines: Column) -> DataFrame:
        """Add ``records`` and, if one is malformed, its 1-based position as ``flawed`` and the error as ``flaw``."""


def split_files(files: DataFrame, text_format: TextFormat) -> DataFrame:
    """Return one row per file or chunk, with the columns added by ``text_format.parse``.

    ``records_before`` is 0 except in chunks after the first. ``status``, ``reason`` and ``record_count`` describe the
    whole file. Existing ``status`` and ``reason`` values are preserved.
    """
    small, oversized = _split_by_size(files, F.octet_length("content"))
    parsed = split_small_files(small, text_format)
    return (
        parsed
        if oversized is None
        else parsed.unionByName(
            _parse_chunks(_split_into_chunks(oversized, text_format), text_format)
        )
    )


def split_archives(
    archives: DataFrame, text_format: TextFormat, all_members: bool = False
) -> DataFrame:
    """Like ``split_files``, for ZIP members in a headerless format. Large members are never fully loaded into memory."""
    small, oversized = _split_by_size(
        archives, unzip.uncompressed_size(F.col("content"), all_members)
    )
    parsed = split_small_files(
        unzip.unzip(small, all_members).drop("piece_no"), text_format
    )
    if oversized is None:
        return parsed
    chunks = materialize(
        unzip.unzip(oversized, all_members, unzip.PIECE_BYTES).repartition(
            _default_parallelism(archives)
        )
    )
    return parsed.unionByName(
        _parse_chunks(_add_record_offsets(chunks, text_format), text_format)
    )


def split_small_files(files: DataFrame, text_format: TextFormat) -> DataFrame:
    """Like ``split_files``, but without chunking, for files known to be small."""
    parsed = text_format.parse(
        _ensure_status_columns(files), text_format.lines(F.col("content"))
    )
    return _assign_status(
        parsed.withColumns({OFFSET: F.lit(0), "record_count": F.size("records")})
    )


def is_readable() -> Column:
    """Return a predicate that is true for files whose status allows loading."""
    return F.col("status").isin(*READABLE_STATUSES)


def _default_parallelism(files: DataFrame) -> int:
    return files.sparkSession.sparkContext.defaultParallelism


def _split_by_size(
    files: DataFrame, size: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files small enough to process whole, and the oversized files (None if there are none)."""
    sized = files.withColumn("size", F.coalesce(size, F.lit(0)))
    small, oversized = files, None
    if (limit := _size_limit(sized)) is not None:
        small, oversized = (
            sized.filter((F.col("size") > limit) == is_oversized).drop("size")
            for is_oversized in (False, True)
        )
    if files.rdd.getNumPartitions() < _EVEN_PARTITIONS_PER_CORE * _default_parallelism(
        files
    ):
        # Shuffling text is far cheaper than parsing it.
        small = small.repartition(_default_parallelism(files))
    return small, oversized


def _size_limit(files: DataFrame) -> int | None:
    """Return the chunking threshold (total bytes per core, clamped), or None if no file exceeds it."""
    total_bytes, max_file_bytes = files.agg(F.sum("size"), F.max("size")).first()
    min_limit = int(
        files.sparkSession.conf.get(
            MIN_OVERSIZED_BYTES_SETTING, str(MIN_OVERSIZED_BYTES)
        )
    )
    limit = max(
        min_limit,
        min((total_bytes or 0) // _default_parallelism(files), _MAX_WHOLE_BYTES),
    )
    return limit if (max_file_bytes or 0) > limit else None


def _split_into_chunks(files: DataFrame, text_format: TextFormat) -> DataFrame:
    """Split files into chunks, repeating the header in each so it can be parsed independently."""
    lines = F.col("_all_lines")
    header_lines = text_format.header_lines
    count = F.greatest(F.size(lines) - header_lines, F.lit(0))
    offsets = F.sequence(
        F.lit(0), F.greatest(count - 1, F.lit(0)), F.lit(RECORDS_PER_PIECE)
    )
    chunk = F.concat(
        F.slice(lines, 1, header_lines),
        F.slice(lines, F.col(OFFSET) + header_lines + 1, RECORDS_PER_PIECE),
    )
    return materialize(
        _ensure_status_columns(files)
        .withColumn("_all_lines", text_format.lines(F.col("content")))
        .withColumn(OFFSET, F.explode(offsets))
        .withColumns({"content": F.array_join(chunk, "\n"), "record_count": count})
        .drop("_all_lines")
        .repartition(_default_parallelism(files))
    )


def _add_record_offsets(chunks: DataFrame, text_format: TextFormat) -> DataFrame:
    """Add each extracted chunk's record offset, along with its member's record count and any failure status."""
    member_keys = chunks.drop("content", "piece_no", *VERDICT).columns
    window = Window.partitionBy(*member_keys)
    count = F.col("_count")
    counted = chunks.withColumn(
        "_count", F.greatest(F.size(text_format.lines(F.col("content"))), F.lit(0))
    )
    offsets = counted.drop("content").withColumns(
        {
            OFFSET: F.sum(count).over(window.orderBy("piece_no")) - count,
            "record_count": F.sum(count).over(window),
        }
        | {name: F.max(name).over(window) for name in ("status", "reason")}
    )
    # The chunk at offset 0 produces the member's manifest entry, so there must be exactly one such chunk.
    offsets = materialize(
        offsets.filter("_count > 0 OR (record_count = 0 AND piece_no = 0)").drop(
            "_count"
        )
    )
    joined = join_on_keys(
        chunks.drop(*VERDICT),
        broadcast_if_small(offsets),
        [*member_keys, "piece_no"],
        "inner",
    )
    return joined.drop("piece_no")


def _parse_chunks(chunks: DataFrame, text_format: TextFormat) -> DataFrame:
    """Parse chunks, propagating each file's first parse error to all of its chunks."""
    file_keys = chunks.drop("content", OFFSET, *VERDICT).columns
    parsed = text_format.parse(chunks, text_format.lines(F.col("content")))
    first_error = F.min(
        F.struct((F.col(OFFSET) + F.col("flawed")).alias("flawed"), "flaw")
    ).alias("first")
    # Materialize before filtering so Spark does not parse once for the filter and again for the result.
    error_summary = materialize(
        parsed.groupBy(*file_keys, F.col("flaw").isNotNull().alias("has_flaw")).agg(
            first_error
        )
    )
    errors = broadcast_if_small(
        error_summary.filter("has_flaw").select(*file_keys, "first.*")
    )
    return _assign_status(
        join_on_keys(parsed.drop("flawed", "flaw"), errors, file_keys, "left")
    )


def _ensure_status_columns(files: DataFrame) -> DataFrame:
    missing_columns = (
        name for name in ("status", "reason") if name not in files.columns
    )
    return files.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("string")))


def _assign_status(parsed: DataFrame) -> DataFrame:
    is_missing = F.col("content").isNull()
    has_error = F.col("flaw").isNotNull()
    count = F.col("record_count")
    status = (
        F.when(is_missing, MISSING)
        .when(has_error, BAD_RECORD)
        .when(count > 0, OK)
        .otherwise(EMPTY)
    )
    error_location = F.when(F.col("flawed") == 0, "the header").otherwise(
        F.format_string("record %d", "flawed")
    )
    reason = F.when(is_missing, "the transfer delivered no content").when(
        has_error, F.concat_ws(" ", error_location, "flaw")
    )
    with_status = parsed.withColumns(
        {"status": F.coalesce("status", status), "reason": F.coalesce("reason", reason)}
    )
    with_count = with_status.withColumn(
        "record_count", F.when(is_readable(), count.cast("long"))
    )
    return with_count.drop("content", "flawed", "flaw")
