"""Read and write web pages as WARC records in seekable Zstandard bundles.

An archive is a folder of ``.warc.zst`` bundles and a Parquet table ``index``, which maps each record id to its bundle,
its frame, and its offset and length in that frame. Fetching a record reads only the bundle's seek table and one frame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardtrail.functions.frames import ensure_parallelism
from cardtrail.llm.seekable_zstd import SeekableReader, SeekableWriter
from cardtrail.llm.support.batches import map_batches
from cardtrail.llm.support.blobs import BlobFolder
from cardtrail.llm.support.tables import deduplicate_by_id
from cardtrail.llm.warc_records import format_record, parse_record
from cardtrail.storage.scratch import materialize, scratch_scope

FRAME_BYTES = 2**19
BUNDLE_BYTES = 2**30

_INDEX_ROWS_PER_BATCH = 10_000

# Number of adjacent frames read by the same task.
_FRAMES_PER_READ = 4

_TEXT, _LONG = pa.string(), pa.int64()
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "page_id": _LONG,
        "bundle": _TEXT,
        "frame": _LONG,
        "offset": _LONG,
        "length": _LONG,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "page_id": _LONG,
        "url": _TEXT,
        "record_type": _TEXT,
        "refers_to": _LONG,
    }
    | {"payload_bytes": _LONG, "payload_digest": _TEXT, "payload": pa.binary()}
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new archive, one record per page, and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response record,
    and its duplicates become revisit records that refer to it. The record date is ``captured_at``, defaulting to now.

    Null html is written as an empty payload. A null or empty url is written as a placeholder and read back as null;
    spaces and control characters in a url are percent-encoded. Rows with a null id are dropped, and duplicate ids
    keep the row with the maximum html.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", ["html", "url"]
    )
    df = df.selectExpr(
        "bigint(page_id)",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    folder = BlobFolder.at(spark, path)
    write_options = {
        "folder": folder,
        "date": date,
        "frame_bytes": frame_bytes,
        "bundle_bytes": bundle_bytes,
    }
    with scratch_scope():
        records = ensure_parallelism(df).join(
            _find_revisits(df, min_revisit_bytes), "page_id", "left"
        )
        map_batches(
            records, _write_bundles, from_arrow_schema(_INDEX_SCHEMA), **write_options
        ).write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, and the in-frame ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_records(
    spark: SparkSession, path: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive as ``warc_records.Record`` rows, optionally only those whose ``record_id`` is in ``record_ids``.

    Only the required frames are read, once each. A corrupt frame or payload fails the job.
    """
    index = read_index(spark, path)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    # Set the partition count explicitly, or AQE would coalesce partitions by index size rather than record size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    locations = index.select("bundle", "frame", "offset", "length")
    partitioned = locations.repartition(
        num_partitions, "bundle", F.expr(f"frame div {_FRAMES_PER_READ}")
    )
    ordered = partitioned.sortWithinPartitions("bundle", "frame", "offset")
    return map_batches(
        ordered,
        _read_bundles,
        from_arrow_schema(_RECORD_SCHEMA),
        folder=BlobFolder.at(spark, path),
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to its original (``refers_to``). Shuffles digests instead of payloads to avoid skew."""
    eligible_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(
        eligible_pages.select(
            "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicates = digests.join(materialize(groups.where("copies > 1")), "digest")
    return materialize(
        duplicates.where("page_id != refers_to").select("page_id", "refers_to")
    )


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    folder: BlobFolder,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    pages = _iter_tuples(batches)
    index_rows = []
    for bundle_number, first_page in enumerate(pages):
        bundle_name, sink = folder.create(bundle_number, ".warc.zst")
        with sink:
            writer = SeekableWriter(sink, frame_bytes)
            for page_id, url, payload, refers_to in chain([first_page], pages):
                record_id, record = format_record(
                    page_id, url, payload, refers_to, date
                )
                index_rows.append(
                    (record_id, page_id, bundle_name, *writer.add(record), len(record))
                )
                if len(index_rows) == _INDEX_ROWS_PER_BATCH:
                    yield _to_record_batch(index_rows, _INDEX_SCHEMA)
                    index_rows = []
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()
    if index_rows:
        yield _to_record_batch(index_rows, _INDEX_SCHEMA)


def _read_bundles(
    batches: Iterable[pa.RecordBatch], folder: BlobFolder
) -> Iterator[pa.RecordBatch]:
    for bundle_name, bundle_rows in groupby(_iter_tuples(batches), itemgetter(0)):
        with folder.open(bundle_name) as source:
            reader = SeekableReader(source)
            for frame_number, frame_rows in groupby(bundle_rows, itemgetter(1)):
                frame = reader.frame(frame_number)
                yield _to_record_batch(
                    [
                        parse_record(frame[offset : offset + length])
                        for *_, offset, length in frame_rows
                    ],
                    _RECORD_SCHEMA,
                )


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
