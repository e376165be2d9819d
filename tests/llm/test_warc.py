import hashlib
import io
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from cardtrail.llm import jobs
from cardtrail.llm.seekable_zstd import SeekableReader, SeekableWriter
from cardtrail.llm.warc import read_records, write_archive
from cardtrail.llm.warc_records import format_record, parse_record
from tests.llm.corpus import generate_mixed_texts, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def reference_warc_records(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def test_round_trip_and_lookup_by_id(spark, tmp_path):
    # The URLs and the HTML that mimics a WARC record are synthetic.
    htmls = [
        *generate_mixed_texts(),
        *["x" * 99, "é" * 50] * 2,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ]
    rows = [
        (-i, f"http://example.com/{i}" if i % 9 else None, html)
        for i, html in enumerate(htmls)
    ]
    pages_df = pages(spark, [*rows, rows[3], (None, None, "no id")])
    index_df = write_archive(
        pages_df, str(tmp_path), frame_bytes=2000, bundle_bytes=3000
    )
    actual = read_records(spark, str(tmp_path)).collect()
    metadata = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in actual
    ]
    assert_same_rows(metadata, reference_warc_records(rows))
    payloads = {row.page_id: row.payload for row in actual}
    restored = [
        (row.page_id, row.url, payloads.get(row.refers_to, row.payload).decode())
        for row in actual
    ]
    assert sorted(restored) == sorted(
        (page_id, url, html or "") for page_id, url, html in rows
    )

    lookup_df = index_df.filter("frame > 0 AND offset > 0").orderBy("page_id").limit(3)
    fetched = read_records(spark, str(tmp_path), lookup_df).collect()
    assert len(fetched) == 3 and all(row in actual for row in fetched)


def test_bundle_decompresses_to_warc_with_standard_zstd_reader(spark, tmp_path):
    rows = [(1, "http://example.com/a b\r\nInjected: 1", "y" * 100), (2, "", "y" * 100)]
    write_archive(pages(spark, rows), str(tmp_path), datetime(2024, 2, 29, tzinfo=UTC))
    compressed = b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    text = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
        .decode()
    )
    record_ids = {
        row.page_id: row.record_id
        for row in read_records(spark, str(tmp_path)).collect()
    }
    assert (
        text.count("WARC/1.1\r\n")
        == text.count("WARC-Date: 2024-02-29T00:00:00Z\r\n")
        == 2
    )
    assert (
        text.count("y" * 100) == text.count(f"WARC-Refers-To: {record_ids[1]}\r\n") == 1
    )
    assert "WARC-Target-URI: http://example.com/a%20b%0D%0AInjected:%201\r\n" in text


def test_frames_are_independent_and_corruption_is_detected():
    writer = SeekableWriter(sink := io.BytesIO(), frame_bytes=10)
    positions = [
        writer.add(record)
        for record in (b"first", b"second", b"a third record", b"last")
    ]
    writer.finish()
    content = bytearray(sink.getvalue())
    assert positions == [(0, 0), (0, 5), (1, 0), (2, 0)]
    assert content[-9:] == struct.pack("<IBI", 3, 0x80, 0x8F92EAB1)

    content[12] ^= 1
    reader = SeekableReader(pa.BufferReader(bytes(content)))
    assert (len(reader), reader.frame(2), reader.frame(1)) == (
        3,
        b"last",
        b"a third record",
    )
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(bytes(content[:-1])))
    with pytest.raises(ValueError, match="payload"):
        parse_record(
            format_record(1, None, b"hello", None, "2024-01-01T00:00:00Z")[1].replace(
                b"hello", b"jello"
            )
        )


def test_round_trip_with_empty_input(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert read_records(spark, str(tmp_path)).collect() == []


def test_archived_pages_matches_reference_on_sample_pages(spark, data_dir):
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "pages")]
    assert_same_rows(
        jobs.archived_pages(spark, data_dir).collect(), reference_warc_records(rows)
    )
