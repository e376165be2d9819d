"""Tests that Python memory usage stays low regardless of archive size.

The archives are synthetic, and one is deliberately truncated.
"""

import io
import random
import tracemalloc
import zipfile

import pytest

from cardtrail.functions.frames import create_small_df
from cardtrail.sources import unzip
from tests.support import session_settings


def stored(text):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("a.txt", text)
    return buffer.getvalue()


def test_unzip_does_not_load_entire_archive_into_python_memory(spark, monkeypatch):
    text = f"{'x' * 999}\n" * 34_000
    archives = create_small_df(
        spark, [(1, stored(text))], "file_id long, content binary"
    ).repartition(1)
    monkeypatch.setattr(
        type(archives),
        "mapInArrow",
        lambda df, map_func, schema: (df.toArrow(), map_func),
    )
    input_table, map_func = unzip.unzip(archives, piece_bytes=unzip.PIECE_BYTES)
    assert max(batch.nbytes for batch in input_table.to_batches()) < len(text) / 2

    tracemalloc.start()
    try:
        output_batches = list(map_func(iter(input_table.to_batches())))
        assert tracemalloc.get_traced_memory()[1] < len(text) / 2
    finally:
        tracemalloc.stop()
    assert (
        "".join(
            chunk for batch in output_batches for chunk in batch["content"].to_pylist()
        )
        == text
    )


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_chunked_unzip_matches_unchunked_unzip(spark, batch_rows):
    text = random.Random(0).randbytes(2**17).hex()
    overhead = len(stored(""))
    valid_zips = [
        stored(text[: size - overhead])
        for size in (1_023, 1_024, 1_025, 2**17, 2**17 + 1)
    ]
    contents = [
        None,
        *valid_zips,
        b"",
        valid_zips[0],
        valid_zips[0],
        valid_zips[-1][:5_000],
        None,
    ]
    archives = create_small_df(
        spark,
        [("a.zip", content) for content in contents],
        "name string, content binary",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        chunked_rows = unzip.unzip(
            archives.coalesce(1), piece_bytes=unzip.PIECE_BYTES
        ).collect()
    assert chunked_rows == unzip.unzip(archives.coalesce(1)).collect()
    assert [row.status for row in chunked_rows].count("bad_archive") == 2 and len(
        chunked_rows
    ) == len(contents)
