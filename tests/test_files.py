"""Tests for reading export files directly from storage. All file contents are synthetic."""

import csv
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from cardtrail.functions.frames import create_small_df
from cardtrail.sources import csv_chunks
from cardtrail.sources.download import download
from cardtrail.sources.files import (
    read_archives,
    read_csv,
    read_raw_files,
    read_json_lines,
)
from cardtrail.sources.landing import LandingTable
from tests.awkward_files import make_zip_archive
from tests.support import session_settings

WHEN = datetime(2024, 3, 10, 2, 30, 0, 250)


def test_csv_types_are_inferred_after_parsing_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,amount,ok,note,empty,at\n1,NA,True,"a, ""b""\nc\\",,2024-03-10T02:30:00.000250\nN/A,2.5,false,7,NULL,\n'
    )
    df = read_csv(spark, str(tmp_path), times=["at"])
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
        "timestamp_ntz",
    ]
    assert df.collect() == [
        (1, None, True, 'a, "b"\nc\\', None, WHEN),
        (None, 2.5, False, "7", None, None),
    ]


def test_csv_schema_is_matched_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,other,amount\n1,x,1.005\n")
    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("amount decimal(18,2), id long")
    )
    assert df.collect() == [(Decimal("1.01"), 1)]


@pytest.mark.parametrize(
    "records, complaint",
    [
        ("2,12,50,b\n", "more fields than the header"),
        ('2,1,"b\n3,1,c\n4,1,d\n', "leaves a quote open"),
    ],
)
def test_malformed_csv_record_raises_even_if_no_column_is_read(
    spark, tmp_path, records, complaint
):
    (tmp_path / "a.csv").write_text(f"id,amount,note\n1,5,a\n{records}")
    with pytest.raises(Exception, match=f"a.csv cannot be read: .*{complaint}"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id long")).count()


def test_csv_allows_short_records_but_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffid,note,\r\n\r\n1\r\n")
    (tmp_path / "empty.csv").write_text("")
    assert [row.asDict() for row in read_csv(spark, str(tmp_path)).collect()] == [
        {"id": 1, "note": None, "_c2": None}
    ]
    (tmp_path / "b.csv").write_text("note,id,\nx,2\n")
    with pytest.raises(ValueError, match="share one header"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("chunk_bytes", [1, 300])
def test_single_multiline_csv_is_parsed_in_parallel(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    rng = random.Random(0)
    fragments = ["\n", "\r\n", '"', ",", "text", "7,y"]
    notes = [
        "x" + "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(8000)
    ]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "the\nnote"), *enumerate(notes)])
        file.write('8000,5" nail')
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", chunk_bytes)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        actual = (
            read_csv(spark, str(tmp_path))
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row[:2] for row in actual) == list(enumerate([*notes, '5" nail']))
    assert len({row.task for row in actual}) > 4


@pytest.mark.parametrize("reader", [read_csv, read_json_lines, read_archives])
def test_missing_path_raises(spark, tmp_path, reader):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        reader(spark, str(tmp_path / "nothing"))


def test_json_columns_are_the_union_of_keys(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        '{"a": 1, "at": "2024-03-10 02:30:00.00025"}\n\n{"b": "", "c": {"d": [2]}}\n'
    )
    df = read_json_lines(spark, str(tmp_path), times=["at"])
    assert df.columns == ["a", "at", "b", "c"]
    assert df.collect() == [(1, WHEN, None, None), (None, None, "", ([2],))]


@pytest.mark.parametrize(
    "line", ['{"a": ', '{"a":1}{"a":2}', '{"a":3} junk', '[{"a":4},{"a":5}]', "null"]
)
def test_malformed_json_line_raises_even_if_no_column_is_read(spark, tmp_path, line):
    (tmp_path / "a.txt").write_text(f'{{"a": 1}}\n{line}\n')
    df = read_json_lines(spark, str(tmp_path))
    for action in (df.collect, df.count):
        with pytest.raises(
            Exception, match="a.txt cannot be read: a line is malformed"
        ):
            action()


def test_reads_first_or_all_archive_members(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(
        make_zip_archive(
            {"z.txt": '{"id": 1, "note": "café"}\n{"id": 2}', "a.txt": '{"id": 3}'}
        )
    )
    (tmp_path / "b.zip").write_bytes(
        make_zip_archive({"b.txt": '{"id": 4, "at": "2024-03-10T02:30:00.000250"}'})
    )
    first_members_df = read_archives(spark, str(tmp_path), times=["at"])
    assert first_members_df.orderBy("id").collect() == [
        (None, 1, "café"),
        (None, 2, None),
        (WHEN, 4, None),
    ]
    assert sorted(
        row.id
        for row in read_archives(spark, str(tmp_path), all_members=True).collect()
    ) == [1, 2, 3, 4]


def test_large_archive_member_is_parsed_in_parallel(spark, tmp_path):
    lines = "\n".join(f'{{"id": {i}, "note": "é"}}' for i in range(300_000))
    (tmp_path / "a.zip").write_bytes(make_zip_archive({"a.txt": lines}))
    df = read_archives(spark, str(tmp_path), StructType.fromDDL("id long, note string"))
    summary = df.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "count(*)",
        "count(DISTINCT id)",
        "collect_set(note)",
        "count(DISTINCT task) > 1",
    )
    assert summary.first() == (300_000, 300_000, ["é"], True)


def test_corrupt_archive_raises_on_read_and_is_quarantined_on_load(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "good.zip").write_bytes(
        make_zip_archive({"a.txt": '{"accountNumber": 1}'})
    )
    (input_dir / "broken.zip").write_bytes(b"no archive")
    with pytest.raises(Exception, match="broken.zip cannot be read"):
        read_archives(spark, str(input_dir)).collect()

    landing = LandingTable(spark, str(tmp_path / "landing")).load(
        {"zip": read_raw_files(spark, str(input_dir), binary=True)}
    )
    assert [row.account_number for row in landing.records().collect()] == [1]
    assert [row.status for row in landing.set_aside().collect()] == ["bad_archive"]
    landing.report()
    assert "set aside 1 bad_archive" in caplog.text


def test_each_url_is_fetched_once_and_failed_download_is_quarantined(spark, tmp_path):
    export_path = tmp_path / "export.zip"
    export_path.write_bytes(make_zip_archive({"a.txt": '{"accountNumber": 1}'}))
    missing_url = (tmp_path / "absent.zip").as_uri()
    urls_df = create_small_df(
        spark,
        zip([export_path.as_uri(), export_path.as_uri(), missing_url, None]),
        "url string",
    )
    downloads_df = download(urls_df, binary=True, schemes=["file"], attempts=1)
    export_path.write_bytes(b"changed after the transfer")

    landing = LandingTable(spark, str(tmp_path / "landing")).load({"zip": downloads_df})
    assert [row.account_number for row in landing.records().collect()] == [1]
    assert [(row.file_name, row.status) for row in landing.set_aside().collect()] == [
        (missing_url, "missing")
    ]


def test_download_rejects_file_scheme_by_default(spark, tmp_path):
    with pytest.raises(Exception, match="one of the schemes"):
        download(create_small_df(spark, [(tmp_path.as_uri(),)], "url string"))
