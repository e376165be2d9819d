"""Test that the loading jobs match a reference loader and load each file exactly once."""

import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardtrail.plans import charges, loading, streams
from cardtrail.plans.settings import (
    ACCOUNT,
    AMOUNT,
    CORE_COLUMNS,
    MATCH_KEY,
    PAIR_KEY,
    TIME,
)
from cardtrail.schema import RECORD_SCHEMA
from cardtrail.sources import splitting, unzip
from cardtrail.sources.deliveries import decode_archives, decode_csv
from cardtrail.sources.landing import LandingTable
from cardtrail.storage.files import SharedFolder
from tests import plain_loader as plain
from tests.awkward_files import make_zip_archive, make_delivery_table
from tests.support import assert_same_rows, session_settings, read_table_rows

TABLES = {"csv": "csv_files", "json": "json_files", "zip": "zip_archives"}


@pytest.fixture(params=["sample", "awkward", "awkward_in_pieces"])
def any_dir(request, spark, monkeypatch):
    if request.param == "awkward_in_pieces":
        monkeypatch.setattr(splitting, "_size_limit", lambda files: 2)
        monkeypatch.setattr(splitting, "RECORDS_PER_PIECE", 1)
        monkeypatch.setattr(unzip, "PIECE_BYTES", 1)
    return request.getfixturevalue(
        "data_dir" if request.param == "sample" else "awkward_dir"
    )


def files(data_dir, source):
    for row in read_table_rows(data_dir, TABLES[source]):
        yield row["file_id"], *plain.read(plain.READERS[source], row["content"])


def records(data_dir, source):
    for file_id, _, raw_records in files(data_dir, source):
        for record_no, record in enumerate(raw_records, start=1):
            yield file_id, record_no, record


def get_essential_fields(record):
    return tuple(plain.typed(record)[name] for name in CORE_COLUMNS)


@pytest.mark.parametrize(
    "source, job",
    [
        ("csv", loading.load_csv_files),
        ("json", loading.load_json_files),
        ("zip", loading.load_zip_archives),
    ],
)
def test_typed_records_match_reference_loader(spark, any_dir, source, job):
    expected = [
        (file_id, n, *plain.typed(record).values())
        for file_id, n, record in records(any_dir, source)
    ]
    assert_same_rows(
        job(spark, any_dir).drop("terminal", "tags").collect(), expected, tolerance=0
    )


def test_nested_values_load_as_json_and_strings_are_unchanged(spark, any_dir):
    loaded = {
        (row.file_id, row.record_no): row
        for row in loading.load_json_files(spark, any_dir).collect()
    }
    for file_id, record_no, record in records(any_dir, "json"):
        for field in ("terminal", "tags"):
            actual = loaded[file_id, record_no][field]
            expected = record.get(field)
            if expected is None or type(expected) is str:
                assert actual == expected
            else:
                assert (
                    json.loads(
                        actual, parse_int=plain.JsonNumber, parse_float=plain.JsonNumber
                    )
                    == expected
                )


def test_loads_readable_zip_members_and_reports_skipped_members(
    spark, any_dir, tmp_path
):
    expected, skipped = [], set()
    for row in read_table_rows(any_dir, "zip_archives"):
        is_zip = row["content"] is not None and zipfile.is_zipfile(
            io.BytesIO(row["content"])
        )
        member_names = (
            zipfile.ZipFile(io.BytesIO(row["content"])).namelist() if is_zip else []
        )
        if not member_names:
            skipped.add((row["file_id"], None))
        for member_no, name in enumerate(member_names, start=1):
            status, raw_records = plain.read(
                partial(plain.member_records, number=member_no), row["content"]
            )
            for record_no, record in enumerate(raw_records, start=1):
                expected.append(
                    (
                        row["file_id"],
                        member_no,
                        record_no,
                        name,
                        *plain.typed(record).values(),
                    )
                )
            if status not in ("ok", "empty"):
                skipped.add((row["file_id"], member_no))

    assert_same_rows(
        loading.load_zip_all_members(spark, any_dir, str(tmp_path)).collect(), expected
    )
    reported = LandingTable(spark, f"{tmp_path}/member_landing").set_aside().collect()
    assert {(row.file_id, row.member_no) for row in reported} == skipped
    assert all(row.reason for row in reported)


def test_validation_reports_file_status_and_quarantines_invalid_files(spark, any_dir):
    expected = []
    for source in TABLES:
        for file_id, status, raw_records in files(any_dir, source):
            incomplete = sum(
                None in (row[ACCOUNT], row[TIME], row[AMOUNT])
                for row in map(plain.typed, raw_records)
            )
            counts = (
                (len(raw_records), incomplete)
                if status in ("ok", "empty")
                else (None, None)
            )
            expected.append((source, file_id, status, *counts))
    assert_same_rows(loading.validate_raw_files(spark, any_dir).collect(), expected)

    quarantined = loading.set_aside_files(spark, any_dir).collect()
    assert_same_rows(
        [(r.source, r.file_id, r.status) for r in quarantined],
        [e[:3] for e in expected if e[3] is None],
    )
    assert all(row.reason for row in quarantined)


def _infer_type(counts, default_type):
    observed = {
        kind
        for kind, count in counts.items()
        if count and kind not in ("missing", "absent", "null")
    }
    allowed = {
        "bigint": {"integer"},
        "double": {"integer", "number"},
        "boolean": {"boolean"},
        "nested": {"nested"},
    }
    return (
        next((name for name, kinds in allowed.items() if observed <= kinds), "string")
        if observed
        else default_type
    )


def _is_integer(text):
    return bool(re.fullmatch("-?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def test_csv_schema_inference(spark, any_dir):
    def classify_value(text):
        if text is None:
            return "missing"
        if re.fullmatch(plain.NUMBER_PATTERN, text):
            return "integer" if _is_integer(text) else "number"
        return "boolean" if text.lower() in ("true", "false") else "text"

    contents = [row["content"] for row in read_table_rows(any_dir, "csv_files")]
    fields = {
        name
        for content in contents
        for name in plain.read(lambda c: plain.parse_csv_table(c)[0], content)[1]
    }
    raw_records = [record for _, _, record in records(any_dir, "csv")]
    expected = []
    for field in fields:
        counts = Counter(classify_value(record.get(field)) for record in raw_records)
        kinds = ("missing", "integer", "number", "boolean", "text")
        expected.append(
            (field, _infer_type(counts, "double"), *(counts[name] for name in kinds))
        )
    assert_same_rows(loading.infer_csv_schema(spark, any_dir).collect(), expected)


def test_json_schema_inference(spark, any_dir):
    def classify_value(record, field):
        if field not in record:
            return "absent"
        if isinstance(record[field], plain.JsonNumber):
            return "integer" if _is_integer(record[field]) else "number"
        return {type(None): "null", bool: "boolean", str: "string"}.get(
            type(record[field]), "nested"
        )

    raw_records = [record for _, _, record in records(any_dir, "json")]
    expected = []
    for field in {field for record in raw_records for field in record}:
        counts = Counter(classify_value(record, field) for record in raw_records)
        kinds = ("absent", "null", "boolean", "integer", "number", "string", "nested")
        expected.append(
            (field, _infer_type(counts, "string"), *(counts[name] for name in kinds))
        )
    assert_same_rows(loading.infer_json_schema(spark, any_dir).collect(), expected)


def test_archive_stream(spark, any_dir):
    expected = [
        (file_id, n, *get_essential_fields(record))
        for file_id, n, record in records(any_dir, "zip")
    ]
    assert_same_rows(streams.stream_ingest_archives(spark, any_dir).collect(), expected)


def test_archive_audit(spark, any_dir, either_way):
    rows = [
        plain.typed(record) | {"place": (f, n)}
        for f, n, record in records(any_dir, "zip")
    ]
    reversals = [row for row in rows if row["transaction_type"] == "REVERSAL"]
    charge_rows = [
        row
        for row in rows
        if row["transaction_type"] not in ("REVERSAL", "ADDRESS_VERIFICATION")
    ]
    reversal_keys, charge_keys = (
        {tuple(row[k] for k in MATCH_KEY) for row in side}
        for side in (reversals, charge_rows)
    )

    findings_by_account = defaultdict(lambda: defaultdict(list))
    for row in rows:
        findings_by_account[row[ACCOUNT]]["all"].append(row)
    for row in charge_rows:
        if tuple(row[k] for k in MATCH_KEY) in reversal_keys:
            findings_by_account[row[ACCOUNT]]["reversed"].append(row[AMOUNT] or 0)
    for row in reversals:
        if tuple(row[k] for k in MATCH_KEY) not in charge_keys:
            findings_by_account[row[ACCOUNT]]["unmatched"].append(row)
    repeat_candidates = [
        row for row in rows if all(row[k] is not None for k in (*PAIR_KEY, TIME))
    ]
    repeat_candidates.sort(key=lambda row: [row[k] for k in (*PAIR_KEY, TIME, "place")])
    for previous, row in zip(repeat_candidates, repeat_candidates[1:]):
        keys_match = row[AMOUNT] is not None and all(
            previous[k] == row[k] for k in MATCH_KEY
        )
        if keys_match and (row[TIME] - previous[TIME]).total_seconds() < 180:
            findings_by_account[row[ACCOUNT]]["again"].append(row[AMOUNT])

    expected = [
        (
            account,
            len(findings["all"]),
            len(findings["reversed"]),
            sum(findings["reversed"]),
            len(findings["unmatched"]),
            len(findings["again"]),
            sum(findings["again"]),
        )
        for account, findings in findings_by_account.items()
    ]
    assert set(charges.audit_archived_charges(spark, any_dir).collect()) == set(
        expected
    )


def test_ingestion_resumes_after_failure_and_preserves_row_ids(
    spark, data_dir, tmp_path, monkeypatch
):
    initial_dir = tmp_path / "early"
    store = str(tmp_path / "store")
    initial_dir.mkdir()
    for table in TABLES.values():
        pq.write_table(
            pq.read_table(f"{data_dir}/{table}.parquet").slice(20, 25),
            initial_dir / f"{table}.parquet",
        )
    initial_rows = loading.ingest_all_sources(spark, str(initial_dir), store).collect()

    def fail_commit(*_):
        raise ConnectionError("stopped after the data was written")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SharedFolder, "commit", fail_commit)
        loading.ingest_all_sources(spark, data_dir, store)
    assert LandingTable(spark, f"{store}/landing").records().count() == len(
        initial_rows
    )

    all_rows = loading.ingest_all_sources(spark, data_dir, store).collect()
    expected = [
        (s, f, n, *get_essential_fields(record))
        for s in TABLES
        for f, n, record in records(data_dir, s)
    ]
    assert_same_rows([row[:3] + row[4:] for row in all_rows], expected)
    assert set(initial_rows) < set(all_rows)
    assert len({row.txn_id for row in all_rows}) == len(all_rows)
    assert set(loading.ingest_all_sources(spark, data_dir, store).collect()) == set(
        all_rows
    )

    landing = LandingTable(spark, f"{store}/landing")
    assert set(RECORD_SCHEMA.names) < set(landing.records().columns)
    assert landing.receipts().count() == sum(
        len(read_table_rows(data_dir, table)) for table in TABLES.values()
    )


def test_oversized_file_is_parsed_in_parallel(spark):
    lines = [f"{number},1.00" for number in range(100_000)]
    header = "accountNumber,transactionAmount"
    contents = [
        "\n".join([header, *body]) for body in (lines, lines[:10], [*lines, "1,2,3"])
    ]
    with session_settings(spark, {splitting.MIN_OVERSIZED_BYTES_SETTING: "1000"}):
        decoded_df = decode_csv(spark.createDataFrame(make_delivery_table(contents)))
    file_statuses = (
        decoded_df.filter("record_no = 0")
        .orderBy("file_id")
        .select("record_count", "reason")
        .collect()
    )
    assert file_statuses == [
        (100_000, None),
        (10, None),
        (None, "record 100001 has more fields than the header"),
    ]
    partition_counts = (
        decoded_df.filter("record_no = account_number + 1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 100_010
    assert (
        max(count for _, count in partition_counts)
        <= 200_000 / spark.sparkContext.defaultParallelism
    )


def test_small_archive_with_oversized_member_is_parsed_in_parallel(spark):
    lines = "".join(
        f'{{"accountNumber": {number}, "memo": "{"x" * 80}"}}\n'
        for number in range(100_000)
    )
    valid_zip = make_zip_archive({"a.txt": lines})
    checksum = (
        zipfile.ZipFile(io.BytesIO(valid_zip)).infolist()[0].CRC.to_bytes(4, "little")
    )
    contents = [
        valid_zip,
        make_zip_archive({"a.txt": lines + "{"}),
        valid_zip.replace(checksum, bytes(4)),
        make_zip_archive({"a.txt": "{}"}),
    ]
    decoded_df = decode_archives(spark.createDataFrame(make_delivery_table(contents)))
    assert len(valid_zip) < splitting.MIN_OVERSIZED_BYTES
    file_statuses = (
        decoded_df.filter("record_no = 0")
        .select("file_id", "status", "record_count")
        .collect()
    )
    assert sorted(file_statuses) == [
        (1, "ok", 100_000),
        (2, "bad_record", None),
        (3, "bad_archive", None),
        (4, "ok", 1),
    ]
    partition_counts = (
        decoded_df.filter("record_no = account_number + 1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 100_000
    assert max(count for _, count in partition_counts) <= 200_000 / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_row_ids_increase_monotonically_across_split_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(splitting, "_size_limit", lambda files: 2)
    monkeypatch.setattr(splitting, "RECORDS_PER_PIECE", 1)
    landing = LandingTable(spark, str(tmp_path))
    for file_id in range(3):
        content = "\n".join(["accountNumber", *map(str, range(40 + file_id))])
        landing.load(
            {"csv": spark.createDataFrame(make_delivery_table([content], file_id))}
        )
    loaded = landing.records().orderBy("txn_id").collect()
    assert [row.file_id for row in loaded] == [0] * 40 + [1] * 41 + [2] * 42
    assert len({row.txn_id for row in loaded}) == len(loaded)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="csv_files"):
        loading.load_csv_files(spark, str(tmp_path))
