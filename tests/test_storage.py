"""Tests for stored and scratch tables."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from cardtrail.functions.frames import create_small_df
from cardtrail.storage import table as stored_tables
from cardtrail.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from cardtrail.storage.table import StoredTable


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, "id long, value string, withdrawn boolean"
    )


def test_upsert_inserts_updates_and_deletes_rows(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.upsert(
        rows((1, "a", None), (2, "b", False), (None, "c", False), (9, "never", True)),
        "first",
    )
    table.upsert(rows((1, None, False), (2, "b", True), (None, "C", False)), "second")
    table.upsert(rows(), "nothing")
    assert set(table.read().collect()) == {(1, None), (None, "C")}

    table.upsert(rows((2, "back", False)).drop("withdrawn"))
    reopened = StoredTable(spark, str(tmp_path), key=["id"])
    assert set(reopened.read().collect()) == {(1, None), (2, "back"), (None, "C")}
    assert set(reopened.read(before="second").collect()) == {
        (1, "a"),
        (2, "b"),
        (None, "c"),
    }


def test_labeled_appends_are_idempotent_even_after_compaction(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), partition_by=["value"])
    for label in ("one", "one", "two"):
        table.append(rows((1, label, None)), label)
    assert len(table.compact()) == 2
    table.append(rows((1, "again", None)), "two")
    assert sorted(table.read().collect()) == [(1, "one", None), (1, "two", None)]


def get_scanned_commit_dirs(df):
    return {
        next(part for part in path.split("/") if part.startswith("commit="))
        for path in df.inputFiles()
    }


def test_appends_are_auto_compacted_without_data_loss(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored_tables, "FOLDERS_PER_GATHERING", 3)
    records = [(i, "ab"[i % 2], None) for i in range(11)]
    for row in [*records, records[0]]:
        StoredTable(spark, str(tmp_path), partition_by=["value"]).append(
            rows(row), f"batch-{row[0]}"
        )
    table = StoredTable(spark, str(tmp_path))
    assert sorted(table.read().collect()) == records
    assert len(get_scanned_commit_dirs(table.read())) <= 4
    assert not get_scanned_commit_dirs(table.read()) & {
        Path(path).name for path in table.obsolete()
    }


def test_upsert_compaction_preserves_tombstones_and_skips_large_base(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored_tables, "FOLDERS_PER_GATHERING", 3)
    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.replace(
        spark.range(5_000).selectExpr(
            "id", "if(id < 5, 'base', sha1(string(id))) AS value"
        )
    )
    base_dirs, expected = get_scanned_commit_dirs(table.read()), dict.fromkeys(
        range(5), "base"
    )
    for batch_id, (key, is_deleted) in enumerate(
        [(0, True), (1, False), (1, False), (2, True), (0, False), (1, True)]
    ):
        table.upsert(rows((key, str(batch_id), is_deleted)), f"batch-{batch_id}")
        assert (
            dict(table.read(before=f"batch-{batch_id}").filter("id < 5").collect())
            == expected
        )
        expected = {
            k: v
            for k, v in (expected | {key: str(batch_id)}).items()
            if not (is_deleted and k == key)
        }
    assert dict(table.read().filter("id < 5").collect()) == expected
    assert table.obsolete() and base_dirs < get_scanned_commit_dirs(table.read())


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows((1, "a", None)))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).selectExpr("if(id < 90, id, raise_error('halfway')) AS id")
        )
    assert StoredTable(spark, str(tmp_path)).read().collect() == [(1, "a", None)]


def test_invalid_operations_raise_errors(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, str(tmp_path)).upsert(rows())
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path)).append(rows(), "../elsewhere")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    before_scope = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        in_scope = get_first_input_file(materialize(spark.range(1)))
        assert in_scope.exists()
    after_scope = get_first_input_file(materialize(spark.range(1)))
    assert (before_scope.exists(), in_scope.exists(), after_scope.exists()) == (
        True,
        False,
        True,
    )
