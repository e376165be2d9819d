"""Test that jobs produce correct results regardless of batch boundaries, restarts and executor loss."""

import shutil
from functools import partial
from itertools import count
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardtrail.operators.refresh import add_entity_windows
from cardtrail.plans import (
    features,
    loading,
    samples,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from cardtrail.plans.settings import CORE_COLUMNS, TXN_ID
from cardtrail.schema import FEED_SCHEMA
from cardtrail.skew import joins
from cardtrail.sources.tables import stream_table
from cardtrail.storage import table as stored_tables
from cardtrail.storage.files import SharedFolder
from cardtrail.storage.scratch import get_checkpoint_dir
from cardtrail.storage.table import StoredTable
from cardtrail.streaming.feed import DailyMetricsStream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_shuffled_and_written_rows,
    session_settings,
)

STREAM_SOURCE_TABLES = {
    "stream_flag_repeats": "card_txns",
    "stream_rolling_time": "card_txns",
    "stream_reconcile_reversals": "card_txns",
    "stream_upsert_feed": "txn_feed",
    "stream_daily_profile": "txn_feed",
    "stream_daily_precision_f1": "txn_feed",
}


class Stopped(Exception):
    pass


def simulate_file_arrivals(
    source_dir, target_dir, table, cumulative_fractions=(0.5, 0.95, 1.0)
):
    """Write the table to ``target_dir`` one part file at a time, yielding the file index after each write."""
    source_table = pq.read_table(f"{source_dir}/{table}.parquet")
    table_dir = target_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    end_offsets = [
        round(fraction * len(source_table)) for fraction in cumulative_fractions
    ]
    for file_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
        pq.write_table(
            source_table.slice(start, end - start),
            table_dir / f"part-{file_index}.parquet",
        )
        yield file_index


def run_with_restarts(monkeypatch, job):
    """Rerun the job until it completes, injecting a failure before its first commit and then after every commit."""
    original_commit = SharedFolder.commit
    for attempt in count():

        def commit_with_failure(folder, name):
            if attempt:
                original_commit(folder, name)
            raise Stopped

        with monkeypatch.context() as patch:
            patch.setattr(SharedFolder, "commit", commit_with_failure)
            try:
                result = job()
            except (Stopped, StreamingQueryException) as error:
                assert "Stopped" in f"{error!r}{error}" and attempt < 8
                continue
        assert attempt > 1
        return result


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_matches_sql_across_batches_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, request, name
):
    def run_job():
        return getattr(streams, name)(spark, str(tmp_path), f"{tmp_path}/store")

    for batch in simulate_file_arrivals(
        awkward_dir, tmp_path, STREAM_SOURCE_TABLES[name], (0.4, 0.7, 0.98, 1.0)
    ):
        if batch == 2:
            request.getfixturevalue("sliced")
        if batch == 3:
            monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        result_df = run_with_restarts(monkeypatch, run_job) if batch == 1 else run_job()
        assert_matches_sql(result_df, getattr(streams_sql, name.upper()), tmp_path)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_can_start_with_empty_source(spark, awkward_dir, tmp_path, name):
    (tmp_path / f"{STREAM_SOURCE_TABLES[name]}.parquet").mkdir()
    assert (
        getattr(streams, name)(spark, str(tmp_path), f"{tmp_path}/store").count() == 0
    )
    for _ in simulate_file_arrivals(
        awkward_dir, tmp_path, STREAM_SOURCE_TABLES[name], [1.0]
    ):
        result_df = getattr(streams, name)(spark, str(tmp_path), f"{tmp_path}/store")
        assert_matches_sql(result_df, getattr(streams_sql, name.upper()), tmp_path)


def test_long_running_stream_compacts_tables_and_removes_temp_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "FOLDERS_PER_GATHERING", 3)
    file_indices = list(
        simulate_file_arrivals(
            awkward_dir, tmp_path, "txn_feed", (0.2, 0.4, 0.6, 0.8, 1.0)
        )
    )
    checkpoint_dir = Path(urlsplit(get_checkpoint_dir(spark)).path)
    initial_paths = set(checkpoint_dir.iterdir())

    job = DailyMetricsStream(spark, f"{tmp_path}/store", "network_score")
    query = job.start(
        stream_table(spark, str(tmp_path), "txn_feed", FEED_SCHEMA, max_batch_bytes=1),
        every="1 second",
    )
    query.processAllAvailable()
    query.stop()

    assert (
        job.table("current").has(f"batch-{file_indices[-1]}")
        and job.table("current").obsolete()
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_DAILY_PRECISION_F1, tmp_path)
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_archives_load_exactly_once_across_batches_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for _ in simulate_file_arrivals(
        awkward_dir, tmp_path, "zip_archives", (0.2, 0.6, 1.0)
    ):
        job = partial(
            streams.stream_ingest_archives, spark, str(tmp_path), f"{tmp_path}/store"
        )
        loaded_df = run_with_restarts(monkeypatch, job)
    assert_same_rows(
        loaded_df.collect(),
        loading.load_zip_archives(spark, awkward_dir)
        .select(*loaded_df.columns)
        .collect(),
    )


def test_scoring_reuses_initial_model_across_restarts(
    spark, awkward_dir, data_dir, tmp_path, monkeypatch
):
    for batch in simulate_file_arrivals(awkward_dir, tmp_path, "txn_feed"):
        shutil.copyfile(
            f"{data_dir if batch else awkward_dir}/card_txns.parquet",
            tmp_path / "card_txns.parquet",
        )
        job = partial(
            streams.stream_score_feed, spark, str(tmp_path), f"{tmp_path}/store"
        )
        scored_df = run_with_restarts(monkeypatch, job)
    assert_same_rows(
        scored_df.collect(), streams.stream_score_feed(spark, awkward_dir).collect()
    )


@pytest.mark.parametrize(
    "job", [features.rolling_time, features.sort_entity_time, samples.weighted_resample]
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, awkward_dir, sliced, job
):
    result_df = job(spark, awkward_dir)
    expected = result_df.collect()
    # Simulate executor loss by unregistering the executor's shuffle output, as Spark does.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)


def feeds(awkward_dir, tmp_path):
    """Yield input directories that each contain the full history and one batch of the feed."""
    messages = pq.read_table(f"{awkward_dir}/txn_feed.parquet")
    for day, batch in enumerate(
        [messages.slice(0, 200), messages.slice(200, 5), messages.slice(205)]
    ):
        batch_dir = tmp_path / f"day{day}"
        batch_dir.mkdir()
        shutil.copyfile(
            f"{awkward_dir}/card_txns.parquet", batch_dir / "card_txns.parquet"
        )
        pq.write_table(batch, batch_dir / "txn_feed.parquet")
        yield str(batch_dir)


def test_feed_merge_is_incremental_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = f"{tmp_path}/store"
    for batch_dir in feeds(awkward_dir, tmp_path):
        run_with_restarts(
            monkeypatch,
            lambda: updates.merge_feed_into_history(spark, batch_dir, store),
        )
    merged_df = updates.merge_feed_into_history(spark, batch_dir, store)
    assert_matches_sql(merged_df, updates_sql.MERGE_FEED_INTO_HISTORY, awkward_dir)


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = f"{tmp_path}/store"
    for batch_dir, broadcast_bytes in zip(
        feeds(awkward_dir, tmp_path), (2**20, 2**20, 0)
    ):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
        updates.refresh_rolling_features(spark, batch_dir, store)
    merged_df = updates.merge_feed_into_history(spark, awkward_dir).select(
        TXN_ID, *CORE_COLUMNS
    )
    rebuilt_df = add_entity_windows(merged_df, updates.LIVE_WINDOWS)

    def read_stored_features():
        return (
            StoredTable(spark, f"{store}/live_features", key=[TXN_ID])
            .read()
            .select(*rebuilt_df.columns)
            .collect()
        )

    assert_same_rows(read_stored_features(), rebuilt_df.collect())
    assert updates.refresh_rolling_features(spark, awkward_dir, store).count() == 0
    assert_same_rows(read_stored_features(), rebuilt_df.collect())


@pytest.mark.parametrize(
    "job, table",
    [
        (updates.refresh_rolling_features, "txn_feed"),
        (streams.stream_flag_repeats, "card_txns"),
        (streams.stream_reconcile_reversals, "card_txns"),
    ],
)
def test_small_incremental_batch_shuffles_and_writes_few_rows(
    spark, data_dir, tmp_path, job, table
):
    history, source_table = (
        pq.read_table(f"{data_dir}/{name}.parquet") for name in ("card_txns", table)
    )
    (tmp_path / f"{table}.parquet").mkdir()
    if table == "txn_feed":
        pq.write_table(history, tmp_path / "card_txns.parquet")
    row_counts = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for index, batch in enumerate([source_table[:-3], source_table[-3:]]):
            # Streams skip already processed files. A refresh reads all of its input, so overwrite its file.
            pq.write_table(
                batch,
                tmp_path
                / f"{table}.parquet"
                / f"{0 if table == 'txn_feed' else index}.parquet",
            )
            row_counts.append(
                count_shuffled_and_written_rows(
                    spark, lambda: job(spark, str(tmp_path), f"{tmp_path}/store")
                )
            )
    for initial_count, incremental_count in zip(*row_counts):
        assert (
            initial_count > len(history) / 2 and incremental_count < len(history) / 50
        )
