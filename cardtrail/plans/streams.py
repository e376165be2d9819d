"""Streaming jobs that process all new files and return their output table. Each run resumes where the last one stopped."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cardtrail.functions.columns import numeric_columns
from cardtrail.ml.linear import scaled_regression
from cardtrail.operators.versions import MESSAGE_ID
from cardtrail.plans.settings import (
    ACCOUNT,
    AMOUNT,
    CORE_COLUMNS,
    FEATURES,
    IDS,
    LABEL,
    MATCH_KEY,
    PAIR_KEY,
    SCORERS,
    TXN_ID,
    store_path,
    read_transactions,
)
from cardtrail.schema import ARCHIVE_SCHEMA, FEED_SCHEMA, TRANSACTION_SCHEMA
from cardtrail.skew.timeline import TrailingWindow
from cardtrail.sources.deliveries import RECORD_NO
from cardtrail.sources.tables import stream_table
from cardtrail.streaming.deliveries import LandingStream
from cardtrail.streaming.feed import (
    CurrentVersionStream,
    DailyMetricsStream,
    DailyProfileStream,
    ScoringStream,
)
from cardtrail.streaming.transactions import (
    RepeatedChargeStream,
    ReversalStream,
    TrailingWindowStream,
)


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally ingest zipped exports exactly once, quarantining unreadable ones."""
    job = LandingStream(spark, store_path(spark, store, "archive_stream"), "zip")
    records = job.catch_up(
        stream_table(spark, data_dir, "zip_archives", ARCHIVE_SCHEMA)
    )
    return records.select("file_id", RECORD_NO, *CORE_COLUMNS)


def stream_flag_repeats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally detect repeated charges, including among late-arriving transactions."""
    return RepeatedChargeStream(
        spark, store_path(spark, store, "repeat_stream"), PAIR_KEY
    ).catch_up(_stream_transactions(spark, data_dir))


def stream_rolling_time(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain the rolling two-day account spend for each transaction, updating it when late data arrives."""
    spend_window = TrailingWindow(AMOUNT, "2d", earlier="rw_amount", count="rwn_amount")
    job = TrailingWindowStream(
        spark, store_path(spark, store, "spending_stream"), [ACCOUNT], [spend_window]
    )
    return job.catch_up(_stream_transactions(spark, data_dir))


def stream_reconcile_reversals(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain the match status of each reversal as charges and reversals arrive in any order."""
    job = ReversalStream(spark, store_path(spark, store, "reversal_stream"), MATCH_KEY)
    return job.catch_up(_stream_transactions(spark, data_dir))


def stream_upsert_feed(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the latest version of each transaction from a feed with redeliveries and out-of-order corrections."""
    return CurrentVersionStream(
        spark, store_path(spark, store, "version_stream")
    ).catch_up(_stream_feed(spark, data_dir))


def stream_daily_profile(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain a daily profile of the feed's numeric columns to detect missing values and drift."""
    messages = _stream_feed(spark, data_dir)
    columns = numeric_columns(messages, exclude=[MESSAGE_ID, *IDS])
    return DailyProfileStream(
        spark, store_path(spark, store, "profile_stream"), columns
    ).catch_up(messages)


def stream_daily_precision_f1(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain the daily precision and F1 of the network score, accounting for late and corrected labels."""
    job = DailyMetricsStream(
        spark, store_path(spark, store, "metrics_stream"), SCORERS["network"]
    )
    return job.catch_up(_stream_feed(spark, data_dir))


def stream_score_feed(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Score each incoming message once with a least-squares model trained on historical data, and store the predictions."""

    def fit_model() -> PipelineModel:
        return scaled_regression(FEATURES).fit(
            read_transactions(spark, data_dir).dropna(subset=LABEL)
        )

    job = ScoringStream(spark, store_path(spark, store, "scoring_stream"), fit_model)
    return job.catch_up(_stream_feed(spark, data_dir)).select(
        MESSAGE_ID, TXN_ID, "score", "flagged"
    )


def _stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "card_txns", TRANSACTION_SCHEMA)


def _stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "txn_feed", FEED_SCHEMA)
