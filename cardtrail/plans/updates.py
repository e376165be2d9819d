"""Jobs that incrementally update stored tables from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtrail.operators.refresh import (
    output_columns,
    refresh_features,
    init_feature_table,
)
from cardtrail.operators.versions import (
    MESSAGE_ID,
    ORIGIN,
    merge_feed,
    init_history_table,
)
from cardtrail.plans.settings import (
    ACCOUNT,
    AMOUNT,
    CORE_COLUMNS,
    LABEL,
    MERCHANT,
    TXN_ID,
    read_feed,
    store_path,
    read_transactions,
)
from cardtrail.schema import RECORD_SCHEMA
from cardtrail.skew.timeline import TrailingWindow
from cardtrail.storage.table import StoredTable

LIVE_WINDOWS = {
    (ACCOUNT,): [
        TrailingWindow(
            AMOUNT, "2d", earlier="rw_amount_account", count="rwn_amount_account"
        )
    ],
    (MERCHANT,): [
        TrailingWindow(
            LABEL, "2d", earlier="rw_fraud_merchant", count="rwn_fraud_merchant"
        )
    ],
}


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert new transactions, corrections and late labels into the history table. Safe to rerun after an interruption."""
    table = StoredTable(spark, store_path(spark, store, "history"), key=[TXN_ID])
    init_history_table(table, read_transactions(spark, data_dir))
    merge_feed(table, read_feed(spark, data_dir))
    return table.read().select(TXN_ID, ORIGIN, MESSAGE_ID, *RECORD_SCHEMA.names)


def refresh_rolling_features(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the stored features for new, late and corrected transactions, and return the changed rows."""
    table = StoredTable(spark, store_path(spark, store, "live_features"), key=[TXN_ID])
    init_feature_table(
        table,
        read_transactions(spark, data_dir).select(TXN_ID, *CORE_COLUMNS),
        LIVE_WINDOWS,
    )
    feature_cols = [
        name for windows in LIVE_WINDOWS.values() for name in output_columns(windows)
    ]
    return refresh_features(table, read_feed(spark, data_dir), LIVE_WINDOWS).select(
        TXN_ID, "change_kind", *feature_cols
    )
