"""Jobs that order transactions and build their history and calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.operators import ordering
from cardtrail.operators.calendar import add_calendar
from cardtrail.operators.history import (
    COMBINED,
    SHIFTED_TIME,
    HistorySpec,
    FeatureNaming,
    add_cross_history,
    add_history,
    add_trailing,
    feature_table,
)
from cardtrail.operators.links import add_link_distance
from cardtrail.operators.point_in_time import point_in_time_counts
from cardtrail.operators.versions import MESSAGE_ID, SENT_AT
from cardtrail.plans.settings import (
    ACCOUNT,
    AMOUNT,
    ENTITIES,
    LABEL,
    PAIR_KEY,
    TIME,
    TXN_ID,
    read_feed,
    store_path,
    read_transactions,
)
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.timeline import TrailingWindow
from cardtrail.storage.table import StoredTable

_SPENDING = {"amount": AMOUNT}
_FRAUD = {"fraud": LABEL}

# With only one window of each type, feature names can omit the window width.
_SHORT_NAMES = FeatureNaming("{stat}_{value}_{entity}", "{stat}_{value}")

FRAUD_HISTORY = HistorySpec(
    _FRAUD, ENTITIES, second_order=True, combined=True, naming=_SHORT_NAMES
)
SPENDING_HISTORY = HistorySpec(
    _SPENDING, ENTITIES, second_order=True, combined=True, naming=_SHORT_NAMES
)


def sort_entity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers ordered by account and time."""
    txns_df = read_transactions(spark, data_dir).select(TXN_ID, ACCOUNT, TIME)
    return ordering.add_global_row_number(txns_df, [ACCOUNT]).select(
        TXN_ID, "position", ACCOUNT, TIME
    )


def separate_simultaneous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break timestamp ties within each account using one-millisecond offsets, and number the transactions."""
    txns_df = read_transactions(spark, data_dir).select(TXN_ID, ACCOUNT, TIME)
    skew_stats = SkewStats(txns_df)
    shifted_df = ordering.break_timestamp_ties(
        txns_df, [ACCOUNT], SHIFTED_TIME, census=skew_stats
    )
    numbered_df = ordering.add_entity_row_number(
        shifted_df, [ACCOUNT], "account_position", Roles(time=SHIFTED_TIME), skew_stats
    )
    return numbered_df.drop(ACCOUNT, TIME)


def rolling_rows(spark: SparkSession, data_dir: str, width: int = 3) -> DataFrame:
    """Compute account spending over a trailing window of ``width`` rows, one of which is the excluded current row."""
    window = TrailingWindow(AMOUNT, width, earlier="ma_amount", count="man_amount")
    return add_trailing(read_transactions(spark, data_dir), [ACCOUNT], window).select(
        TXN_ID, *window.columns()
    )


def rolling_time(spark: SparkSession, data_dir: str, width: str = "2d") -> DataFrame:
    """Compute account spending and transaction count over the ``width`` time window preceding each transaction."""
    window = TrailingWindow(
        AMOUNT, width, earlier="rw_amount", count="rwn_amount", total="window_amount"
    )
    return add_trailing(read_transactions(spark, data_dir), [ACCOUNT], window).select(
        TXN_ID, *window.columns()
    )


def entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount and fraud features over short and long rolling windows, per account and per merchant."""
    return rolling_feature_set(
        spark,
        data_dir,
        HistorySpec(_SPENDING | _FRAUD, ENTITIES, (3, 10), ("2d", "30d")),
    )


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat-customer features per account-merchant pair, over its latest transactions and last 30 days."""
    spec = HistorySpec(
        _SPENDING | _FRAUD,
        {COMBINED: PAIR_KEY},
        time_windows=["30d"],
        naming=_SHORT_NAMES,
    )
    return rolling_feature_set(spark, data_dir, spec)


def second_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling aggregates of rolling features to capture spending and activity trends per account and merchant."""
    naming = FeatureNaming("{stat}{width}_of_{value}_{entity}", "{stat}{width}")
    spec = HistorySpec(
        _SPENDING, ENTITIES, time_windows=["2d", "7d"], second_order=True, naming=naming
    )
    windows = (
        w
        for entity in ENTITIES
        for width in spec.widths
        for w in spec.second_layer(entity)
        if w.width == width
    )
    return rolling_feature_set(spark, data_dir, spec).select(
        TXN_ID, *(name for w in windows for name in w.columns())
    )


def rolling_feature_set(
    spark: SparkSession, data_dir: str, spec: HistorySpec = FRAUD_HISTORY
) -> DataFrame:
    """Compute the rolling features in ``spec`` for each transaction.

    The default is the full fraud history: windows per account, merchant and pair, plus second-order windows.
    """
    txns_df = read_transactions(spark, data_dir).select(TXN_ID, TIME, *spec.inputs())
    return add_history(txns_df, spec).select(TXN_ID, *spec.columns())


def cross_entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent fraud features across each account's merchants and each merchant's accounts."""
    txns_df = read_transactions(spark, data_dir).select(TXN_ID, TIME, LABEL, *PAIR_KEY)
    return add_cross_history(txns_df, _FRAUD, ENTITIES).select(
        TXN_ID,
        "merchant_fraud",
        "account_fraud",
        "rw_merchant_fraud_by_account",
        "ma_merchant_fraud_by_account",
        "rw_account_fraud_by_merchant",
        "ma_account_fraud_by_merchant",
    )


def fraud_link_distance(
    spark: SparkSession, data_dir: str, max_hops: int = 4
) -> DataFrame:
    """Count the hops from each transaction back to a fraud via shared accounts and merchants, up to ``max_hops``."""
    txns_df = read_transactions(spark, data_dir).select(TXN_ID, TIME, LABEL, *PAIR_KEY)
    return add_link_distance(
        txns_df, list(ENTITIES.values()), max_hops=max_hops
    ).select(TXN_ID, "hops")


def point_in_time_fraud_features(
    spark: SparkSession, data_dir: str, width: str = "2d"
) -> DataFrame:
    """Compute recent fraud counts per account and merchant as of each new transaction's first arrival in the feed.

    Labels and corrections that arrived later are excluded to prevent data leakage and training-serving skew.
    """
    count_conditions = {
        "rows": F.lit(True),
        "labelled": F.col(LABEL).isNotNull(),
        "frauds": F.col(LABEL),
    }
    return point_in_time_counts(
        read_transactions(spark, data_dir),
        read_feed(spark, data_dir),
        ENTITIES,
        count_conditions,
        width,
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract year, month, day and weekday from each feed message's transaction time and ``sent_at``."""
    messages_df = read_feed(spark, data_dir).select(MESSAGE_ID, TXN_ID, TIME, SENT_AT)
    return add_calendar(add_calendar(messages_df, TIME), SENT_AT, "sent_").drop(
        TIME, SENT_AT
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    spec: HistorySpec = SPENDING_HISTORY,
    time: str = TIME,
) -> DataFrame:
    """Build and write the spending feature table: break timestamp ties, then add all rolling and calendar features.

    The stored table also retains every input column. A rerun overwrites it.
    """
    table = StoredTable(spark, store_path(spark, store, "feature_table"))
    table.replace(
        feature_table(
            read_transactions(spark, data_dir), spec, [ACCOUNT], Roles(time=time)
        )
    )
    return table.read().select(
        TXN_ID, SHIFTED_TIME, *spec.columns(), "year", "month", "day", "weekday"
    )
