"""Jobs that reconcile reversals and detect duplicate swipes to determine the effective charges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.operators import audit, repeats, reversals
from cardtrail.operators.histogram import histogram
from cardtrail.plans.loading import load_zip_archives
from cardtrail.plans.settings import (
    ACCOUNT,
    AMOUNT,
    CORE_COLUMNS,
    LABEL,
    MATCH_KEY,
    MERCHANT,
    PAIR_KEY,
    TIME,
    TXN_ID,
    store_path,
    read_transactions,
)
from cardtrail.schema import Roles
from cardtrail.sources.deliveries import RECORD_NO
from cardtrail.storage.scratch import materialize
from cardtrail.storage.table import StoredTable

# Upper bound on the time between duplicate swipes.
LONGEST_GAP_SECONDS = 600


def reconcile_reversals(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    keys: Sequence[str] = MATCH_KEY,
) -> DataFrame:
    """Match reversals to charges to identify reversed charges, unmatched reversals and unreversed charges.

    Returns all three categories with a subset of columns. If ``store`` is set, they are also written with all charge
    columns to one table partitioned by match status. The next three jobs each return one category with all columns.
    """
    matches_df = reversals.match_reversals(read_transactions(spark, data_dir), keys)
    if store:
        table = StoredTable(
            spark,
            store_path(spark, store, "reconciliation"),
            partition_by=[reversals.STATUS],
        )
        table.replace(matches_df)
        matches_df = table.read()
    detail_cols = dict.fromkeys([*keys, TIME, Roles.kind, LABEL])
    return matches_df.select(
        F.col(TXN_ID).alias("charge_txn_id"),
        "reversal_txn_id",
        reversals.STATUS,
        *detail_cols,
    )


def reversed_transactions(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return reversed charges with all columns, one row per matching reversal."""
    return reversals.reversed_charges(read_transactions(spark, data_dir), keys)


def unmatched_reversals(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return reversals that have no matching charge, with all columns."""
    return reversals.unmatched_reversals(read_transactions(spark, data_dir), keys)


def unreversed_transactions(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return charges that have no matching reversal, with all columns."""
    return reversals.unreversed_charges(read_transactions(spark, data_dir), keys)


def reversal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals by reversal status, with pair counts showing the fan-out from many-to-many matches."""
    with_month_df = read_transactions(spark, data_dir).withColumn(
        "month_start", F.trunc(F.col(TIME).cast("date"), "month")
    )
    return reversals.summarize_reversals(with_month_df, MATCH_KEY, ["month_start"])


def flag_repeats(
    spark: SparkSession, data_dir: str, seconds: float = repeats.REPEAT_SECONDS
) -> DataFrame:
    """Flag repeats of the previous amount for the same account and merchant within ``seconds`` (default 3 minutes)."""
    flagged_df = repeats.flag_repeats(
        read_transactions(spark, data_dir), PAIR_KEY, seconds
    )
    return flagged_df.select(TXN_ID, "time_diff", "same_amount_next", "repeated")


def repeat_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = PAIR_KEY,
    thresholds: Iterable[float] = range(0, LONGEST_GAP_SECONDS + 1, 30),
) -> DataFrame:
    """Count and sum duplicate charges at each candidate time threshold, for threshold tuning."""
    return repeats.sweep_thresholds(
        read_transactions(spark, data_dir), keys, thresholds
    )


def repeat_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the time gaps between consecutive equal amounts, to distinguish duplicate swipes from recurring purchases."""
    same_amount_df = repeats.compare_with_previous(
        read_transactions(spark, data_dir), PAIR_KEY
    ).filter("same_amount_next")
    gaps_df = materialize(
        same_amount_df.select(
            F.col("time_diff").cast("decimal(20,6)").alias("gap"), AMOUNT
        )
    )
    return histogram(gaps_df, "gap", cap=LONGEST_GAP_SECONDS, totals_of=AMOUNT)


def repeat_exposure_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate charges per merchant, including the number of affected accounts and the unreversed amount."""
    return audit.repeat_exposure(read_transactions(spark, data_dir), MERCHANT, ACCOUNT)


def clean_charges(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the effective charges, excluding reversals, address verifications, reversed charges and duplicate swipes."""
    table = StoredTable(spark, store_path(spark, store, "clean_charges"))
    table.replace(
        audit.get_effective_charges(read_transactions(spark, data_dir), PAIR_KEY)
    )
    return table.read().select(TXN_ID, *CORE_COLUMNS)


def audit_archived_charges(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the zipped exports and audit each account's reversed and duplicate charges.

    Unreadable archives are counted in a warning and recorded with their failure reasons in the landing table.
    """
    records_df = load_zip_archives(spark, data_dir, store).withColumn(
        "place", F.struct("file_id", RECORD_NO)
    )
    return audit.audit_charges(
        records_df, PAIR_KEY, ACCOUNT, roles=Roles(row_id="place")
    )
