"""Audit reports and data cleaning that combine reversal matching with repeat charge detection.

``keys`` identifies the payer and payee, such as account and merchant. Repeats are detected within these keys, and
reversals are matched on these keys plus the amount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import named, total
from cardtrail.functions.frames import union_all
from cardtrail.operators.repeats import REPEAT_SECONDS, flag_repeats
from cardtrail.operators.reversals import (
    is_charge,
    count_reversals_by_key,
    summarize_reversals,
    unreversed_charges,
)
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.joins import join_on_keys
from cardtrail.storage.scratch import materialize


def get_effective_charges(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: float = REPEAT_SECONDS,
    roles: Roles = Roles(),
) -> DataFrame:
    """Return unreversed charges, excluding any that repeat the previous unreversed charge."""
    skew_stats = SkewStats(df)
    has_hot_keys = skew_stats.busy(keys)
    unreversed_df = unreversed_charges(df, [*keys, roles.amount], roles, skew_stats)
    if has_hot_keys:
        # Splitting a hot key samples its rows, so materialize first to avoid recomputing the join.
        unreversed_df = materialize(unreversed_df)
    flagged_df = flag_repeats(unreversed_df, keys, window_seconds, roles, skew_stats)
    return flagged_df.filter(~F.col("repeated")).select(*map(named, df.columns))


def audit_charges(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    window_seconds: float = REPEAT_SECONDS,
    roles: Roles = Roles(),
) -> DataFrame:
    """Aggregate records, reversed charges, unmatched reversals and repeats by ``group_col``, one of ``keys``."""
    amount_type = df.schema[roles.amount].dataType
    statuses_df = summarize_reversals(df, [*keys, roles.amount], [group_col], roles)
    repeats_df = (
        flag_repeats(df, keys, window_seconds, roles)
        .filter("repeated")
        .select(group_col, F.col(roles.amount).alias("repeat"))
    )

    def when_status(status: str, metric_col: str) -> Column:
        return F.when(F.col("status") == status, F.col(metric_col))

    return (
        union_all([statuses_df, repeats_df])
        .groupBy(group_col)
        .agg(
            total("txn_count").alias("record_count"),
            total(when_status("reversed", "txn_count")).alias("reversed_count"),
            total(when_status("reversed", "total_amount"), amount_type).alias(
                "reversed_amount"
            ),
            total(when_status("unmatched_reversal", "txn_count")).alias(
                "unmatched_reversals"
            ),
            F.count("repeat").alias("repeat_count"),
            total("repeat", amount_type).alias("repeat_amount"),
        )
    )


def repeat_exposure(
    df: DataFrame,
    merchant_col: str,
    account_col: str,
    window_seconds: float = REPEAT_SECONDS,
    roles: Roles = Roles(),
) -> DataFrame:
    """Aggregate charges, repeat charges, affected accounts and unreversed repeats by merchant."""
    amount_type = df.schema[roles.amount].dataType
    join_keys = [account_col, merchant_col, roles.amount]
    repeats_df = (
        flag_repeats(df, [account_col, merchant_col], window_seconds, roles)
        .filter(F.col("repeated") & is_charge(roles))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("repeats"), F.sum(roles.amount).alias("repeated_amount")
        )
    )
    repeats_df = join_on_keys(
        repeats_df, count_reversals_by_key(df, join_keys, roles), join_keys, "left"
    )
    charge_counts_df = (
        df.filter(is_charge(roles) & F.col(merchant_col).isNotNull())
        .groupBy(merchant_col)
        .count()
    )
    is_unreversed = F.col("reversal_count").isNull()
    return (
        union_all([charge_counts_df, repeats_df])
        .groupBy(merchant_col)
        .agg(
            total("count").alias("charge_count"),
            total("repeats").alias("repeat_count"),
            total("repeated_amount", amount_type).alias("repeat_amount"),
            F.count_distinct(account_col).alias("repeat_accounts"),
            total(F.when(is_unreversed, F.col("repeats"))).alias("open_count"),
            total(F.when(is_unreversed, F.col("repeated_amount")), amount_type).alias(
                "open_amount"
            ),
        )
    )
