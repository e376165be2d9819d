"""Match reversals to the charges they reverse.

A charge is any row that is neither a reversal nor an address verification, including rows with a null type. Charges and
reversals are matched by null-safe equality on the join keys, regardless of which came first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtrail.functions.columns import total
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.joins import salted_lookup_join
from cardtrail.skew.pairs import skew_full_outer_join, skew_inner_join

STATUS = "merge_reversal"
MATCHED = "both"
CHARGE_ONLY = "left_only"
REVERSAL_ONLY = "right_only"


class Reconciliation(NamedTuple):
    """Reconciliation results, split by match status."""

    reversed_charges: DataFrame
    unmatched_reversals: DataFrame
    unreversed_charges: DataFrame


def is_reversal(roles: Roles = Roles()) -> Column:
    """Return a predicate that is true for reversals and never null."""
    return F.col(roles.kind).eqNullSafe(roles.reversal)


def is_charge(roles: Roles = Roles()) -> Column:
    """Return a predicate that is true for charges and never null."""
    txn_type = F.col(roles.kind)
    return txn_type.isNull() | ~txn_type.isin(roles.reversal, roles.verification)


def match_reversals(
    df: DataFrame, keys: Sequence[str], roles: Roles = Roles()
) -> DataFrame:
    """Full outer join charges to reversals, returning one row per matched pair or unmatched record.

    The output has all charge columns, ``reversal_<row id>`` and ``merge_reversal``, which is ``both``, ``left_only``
    (an unreversed charge) or ``right_only`` (an unmatched reversal, where the non-key charge columns are null).
    A key with m charges and n reversals fans out to m * n rows, so aggregating the output can double-count charges;
    use ``summarize_reversals`` for totals.
    """
    reversal_id = f"reversal_{roles.row_id}"
    charges_df = df.filter(is_charge(roles))
    reversals_df = df.filter(is_reversal(roles)).select(
        *keys, F.col(roles.row_id).alias(reversal_id)
    )
    status = (
        F.when(F.col(reversal_id).isNull(), CHARGE_ONLY)
        .when(F.col(roles.row_id).isNull(), REVERSAL_ONLY)
        .otherwise(MATCHED)
    )
    joined_df = skew_full_outer_join(
        charges_df, reversals_df, keys, roles.row_id, reversal_id, SkewStats(df)
    )
    return joined_df.withColumn(STATUS, status)


def reversed_charges(
    df: DataFrame, keys: Sequence[str], roles: Roles = Roles()
) -> DataFrame:
    """Inner join charges to reversals, returning only the matched pairs of ``match_reversals``."""
    reversal_id = f"reversal_{roles.row_id}"
    reversals_df = df.filter(is_reversal(roles)).select(
        *keys, F.col(roles.row_id).alias(reversal_id)
    )
    return skew_inner_join(
        df.filter(is_charge(roles)),
        reversals_df,
        keys,
        roles.row_id,
        reversal_id,
        SkewStats(df),
    )


def split_matches(matches_df: DataFrame) -> Reconciliation:
    """Split the output of ``match_reversals`` by status. Persist it first if more than one split will be read."""
    return Reconciliation(
        *(
            matches_df.filter(F.col(STATUS) == status)
            for status in (MATCHED, REVERSAL_ONLY, CHARGE_ONLY)
        )
    )


def count_reversals_by_key(
    df: DataFrame, keys: Sequence[str], roles: Roles = Roles()
) -> DataFrame:
    """Return the ``reversal_count`` for each key with at least one reversal."""
    return (
        df.filter(is_reversal(roles))
        .groupBy(*keys)
        .agg(F.count("*").alias("reversal_count"))
    )


def unreversed_charges(
    df: DataFrame,
    keys: Sequence[str],
    roles: Roles = Roles(),
    skew_stats: SkewStats | None = None,
) -> DataFrame:
    """Return charges with no matching reversal, using an anti join to avoid fan-out."""
    reversals_df = count_reversals_by_key(df, keys, roles)
    return salted_lookup_join(
        df.filter(is_charge(roles)),
        reversals_df,
        keys,
        roles.row_id,
        "left_anti",
        skew_stats or SkewStats(df),
    )


def unmatched_reversals(
    df: DataFrame, keys: Sequence[str], roles: Roles = Roles()
) -> DataFrame:
    """Return reversals with no matching charge, using an anti join to avoid fan-out."""
    charge_keys_df = df.filter(is_charge(roles)).select(*keys).distinct()
    return salted_lookup_join(
        df.filter(is_reversal(roles)), charge_keys_df, keys, roles.row_id, "left_anti"
    )


def summarize_reversals(
    df: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    roles: Roles = Roles(),
) -> DataFrame:
    """Aggregate totals by ``group_cols`` and ``status``, counting each row once with no join fan-out.

    The status is ``reversed`` or ``unreversed`` for a charge, ``matched_reversal`` or ``unmatched_reversal`` for a
    reversal and otherwise ``verification``. ``pair_count`` is the sum of the per-row match counts. ``group_cols``
    should be a subset of the keys or have low cardinality, such as a month: each key is pre-aggregated to one row per
    group before its charges are summed.
    """
    with_counts_df = salted_lookup_join(
        df, count_reversals_by_key(df, keys, roles), keys, roles.row_id
    )
    # Few keys have reversals. All other rows are aggregated by ``group_cols`` alone, before the shuffle.
    has_reversals = F.col("reversal_count").isNotNull()
    subtotals_df = with_counts_df.groupBy(
        *group_cols,
        F.when(has_reversals, F.struct(*keys)).alias("_key"),
        F.coalesce("reversal_count", F.lit(0)).alias("_reversals"),
        is_charge(roles).alias("_charge"),
        is_reversal(roles).alias("_reversal"),
    ).agg(F.count("*").alias("_rows"), F.sum(roles.amount).alias("_amount"))
    charge_flag = F.col("_charge")
    reversal_flag = F.col("_reversal")
    row_count = F.col("_rows")
    key_window = Window.partitionBy(
        "_key", F.when(F.col("_key").isNull(), F.xxhash64(F.lit(0), *group_cols))
    )
    charge_count = F.sum(F.when(charge_flag, row_count).otherwise(0)).over(key_window)

    match_count = F.col("_matches")
    status = (
        F.when(charge_flag, F.when(match_count > 0, "reversed").otherwise("unreversed"))
        .when(
            reversal_flag,
            F.when(match_count > 0, "matched_reversal").otherwise("unmatched_reversal"),
        )
        .otherwise("verification")
    )
    return (
        subtotals_df.withColumn(
            "_matches",
            F.when(charge_flag, F.col("_reversals"))
            .when(reversal_flag, charge_count)
            .otherwise(0),
        )
        .groupBy(*group_cols, status.alias("status"))
        .agg(
            F.sum(row_count).alias("txn_count"),
            total("_amount", df.schema[roles.amount].dataType).alias("total_amount"),
            F.sum(row_count * match_count).alias("pair_count"),
        )
    )
