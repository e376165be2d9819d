"""Detect repeated charges: consecutive transactions with the same key and amount within a short interval."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import is_floating, total
from cardtrail.functions.frames import union_all
from cardtrail.functions.thresholds import count_thresholds_reached
from cardtrail.functions.times import SECOND
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.timeline import Timeline

REPEAT_SECONDS = 180


def compare_with_previous(
    df: DataFrame,
    keys: Sequence[str],
    roles: Roles = Roles(),
    skew_stats: SkewStats | None = None,
) -> DataFrame:
    """Compare each row with the previous row for the same key, ordered by time and then row id.

    Adds ``previous_<row id>``, the seconds since that row as ``time_diff``, and ``same_amount_next``, which is true
    if both have the same non-null amount. Rows with a null key or time are never paired with another row.
    """
    lag_columns = {
        f"previous_{roles.row_id}": roles.row_id,
        "_previous_amount": roles.amount,
    }
    lagged_df = Timeline(df, keys, [2], roles, skew_stats).add_previous(
        df, "time_diff", lag_columns
    )
    same_amount = F.coalesce(
        F.col("_previous_amount") == F.col(roles.amount), F.lit(False)
    )
    if is_floating(df.schema[roles.amount].dataType):
        same_amount &= ~F.isnan(roles.amount)
    lagged_df = lagged_df.withColumns(
        {"time_diff": F.col("time_diff") / SECOND, "same_amount_next": same_amount}
    )
    return lagged_df.drop("_previous_amount")


def is_repeat(threshold_seconds: float) -> Column:
    """Return whether a row repeats the previous amount strictly less than ``threshold_seconds`` later.

    Requires the columns added by ``compare_with_previous``.
    """
    return F.col("same_amount_next") & (F.col("time_diff") < threshold_seconds)


def flag_repeats(
    df: DataFrame,
    keys: Sequence[str],
    threshold_seconds: float = REPEAT_SECONDS,
    roles: Roles = Roles(),
    skew_stats: SkewStats | None = None,
) -> DataFrame:
    """Add the ``compare_with_previous`` columns and a ``repeated`` flag. The first row of a run is not flagged."""
    return compare_with_previous(df, keys, roles, skew_stats).withColumn(
        "repeated", is_repeat(threshold_seconds)
    )


def sweep_thresholds(
    df: DataFrame,
    keys: Sequence[str],
    thresholds: Iterable[float],
    roles: Roles = Roles(),
) -> DataFrame:
    """Compute the count and total amount of repeats at every threshold (in seconds) in a single pass."""
    thresholds = sorted(set(thresholds))
    num_reached = count_thresholds_reached("time_diff", thresholds).alias("exceeded")
    buckets_df = (
        compare_with_previous(df, keys, roles)
        .filter(is_repeat(max(thresholds, default=0)))
        .groupBy(num_reached)
        .agg(F.count("*").alias("rows"), F.sum(roles.amount).alias("amount"))
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("exceeded")
    )
    higher_thresholds = F.slice(
        F.lit(thresholds), F.col("exceeded") + 1, len(thresholds)
    )
    return (
        union_all([buckets_df, placeholder_df])
        .withColumn("threshold_seconds", F.explode(higher_thresholds))
        .groupBy("threshold_seconds")
        .agg(
            total("rows").alias("repeat_count"),
            total("amount", df.schema[roles.amount].dataType).alias("repeat_amount"),
        )
    )
