"""Calendar features, and transaction volume and fraud trends by calendar unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import named, total
from cardtrail.functions.frames import stack_columns
from cardtrail.functions.times import calendar_parts
from cardtrail.schema import Roles


def add_calendar(df: DataFrame, time_col: str, prefix: str = "") -> DataFrame:
    """Add ``year``, ``month``, ``day`` and ``weekday`` (Monday is 0) from ``time_col``, prefixed with ``prefix``."""
    return df.withColumns(
        {prefix + name: part for name, part in calendar_parts(named(time_col)).items()}
    )


def calendar_trends(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compute transaction count, total amount and fraud rate per observed year, month, day of month and weekday."""
    daily_df = (
        df.filter(F.col(roles.time).isNotNull())
        .groupBy(F.col(roles.time).cast("date").alias("date"))
        .agg(
            F.count("*").alias("txn_count"),
            F.sum(roles.amount).alias("total_amount"),
            F.count(roles.label).alias("labelled_count"),
            F.count_if(F.col(roles.label).cast("boolean")).alias("fraud_count"),
        )
    )
    return (
        daily_df.select(
            "*",
            stack_columns(calendar_parts(F.col("date")), "calendar_unit", "unit_value"),
        )
        .groupBy("calendar_unit", "unit_value")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            total("total_amount", df.schema[roles.amount].dataType).alias(
                "total_amount"
            ),
            F.sum("labelled_count").alias("labelled_count"),
            F.sum("fraud_count").alias("fraud_count"),
        )
        .withColumn("fraud_rate", F.try_divide("fraud_count", "labelled_count"))
    )
