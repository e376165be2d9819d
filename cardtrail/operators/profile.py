"""Data profiling: a table preview and summary statistics for every string, boolean and numeric column.

Columns are selected by data type. Strings are compared exactly, and NaN and infinite values count as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardtrail.functions.columns import (
    array_literal,
    categorical_columns,
    finite,
    is_floating,
    named,
    numeric_columns,
    total,
)
from cardtrail.functions.frames import create_small_df, stack_columns, union_all
from cardtrail.operators.quantiles import QUARTILES, OrderStatistics
from cardtrail.schema import Roles
from cardtrail.storage.scratch import materialize

QUARTILE_NAMES = ("q25", "q50", "q75")

_COUNT_STATS = ("row_count", "value_count", "distinct_count", "missing_count")
CATEGORICAL_STATS = (*_COUNT_STATS, "top_value", "top_count")
NUMERIC_STATS = (
    *_COUNT_STATS,
    "mean",
    "std",
    "min_value",
    *QUARTILE_NAMES,
    "max_value",
)

# A double can distinguish any two numbers with up to this many significant digits.
_DOUBLE_DIGITS = 15


def preview(
    rows: DataFrame, size: int = 10, seed: int = 0, roles: Roles = Roles()
) -> DataFrame:
    """Return ``size`` random rows and the first ``size`` by row id, each with its ``section`` and ``position``."""
    row_id = F.col(roles.row_id)
    sort_orders = {
        "sample": [F.xxhash64(F.lit(seed), row_id), row_id],
        "head": [row_id],
    }
    # Select the ids first so that the single full-width scan can skip data that contains none of them.
    selected_ids = {
        name: [i for (i,) in rows.select(row_id).orderBy(*order).take(size)]
        for name, order in sort_orders.items()
    }
    id_array_type = ArrayType(rows.schema[roles.row_id].dataType)
    positions = {
        name: F.array_position(F.lit(ids).cast(id_array_type), row_id).cast("int")
        for name, ids in selected_ids.items()
    }
    selected_df = rows.filter(
        row_id.isin(selected_ids["sample"] + selected_ids["head"])
    )
    return selected_df.select(
        stack_columns(positions, "section", "position"), "*"
    ).filter(F.col("position") > 0)


def describe(rows: DataFrame) -> DataFrame:
    """Combine the exact categorical and numeric profiles into one report, with each column's ``kind``."""
    profiles = {
        "categorical": profile_categorical(rows),
        "numeric": profile_numeric(rows),
    }
    report_df = union_all(
        profile_df.withColumn("kind", F.lit(kind))
        for kind, profile_df in profiles.items()
    )
    return report_df.select(
        "column_name", "kind", *dict.fromkeys(CATEGORICAL_STATS + NUMERIC_STATS)
    )


def profile_categorical(rows: DataFrame) -> DataFrame:
    """Compute counts and the mode of each string or boolean column, breaking ties by the smallest value.

    The empty string counts both as a value and as missing.
    """
    value, count = F.col("value"), F.col("count")
    mode = F.min(F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value)))
    profile_df = (
        rows.select(
            stack_columns(
                dict(enumerate(cast_categoricals_to_string(rows))), "column", "value"
            )
        )
        .groupBy("column", "value")
        .count()
        .groupBy("column")
        .agg(
            total(count).alias("row_count"),
            total(F.when(value.isNotNull(), count)).alias("value_count"),
            F.count(value).alias("distinct_count"),
            total(F.when(value.isNull() | (value == ""), count)).alias("missing_count"),
            mode["value"].alias("top_value"),
            (-mode["rarity"]).alias("top_count"),
        )
    )
    return build_report(profile_df, categorical_columns(rows), CATEGORICAL_STATS)


def profile_numeric(rows: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    The table is scanned once to compute value counts, from which all statistics are derived.
    """
    columns = numeric_columns(rows)
    counts_df = materialize(
        _unpivot_numeric(rows, columns).groupBy("column", "value", "digits").count()
    )
    order_stats = OrderStatistics(counts_df, ["value"], by="column", weight="count")
    quartiles = {
        column: values
        for (column, _), values in order_stats.quantiles(QUARTILES).items()
    }
    quartile_rows = [(column, *values) for column, values in quartiles.items()]

    # The mean is within one standard deviation of the median, so centring on the median avoids loss of precision.
    median = F.get(
        array_literal(
            quartiles[i][1] if i in quartiles else None for i in range(len(columns))
        ),
        "column",
    )
    value, count = F.col("value"), F.col("count")
    value_count = total(F.when(value.isNotNull(), count))
    mean_offset = F.try_divide(F.sum(count * (value - median)), value_count)
    sum_squares = (
        F.sum(count * (value - median) * (value - median))
        - value_count * mean_offset * mean_offset
    )
    stats_df = counts_df.groupBy("column").agg(
        total(count).alias("row_count"),
        value_count.alias("value_count"),
        F.count(value).alias("distinct_count"),
        (total(count) - value_count).alias("missing_count"),
        (median + mean_offset).alias("mean"),
        F.sqrt(F.try_divide(sum_squares, value_count - 1)).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    schema = "column int, q25 double, q50 double, q75 double"
    return build_report(
        union_all(
            [stats_df, create_small_df(rows.sparkSession, quartile_rows, schema)]
        ),
        columns,
        NUMERIC_STATS,
    )


def merge_profiles(
    partial_stats_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the counts, mean, standard deviation, min and max of disjoint subsets by ``keys``, adding ``extra_aggs``.

    Using deviations from the pooled mean avoids catastrophic cancellation with large values.
    """
    count, mean = F.col("value_count"), F.col("mean")
    key_window = Window.partitionBy(*keys)
    pooled_mean = F.try_divide(
        F.sum(count * mean).over(key_window), F.sum(count).over(key_window)
    )
    sum_squares = (
        F.coalesce((count - 1) * F.col("std") ** 2, F.lit(0.0))
        + count * (mean - F.col("pooled_mean")) ** 2
    )
    return (
        partial_stats_df.withColumn("pooled_mean", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("value_count"),
            F.sum("missing_count").alias("missing_count"),
            F.max("pooled_mean").alias("mean"),
            F.sqrt(F.try_divide(F.sum(sum_squares), F.sum(count) - 1)).alias("std"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            *extra_aggs,
        )
    )


def cast_categoricals_to_string(rows: DataFrame) -> list[Column]:
    """Cast string and boolean columns to string. If there are none, return a null placeholder that reports omit."""
    return [named(name).cast("string") for name in categorical_columns(rows)] or [
        F.lit(None).cast("string")
    ]


def with_column_names(partial_stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a row mapping each ``column`` index to its ``column_name``, so even an empty table lists every column."""
    return union_all(
        [
            partial_stats_df,
            create_small_df(
                partial_stats_df.sparkSession,
                enumerate(columns),
                "column int, column_name string",
            ),
        ]
    )


def format_report(profile_df: DataFrame, stat_names: Sequence[str]) -> DataFrame:
    """Select ``stat_names`` for each named column, filling the counts with 0 for columns that have no rows."""
    return (
        profile_df.filter(F.col("column_name").isNotNull())
        .select("column_name", *stat_names)
        .fillna(0, list(_COUNT_STATS))
    )


def build_report(
    partial_stats_df: DataFrame, columns: Sequence[str], stat_names: Sequence[str]
) -> DataFrame:
    """Merge rows that each hold a subset of a column's statistics into one row per column."""
    by_column = with_column_names(partial_stats_df, columns).groupBy("column")
    return format_report(
        by_column.agg(
            *(F.max(name).alias(name) for name in ["column_name", *stat_names])
        ),
        stat_names,
    )


def _unpivot_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to long format, with the column index and the finite ``value`` as a double.

    Distinct large ids and amounts can collide when cast to double, so their exact value is also kept in ``digits``.
    """
    if not columns:
        return create_small_df(
            rows.sparkSession, [], "column int, value double, digits string"
        )
    stack_args = []
    for i, name in enumerate(columns):
        data_type = rows.schema[name].dataType
        digits = F.lit("")
        if not is_floating(data_type):
            precision_limit = 10.0 ** (_DOUBLE_DIGITS - getattr(data_type, "scale", 0))
            digits = F.when(
                F.abs(finite(name)) >= precision_limit, named(name).cast("string")
            ).otherwise(digits)
        stack_args += [F.lit(i), finite(name), digits]
    return rows.select(
        F.stack(F.lit(len(columns)), *stack_args).alias("column", "value", "digits")
    )
