"""Approximate column profiles from fixed-size sketches, computed in one scan without shuffling raw values.

Use these for high-cardinality columns; at low cardinality, exact profiles are just as cheap. Each task sketches all
columns in a single pass. Sketches are merged in two stages, first within groups of tasks and then per column, so that
no single task has to read every partial sketch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import (
    array_literal,
    categorical_columns,
    finite,
    named,
    numeric_columns,
)
from cardtrail.functions.frames import limit_partitions, stack_columns
from cardtrail.operators.profile import (
    NUMERIC_STATS,
    QUARTILE_NAMES,
    CATEGORICAL_STATS,
    format_report,
    build_report,
    cast_categoricals_to_string,
    with_column_names,
)
from cardtrail.operators.quantiles import QUARTILES, SKETCH_SIZE

# Sketch sizes. Frequency error is at most 0.05% of the value count, and distinct count error is about 0.6%.
_TRACKED_VALUES = 10_000
_DISTINCT_LOG_REGISTERS = 15

_MERGE_GROUPS = 64


def sketch_numeric(rows: DataFrame) -> DataFrame:
    """Approximate ``profile_numeric``, estimating quartiles and distinct counts and omitting the standard deviation."""

    def build_agg_sql(value_col: str) -> str:
        return f"""
            sum({value_col}) AS total, min({value_col}) AS min_value, max({value_col}) AS max_value,
            kll_sketch_agg_double({value_col}, {SKETCH_SIZE}) AS ranks"""

    column_names = numeric_columns(rows)
    numeric_cols = [named(name) for name in column_names] or [F.lit(None)]
    kll_sketch = F.kll_merge_agg_double("ranks", SKETCH_SIZE)
    quartiles = F.when(
        F.sum("value_count") > 0,
        F.kll_sketch_get_quantile_double(kll_sketch, array_literal(QUARTILES)),
    )
    merged_df = (
        with_column_names(
            _build_partial_sketches(
                rows, numeric_cols, list(map(finite, numeric_cols)), build_agg_sql
            ),
            column_names,
        )
        .groupBy("column")
        .agg(
            *_merged_counts(),
            (F.sum("row_count") - F.sum("value_count")).alias("missing_count"),
            F.try_divide(F.sum("total"), F.sum("value_count")).alias("mean"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.max("column_name").alias("column_name"),
            quartiles.alias("quartiles"),
        )
    )
    profile_df = merged_df.withColumns(
        {name: F.get("quartiles", i) for i, name in enumerate(QUARTILE_NAMES)}
    )
    return format_report(profile_df, [name for name in NUMERIC_STATS if name != "std"])


def sketch_categorical(rows: DataFrame) -> DataFrame:
    """Approximate ``profile_categorical``, estimating distinct counts and most frequent values."""

    def build_agg_sql(value_col: str) -> str:
        return f"""
            count_if({value_col} != '') AS filled_count, min({value_col}) AS least_value,
            approx_top_k_accumulate({value_col}, {_TRACKED_VALUES}) FILTER (WHERE {value_col} IS NOT NULL) AS frequencies"""

    string_cols = cast_categoricals_to_string(rows)
    top_entry = F.expr(
        "get(approx_top_k_estimate(approx_top_k_combine(frequencies), 1), 0)"
    )
    # The sketch returns nothing if there is no heavy hitter. Any value is then the mode within the error bound.
    merged_df = (
        _build_partial_sketches(rows, string_cols, string_cols, build_agg_sql)
        .groupBy("column")
        .agg(
            *_merged_counts(),
            (F.sum("row_count") - F.sum("filled_count")).alias("missing_count"),
            F.coalesce(top_entry["item"], F.min("least_value")).alias("top_value"),
            F.coalesce(top_entry["count"], F.when(F.sum("value_count") > 0, 1)).alias(
                "top_count"
            ),
        )
    )
    return build_report(merged_df, categorical_columns(rows), CATEGORICAL_STATS)


def _build_partial_sketches(
    rows: DataFrame,
    source_cols: Sequence[Column],
    value_cols: Sequence[Column],
    build_agg_sql: Callable[[str], str],
) -> DataFrame:
    """Return counts and the ``build_agg_sql`` aggregates, with one row per task group and ``column`` index.

    Aggregates are computed over ``value_cols``. Distinct counts hash the original ``source_cols``, so values that are
    equal after casting to double are still counted separately.
    """
    select_exprs = {"tasks": F.spark_partition_id() % _MERGE_GROUPS}
    agg_exprs = {}
    for i, (source_col, value_col) in enumerate(zip(source_cols, value_cols)):
        select_exprs |= {
            f"value{i}": value_col,
            f"hash{i}": F.when(value_col.isNotNull(), F.xxhash64(source_col)),
        }
        counts_sql = f"count(value{i}) AS value_count, hll_sketch_agg(hash{i}, {_DISTINCT_LOG_REGISTERS}) AS hashes"
        agg_exprs[f"summary{i}"] = F.expr(
            f"struct({counts_sql}, {build_agg_sql(f'value{i}')})"
        )
    return (
        limit_partitions(rows)
        .select(*(expr.alias(name) for name, expr in select_exprs.items()))
        .groupBy("tasks")
        .agg(
            F.count("*").alias("row_count"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select(
            "row_count",
            stack_columns(dict(enumerate(map(F.col, agg_exprs))), "column", "summary"),
        )
        .select("column", "row_count", "summary.*")
    )


def _merged_counts() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("hashes")).alias("distinct_count"),
    ]
