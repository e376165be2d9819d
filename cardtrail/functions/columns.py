"""Column selection by data type, and column expressions with consistent null handling."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
)


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.expr(quoted(name))


def array_literal(
    values: Iterable[float | str | None], element_type: str = "double"
) -> Column:
    """Build an array literal, avoiding the per-element JVM call that ``lit`` would make."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the integer, decimal and floating-point column names, in schema order."""
    excluded_cols = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded_cols
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the string and boolean column names, in schema order."""
    return [
        f.name for f in df.schema if isinstance(f.dataType, (StringType, BooleanType))
    ]


def row_hash(df: DataFrame) -> Column:
    """Hash each row's atomic columns, for salting without a known ID column. Hashes may not be unique."""
    return F.xxhash64(
        F.lit(0),
        *(named(f.name) for f in df.schema if isinstance(f.dataType, AtomicType)),
    )


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point, and so can hold NaN or infinity."""
    return isinstance(data_type, (FloatType, DoubleType))


def finite(value: Column | str) -> Column:
    """Cast a value to double, replacing NaN and infinities with null."""
    double_value = (named(value) if isinstance(value, str) else value).cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(double_value) < math.inf, double_value)


def cap_value(value: Column, cap: Column | float | None) -> Column:
    """Clip a value to at most ``cap``. Nulls are preserved, and only ``None`` disables the cap."""
    return value if cap is None else F.when(value > cap, cap).otherwise(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Build a predicate that is true where all the given columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def get_sum_type(data_type: DataType) -> DataType:
    """Return the result type for sums of ``data_type``: a maximum-precision decimal, a double or a long."""
    if isinstance(data_type, DecimalType):
        return DecimalType(38, data_type.scale)
    return DoubleType() if is_floating(data_type) else LongType()


def total(value: Column | str, data_type: DataType = LongType()) -> Column:
    """Sum values of ``data_type``, ignoring nulls and returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(get_sum_type(data_type))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 where the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
