"""Strict parsing of raw strings to typed values. Spark's casts alone would also accept ``yes``, `` 5 `` or ``1d``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cardtrail.functions.columns import finite

# Accepted string format for each data type.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"

_TYPE_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, NUMBER_PATTERN),
    (BooleanType, BOOLEAN_PATTERN),
    (DateType, DATE_PATTERN),
    ((TimestampNTZType, TimestampType), TIMESTAMP_PATTERN),
)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values. Decimals round half up."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return F.from_json(text, data_type)
    pattern = next(
        (
            pattern
            for type_class, pattern in _TYPE_PATTERNS
            if isinstance(data_type, type_class)
        ),
        None,
    )
    if pattern is None:
        raise TypeError(f"text cannot be read as {data_type.simpleString()}")
    value = text.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        # Rounding 1e-999999999 digit by digit would stall the task.
        value = F.when(
            text.try_cast("double") == 0, F.lit(0).cast(data_type)
        ).otherwise(value)
    elif isinstance(data_type, FractionalType):
        value = finite(value).cast(data_type)
    return F.when(text.rlike(pattern), value)


def camel_case(name: str) -> str:
    """Convert snake_case to the camelCase used in raw exports, e.g. ``account_number`` to ``accountNumber``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
