"""Compute all windows of an entity in a single Arrow pass over its sorted rows.

A ``Timeline`` needs two Spark window operators per layer, and each copies every column of every row. For a feature
table with dozens of columns, that copying dominates the cost. Here Spark still does the shuffle and sort, and
``mapInArrow`` then adds all columns at once, batch by batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cardtrail.functions.columns import named, get_sum_type
from cardtrail.functions.times import epoch_micros
from cardtrail.schema import Roles
from cardtrail.skew.overlaps import IS_COPY, replicate_to_ranges
from cardtrail.skew.running_sums import (
    EntityWindows,
    OutputSpec,
    positional_names,
    with_windows,
)
from cardtrail.skew.slices import AT, SLICE
from cardtrail.storage.shipping import ship_library

_EXACT_TYPES = (BooleanType, IntegralType, DecimalType)
_ARROW_SAFE_TYPES = (
    BooleanType,
    NumericType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def supports_arrow_windows(df: DataFrame, entity: EntityWindows) -> bool:
    """Return whether all columns round-trip through Arrow, and keys compare and values sum there as in Spark."""
    types = {field.name: field.dataType for field in df.schema}
    non_string = {
        name: types.get(name)
        for name in (*types, *entity.keys)
        if types.get(name) != StringType()
    }
    return (
        all(
            isinstance(
                dtype, _EXACT_TYPES if name in entity.keys else _ARROW_SAFE_TYPES
            )
            for name, dtype in non_string.items()
        )
        and all(
            isinstance(types.get(window.value), _EXACT_TYPES)
            for window in entity.layers[0]
        )
        and all(
            isinstance(window.width, str) or window.width > 0
            for layer in entity.layers
            for window in layer
        )
        and bool(entity.keys)
    )


def add_arrow_windows(
    df: DataFrame,
    entities: Sequence[EntityWindows],
    roles: Roles = Roles(),
    results: OutputSpec = OutputSpec(),
    time_ranges: DataFrame | None = None,
) -> DataFrame:
    """Add the same window columns as a ``Timeline``, with a single shuffle on the first entity's keys.

    The keys of all other entities must include those keys. An entity with hot keys must be passed on its own, with its
    ``time_ranges`` from ``plan_time_ranges``.
    """
    groups = list(entities[0].keys)
    timestamped = df.withColumn(AT, epoch_micros(df, roles.time))
    if time_ranges is None:
        return _apply_group_windows(
            timestamped, groups, entities, roles.row_id, results
        ).drop(AT)
    replicated = replicate_to_ranges(timestamped, time_ranges, groups, roles.row_id)
    windowed = _apply_group_windows(
        replicated, [*groups, SLICE], entities, roles.row_id, results
    )
    return windowed.filter(~named(IS_COPY)).drop(AT, SLICE, IS_COPY)


def _apply_group_windows(
    df: DataFrame,
    groups: Sequence[str],
    entities: Sequence[EntityWindows],
    row_id: str,
    results: OutputSpec,
) -> DataFrame:
    ship_library(df.sparkSession)
    schema = StructType(list(df.schema))
    for window in (
        window for entity in entities for layer in entity.layers for window in layer
    ):
        for name in window.columns():
            exact_type = (
                LongType()
                if name == window.count
                else get_sum_type(schema[window.value].dataType)
            )
            schema.add(name, DoubleType() if results.as_doubles else exact_type)
    names = schema.names
    fields = [
        StructField(name, f.dataType, f.nullable, f.metadata)
        for name, f in zip(positional_names(names), schema)
    ]
    sorted_df = df.repartition(*map(named, groups)).sortWithinPartitions(
        *map(named, [*groups, AT, row_id])
    )
    process_partition = partial(
        with_windows, names=names, groups=groups, entities=entities, results=results
    )
    return (
        sorted_df.toDF(*positional_names(df.columns))
        .mapInArrow(process_partition, StructType(fields))
        .toDF(*names)
    )
