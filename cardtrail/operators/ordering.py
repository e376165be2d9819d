"""Sort transactions by entity and time, and break timestamp ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_not_null
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.running import add_row_number, nulls_last, running_totals


def sort_by_entity_time(
    df: DataFrame, keys: Sequence[str], roles: Roles = Roles()
) -> DataFrame:
    """Sort by ``keys``, time and row id, with nulls last. For exports only; other operators do their own sorting."""
    return df.orderBy(*map(F.asc_nulls_last, [*keys, roles.time, roles.row_id]))


def add_global_row_number(
    df: DataFrame,
    keys: Sequence[str],
    output_column: str = "position",
    roles: Roles = Roles(),
) -> DataFrame:
    """Add a zero-based row number in ``sort_by_entity_time`` order."""
    return add_row_number(
        df, [*nulls_last(*keys, roles.time), roles.row_id], output_column
    )


def add_entity_row_number(
    df: DataFrame,
    keys: Sequence[str],
    output_column: str,
    roles: Roles = Roles(),
    census: SkewStats | None = None,
) -> DataFrame:
    """Add a zero-based row number within each key. Rows with a null key or time are not counted and get null."""
    has_key_and_time = all_not_null([*keys, roles.time])
    numbered_df = running_totals(
        df,
        [roles.time, roles.row_id],
        {output_column: has_key_and_time.cast("int")},
        keys,
        census=census,
    )
    return numbered_df.withColumn(
        output_column, F.when(has_key_and_time, F.col(output_column) - 1)
    )


def break_timestamp_ties(
    df: DataFrame,
    keys: Sequence[str],
    output_column: str | None = None,
    roles: Roles = Roles(),
    census: SkewStats | None = None,
) -> DataFrame:
    """Shift rows with the same key and timestamp one millisecond apart, in row id order.

    Adds ``sequence``, the zero-based index among the tied rows, and ``simultaneous_trans``, the number of tied rows.
    The shifted timestamp is written to ``output_column``, which defaults to the time column. It may equal or exceed a
    later row's timestamp, so it is not guaranteed to be unique. Rows with a null key or time keep their timestamp and
    get null in both added columns.
    """
    census = census or SkewStats(df)
    if not census.busy(keys):
        # Downstream per-key operations can reuse this partitioning.
        df = df.repartition(*keys)
    tie_keys = [*keys, roles.time]
    one = F.lit(1)
    numbered_df = running_totals(
        df,
        [roles.row_id],
        {"sequence": one},
        tie_keys,
        {"simultaneous_trans": one},
        census,
    )
    sequence = F.when(all_not_null(tie_keys), F.col("sequence") - 1)
    offset = F.coalesce(sequence, F.lit(0)) * F.expr("INTERVAL '0.001' SECOND")
    return numbered_df.withColumns(
        {
            "sequence": sequence,
            "simultaneous_trans": F.when(
                all_not_null(tie_keys), F.col("simultaneous_trans")
            ),
            output_column or roles.time: F.col(roles.time) + offset,
        }
    )


def max_shift_micros(df: DataFrame, keys: Sequence[str]) -> int:
    """Return an upper bound, in microseconds, on the shift applied by ``break_timestamp_ties``."""
    (max_group_size,) = (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("_n"))
        .agg(F.max("_n"))
        .first()
    )
    return 1_000 * (max_group_size or 0)
