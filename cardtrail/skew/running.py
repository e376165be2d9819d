"""Running totals and row numbers over groups of any size, including an entire table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtrail.functions.columns import array_literal, total
from cardtrail.skew.census import SAMPLES_PER_SLICE, SkewStats
from cardtrail.skew.cuts import (
    POSITION,
    RangeBounds,
    to_range_bound,
    sort_sample,
    position,
    position_array,
)

_SLICE = "_slice"


def nulls_last(*names: str) -> list[Column]:
    """Build sort expressions for ``running_totals`` that order the given columns ascending with nulls last."""
    return [expr for name in names for expr in (F.col(name).isNull(), F.col(name))]


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    by: Sequence[str] = (),
    overall: Mapping[str, Column] | None = None,
    census: SkewStats | None = None,
) -> DataFrame:
    """Add cumulative sums of ``running``, including the current row, and group totals of ``overall``, grouped by ``by``.

    ``order_by`` sorts ascending with nulls first and must have no ties. Values must be non-null integers. Hot keys and
    ungrouped tables are summed per slice, then offset by the group's contribution from the other slices.
    """
    overall = overall or {}
    census = census or SkewStats(df)
    partition_cols, offsets = list(by), {}
    if not by or census.busy(by):
        df, offsets = _slice(df, order_by, running, by, overall, census)
        partition_cols.append(_SLICE)

    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    sums = {}
    for values, frame_end in (
        (running, Window.currentRow),
        (overall, Window.unboundedFollowing),
    ):
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        sums |= {name: F.sum(value).over(frame) for name, value in values.items()}
    adjusted_sums = {name: F.col(name) + offset for name, offset in offsets.items()}
    return df.withColumns(sums).withColumns(adjusted_sums).drop(_SLICE)


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    by: Sequence[str] = (),
    census: SkewStats | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by ``order_by``."""
    return running_totals(df, order_by, {name: F.lit(1)}, by, census=census).withColumn(
        name, F.col(name) - 1
    )


def _slice(
    df: DataFrame,
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    by: Sequence[str],
    overall: Mapping[str, Column],
    census: SkewStats,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` with a slice index column and, for each sum, the offset contributed by other slices."""
    is_hot, group_key = (
        (census.is_busy(by), position(*by)) if by else (F.lit(True), position(F.lit(0)))
    )
    sort_key = F.when(is_hot, position(*by, *order_by))
    fraction = (
        census.fraction()
        if by
        else min(1.0, SAMPLES_PER_SLICE * census.max_slices / max(census.count, 1))
    )
    sample = (
        df.filter(is_hot)
        .select(sort_key.alias(POSITION), group_key.alias("key"))
        .sample(fraction, seed=0)
    )
    bounds_df = sort_sample(sample).filter(
        F.monotonically_increasing_id() % SAMPLES_PER_SLICE == 0
    )
    bounds = bounds_df.select(to_range_bound(POSITION), to_range_bound("key")).collect()
    df = RangeBounds(
        [bound for bound, _ in bounds], sample.schema[POSITION].dataType
    ).locate(df, {_SLICE: sort_key})

    # Only a group at a slice boundary can continue into the adjacent slice.
    boundary_keys = [None, *(boundary_key for _, boundary_key in bounds), None]
    boundary_array = position_array(
        [key_json or "null" for key_json in boundary_keys],
        sample.schema["key"].dataType,
    )
    at_start, at_end = (
        F.get(boundary_array, F.col(_SLICE) + side) == group_key for side in (0, 1)
    )
    boundary_aggs = [
        total(F.when(at_end, value)).alias(name) for name, value in running.items()
    ]
    for name, value in overall.items():
        boundary_aggs += [
            total(F.when(at_end, value)).alias(name),
            total(F.when(at_start, value)).alias(f"_back_{name}"),
        ]
    slice_totals = {
        row[_SLICE]: row
        for row in df.filter(is_hot).groupBy(_SLICE).agg(*boundary_aggs).collect()
    }
    group_spans_slice = [
        start_key == end_key for start_key, end_key in pairwise(boundary_keys)
    ]

    def compute_offset(name: str, step: int) -> Column:
        """Return the sum carried into each slice from preceding slices, or from following slices if ``step`` is -1."""
        slice_offsets, carry = [], 0
        for index in range(len(group_spans_slice))[::step]:
            slice_offsets.append(carry)
            carry = carry * group_spans_slice[index] + (
                slice_totals[index][name] if index in slice_totals else 0
            )
        return F.when(
            at_start if step > 0 else at_end,
            F.get(array_literal(slice_offsets[::step], "long"), _SLICE),
        ).otherwise(0)

    offsets = {name: compute_offset(name, 1) for name in running}
    return df, offsets | {
        name: compute_offset(name, 1) + compute_offset(f"_back_{name}", -1)
        for name in overall
    }
