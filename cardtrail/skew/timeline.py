"""Trailing windows over each key's time-ordered rows, at a constant cost per row regardless of key skew.

A window's sum is the running sum of all rows that have entered it minus the running sum of all rows that have expired.
Spark updates both incrementally, whereas it would recompute a sliding frame for every row. A hot key that is too large
for one task is first split using ``HotKeySlices``.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, NumericType

from cardtrail.functions.columns import (
    all_not_null,
    finite,
    is_floating,
    named,
    get_sum_type,
)
from cardtrail.functions.frames import only
from cardtrail.functions.times import duration_micros, epoch_micros
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.slices import AT, SLICE, HotKeySlices
from cardtrail.storage.scratch import materialize

Width = int | str

_AGGREGATES = {"sum": F.sum, "count": F.count}

# Floating-point values are summed in fixed point, so subtracting running sums loses no precision. Each magnitude band
# present in the data is summed separately, at a scale that preserves all significant digits of its values.
_BAND_BITS = 24
_FIXED_POINT = DecimalType(25, 16)


@dataclass(frozen=True)
class TrailingWindow:
    """Specifies the sum and count of a column over a window ending at the current row.

    ``width`` is a row count, including the current row, or a duration such as ``"2d"`` with an exclusive lower bound.
    The remaining fields are optional and name the output columns:

    * ``earlier``: the sum excluding the current row, or null if the current value is null;
    * ``count``: the number of non-null values, including the current row;
    * ``total``: the sum including the current row.

    Booleans count as 0 and 1. Doubles may have any magnitude but need an extra pass; NaN and infinities count as null.
    """

    value: str
    width: Width
    earlier: str | None = None
    count: str | None = None
    total: str | None = None

    def columns(self) -> list[str]:
        """Return the output column names."""
        return [name for name in (self.earlier, self.count, self.total) if name]


class _WindowInput(NamedTuple):
    """A window's input values, shared by all windows on the same column except those with a carried total."""

    value: str
    carried_span: int | None


class Timeline:
    """Computes windows of the given widths over each key's rows, ordered by time and then row id.

    Rows with a null key or time are excluded from all windows and get null results. The methods take the DataFrame the
    timeline was built from, optionally with additional columns.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        widths: Iterable[Width],
        roles: Roles = Roles(),
        census: SkewStats | None = None,
    ):
        self._widths = set(widths)
        if isinstance(keys, str) or not keys:
            raise ValueError("keys must be a non-empty list of column names")
        if any(isinstance(width, int) and width < 1 for width in self._widths):
            raise ValueError("a window holds at least one row")
        self._keys = list(keys)
        self._time = roles.time
        self._row_id = roles.row_id
        self._source = self._timed(rows)
        self._is_placed = all_not_null([*keys, AT])

        census = census or SkewStats(rows)
        self._slices = None
        if census.busy(keys):
            self._slices = HotKeySlices(
                self._source,
                keys,
                roles.row_id,
                _max_look_back(self._widths),
                _spans_in_micros(self._widths),
                census,
            )

    @property
    def is_sliced(self) -> bool:
        """Whether any hot key was split into slices."""
        return self._slices is not None

    def add_trailing(
        self, rows: DataFrame, *layers: Sequence[TrailingWindow]
    ) -> DataFrame:
        """Add the requested sums and counts. Each layer may use the output columns of earlier layers."""
        rows = self._timed(rows)
        layers = list(filter(None, layers))
        if not self._slices or len(layers) < 2:
            return reduce(self._add_layer_in_bands, layers, rows).drop(AT)
        # Slicing costs a shuffle per layer, so apply it only to hot keys. Other keys need a single shuffle in total.
        is_hot = self._slices.is_busy
        unsliced = copy(self)
        unsliced._slices = None
        hot_df = reduce(self._add_layer_in_bands, layers, rows.filter(is_hot))
        return (
            reduce(unsliced._add_layer_in_bands, layers, rows.filter(~is_hot))
            .unionByName(hot_df)
            .drop(AT)
        )

    def add_previous(
        self, rows: DataFrame, gap_column: str, lags: Mapping[str, str]
    ) -> DataFrame:
        """Add the microseconds since the key's previous row as ``gap_column``, and lagged columns under new names."""
        previous_time = F.lag(AT).over(self._in_order)
        has_previous = self._is_placed & previous_time.isNotNull()
        outputs = {gap_column: F.when(has_previous, F.col(AT) - previous_time)}
        outputs |= {
            name: F.when(has_previous, F.lag(named(c)).over(self._in_order))
            for name, c in lags.items()
        }
        return self._originals(
            self._spread(self._timed(rows), lags.values(), [2]), rows.columns, outputs
        )

    @property
    def _in_time(self) -> WindowSpec:
        return Window.partitionBy(
            *self._keys, *([SLICE] if self._slices else [])
        ).orderBy(AT)

    @property
    def _in_order(self) -> WindowSpec:
        return self._in_time.orderBy(AT, self._row_id)

    def _timed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(AT, epoch_micros(rows, self._time))

    def _add_layer_in_bands(
        self, rows: DataFrame, layer: Sequence[TrailingWindow]
    ) -> DataFrame:
        """Split each floating-point window into one fixed-point window per magnitude band, and sum their results."""
        float_specs = [
            spec for spec in layer if is_floating(rows.schema[spec.value].dataType)
        ]
        if not float_specs:
            return self._add_layer(rows, layer)
        distinct_bands = rows.agg(
            *(F.collect_set(_band(spec.value)) for spec in float_specs)
        ).first()
        band_columns = {}
        exact_specs = [spec for spec in layer if spec not in float_specs]
        outputs = {}
        for i, (spec, bands) in enumerate(zip(float_specs, distinct_bands)):
            names = {
                band: f"_band{i}_{j}" for j, band in enumerate(sorted(bands) or [0])
            }
            for band, name in names.items():
                band_value = finite(spec.value) * _band(spec.value).eqNullSafe(
                    band
                ).cast("double")
                band_columns[name] = _scale_to_band(band_value, -band).cast(
                    _FIXED_POINT
                )
                exact_specs.append(
                    TrailingWindow(
                        name,
                        spec.width,
                        f"{name}_earlier",
                        f"{name}_count",
                        f"{name}_total",
                    )
                )
            for output, kind in ((spec.earlier, "earlier"), (spec.total, "total")):
                outputs[output] = sum(
                    _scale_to_band(F.col(f"{names[band]}_{kind}").cast("double"), band)
                    for band in names
                )
            outputs[spec.count] = F.col(exact_specs[-1].count)
        outputs.pop(None, None)
        summed = self._add_layer(
            rows.withColumns(band_columns), exact_specs
        ).withColumns(outputs)
        return only(
            summed,
            [*rows.columns, *(name for spec in layer for name in spec.columns())],
        )

    def _add_layer(self, rows: DataFrame, layer: Sequence[TrailingWindow]) -> DataFrame:
        names = {
            series: f"_value{i}"
            for i, series in enumerate(dict.fromkeys(map(self._series, layer)))
        }
        carried = [series for series in names if series.carried_span]
        source = self._source
        if any(series.value not in source.columns for series in carried):
            # Carried totals need a separate pass, so materialize to avoid recomputing the earlier layers.
            source = rows = materialize(rows)

        sliced = self._spread(
            rows, [spec.value for spec in layer], [spec.width for spec in layer]
        )
        cumulative = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running, outputs = {}, {}
        for i, spec in enumerate(layer):
            series = self._series(spec)
            value, agg_sql = names[series], {}
            for kind, agg in _AGGREGATES.items():
                running[f"{value}_entered_{kind}"] = agg(value).over(cumulative)
                running[f"_left{i}_{kind}"] = agg(value).over(self._left(spec.width))
                agg_sql[kind] = (
                    f"coalesce({value}_entered_{kind}, 0) - coalesce(_left{i}_{kind}, 0)"
                )
                if series.carried_span:
                    agg_sql[kind] += f" + coalesce({value}_carried_{kind}, 0)"
            outputs |= self._results(
                spec,
                rows.schema[spec.value].dataType,
                value,
                agg_sql["sum"],
                agg_sql["count"],
            )

        windowed = sliced.withColumns(
            {name: self._values(rows, s) for s, name in names.items()}
        ).withColumns(running)
        if carried:
            totals = {
                f"{names[series]}_carried_{kind}": (
                    agg(_cast_for_exact_sum(rows, series.value)),
                    series.carried_span,
                )
                for series in carried
                for kind, agg in _AGGREGATES.items()
            }
            windowed = self._slices.add_carried(windowed, source, totals)
        return self._originals(windowed, rows.columns, outputs)

    def _series(self, spec: TrailingWindow) -> _WindowInput:
        span = duration_micros(spec.width) if isinstance(spec.width, str) else None
        return _WindowInput(
            spec.value,
            span if self._slices and span in self._slices.carried_spans else None,
        )

    def _values(self, rows: DataFrame, series: _WindowInput) -> Column:
        is_included = self._is_placed
        if series.carried_span:
            is_included &= self._slices.enters_or_expires(series.carried_span)
        return F.when(is_included, _cast_for_exact_sum(rows, series.value))

    def _left(self, width: Width) -> WindowSpec:
        """Return the window frame covering the rows that have expired from a window of this width."""
        if isinstance(width, int):
            return self._in_order.rowsBetween(Window.unboundedPreceding, -width)
        return self._in_time.rangeBetween(
            Window.unboundedPreceding, -duration_micros(width)
        )

    def _results(
        self,
        spec: TrailingWindow,
        value_type: DataType,
        current: str,
        total: str,
        count: str,
    ) -> dict[str, Column]:
        """Build the output columns from SQL for the ``current`` value and the window's ``total`` and ``count``."""
        sum_type = get_sum_type(value_type).simpleString()
        expressions = {
            spec.earlier: f"CAST({total} - {current} AS {sum_type})",
            spec.count: count,
            spec.total: f"CAST({total} AS {sum_type})",
        }
        return {
            name: F.when(self._is_placed, F.expr(sql))
            for name, sql in expressions.items()
            if name
        }

    def _spread(
        self, rows: DataFrame, values: Iterable[str], widths: Sequence[Width]
    ) -> DataFrame:
        if unknown := set(widths) - self._widths:
            raise ValueError(f"the timeline was not prepared for the widths {unknown}")
        return (
            self._slices.spread(
                rows, values, _spans_in_micros(widths), _max_look_back(widths) > 0
            )
            if self._slices
            else rows
        )

    def _originals(
        self, df: DataFrame, columns: Sequence[str], outputs: Mapping[str, Column]
    ) -> DataFrame:
        """Compute the output columns, then drop the replicated rows."""
        df = df.withColumns(outputs)
        return only(
            df.filter(self._slices.is_original()) if self._slices else df,
            [*columns, *outputs],
        )


def build_timelines[Name: Hashable](
    rows: DataFrame,
    entities: Mapping[Name, Sequence[str]],
    widths: Sequence[Width],
    roles: Roles = Roles(),
    census: SkewStats | None = None,
) -> dict[Name, Timeline]:
    """Build a timeline for each entity, detecting all of their hot keys from a single sample."""
    census = census or SkewStats(rows)
    census.find_busy(entities.values())
    return {
        name: Timeline(rows, keys, widths, roles, census)
        for name, keys in entities.items()
    }


def _max_look_back(widths: Iterable[Width]) -> int:
    return max((width - 1 for width in widths if isinstance(width, int)), default=0)


def _spans_in_micros(widths: Iterable[Width]) -> list[int]:
    return sorted(
        {duration_micros(width) for width in widths if isinstance(width, str)}
    )


def _band(name: str) -> Column:
    """Return the magnitude band of a double, or null for 0."""
    return F.floor(F.log2(F.abs(finite(name))) / _BAND_BITS)


def _scale_to_band(value: Column, band: int) -> Column:
    """Multiply by the band's power-of-two scale factor, in two steps because the factor may not fit in a double."""
    sqrt_scale = 2.0 ** (band * _BAND_BITS // 2)
    return value * sqrt_scale * sqrt_scale


def _cast_for_exact_sum(rows: DataFrame, name: str) -> Column:
    """Return the column in a type that sums exactly."""
    data_type = rows.schema[name].dataType
    if isinstance(data_type, BooleanType):
        return named(name).cast("long")
    if not isinstance(data_type, NumericType):
        raise TypeError(f"{name} is {data_type.simpleString()}, which cannot be summed")
    return named(name)
