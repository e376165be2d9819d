"""Range-partition the timeline of a hot key into slices that run in separate tasks.

A slice gets the history its windows need from three sources:

* its *lead-in*: replicas of the rows immediately before it, for row-based windows;
* replicas of the earlier rows that *expire* from a time window during the slice;
* one *carried* total of the earlier rows that stay in the window for the entire slice.

For example, with one-hour slices and a two-day window, a row is replicated once, to the slice two days later. The 47
slices in between include it only in their carried totals, so the work does not grow with the window size.

Slice boundaries are spaced evenly over both entry and expiry events, and may fall between rows with equal timestamps,
so even a burst of simultaneous rows is distributed across tasks both when it arrives and when it expires.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby, pairwise
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_not_null, array_literal, quoted
from cardtrail.skew.census import SAMPLES_PER_SLICE, SkewStats
from cardtrail.skew.cuts import (
    POSITION,
    RangeBounds,
    to_range_bound,
    sort_sample,
    position,
    position_array,
)
from cardtrail.skew.joins import join_on_keys

AT, SLICE = "_at", "_slice"

_HOME, _REACH = "_home", "_reach"

# At equal timestamps, expiry events sort before entry events.
_LEAVES, _ENTERS = 0, 1

# Lead-ins are measured in sampled rows. This many samples per look-back row limit a lead-in to 1/16 of a slice.
_SAMPLES_PER_LOOK_BACK_ROW = 16

# Longer look-backs would need too large a sample, so their lead-ins are counted exactly in a separate pass.
_MAX_SAMPLED_LOOK_BACK = 16


class HotKeySlices:
    """Slices of the hot keys, for windows of up to ``look_back`` preceding rows and of ``spans`` microseconds.

    All DataFrames must have the time in microseconds in ``AT``. Rows of non-hot keys all go to slice 0.
    ``carried_spans`` holds the spans long enough for a row to stay in the window for an entire slice.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        row_id: str,
        look_back: int,
        spans: Sequence[int],
        census: SkewStats,
    ):
        self._keys, self._row_id = list(keys), row_id
        self.is_busy = census.is_busy(keys)
        self._is_placed = all_not_null([*keys, AT])
        # Sort positions of a row's entry event and of its expiry event for each span.
        self._entry = position(*keys, AT, F.lit(_ENTERS), row_id)
        self._exits = {
            span: position(*keys, F.col(AT) + span, F.lit(_LEAVES), row_id)
            for span in spans
        }

        sampled_look_back = look_back if look_back <= _MAX_SAMPLED_LOOK_BACK else 0
        fraction = census.fraction(
            max(SAMPLES_PER_SLICE, _SAMPLES_PER_LOOK_BACK_ROW * sampled_look_back)
        )
        sample = (
            rows.filter(self.is_busy).select(*keys, AT, row_id).sample(fraction, seed=0)
        )
        events = self._events(sample, sampled_look_back)
        events_per_slice = max(round(fraction * census.slice_rows), 1) * (
            1 + len(spans)
        )
        encoded = {
            "cut": to_range_bound(POSITION),
            "lead_in": to_range_bound("lead_in"),
            "key": to_range_bound("key"),
        }
        bounds_df = (
            sort_sample(events.filter(F.col("events") % events_per_slice == 0))
            .withColumns(encoded)
            .drop(POSITION)
        )
        bounds = bounds_df.collect()

        position_type = events.schema[POSITION].dataType
        self._cuts = RangeBounds([bound.cut for bound in bounds], position_type)
        if sampled_look_back < look_back:
            bounds = self._with_counted_lead_ins(rows, bounds, look_back)
        self._lead_ins = position_array(
            [bound.lead_in for bound in bounds], position_type
        )
        self._reaches = array_literal(_reaches(bounds, look_back), "int")
        durations = [
            b.at - a.at
            for a, b in pairwise(bounds)
            if a.key == b.key and a.at is not None
        ]
        self.carried_spans = {
            span for span in spans if durations and min(durations) <= span
        }

    def spread(
        self,
        rows: DataFrame,
        value_columns: Iterable[str],
        spans: Sequence[int],
        lead_in: bool,
    ) -> DataFrame:
        """Assign each row its ``SLICE``, and replicate its ``value_columns`` to every later slice that needs them."""
        home_slice = last_slice = F.col(_HOME)
        if lead_in:
            is_lead_in = self.is_busy & (
                self._entry > F.get(self._lead_ins, home_slice)
            )
            last_slice = F.when(is_lead_in, F.get(self._reaches, home_slice)).otherwise(
                home_slice
            )
        expiry_columns = [_expiry(span) for span in spans]
        needs_replicas = self._is_placed & (
            F.greatest(_REACH, home_slice, *expiry_columns) > home_slice
        )
        target_slices = F.array_union(
            F.sequence(home_slice, _REACH), F.array(home_slice, *expiry_columns)
        )
        slices = F.explode(
            F.when(needs_replicas, target_slices).otherwise(F.array(home_slice))
        )
        replicated = (
            self._located(rows, spans)
            .withColumn(_REACH, last_slice)
            .withColumn(SLICE, slices)
        )
        unused = rows.drop(*self._keys, AT, self._row_id, *value_columns).columns
        return replicated.withColumns(
            {
                name: F.expr(f"if({SLICE} = {_HOME}, {quoted(name)}, NULL)")
                for name in unused
            }
        )

    def is_original(self) -> Column:
        """Return a predicate that excludes the replicas added by ``spread``."""
        return F.col(SLICE) == F.col(_HOME)

    def enters_or_expires(self, span: int) -> Column:
        """Return a predicate that excludes replicas already expired from a ``span`` window or in its carried total."""
        return self.is_original() | (F.col(SLICE) == F.col(_expiry(span)))

    def add_carried(
        self,
        sliced: DataFrame,
        rows: DataFrame,
        totals: Mapping[str, tuple[Column, int]],
    ) -> DataFrame:
        """Join onto ``sliced`` each slice's totals of the ``rows`` that enter before it and expire after it.

        ``totals`` maps each output column to a sum or count and its span. A total over no rows may be null.
        """
        spans = sorted({span for _, span in totals.values()})
        slice_columns = [_HOME, *map(_expiry, spans)]
        subtotals = (
            self._located(rows.filter(self.is_busy & self._is_placed), spans)
            .groupBy(*self._keys, *slice_columns)
            .agg(*(aggregate.alias(name) for name, (aggregate, _) in totals.items()))
        )

        deltas, running_totals = [], []
        by_slice = Window.partitionBy(*self._keys).orderBy(SLICE)
        for name, (_, span) in totals.items():
            # A row is added to the total in the slice after its own, and subtracted in the slice where it expires.
            delta = f"CASE {SLICE} WHEN {_HOME} + 1 THEN {name} WHEN {_expiry(span)} THEN -{name} END"
            deltas.append(
                F.expr(
                    f"sum({delta}) FILTER (WHERE {_expiry(span)} > {_HOME} + 1)"
                ).alias(name)
            )
            running_totals.append(
                F.sum(name)
                .over(by_slice)
                .cast(subtotals.schema[name].dataType)
                .alias(name)
            )
        change_points = F.array_distinct(F.array(F.col(_HOME) + 1, *slice_columns))
        carried = (
            subtotals.repartition(*self._keys)
            .withColumn(SLICE, F.explode(change_points))
            .groupBy(*self._keys, SLICE)
            .agg(*deltas)
            .select(*self._keys, SLICE, *running_totals)
        )
        # Safe to broadcast: there is one row per hot-key slice, and SkewStats bounds the number of slices.
        return join_on_keys(sliced, F.broadcast(carried), [*self._keys, SLICE], "left")

    def _located(self, rows: DataFrame, spans: Iterable[int]) -> DataFrame:
        """Add each row's own slice and, per span, the slice in which it expires."""
        positions = {_HOME: self._entry} | {
            _expiry(span): self._exits[span] for span in spans
        }
        return self._cuts.locate(
            rows, {name: F.when(self.is_busy, pos) for name, pos in positions.items()}
        )

    def _with_counted_lead_ins(
        self, rows: DataFrame, bounds: Sequence[Row], look_back: int
    ) -> list[Row]:
        """Return the bounds with exact cumulative row counts and a ``lead_in`` ``look_back`` rows before each."""
        located = self._located(rows.filter(self.is_busy & self._is_placed), [])
        latest_first = Window.partitionBy(*self._keys, _HOME).orderBy(
            F.desc(AT), F.desc(self._row_id)
        )
        start = F.when(
            F.row_number().over(latest_first) > look_back, self._entry
        ).otherwise(self._beginning(rows))
        slices = located.withColumn("_start", start).groupBy(
            to_range_bound(position(*self._keys)), _HOME
        )
        stats = {
            tuple(row[:2]): row[2:]
            for row in slices.agg(
                F.count("*"), to_range_bound(F.max("_start"))
            ).collect()
        }
        exact_bounds, row_count = [], 0
        for slice_id, bound in enumerate(bounds):
            size, lead_in = stats.get((bound.key, slice_id), (0, bound.cut))
            exact_bounds.append(
                Row(
                    **bound.asDict()
                    | {"rows": (row_count := row_count + size), "lead_in": lead_in}
                )
            )
        return exact_bounds

    def _beginning(self, rows: DataFrame) -> Column:
        """Return a sentinel position that sorts before all rows of a key."""
        null_id = F.lit(None).cast(rows.schema[self._row_id].dataType)
        return position(*self._keys, F.lit(None).cast("long"), F.lit(_LEAVES), null_id)

    def _events(self, sample: DataFrame, look_back: int) -> DataFrame:
        """Return the entry and expiry events of the sampled rows, which are the candidate slice boundaries.

        Each has its ``key``, its timestamp ``at``, the key's cumulative counts of sampled ``events`` and ``rows``, and
        a ``lead_in`` position at least ``look_back`` rows before it.
        """
        by_key = Window.partitionBy(*self._keys)
        key_start = self._beginning(sample)
        # The sample is a subset of the input, so a lag of n sampled rows covers at least n input rows.
        lead_in_start = F.coalesce(
            F.lag(self._entry, look_back).over(by_key.orderBy(AT, self._row_id)),
            key_start,
        )
        positions = F.array(self._entry, *self._exits.values())
        events = sample.withColumn("_back", lead_in_start).select(
            "*", F.posexplode(positions).alias("_event", POSITION)
        )

        is_entry = F.col("_event") == 0
        cumulative = by_key.orderBy(POSITION).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return events.select(
            POSITION,
            position(*self._keys).alias("key"),
            (
                F.col(AT) + F.get(array_literal([0, *self._exits], "long"), "_event")
            ).alias("at"),
            F.count("*").over(cumulative).alias("events"),
            F.count_if(is_entry).over(cumulative).alias("rows"),
            F.max(F.when(is_entry, F.col("_back")).otherwise(key_start))
            .over(cumulative)
            .alias("lead_in"),
        )


def _reaches(bounds: Sequence[Row], look_back: int) -> list[int]:
    """For the slice ending at each boundary, return the last slice whose lead-in starts in it or earlier."""
    last_slices = []
    for _, key_bounds in groupby(bounds, key=attrgetter("key")):
        offset, counts = len(last_slices), [bound.rows for bound in key_bounds]
        last_slices += [
            offset + bisect_right(counts, count + look_back) for count in counts
        ]
    return last_slices


def _expiry(span: int) -> str:
    return f"_expiry{span}"
