"""Partitioning of hot keys into overlapping time ranges, each with copies of the lookback rows it needs.

All window layers then need only one shuffle and one scan. This is efficient when windows are short relative to a key's
full history. For long windows, or when rows arrive in a single burst, ``HotKeySlices`` is used instead.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_not_null, named
from cardtrail.functions.frames import create_small_df
from cardtrail.functions.times import epoch_micros
from cardtrail.skew.census import SkewStats
from cardtrail.skew.running_sums import EntityWindows, reach
from cardtrail.skew.slices import AT, SLICE

IS_COPY = "_is_copy"

# A range owns the rows in [_start, _end) and receives copies of the lookback rows in [_lead, _start).
_RANGE_SCHEMA = "_key long, _lead long, _start long, _end long"
_EARLIEST, _LATEST = -(2**63), 2**63 - 1

_OWN_ROWS_PER_COPY = 4


def plan_time_ranges(
    stats: SkewStats, time_col: str, entity: EntityWindows, max_delay: int = 0
) -> DataFrame | None:
    """Return the time ranges for the entity's hot keys, or None if any range would exceed the hot key threshold.

    The ranges remain valid if ``time_col`` is first shifted later by up to ``max_delay`` microseconds per row.
    """
    df = stats.rows
    keys = entity.keys
    fraction = stats.fraction()
    hot_df = df.where(stats.is_busy(keys) & all_not_null([*keys, time_col]))
    sample = hot_df.select(
        F.xxhash64(*keys).alias("key"), epoch_micros(df, time_col).alias("at")
    ).sample(fraction, seed=0)
    min_samples = round(fraction * stats.slice_rows)
    max_samples = round(fraction * stats.limit)
    ranges = []
    for key, key_sample in sample.toArrow().to_pandas().groupby("key"):
        timestamps = sorted(key_sample["at"].tolist())
        start = _EARLIEST
        while start < _LATEST:
            lookback_start = _lead(timestamps, start, entity, max_delay)
            start_index = bisect_left(timestamps, start)
            num_copies = start_index - bisect_left(timestamps, lookback_start)
            end_index = start_index + max(
                min_samples, min(_OWN_ROWS_PER_COPY * num_copies, max_samples // 2), 1
            )
            end = (
                timestamps[end_index - 1] + 1
                if end_index < len(timestamps)
                else _LATEST
            )
            if num_copies + bisect_left(timestamps, end) - start_index > max_samples:
                return None
            ranges.append((int(key), lookback_start, start, end))
            start = end
    return create_small_df(df.sparkSession, ranges, _RANGE_SCHEMA)


def replicate_to_ranges(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Replicate each row to every range that needs it. ``SLICE`` identifies the range and ``IS_COPY`` flags lookback rows."""
    timestamp = F.col(AT)
    has_key_and_time = all_not_null([*keys, AT])
    in_range = (
        has_key_and_time
        & (F.xxhash64(*keys) == F.col("_key"))
        & (timestamp >= F.col("_lead"))
        & (timestamp < F.col("_end"))
    )
    # Rows with a null key or timestamp belong to no window, so they can go to any slice.
    slice_id = F.when(has_key_and_time, F.col("_start")).otherwise(
        F.xxhash64(named(row_id))
    )
    # Safe to broadcast: SkewStats bounds the number of ranges.
    joined_df = df.join(F.broadcast(ranges), in_range, "left")
    is_copy = (timestamp < F.col("_start")).eqNullSafe(True)
    return joined_df.withColumns({SLICE: slice_id, IS_COPY: is_copy}).drop(
        *ranges.columns
    )


def _lead(
    timestamps: Sequence[int], start: int, entity: EntityWindows, max_delay: int
) -> int:
    """Return a lower time bound on the lookback needed by rows from ``start`` on, given the key's sampled ``timestamps``."""
    for lookback_rows, duration in map(reach, reversed(entity.layers)):
        # The sample is a subset of the data, so going back n sampled rows goes back at least n actual rows.
        index = bisect_left(timestamps, start - max_delay) - lookback_rows
        if index < 0 or start == _EARLIEST:
            return _EARLIEST
        start = (
            min(start - duration, timestamps[index])
            if lookback_rows
            else start - duration
        )
    return start
