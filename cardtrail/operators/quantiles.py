"""Exact quantiles for columns of any size, without sorting or shuffling their values.

Spark's ``percentile`` collects all distinct values of a column in one task. Here, the first scan builds a histogram
with logarithmic buckets, and each later scan subdivides only the buckets that contain a requested rank, until that rank
is the minimum or maximum of its bucket. Monetary amounts take two scans and a trillion distinct doubles about four,
shared across all columns and groups. Only bucket counts and bounds leave the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import array_literal, finite, named
from cardtrail.functions.frames import (
    limit_partitions,
    create_small_df,
    stack_columns,
    union_all,
)
from cardtrail.operators.cells import BucketRange, count_range_buckets

QUARTILES = (0.25, 0.5, 0.75)

# A series is one column within one group.
SeriesKey = tuple[int, str]

# A KLL sketch of this size has a normalized rank error below 0.02%, with 99% confidence.
SKETCH_SIZE = 16_384
_SKETCH_STEPS = 4_000

_BUCKETS_PER_DOUBLING = 32
_MAX_BUCKETS_PER_SCAN = 2_000_000
_MIN_PARTS, _MAX_PARTS = 16, 16_384

# Stacking many more columns than this generates a method that is too large for the JVM to compile.
_COLUMNS_PER_STACK = 16


class _Bucket(NamedTuple):
    """A histogram bucket covering the values ``low`` to ``high`` and the ranks ``first`` to ``last``."""

    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


class OrderStatistics:
    """Exact order statistics over the finite values of each column, grouped by the integer column ``by``.

    Without ``by``, all rows are in group 0. ``weight`` names a column of integer frequency weights.
    ``present`` and ``missing`` hold the counts of finite and of null or non-finite values in each non-empty series.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        by: str | None = None,
        weight: str | None = None,
    ):
        self._rows, self._columns = rows, list(columns)
        self._by_column = len(columns) > _COLUMNS_PER_STACK and not (by or weight)
        self._values = unpivot_series(rows, columns, by, weight)
        value = F.col("value")
        # No nonzero double is as small as 2 ** -1075, so the magnitude is positive and the sign keeps buckets ordered.
        magnitude = F.floor((F.log2(F.abs(value)) + 1_075) * _BUCKETS_PER_DOUBLING)
        bucket_id = (
            F.when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)
        )
        self.present: dict[SeriesKey, int] = {}
        self.missing: dict[SeriesKey, int] = {}
        self._coarse: dict[SeriesKey, pd.DataFrame] = {}
        if self._by_column:
            column_histograms = count_range_buckets(
                rows, self._columns, list(map(BucketRange, range(len(columns))))
            )
            histograms = [
                ((0, column), histogram)
                for column, histogram in column_histograms.items()
            ]
        else:
            histograms = _count_buckets(self._values, ["group", "column"], bucket_id)
        for (group, column), histogram in histograms:
            series = (int(group), self._columns[column])
            self._coarse[series] = histogram.dropna()
            self.present[series] = int(self._coarse[series]["weight"].sum())
            self.missing[series] = int(histogram["weight"].sum()) - self.present[series]

    def at(
        self, ranks: Mapping[SeriesKey, Iterable[int]]
    ) -> dict[SeriesKey, dict[int, float]]:
        """Return the values at the given zero-based ranks of each series."""
        resolved: dict[SeriesKey, dict[int, float]] = {series: {} for series in ranks}
        pending = [
            (s, rank, _find_bucket(self._coarse[s], 0, rank))
            for s, series_ranks in ranks.items()
            for rank in set(series_ranks)
        ]
        while pending:
            unresolved = defaultdict(list)
            for series, rank, bucket in pending:
                if (value := bucket.value_at(rank)) is None:
                    unresolved[series, bucket].append(rank)
                else:
                    resolved[series][rank] = value
            pending = [
                (series, rank, _find_bucket(histogram, bucket.first, rank))
                for (series, bucket), histogram in self._subdivide(
                    list(unresolved)
                ).items()
                for rank in unresolved[series, bucket]
            ]
        return resolved

    def quantiles(self, probabilities: Sequence[float]) -> dict[SeriesKey, list[float]]:
        """Return the interpolated quantiles of each series that has finite values."""
        sizes = {series: count for series, count in self.present.items() if count}
        values = self.at(
            {
                s: [r for p in probabilities for r in bounding_ranks(p, n)]
                for s, n in sizes.items()
            }
        )
        return {
            s: [interpolate(values[s].__getitem__, p, n) for p in probabilities]
            for s, n in sizes.items()
        }

    def _subdivide(
        self, buckets: Sequence[tuple[SeriesKey, _Bucket]]
    ) -> dict[tuple[SeriesKey, _Bucket], pd.DataFrame]:
        if not buckets:
            return {}
        num_splits = min(
            max(_MAX_BUCKETS_PER_SCAN // len(buckets), _MIN_PARTS), _MAX_PARTS
        )
        if self._by_column:
            bucket_ranges = [
                BucketRange(
                    self._columns.index(name), bucket.low, bucket.high, num_splits
                )
                for (_, name), bucket in buckets
            ]
            return {
                buckets[i]: histogram
                for i, histogram in count_range_buckets(
                    self._rows, self._columns, bucket_ranges
                ).items()
            }
        ranges_df = create_small_df(
            self._values.sparkSession,
            [
                (i, group, self._columns.index(name), b.low, b.high)
                for i, ((group, name), b) in enumerate(buckets)
            ],
            "range int, group int, column int, start double, end double",
        )
        value = F.col("value")
        start = F.col("start")
        end = F.col("end")
        # Safe to broadcast: there is at most one range per requested rank.
        in_range_df = self._values.join(
            F.broadcast(ranges_df), ["group", "column"]
        ).where(value.between(start, end))
        histograms = _count_buckets(
            in_range_df,
            ["range"],
            F.floor((value - start) / (end - start) * num_splits),
        )
        return {buckets[i]: histogram for (i,), histogram in histograms}


class ApproxOrderStatistics:
    """Approximate ``OrderStatistics``, computed in one scan with a KLL sketch."""

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        by: str | None = None,
        weight: str | None = None,
    ):
        values_df = unpivot_series(limit_partitions(rows), columns, by, weight)
        if weight:
            values_df = values_df.withColumn(
                "copy", F.explode(F.sequence(F.lit(1), "weight"))
            )
        probabilities = array_literal(
            step / _SKETCH_STEPS for step in range(_SKETCH_STEPS + 1)
        )
        estimates = F.kll_sketch_get_quantile_double(
            F.kll_sketch_agg_double("value", SKETCH_SIZE), probabilities
        )
        sketches_df = values_df.groupBy("group", "column").agg(
            F.count("*"),
            F.count("value"),
            F.when(F.count("value") > 0, estimates).alias("steps"),
        )
        self.present: dict[SeriesKey, int] = {}
        self.missing: dict[SeriesKey, int] = {}
        self._steps: dict[SeriesKey, list[float]] = {}
        for group, column, row_count, value_count, quantiles in sketches_df.collect():
            series = (group, columns[column])
            self.present[series], self.missing[series], self._steps[series] = (
                value_count,
                row_count - value_count,
                quantiles,
            )

    def at(
        self, ranks: Mapping[SeriesKey, Iterable[int]]
    ) -> dict[SeriesKey, dict[int, float]]:
        """Return the approximate values at the given zero-based ranks of each series."""
        return {
            s: {
                rank: self._steps[s][
                    round((rank + 0.5) / self.present[s] * _SKETCH_STEPS)
                ]
                for rank in series_ranks
            }
            for s, series_ranks in ranks.items()
        }


def bounding_ranks(probability: float, count: int) -> tuple[int, int]:
    """Return the two ranks between which a quantile of ``count`` values is interpolated."""
    position = probability * (count - 1)
    return math.floor(position), math.ceil(position)


def interpolate(
    value_at: Callable[[int], float], probability: float, count: int
) -> float:
    """Linearly interpolate the quantile at zero-based position ``probability * (count - 1)``."""
    lower_rank, upper_rank = bounding_ranks(probability, count)
    low = value_at(lower_rank)
    high = value_at(upper_rank)
    weight = probability * (count - 1) - lower_rank
    return low if low == high else low * (1 - weight) + high * weight


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, list[float]]:
    """Return the interpolated quantiles of each column's finite values, omitting columns that have none."""
    return {
        name: values
        for (_, name), values in OrderStatistics(rows, columns)
        .quantiles(probabilities)
        .items()
    }


def unpivot_series(
    rows: DataFrame, columns: Sequence[str], by: str | None, weight: str | None
) -> DataFrame:
    """Unpivot to long format: ``group``, ``weight``, ``column`` index and ``value``, which is null unless finite."""
    id_columns = (
        (F.col(by) if by else F.lit(0)).cast("int").alias("group"),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    )
    unpivoted_df = union_all(
        rows.select(
            *id_columns,
            stack_columns(
                {i: named(name).cast("double") for i, name in batch}, "column", "value"
            ),
        )
        for batch in batched(enumerate(columns), _COLUMNS_PER_STACK)
    )
    return unpivoted_df.withColumn("value", finite("value")).where(F.col("weight") > 0)


def _count_buckets(
    values_df: DataFrame, by: list[str], bucket_id: Column
) -> Iterable[tuple[tuple, pd.DataFrame]]:
    """Return a histogram for each ``by`` group: the total weight and bounds of each bucket, in ascending order."""
    buckets_df = values_df.groupBy(*by, bucket_id.alias("cell")).agg(
        F.sum("weight").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return buckets_df.toArrow().to_pandas().sort_values("cell").groupby(by)


def _find_bucket(histogram: pd.DataFrame, first_rank: int, rank: int) -> _Bucket:
    """Return the bucket that contains ``rank``, in a histogram whose ranks start at ``first_rank``."""
    weights = histogram["weight"].to_numpy()
    end_ranks = first_rank + np.cumsum(weights)
    i = int(np.searchsorted(end_ranks, rank, side="right"))
    return _Bucket(
        float(histogram["low"].iat[i]),
        float(histogram["high"].iat[i]),
        int(end_ranks[i] - weights[i]),
        int(end_ranks[i]) - 1,
    )
