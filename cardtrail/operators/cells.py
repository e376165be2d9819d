"""Columnar bucket counts for many columns using Arrow. Native Spark would first unpivot to one row per value."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import named
from cardtrail.storage.shipping import ship_library

_BATCHES_PER_SORT = 10
_BUCKET_SCHEMA = "range long, cell long, weight long, low double, high double"

# Dropping these low bits leaves a double's exponent and five mantissa bits, giving 32 buckets per power of two.
_FINE_BITS = 47


class BucketRange(NamedTuple):
    """Buckets for ``column``: logarithmic over all values, or ``parts`` of equal width from ``start`` to ``end``."""

    column: int
    start: float = -np.inf
    end: float = np.inf
    parts: int | None = None

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each value. The mapping is monotonically non-decreasing."""
        if self.parts:
            return np.floor(
                (values - self.start) / (self.end - self.start) * self.parts
            ).astype(np.int64)
        return np.sign(values).astype(np.int64) * (
            (np.abs(values).view(np.int64) >> _FINE_BITS) + 1
        )


def count_range_buckets(
    df: DataFrame, columns: Sequence[str], ranges: Sequence[BucketRange]
) -> dict[int, pd.DataFrame]:
    """Return each bucket's ``weight``, ``low`` and ``high`` in ascending bucket order, keyed by range index.

    A full-column range has an extra null bucket whose weight is the count of null and non-finite values.
    """
    ship_library(df.sparkSession)
    col_indices = sorted({bucket_range.column for bucket_range in ranges})
    doubles_df = df.select(
        *(named(columns[i]).cast("double").alias(f"x{i}") for i in col_indices)
    )
    grouped_counts = doubles_df.mapInArrow(
        partial(_count_partition_buckets, ranges=ranges), _BUCKET_SCHEMA
    ).groupBy("range", "cell")
    buckets_df = grouped_counts.agg(
        F.sum("weight").alias("weight"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return dict(
        list(buckets_df.toArrow().to_pandas().sort_values("cell").groupby("range"))
    )


def _count_partition_buckets(
    batches: Iterable[pa.RecordBatch], ranges: Sequence[BucketRange]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_SORT):
        if counts := list(_count_buckets(pa.Table.from_batches(batch_group), ranges)):
            yield from pa.concat_tables(
                counts, promote_options="default"
            ).combine_chunks().to_batches()


def _count_buckets(
    table: pa.Table, ranges: Sequence[BucketRange]
) -> Iterator[pa.Table]:
    @cache
    def get_sorted_finite_values(col_index: int) -> np.ndarray:
        values = table[f"x{col_index}"].to_numpy()
        return np.sort(values[np.isfinite(values)]) + 0.0

    for range_index, bucket_range in enumerate(ranges):
        values = get_sorted_finite_values(bucket_range.column)
        values = values[
            np.searchsorted(values, bucket_range.start) : np.searchsorted(
                values, bucket_range.end, side="right"
            )
        ]
        bucket_ids, offsets, counts = np.unique(
            bucket_range.cells(values), return_index=True, return_counts=True
        )
        bounds = {"low": values[offsets], "high": values[offsets + counts - 1]}
        yield pa.table(
            {
                "range": np.full(len(bucket_ids), range_index),
                "cell": bucket_ids,
                "weight": counts,
                **bounds,
            }
        )
        if not bucket_range.parts:
            yield pa.table(
                {"range": [range_index], "weight": [len(table) - len(values)]}
            )
