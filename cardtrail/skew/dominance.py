"""Two-dimensional dominance sums over groups of any size, computed without enumerating pairs.

A group that fits in one task is solved locally. A larger group is partitioned into a grid by rank. Any point dominated
by a probe is then in the same grid column, in the same grid row of an earlier column, or in a cell that is lower on both
axes. Each column and row fits in one task, and the cells form a much smaller problem that is solved recursively.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.frames import union_all
from cardtrail.skew.census import SkewStats
from cardtrail.skew.running import add_row_number
from cardtrail.storage.scratch import materialize
from cardtrail.storage.shipping import ship_library

PROBE = "probe"
POINTS_PER_TASK = 500_000


def dominance_sums(
    points: DataFrame,
    by: Sequence[str],
    x_cols: Sequence[str],
    y_cols: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """For each ``probe``, sum the ``weights`` of the points in its group that are smaller in both ``x_cols`` and ``y_cols``.

    Rows with a non-null ``probe`` are queries and must have zero weights; the rest are data points. All other columns
    must be non-null, and weights must be integers. A probe may return several partial sums, which the caller must add up.
    """
    points = materialize(points.select(*by, *x_cols, *y_cols, *weights, PROBE))
    count = points.count()
    large_groups = materialize(
        points.groupBy(*by).count().filter(F.col("count") > POINTS_PER_TASK).select(*by)
    )
    if large_groups.isEmpty():
        return _sum_small_groups(points, by, x_cols, y_cols, weights, count)

    # Safe to broadcast: there are at most count / POINTS_PER_TASK large groups.
    small_df, large_df = (
        points.join(F.broadcast(large_groups), list(by), how)
        for how in ("left_anti", "left_semi")
    )
    grid = materialize(large_df.withColumn("_tie", F.monotonically_increasing_id()))
    for name, order_by in {"_column": x_cols, "_row": y_cols}.items():
        ranked_df = add_row_number(
            grid, [*order_by, F.col(PROBE).isNull(), "_tie"], name, by, SkewStats(grid)
        )
        grid = materialize(
            ranked_df.withColumn(name, F.expr(f"{name} div {POINTS_PER_TASK}"))
        )

    cells = grid.groupBy(
        *by, F.col("_column").alias("_across"), F.col("_row").alias("_upward")
    )
    cell_sums = cells.agg(*(F.sum(name).alias(name) for name in weights))
    zero_weights = dict.fromkeys(weights, F.lit(0).cast("long"))
    cell_probes = cell_sums.withColumns(
        {PROBE: F.struct(*by, "_across", "_upward")} | zero_weights
    )
    dominated = dominance_sums(
        union_all([cell_sums, cell_probes]), by, ["_across"], ["_upward"], weights
    )
    dominated = dominated.select(f"{PROBE}.*", *weights).withColumnsRenamed(
        {"_across": "_column", "_upward": "_row"}
    )
    probes = grid.filter(F.col(PROBE).isNotNull()).select(*by, "_column", "_row", PROBE)
    return union_all(
        [
            _sum_small_groups(small_df, by, x_cols, y_cols, weights, count),
            _sum_small_groups(grid, [*by, "_column"], x_cols, y_cols, weights, count),
            _sum_small_groups(grid, [*by, "_row"], ["_column"], y_cols, weights, count),
            probes.join(materialize(dominated), [*by, "_column", "_row"]).select(
                PROBE, *weights
            ),
        ]
    )


def _sum_small_groups(
    points: DataFrame,
    by: Sequence[str],
    x_cols: Sequence[str],
    y_cols: Sequence[str],
    weights: Sequence[str],
    count: int,
) -> DataFrame:
    """Compute dominance sums for groups of bounded size, batching many groups into each hash bucket."""
    ship_library(spark := points.sparkSession)
    num_buckets = max(
        math.ceil(count / POINTS_PER_TASK),
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.append_column("_is_point", bucket[PROBE].is_null())
        bucket = bucket.sort_by(
            [(name, "ascending") for name in [*by, *x_cols, "_is_point"]]
        )
        # Sort groups in opposite directions on the two axes so that a probe never dominates a point of another group.
        sort_keys = [(name, "descending") for name in by] + [
            (name, "ascending") for name in [*y_cols, "_is_point"]
        ]
        values = np.column_stack([bucket[name].to_numpy() for name in weights])
        sums = _dominated_sums(
            pc.sort_indices(bucket, sort_keys).to_numpy().astype(np.int64), values
        )
        return pa.table({PROBE: bucket[PROBE]} | dict(zip(weights, sums.T))).filter(
            bucket[PROBE].is_valid()
        )

    bucketed_df = points.select(
        *by,
        *x_cols,
        *y_cols,
        *weights,
        PROBE,
        F.pmod(F.xxhash64(*by), F.lit(num_buckets)).alias("_lot"),
    )
    return bucketed_df.groupBy("_lot").applyInArrow(
        sum_bucket, points.select(PROBE, *weights).schema
    )


def _dominated_sums(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row of ``values``, sum the earlier rows that also precede it in ``order``.

    Rows are radix-partitioned on each bit of their index, and the upper half accumulates prefix sums of the lower half.
    """
    sums = np.zeros_like(values)
    indices = np.arange(len(order))
    for bit in reversed(range(len(order).bit_length())):
        is_upper = (order >> bit & 1).astype(bool)
        lower_values = values[order] * ~is_upper[:, None]
        prefix_sums = np.cumsum(lower_values, axis=0) - lower_values
        prefix_counts = np.cumsum(~is_upper) - ~is_upper
        block_starts = order >> bit + 1 << bit + 1
        sums[order[is_upper]] += (
            prefix_sums[is_upper] - prefix_sums[block_starts[is_upper]]
        )
        lower_counts = prefix_counts - prefix_counts[block_starts]
        order[
            np.where(
                is_upper, indices - lower_counts + 2**bit, block_starts + lower_counts
            )
        ] = order.copy()
    return sums
