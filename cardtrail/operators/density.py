"""Gaussian kernel density estimates (KDE), returned as DataFrames.

Each curve is evaluated on an evenly spaced grid from the minimum to the maximum value. The bandwidth follows Scott's
rule: the sample standard deviation times n ** (-1/5). Groups with fewer than two distinct values produce no curve.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import array_literal, cap_value, finite
from cardtrail.functions.frames import create_small_df, stack_columns
from cardtrail.operators.histogram import DEFAULT_BINS
from cardtrail.schema import Roles

DEFAULT_POINTS = 200

# Beyond this many bandwidths the kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39

# At this resolution, replacing values with their bucket mean changes a curve by less than 0.1% of its peak.
_BUCKETS_PER_BANDWIDTH = 64


def density_curve(
    df: DataFrame,
    column: str,
    cap: float | None = None,
    num_points: int = DEFAULT_POINTS,
    bins: int = DEFAULT_BINS,
    exact: bool = True,
) -> DataFrame:
    """Estimate the ``density`` of a column's capped values at each ``x``, plus ``scaled_count`` for histogram overlays."""
    values_df = df.select(
        F.lit(0).alias("curve"), cap_value(finite(column), cap).alias("value")
    )
    scaled_count = F.col("density") * F.col("n") * F.col("range") / bins
    return _compute_curves(values_df, 1, num_points, exact).select(
        "point", "x", "density", scaled_count.alias("scaled_count")
    )


def density_curves_by_label(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = DEFAULT_POINTS,
    exact: bool = False,
    roles: Roles = Roles(),
) -> DataFrame:
    """Estimate one curve per column and label. Unless ``exact``, the post-scan cost does not grow with table size."""
    unpivot_expr = stack_columns(
        {index: finite(name) for index, name in enumerate(columns)}, "place", "value"
    )
    labelled_df = df.filter(F.col(roles.label).isNotNull()).select(
        F.col(roles.label).cast("int").alias("fraud"), unpivot_expr
    )
    values_df = labelled_df.select(
        (2 * F.col("place") + F.col("fraud")).alias("curve"), "value"
    )
    return _compute_curves(values_df, 2 * len(columns), num_points, exact).select(
        F.get(array_literal(columns, "string"), F.shiftright("curve", 1)).alias(
            "feature"
        ),
        (F.col("curve") % 2 == 1).alias(roles.label),
        "point",
        "x",
        "bandwidth",
        "density",
    )


def _compute_curves(
    values_df: DataFrame, num_curves: int, num_points: int, exact: bool
) -> DataFrame:
    """Compute a KDE per curve ID, pre-aggregating equal or nearby values so that they share kernel evaluations."""
    if num_points < 2:
        raise ValueError("a curve needs at least two points")
    value, point = F.col("value"), F.col("point")
    values_df = values_df.filter(value.isNotNull())
    stats_df = values_df.groupBy("curve").agg(
        F.count("*").alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (F.stddev_samp(value) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
    )
    stats_by_curve = {row.curve: row for row in stats_df.filter("high > low").collect()}
    n, low, high, bandwidth = (
        F.get(
            array_literal(
                stats_by_curve[curve][name] if curve in stats_by_curve else None
                for curve in range(num_curves)
            ),
            "curve",
        )
        for name in ("n", "low", "high", "bandwidth")
    )

    if exact:
        counts_df = values_df.groupBy("curve", "value").count()
    else:
        bucket = F.floor((value - low) / bandwidth * _BUCKETS_PER_BANDWIDTH)
        counts_df = values_df.groupBy("curve", bucket).agg(
            F.avg(value).alias("value"), F.count("*").alias("count")
        )

    def get_nearest_grid_index(position: Column) -> Column:
        unclamped_index = F.round((position - low) / (high - low) * (num_points - 1))
        return F.greatest(
            F.least(unclamped_index, F.lit(num_points - 1)), F.lit(0)
        ).cast("int")

    x = low + point * (high - low) / (num_points - 1)
    distance = (x - value) / bandwidth
    support_points = F.sequence(
        *(
            get_nearest_grid_index(value + sign * _KERNEL_CUTOFF * bandwidth)
            for sign in (-1, 1)
        )
    )
    kernels_df = counts_df.withColumn(
        "point", F.explode(F.when(n.isNotNull(), support_points))
    ).select(
        "curve",
        "point",
        (F.col("count") * F.exp(-distance * distance / 2)).alias("mass"),
    )
    zero_grid = [
        (curve, index, 0.0) for curve in stats_by_curve for index in range(num_points)
    ]
    sums_df = (
        kernels_df.unionByName(
            create_small_df(
                values_df.sparkSession, zero_grid, "curve int, point int, mass double"
            )
        )
        .groupBy("curve", "point")
        .agg(F.sum("mass").alias("mass"))
    )
    density = F.col("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    return sums_df.withColumns(
        {
            "x": x,
            "n": n,
            "range": high - low,
            "bandwidth": bandwidth,
            "density": density,
        }
    )
