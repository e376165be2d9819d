"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    Each input edge must point from a ``node`` to a smaller ``root``. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until the graph is a star forest. The number of steps is polylogarithmic in the graph size.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points)"
    )
    violation_flags = endpoints.groupBy("vertex").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("spoilt")
    )
    return violation_flags.filter("spoilt").isEmpty()


def _find_min_roots(edges: DataFrame) -> DataFrame:
    """Materialize each node's minimum root, since Spark cannot split a skewed join fed directly by an aggregation."""
    return materialize(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    roots = _find_min_roots(edges).withColumnRenamed("node", "root")
    return materialize(
        edges.join(roots, "root", "left").select(
            "node", F.coalesce("smallest", "root").alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_find_min_roots(edges), "node")
    return materialize(
        joined.select(
            new_node.alias("node"), F.col("smallest").alias("root")
        ).distinct()
    )
