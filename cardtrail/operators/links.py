"""Compute each transaction's link distance to an earlier fraud through shared entities.

Edges are never materialized, because their number is quadratic for a high-volume merchant. Instead, time is bucketed
into periods as long as the link window. A row links to a *target* with the same key if it follows the first target in
its own period, or falls within the link window of the last target in the previous period. Two values per key and
period are therefore enough to represent all targets.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_not_null
from cardtrail.functions.frames import only, union_all
from cardtrail.functions.times import duration_micros, epoch_micros, period_index
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.joins import salted_lookup_join
from cardtrail.storage.scratch import materialize

_AT, _PERIOD = "_at", "_period"


def add_link_distance(
    rows: DataFrame,
    entities: Sequence[Sequence[str]],
    lookback: str = "2d",
    max_hops: int = 4,
    roles: Roles = Roles(),
) -> DataFrame:
    """Add ``hops``: the shortest path length to an earlier fraud, or null if there is none within ``max_hops``.

    A row links to every earlier row that shares one of the ``entities`` and is less than ``lookback`` older. The search
    is breadth-first: each hop compares only the unvisited rows with the rows reached by the previous hop.
    """
    lookback_micros = duration_micros(lookback)
    timestamped_df = rows.withColumn(_AT, epoch_micros(rows, roles.time))
    unvisited_df = timestamped_df.withColumns(
        {
            _PERIOD: period_index(F.col(_AT), lookback_micros),
            "hops": F.lit(None).cast("int"),
        }
    )
    skew_stats = SkewStats(unvisited_df)
    skew_stats.find_busy([*keys, _PERIOD] for keys in entities)

    is_linked = (F.col("_first") < F.struct(_AT, roles.row_id)) | (
        F.col("_last_before") > F.col(_AT) - lookback_micros
    )
    frontier_df = unvisited_df.filter(F.col(roles.label).cast("boolean"))
    visited_dfs = []
    entity_order = list(entities)
    with ExitStack() as cache_cleanup:
        for hop in range(1, max_hops + 1):
            hops = F.coalesce("hops", F.when(is_linked, hop))
            for keys in entity_order:
                bounds_df = _bounds(frontier_df, keys, roles)
                joined_df = salted_lookup_join(
                    unvisited_df,
                    bounds_df,
                    [*keys, _PERIOD],
                    roles.row_id,
                    census=skew_stats,
                    nulls_match=False,
                )
                unvisited_df = joined_df.withColumn("hops", hops).drop(
                    "_first", "_last_before"
                )
            if hop == max_hops:
                unvisited_df = materialize(unvisited_df)
                break
            # Unlike a stored table, a cache preserves partitioning, so the next hop starts with this hop's last entity.
            cached_df = unvisited_df.persist(StorageLevel.DISK_ONLY)
            frontier_df, unvisited_df = materialize(
                cached_df.filter("hops IS NOT NULL")
            ), cached_df.filter("hops IS NULL")
            cache_cleanup.close()
            cache_cleanup.callback(cached_df.unpersist)
            visited_dfs.append(frontier_df)
            entity_order.reverse()
    return only(union_all([*visited_dfs, unvisited_df]), [*rows.columns, "hops"])


def _bounds(targets_df: DataFrame, keys: Sequence[str], roles: Roles) -> DataFrame:
    """Return, per key and period, the ``_first`` target's time and id and the previous period's last target time."""
    is_current_period = F.col("_later") == 0
    return (
        targets_df.filter(all_not_null([*keys, _AT]))
        .withColumn("_later", F.explode(F.lit([0, 1])))
        .groupBy(*keys, (F.col(_PERIOD) + F.col("_later")).alias(_PERIOD))
        .agg(
            F.min(F.when(is_current_period, F.struct(_AT, roles.row_id))).alias(
                "_first"
            ),
            F.max(F.when(~is_current_period, F.col(_AT))).alias("_last_before"),
        )
    )
