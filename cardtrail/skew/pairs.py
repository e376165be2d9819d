"""Many-to-many skew joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_of, named
from cardtrail.functions.frames import union_all
from cardtrail.skew.census import SkewStats
from cardtrail.skew.joins import is_small, join_on_keys, salted_lookup_join
from cardtrail.storage.scratch import materialize


def skew_full_outer_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    large_id: str,
    small_id: str,
    stats: SkewStats,
) -> DataFrame:
    """Perform a null-safe full outer join on ``keys``, salting hot keys on both sides.

    ``large_id`` and ``small_id`` are the unique id columns of the two sides, which must share only the join keys. Each hot
    key's cross product is split into a grid of independently joined cells, and each row goes to one grid row or column.
    """
    return _skew_join(large_df, small_df, keys, large_id, small_id, stats, "full_outer")


def skew_inner_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    large_id: str,
    small_id: str,
    stats: SkewStats,
) -> DataFrame:
    """Perform a null-safe inner join, pruning ``large_df`` before the shuffle if ``small_df``'s key hashes can be broadcast."""
    hashes = small_df.select(
        F.xxhash64(
            *(F.col(key).cast(large_df.schema[key].dataType) for key in keys)
        ).alias("_hash")
    )
    if is_small(hashes):
        large_df = large_df.join(
            F.broadcast(hashes), F.xxhash64(*keys) == F.col("_hash"), "left_semi"
        )
    return _skew_join(large_df, small_df, keys, large_id, small_id, stats, "inner")


def _skew_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    large_id: str,
    small_id: str,
    stats: SkewStats,
    how: str,
) -> DataFrame:
    output_cols = list(dict.fromkeys([*large_df.columns, *small_df.columns]))
    join_keys = list(keys)
    salt_grid = _plan_salt_grid(large_df, small_df, keys, stats)
    if salt_grid is not None:
        large_df = _salt_and_replicate(
            large_df, salt_grid, keys, large_id, stats, own="_down", other="_across"
        )
        small_df = _salt_and_replicate(
            small_df, salt_grid, keys, small_id, stats, own="_across", other="_down"
        )
        join_keys += ["_down", "_across"]

    key_aliases = {key: f"_matched_{key}" for key in join_keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    joined_df = large_df.join(small_df.withColumnsRenamed(key_aliases), condition, how)
    if salt_grid is not None:
        # Rows are replicated only if their key is known to have matches, so unmatched replicas can be dropped.
        is_matched = F.col(large_id).isNotNull() & F.col(small_id).isNotNull()
        joined_df = joined_df.filter(
            is_matched | ~F.coalesce("_copied_down", "_copied_across")
        )
    return joined_df.withColumns(
        {key: F.coalesce(key, key_aliases[key]) for key in keys}
    ).select(*map(named, output_cols))


def _plan_salt_grid(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], stats: SkewStats
) -> DataFrame | None:
    """Compute the number of salts per side for each hot key, sampling ``large_df`` and counting ``small_df`` exactly."""
    fraction = stats.fraction()
    sides = [
        large_df.select(*keys, F.lit(True).alias("_sampled")).sample(fraction, seed=0),
        small_df.select(*keys, F.lit(False).alias("_sampled")),
    ]
    # Subtract one because a single sampled row says nothing about its key's row count.
    large_count = F.greatest((F.count_if("_sampled") - 1) / fraction, F.lit(1))
    small_count = F.greatest(F.count_if(~F.col("_sampled")), F.lit(1))
    key_counts = (
        union_all(sides)
        .groupBy(*keys)
        .agg(large_count.alias("_height"), small_count.alias("_width"))
    )
    large_count = F.col("_height")
    small_count = F.col("_width")
    # The sample can miss about 1 / fraction rows of a key, which matters when the join fan-out is high.
    num_pairs = (
        F.greatest(large_count, F.least(small_count, F.lit(1 / fraction))) * small_count
    )
    # Keep the grid cells as square as possible to minimize replication.
    num_cells = F.least(num_pairs / stats.slice_rows, F.lit(stats.max_slices))
    grid_rows = F.least(
        F.ceil(F.sqrt(num_cells * large_count / small_count)), F.ceil(num_cells)
    )
    grid_shape = grid_rows.alias("_bands_down"), F.ceil(num_cells / grid_rows).alias(
        "_bands_across"
    )
    salt_grid = materialize(
        key_counts.filter(num_pairs > stats.limit).select(*keys, *grid_shape)
    )
    return None if salt_grid.isEmpty() else salt_grid


def _salt_and_replicate(
    df: DataFrame,
    salt_grid: DataFrame,
    keys: Sequence[str],
    row_id: str,
    stats: SkewStats,
    own: str,
    other: str,
) -> DataFrame:
    """Assign each row one salt on its ``own`` axis and replicate it to every salt on the ``other`` axis."""

    def num_salts(axis: str) -> Column:
        return F.coalesce(f"_bands{axis}", F.lit(1))

    if is_small(salt_grid):
        joined_df = join_on_keys(df, F.broadcast(salt_grid), keys, "left")
    else:
        joined_df = salted_lookup_join(df, salt_grid, keys, row_id, census=stats)
    return joined_df.select(
        *map(named, df.columns),
        F.pmod(F.xxhash64(row_id), num_salts(own)).alias(own),
        F.explode(F.sequence(F.lit(0), num_salts(other) - 1)).alias(other),
        (num_salts(other) > 1).alias(f"_copied{other}"),
    )
