"""Null-safe joins, with salting to distribute hot keys across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from cardtrail.functions.columns import all_of, named, total
from cardtrail.skew.census import SkewStats

MAX_BROADCAST_BYTES = 32 * 2**20

_SALT = "_salt"


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough. The size check scans it, so it should be cheap to read."""
    return F.broadcast(rows) if is_small(rows) else rows


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is at most ``MAX_BROADCAST_BYTES``. Assumes no nested columns."""
    return rows.agg(_estimate_bytes(rows)).first()[0] <= MAX_BROADCAST_BYTES


def join_on_keys(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = True,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join on ``keys``. The join keys appear once in the output.

    Set ``nulls_match`` to False if ``other`` has no null keys, so that the join can reuse an existing partitioning.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in key_aliases.items()]
    condition = all_of(
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large stored table to the rows whose ``keys`` appear in ``keys_df``. The keys must be non-null.

    A range filter on the first key is pushed down to the scan for data skipping. If ``keys_df`` is small, it is
    broadcast to avoid shuffling the table.
    """
    keys_df = keys_df.select(*keys)
    min_key, max_key, size_bytes = keys_df.agg(
        F.min(keys[0]), F.max(keys[0]), _estimate_bytes(keys_df)
    ).first()
    keys_df = (
        F.broadcast(keys_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else keys_df.distinct()
    )
    return rows.filter(F.col(keys[0]).between(min_key, max_key)).join(
        keys_df, list(keys), "left_semi"
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    census: SkewStats | None = None,
    nulls_match: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has at most one row per key, with the semantics of ``join_on_keys``.

    Rows with a hot key are salted by the hash of ``spread_by``, usually the row id. Only the lookup rows for hot keys
    are replicated to every salt value. Spark can still broadcast the lookup table automatically if it is small.
    """
    census = census or SkewStats(rows)
    hot_keys = census.busy(keys)
    if not hot_keys:
        return join_on_keys(rows, lookup, keys, how, nulls_match)
    num_salts = (
        F.when(
            census.is_busy(keys), math.ceil(max(hot_keys.values()) / census.slice_rows)
        )
        .otherwise(1)
        .cast("long")
    )
    salted_df = rows.withColumn(_SALT, F.pmod(F.xxhash64(spread_by), num_salts))
    # Align the join key types, since equal values of different types hash differently.
    cast_lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated_lookup = cast_lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on_keys(
        salted_df, replicated_lookup, [*keys, _SALT], how, nulls_match
    ).drop(_SALT)


def _estimate_bytes(rows: DataFrame) -> Column:
    varlen_cols = (
        named(field.name)
        for field in rows.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    )
    return sum(
        (total(F.octet_length(col)) for col in varlen_cols),
        F.count("*") * 8 * (len(rows.columns) + 1),
    )
