"""Weighted oversampling of accounts, or other entities, with fraud.

Rows are sampled with replacement, and the sample size equals the input row count. A row's probability is proportional
to its entity's fraud rate, so rows whose entity is null or has no fraud are never sampled. The sample depends on the
seed and the data, but not on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.frames import only, stack_columns, union_all
from cardtrail.operators.folds import COPIES, fold_sample_weight
from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.joins import salted_lookup_join
from cardtrail.skew.running import running_totals
from cardtrail.storage.scratch import materialize

_URN = "_urn"

# Probabilities are scaled to integer weights (tickets) so that sums do not depend on the order of addition. A pool's
# total weight is capped at about this value to keep the modulo bias of a 64-bit hash negligible.
_MAX_TICKETS = 2**52
_ROWS_PER_LOT = 4
_MAX_LOTS_PER_PIECE = 100_000


class NoPositiveWeightsError(ValueError):
    """Raised when no row can be sampled because no entity has any fraud."""


def target_rates(
    rows: DataFrame, entity: str, group_cols: Sequence[str] = (), roles: Roles = Roles()
) -> DataFrame:
    """Return transaction, labelled and fraud counts per non-null entity, and the fraud rate over its labelled rows."""
    return (
        rows.filter(F.col(entity).isNotNull())
        .groupBy(*group_cols, entity)
        .agg(
            F.count("*").alias("txn_count"),
            F.count(roles.label).alias("labelled_count"),
            F.count_if(F.col(roles.label).cast("boolean")).alias("fraud_count"),
        )
        .withColumn("fraud_rate", F.try_divide("fraud_count", "labelled_count"))
    )


def add_sampling_weights(
    rows: DataFrame, entity: str, roles: Roles = Roles()
) -> DataFrame:
    """Add ``weight`` (the entity's fraud rate) and ``draw_chance`` (null for all rows if the input has no fraud)."""
    rates_df = materialize(target_rates(rows, entity, roles=roles))
    (total_weight,) = rates_df.agg(
        F.sum(F.col("txn_count") * F.col("fraud_rate"))
    ).first()
    weighted_df = salted_lookup_join(
        rows,
        rates_df.select(entity, F.col("fraud_rate").alias("weight")),
        [entity],
        roles.row_id,
    )
    return weighted_df.withColumn(
        "draw_chance",
        F.try_divide(F.coalesce("weight", F.lit(0.0)), F.lit(total_weight or 0.0)),
    )


def resample(
    rows: DataFrame, entity: str, seed: int = 0, roles: Roles = Roles()
) -> DataFrame:
    """Return one row per draw, with a zero-based ``draw_no`` and all columns of the sampled row."""
    sampler = _WeightedSampler(rows, [F.lit(True)], entity, roles)
    if not sampler.urns:
        raise NoPositiveWeightsError(f"no {entity} has a fraud, so no row can be drawn")
    return only(sampler.draw(seed, rows.columns), ["draw_no", *rows.columns])


def oversample_training(
    samples_df: DataFrame,
    entity: str,
    num_folds: int,
    seed: int = 0,
    strict: bool = True,
    roles: Roles = Roles(),
) -> DataFrame:
    """Overwrite ``copies`` with the number of times each training row is sampled in each fold.

    Each fold is sampled from its own training rows, using fraud rates computed on those rows. A fold with no positive
    weights raises ``NoPositiveWeightsError`` if ``strict`` and is otherwise left unchanged.
    """
    fold_weights = [fold_sample_weight(fold) for fold in range(num_folds)]
    sampler = _WeightedSampler(
        samples_df, [weight.isNotNull() for weight in fold_weights], entity, roles
    )
    if strict and (
        zero_weight_folds := [
            fold for fold in range(num_folds) if fold not in sampler.urns
        ]
    ):
        raise NoPositiveWeightsError(
            f"no {entity} has a fraud in the training rows of the folds {zero_weight_folds}"
        )
    if not sampler.urns:
        return samples_df

    counts_per_fold = F.array(
        *(F.count_if(F.col(_URN) == fold) for fold in range(num_folds))
    )
    draw_counts_df = (
        sampler.draw(seed, [roles.row_id])
        .groupBy(roles.row_id)
        .agg(counts_per_fold.alias("_hits"))
    )
    for fold in sampler.urns:
        fold_weights[fold] = F.when(
            fold_weights[fold].isNotNull(), F.coalesce(F.get("_hits", fold), F.lit(0))
        )
    return (
        samples_df.join(draw_counts_df, roles.row_id, "left")
        .withColumn(COPIES, F.array(*fold_weights))
        .drop("_hits")
    )


class _SamplingPool(NamedTuple):
    """A pool's sample size and weight scale, which is the integer weight of a row whose entity has a fraud rate of 1."""

    draws: int
    most_tickets: int


class _WeightedSampler:
    """Weighted sampler over several pools at once. ``members`` holds one membership predicate per pool.

    Rows in a pool are assigned consecutive ranges of cumulative integer weight, and each draw hashes to a position in
    one of them. The total weight is split into equal-width buckets (``_lot``), so an equi-join on the bucket narrows
    each draw to a few candidate rows. ``urns`` holds the pools with a positive total weight.
    """

    def __init__(
        self, rows: DataFrame, members: Sequence[Column], entity: str, roles: Roles
    ):
        self._rows = rows
        self._members = members
        self._entity = entity
        self._row_id = roles.row_id
        # Rows with a null entity are never sampled, but they count towards the sample size.
        label = F.when(F.col(entity).isNotNull(), F.col(roles.label).cast("int"))
        self._entities = materialize(
            rows.groupBy(entity).agg(
                F.count("*").alias("_rows"),
                *(
                    F.count_if(in_pool).alias(f"_size{pool}")
                    for pool, in_pool in enumerate(members)
                ),
                *(
                    F.avg(F.when(in_pool, label)).alias(f"_rate{pool}")
                    for pool, in_pool in enumerate(members)
                ),
            )
        )
        # Round up to integers before summing so that the weight scale is deterministic too.
        sum_exprs = (
            F.expr(f"array(sum(_size{pool}), sum(ceil(_size{pool} * _rate{pool})))")
            for pool in range(len(members))
        )
        row_count, max_entity_rows, *pool_stats = self._entities.agg(
            F.sum("_rows"), F.max("_rows"), *sum_exprs
        ).first()
        self._census = SkewStats(rows, row_count or 0).note_largest(
            [entity], max_entity_rows or 0
        )
        self.urns = {
            pool: _SamplingPool(size, _MAX_TICKETS // weight)
            for pool, (size, weight) in enumerate(pool_stats)
            if weight
        }

    def draw(self, seed: int, columns: Sequence[str]) -> DataFrame:
        """Return the sampled row's ``columns`` for each pool and ``draw_no``. ``columns`` must include the row id."""
        entity_weights_df = self._holders()
        totals = (F.expr(f"sum(_size{pool} * _tickets{pool})") for pool in self.urns)
        eligible_count, *totals = entity_weights_df.agg(F.sum("_rows"), *totals).first()
        pool_weights = dict(zip(self.urns, totals))
        # When a few rows receive all the draws, using more buckets than rows prevents a skewed join.
        num_buckets = max(eligible_count // _ROWS_PER_LOT, self._census.max_slices)
        bucket_sizes = {
            pool: math.ceil(weight / num_buckets)
            for pool, weight in pool_weights.items()
        }

        def generate_draws(pool: int) -> DataFrame:
            position = F.pmod(
                F.xxhash64(F.lit(seed), F.lit(pool), "draw_no"),
                F.lit(pool_weights[pool]),
            )
            bucket = F.call_function("div", position, F.lit(bucket_sizes[pool]))
            draw_ids_df = self._rows.sparkSession.range(self.urns[pool].draws).toDF(
                "draw_no"
            )
            return draw_ids_df.withColumns(
                {_URN: F.lit(pool), "_ticket": position, "_lot": bucket}
            )

        ranges = self._in_every_lot(
            self._ranges(entity_weights_df, eligible_count, columns), bucket_sizes
        )
        draws_df = union_all(map(generate_draws, self.urns))
        return draws_df.join(ranges, [_URN, "_lot"]).filter(
            "_ticket BETWEEN _range.first AND _range.last"
        )

    def _holders(self) -> DataFrame:
        """Return the entities eligible for sampling, with their per-row integer weight in each pool."""
        weight_exprs = {
            f"_tickets{pool}": F.expr(
                f"if(_rate{pool} > 0, greatest(floor(_rate{pool} * {scale}), 1), 0)"
            )
            for pool, (_, scale) in self.urns.items()
        }
        return self._entities.withColumns(weight_exprs).filter(
            F.greatest(F.lit(0), *weight_exprs) > 0
        )

    def _ranges(
        self, entity_weights_df: DataFrame, eligible_count: int, columns: Sequence[str]
    ) -> DataFrame:
        """Return the ``eligible_count`` rows of the given entities, with their weight and cumulative weight per pool."""
        weight_cols = {pool: f"_tickets{pool}" for pool in self.urns}
        row_weights = {
            name: F.when(self._members[pool], F.col(name)).otherwise(0)
            for pool, name in weight_cols.items()
        }
        entity_weights_df = entity_weights_df.select(self._entity, *row_weights)
        df = salted_lookup_join(
            self._rows,
            entity_weights_df,
            [self._entity],
            self._row_id,
            "inner",
            self._census,
        )
        df = materialize(
            only(df.withColumns(row_weights), [*columns, *row_weights]), eligible_count
        )
        # Order by hash so that long runs of low-weight rows do not end up in the same bucket.
        sort_keys = [F.xxhash64(self._row_id), self._row_id]
        cumsum_inputs = {
            f"_end{pool}": F.col(name) for pool, name in weight_cols.items()
        }
        return running_totals(
            df, sort_keys, cumsum_inputs, census=SkewStats(df, eligible_count)
        )

    def _in_every_lot(
        self, ranges: DataFrame, bucket_sizes: dict[int, int]
    ) -> DataFrame:
        """Explode to one row per pool and bucket that ``_range`` overlaps. Very wide ranges are split across tasks."""
        range_exprs = {
            pool: F.expr(
                f"named_struct('first', _end{pool} - _tickets{pool}, 'last', _end{pool} - 1, 'lot', {size}L)"
            )
            for pool, size in bucket_sizes.items()
        }
        df = ranges.select("*", stack_columns(range_exprs, _URN, "_range")).filter(
            "_range.first <= _range.last"
        )
        first_bucket = F.expr("_range.first div _range.lot")
        last_bucket = F.expr("_range.last div _range.lot")
        if any(
            self.urns[pool].most_tickets // size > _MAX_LOTS_PER_PIECE
            for pool, size in bucket_sizes.items()
        ):
            chunk_starts = F.sequence(
                first_bucket, last_bucket, F.lit(_MAX_LOTS_PER_PIECE)
            )
            df = df.withColumn("_piece", F.explode(chunk_starts)).repartition("_piece")
            first_bucket = F.col("_piece")
            last_bucket = F.least(
                F.col("_piece") + _MAX_LOTS_PER_PIECE - 1, last_bucket
            )
        return df.withColumn("_lot", F.explode(F.sequence(first_bucket, last_bucket)))
