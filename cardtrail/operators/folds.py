"""Grouped train/test folds that keep all rows of an entity, such as a customer, in the same split.

A row can belong to many folds, but a *samples* DataFrame stores it once, with two extra columns:

* ``tested_in``: the fold whose test set contains the row, or null;
* ``copies``: the row's training frequency weight per fold, or null where it is not in that fold's training set.

Oversampling and model search accept this schema, so they also work with custom folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.schema import Roles
from cardtrail.skew.census import SkewStats
from cardtrail.skew.joins import salted_lookup_join
from cardtrail.skew.running import add_row_number, nulls_last
from cardtrail.storage.scratch import materialize

TESTED_IN, COPIES = "tested_in", "copies"
FOLD, ROLE = "fold", "role"
TRAIN, TEST = "train", "test"

_BLOCK_COLUMN = "_block"


def has_fold_role(role: str) -> Column:
    """Return a predicate for rows with the given role (train or test) in their fold."""
    return F.col(ROLE) == role


def fold_sample_weight(fold: int) -> Column:
    """Return a sample's training weight in the given fold."""
    return F.get(COPIES, fold)


def is_in_any_fold() -> Column:
    """Return a predicate for samples that any fold trains or tests on. After oversampling, most are unused."""
    return F.col(TESTED_IN).isNotNull() | F.coalesce(
        F.array_max(COPIES) > 0, F.lit(False)
    )


def explode_folds(samples_df: DataFrame) -> DataFrame:
    """Explode each sample to one row per fold it belongs to, with ``fold``, ``role`` and ``copies`` (1 for test rows)."""
    role = F.when(F.col(FOLD) == F.col(TESTED_IN), TEST).when(
        F.col("_copies").isNotNull(), TRAIN
    )
    return (
        samples_df.select("*", F.posexplode(COPIES).alias(FOLD, "_copies"))
        .withColumns({ROLE: role, COPIES: F.coalesce("_copies", F.lit(1))})
        .filter(F.col(ROLE).isNotNull())
        .drop("_copies", TESTED_IN)
    )


class ExpandingFolds:
    """Expanding-window folds over the U non-null entities, ranked by first transaction time and then by ID.

    With s = U // (count + 1), the last ``count * s`` entities form ``count`` consecutive test sets. Each fold trains on
    every entity ranked before its test set. If ``seed`` is set, the ranking is random instead. Train and test entities
    are disjoint, but their transactions may overlap in time.

    The methods accept the original rows or a subset of them, with any columns. With ``reuse`` they materialize the
    join, so the result is cheap to read repeatedly.
    """

    def __init__(
        self,
        rows: DataFrame,
        entity: str,
        count: int = 3,
        seed: int | None = None,
        roles: Roles = Roles(),
    ):
        if count < 1:
            raise ValueError("there must be at least one fold")
        self.entity = entity
        self.count = count
        self._row_id = roles.row_id

        entities_df = materialize(
            rows.groupBy(entity).agg(
                F.min(roles.time).alias("first_seen"), F.count("*").alias("n")
            )
        )
        self.entity_count, row_count, max_entity_rows = entities_df.agg(
            F.count(entity), F.sum("n"), F.max("n")
        ).first()
        self._census = SkewStats(rows, row_count or 0).note_largest(
            [entity], max_entity_rows or 0
        )

        non_null_df = entities_df.filter(F.col(entity).isNotNull()).drop("n")
        sort_keys = (
            nulls_last("first_seen")
            if seed is None
            else [F.xxhash64(F.lit(seed), entity)]
        )
        self.ranked = add_row_number(
            non_null_df,
            [*sort_keys, entity],
            "entity_rank",
            census=SkewStats(non_null_df, self.entity_count),
        )

    def assignments(self) -> DataFrame:
        """Return one row per fold and member entity, with its ``role``, ``entity_rank`` and ``first_seen``."""
        return explode_folds(
            self._as_samples(self.ranked.withColumn(_BLOCK_COLUMN, self._block()))
        ).drop(COPIES)

    def samples(self, rows: DataFrame, reuse: bool = False) -> DataFrame:
        """Return each row that has a non-null entity once, adding ``tested_in`` and ``copies``."""
        return self._as_samples(self._with_block(rows, "inner", reuse))

    def assign(self, rows: DataFrame, reuse: bool = False) -> DataFrame:
        """Return each row once per fold that contains its entity, adding ``fold`` and ``role``."""
        return explode_folds(self.samples(rows, reuse)).drop(COPIES)

    def hold_out(self, rows: DataFrame, reuse: bool = False) -> DataFrame:
        """Return all rows with their ``role`` in the last fold. Rows with a null entity get a null role."""
        role = F.when(F.col(_BLOCK_COLUMN) == self.count, TEST).when(
            F.col(_BLOCK_COLUMN) < self.count, TRAIN
        )
        return (
            self._with_block(rows, "left", reuse)
            .withColumn(ROLE, role)
            .drop(_BLOCK_COLUMN)
        )

    def _block(self) -> Column:
        """Return the index of the first fold that trains on an entity, which is its test fold plus one."""
        test_size = self.entity_count // (self.count + 1)
        rank_offset = F.col("entity_rank") - (
            self.entity_count - self.count * test_size
        )
        return (
            F.when(rank_offset < 0, 0)
            .otherwise(
                F.call_function("div", rank_offset, F.lit(max(test_size, 1))) + 1
            )
            .cast("int")
        )

    def _with_block(self, rows: DataFrame, how: str, reuse: bool) -> DataFrame:
        blocks_df = self.ranked.select(self.entity, self._block().alias(_BLOCK_COLUMN))
        joined_df = salted_lookup_join(
            rows, blocks_df, [self.entity], self._row_id, how, self._census
        )
        return materialize(joined_df, self._census.count) if reuse else joined_df

    def _as_samples(self, rows: DataFrame) -> DataFrame:
        if self.entity_count <= self.count:
            raise ValueError(
                f"{self.count} folds need more than {self.entity_count} values of {self.entity}"
            )
        block = F.col(_BLOCK_COLUMN)
        fold_weights = F.array(
            *(
                F.when(block <= fold, F.lit(1).cast("long"))
                for fold in range(self.count)
            )
        )
        return rows.withColumns(
            {TESTED_IN: F.when(block > 0, block - 1), COPIES: fold_weights}
        ).drop(_BLOCK_COLUMN)
