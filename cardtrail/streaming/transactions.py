"""Streaming jobs over transactions that may arrive out of order and arbitrarily late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_not_null
from cardtrail.functions.times import duration_micros
from cardtrail.operators.history import add_trailing
from cardtrail.operators.refresh import output_columns
from cardtrail.operators.repeats import REPEAT_SECONDS, flag_repeats
from cardtrail.operators.reversals import (
    MATCHED,
    REVERSAL_ONLY,
    STATUS,
    is_charge,
    is_reversal,
)
from cardtrail.schema import Roles
from cardtrail.skew.joins import (
    is_small,
    join_on_keys,
    salted_lookup_join,
    filter_by_keys,
)
from cardtrail.skew.timeline import TrailingWindow
from cardtrail.storage.scratch import materialize
from cardtrail.storage.table import WITHDRAWN
from cardtrail.streaming.job import StreamJob
from cardtrail.streaming.log import AFFECTED, TransactionLog


class RepeatedChargeStream(StreamJob):
    """Maintains a table of repeated charges. A late row between two others can insert, update or delete an entry."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        keys: Sequence[str],
        seconds: int = REPEAT_SECONDS,
        roles: Roles = Roles(),
    ):
        super().__init__(spark, store)
        self._keys = list(keys)
        self._seconds = seconds
        self._roles = roles
        self._log = TransactionLog(spark, f"{self.store}/transactions", roles)
        self._repeats = self.table("repeats", [roles.row_id])

    def prepare(self, stream: DataFrame) -> DataFrame:
        roles = self._roles
        valid_rows = stream.filter(all_not_null([*self._keys, roles.time]))
        return valid_rows.select(roles.row_id, *self._keys, roles.time, roles.amount)

    def process(self, batch: DataFrame, label: str) -> None:
        row_id = self._roles.row_id
        window_rows = self._log.admit(batch, label, self._keys, f"{self._seconds}s")
        flagged = flag_repeats(
            window_rows, self._keys, self._seconds, self._roles
        ).filter(AFFECTED)
        needs_upsert = F.col("repeated")
        if self._repeats.exists():
            existing_repeats = filter_by_keys(
                self._repeats.read(), window_rows.filter(AFFECTED), [row_id]
            )
            flagged = flagged.join(
                existing_repeats.select(row_id, F.lit(True).alias("listed")),
                row_id,
                "left",
            )
            needs_upsert |= F.col("listed")
        columns = [
            row_id,
            f"previous_{row_id}",
            "time_diff",
            *self._keys,
            self._roles.amount,
        ]
        self._repeats.upsert(
            flagged.filter(needs_upsert).select(
                *columns, (~F.col("repeated")).alias(WITHDRAWN)
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self._repeats.read()


class TrailingWindowStream(StreamJob):
    """Maintains trailing-window features per transaction, recomputing them when a late row falls in the window."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        keys: Sequence[str],
        windows: Sequence[TrailingWindow],
        roles: Roles = Roles(),
    ):
        super().__init__(spark, store)
        self._keys = list(keys)
        self._windows = windows
        self._roles = roles
        self._outputs = output_columns(windows)
        self._log = TransactionLog(spark, f"{self.store}/transactions", roles)
        self._features = self.table("features", [roles.row_id])

    def prepare(self, stream: DataFrame) -> DataFrame:
        value_columns = (window.value for window in self._windows)
        return stream.select(
            *dict.fromkeys(
                [self._roles.row_id, *self._keys, self._roles.time, *value_columns]
            )
        )

    def process(self, batch: DataFrame, label: str) -> None:
        max_duration = max(
            (window.width for window in self._windows), key=duration_micros
        )
        window_rows = self._log.admit(batch, label, self._keys, max_duration)
        features = add_trailing(
            window_rows, self._keys, *self._windows, roles=self._roles
        ).filter(AFFECTED)
        self._features.upsert(
            features.select(self._roles.row_id, *self._outputs), label
        )

    def result(self) -> DataFrame:
        return self._features.read()


class ReversalStream(StreamJob):
    """Maintains each reversal's match status. Charges are stored only as a count and minimum ID per key and batch."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        keys: Sequence[str],
        roles: Roles = Roles(),
    ):
        super().__init__(spark, store)
        self._keys, self._roles = list(keys), roles
        self._reversal_id = f"reversal_{roles.row_id}"
        self._first_charge = f"first_charge_{roles.row_id}"
        self._charges = self.table("charges")
        self._statuses = self.table("statuses", [self._reversal_id])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(self._roles.row_id, self._roles.kind, *self._keys)

    def process(self, batch: DataFrame, label: str) -> None:
        keys = self._keys
        roles = self._roles
        first_charge = self._first_charge
        charges = batch.filter(is_charge(roles)).groupBy(*keys)
        aggregates = F.count("*").alias("charge_count"), F.min(roles.row_id).alias(
            first_charge
        )
        self._charges.append(charges.agg(*aggregates), label)

        reversals = batch.filter(is_reversal(roles)).select(
            F.col(roles.row_id).alias(self._reversal_id), *keys
        )
        reversals = materialize(reversals)
        statuses = self._with_charges(
            reversals, self._with_keys_of(self._charges.read(), reversals, first_charge)
        )
        if self._statuses.exists(before=label):
            # Update existing reversals incrementally by merging this batch's charges into their stored aggregates.
            new_charges = self._charges.written(label)
            prior = self._with_keys_of(
                self._statuses.read(before=label), new_charges, self._reversal_id
            ).drop(STATUS)
            prior = materialize(
                prior.withColumnsRenamed(
                    {"charge_count": "_count", first_charge: "_first"}
                )
            )
            updates = {
                "charge_count": F.expr("charge_count + _count"),
                first_charge: F.least(first_charge, "_first"),
            }
            updated_statuses = (
                self._with_charges(prior, new_charges)
                .withColumns(updates)
                .drop("_count", "_first")
            )
            statuses = statuses.unionByName(updated_statuses)
        status = F.when(F.col("charge_count") > 0, MATCHED).otherwise(REVERSAL_ONLY)
        self._statuses.upsert(statuses.withColumn(STATUS, status), label)

    def _with_keys_of(
        self, stored: DataFrame, lookup: DataFrame, salt_column: str
    ) -> DataFrame:
        """Semi-join ``stored`` on the keys in ``lookup``, shuffling only if there are too many keys to broadcast."""
        keys = lookup.select(*self._keys)
        if is_small(keys):
            return join_on_keys(stored, F.broadcast(keys), self._keys, "left_semi")
        return salted_lookup_join(
            stored, keys.distinct(), self._keys, salt_column, "left_semi"
        )

    def _with_charges(self, reversals: DataFrame, charges: DataFrame) -> DataFrame:
        aggregates = F.sum("charge_count").alias("charge_count"), F.min(
            self._first_charge
        ).alias(self._first_charge)
        totals = charges.groupBy(*self._keys).agg(*aggregates)
        return salted_lookup_join(
            reversals, totals, self._keys, self._reversal_id
        ).fillna(0, "charge_count")

    def result(self) -> DataFrame:
        return self._statuses.read()
