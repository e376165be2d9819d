"""Append-only logs of streamed rows, partitioned by day so that each batch scans only the partitions it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_not_null
from cardtrail.functions.times import DAY, duration_micros, epoch_micros, period_index
from cardtrail.operators.refresh import mark_affected_rows
from cardtrail.operators.versions import MESSAGE_ID, SENT_AT
from cardtrail.schema import Roles
from cardtrail.storage.scratch import materialize
from cardtrail.storage.table import StoredTable

AFFECTED = "affected"

_DAY_COLUMN = "log_day"


class _DailyLog:
    def __init__(self, spark: SparkSession, path: str, time: str):
        self._table = StoredTable(spark, path, partition_by=[_DAY_COLUMN])
        self._time = time

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return self._table.read().drop(_DAY_COLUMN)

    def _append(self, df: DataFrame, label: str) -> DataFrame:
        with_day = df.withColumn(
            _DAY_COLUMN, period_index(epoch_micros(df, self._time), DAY)
        )
        # Rebalance by day to avoid writing one small file per task per partition.
        self._table.append(with_day.hint("rebalance", _DAY_COLUMN), label)
        return self._table.written(label).drop(_DAY_COLUMN)

    def _near(self, df: DataFrame, margin: int = 0) -> DataFrame:
        """Read the daily partitions within ``margin`` microseconds of any row in ``df``."""
        event_time = epoch_micros(df, self._time)
        first_day = period_index(event_time - margin, DAY)
        last_day = period_index(event_time + margin, DAY)
        days = [
            day
            for (day,) in df.select(F.explode(F.sequence(first_day, last_day)))
            .distinct()
            .collect()
        ]
        return (
            self._table.read().filter(F.col(_DAY_COLUMN).isin(days)).drop(_DAY_COLUMN)
        )


class MessageLog(_DailyLog):
    """A deduplicated message log. Duplicates share the same ``sent_at``, so only that day's partition is checked."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SENT_AT)

    def admit(self, batch: DataFrame, label: str) -> DataFrame:
        """Deduplicate the batch, then append and return the messages not already in the log."""
        new_messages = batch.distinct()
        if self._table.exists() and not self._table.has(label):
            new_messages = materialize(new_messages)
            duplicate_ids = (
                self._near(new_messages)
                .select(MESSAGE_ID)
                .join(new_messages, MESSAGE_ID, "left_semi")
            )
            new_messages = new_messages.join(
                duplicate_ids, MESSAGE_ID, "left_anti"
            ).select(*batch.columns)
        return self._append(new_messages, label)


class TransactionLog(_DailyLog):
    """Transaction history used to recompute windows affected by late-arriving rows."""

    def __init__(self, spark: SparkSession, path: str, roles: Roles = Roles()):
        super().__init__(spark, path, roles.time)
        self._roles = roles

    def admit(
        self, batch: DataFrame, label: str, keys: Sequence[str], window_duration: str
    ) -> DataFrame:
        """Append the batch and return the rows needed to recompute the affected windows.

        New rows and existing rows whose results may change are flagged ``affected``. The rest are window context.
        """
        new_rows = self._append(batch, label)
        if not self._table.exists(before=label):
            return new_rows.withColumn(AFFECTED, F.lit(True))
        history = self._near(new_rows, margin=2 * duration_micros(window_duration))
        window_rows = mark_affected_rows(
            history, new_rows, keys, window_duration, AFFECTED, roles=self._roles
        )
        missing_key_or_time = new_rows.filter(
            ~all_not_null([*keys, self._time])
        ).withColumn(AFFECTED, F.lit(True))
        return materialize(window_rows.unionByName(missing_key_or_time))
