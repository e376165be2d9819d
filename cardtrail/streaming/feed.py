"""Streaming jobs over a transaction change feed, where duplicates and corrections may arrive out of order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.functions.columns import all_not_null, finite, total
from cardtrail.functions.frames import stack_columns, union_all
from cardtrail.functions.thresholds import binarize_score
from cardtrail.operators.metrics import (
    CONFUSION_CELLS,
    SEARCH_THRESHOLD,
    add_precision_f1,
    confusion_counts,
)
from cardtrail.operators.profile import merge_profiles
from cardtrail.operators.versions import (
    MESSAGE_ID,
    SENT_AT,
    latest_versions,
    latest_version_struct,
)
from cardtrail.schema import Roles
from cardtrail.skew.joins import filter_by_keys
from cardtrail.storage.models import ModelStore
from cardtrail.storage.scratch import materialize
from cardtrail.storage.table import WITHDRAWN, StoredTable
from cardtrail.streaming.job import StreamJob
from cardtrail.streaming.log import MessageLog


class CurrentVersionStream(StreamJob):
    """Maintains the latest version of each transaction, with its distinct message count as ``version_count``."""

    def __init__(self, spark: SparkSession, store: str, roles: Roles = Roles()):
        super().__init__(spark, store)
        self._row_id = roles.row_id
        self._messages = MessageLog(spark, f"{self.store}/messages")
        self._current = self.table("current", [roles.row_id])

    def process(self, batch: DataFrame, label: str) -> None:
        row_id = self._row_id
        new_messages = self._messages.admit(
            batch.select(MESSAGE_ID, SENT_AT, row_id), label
        )
        count_deltas = new_messages.select(row_id, F.lit(1).alias("version_count"))
        merged = (
            union_all(
                [batch, count_deltas, *_read_prior_state(self._current, batch, label)]
            )
            .groupBy(row_id)
            .agg(
                latest_version_struct(batch.drop(row_id).columns).alias("winner"),
                F.sum("version_count").alias("version_count"),
            )
            .select(row_id, "version_count", "winner.*")
        )
        leading_columns = [row_id, MESSAGE_ID, SENT_AT, "version_count"]
        self._current.upsert(
            merged.select(*leading_columns, *batch.drop(*leading_columns).columns),
            label,
        )

    def result(self) -> DataFrame:
        return self._current.read()


class DailyProfileStream(StreamJob):
    """Maintains counts, mean, standard deviation, min and max of numeric columns per ``sent_date``."""

    def __init__(self, spark: SparkSession, store: str, columns: Sequence[str]):
        super().__init__(spark, store)
        self._columns = list(columns)
        self._messages = MessageLog(spark, f"{self.store}/messages")
        self._profile = self.table("profile", ["sent_date", "column_name"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            MESSAGE_ID, SENT_AT, *(finite(name).alias(name) for name in self._columns)
        )

    def process(self, batch: DataFrame, label: str) -> None:
        key = self._profile.key
        unpivoted = self._messages.admit(batch, label).select(
            F.col(SENT_AT).cast("date").alias("sent_date"),
            stack_columns(
                {name: F.col(name) for name in self._columns}, "column_name", "value"
            ),
        )
        profile = unpivoted.groupBy(*key).agg(
            F.count("value").alias("value_count"),
            F.count_if(F.col("value").isNull()).alias("missing_count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        if prior_state := _read_prior_state(self._profile, profile, label):
            profile = merge_profiles(union_all([profile, *prior_state]), key)
        self._profile.upsert(profile, label)

    def result(self) -> DataFrame:
        return self._profile.read()


class DailyMetricsStream(StreamJob):
    """Maintains a score's precision and F1 per transaction date, using the latest version of each transaction."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        score: str,
        threshold: float = SEARCH_THRESHOLD,
        roles: Roles = Roles(),
    ):
        super().__init__(spark, store)
        self._score = score
        self._threshold = threshold
        self._roles = roles
        self._current = self.table("current", [roles.row_id])
        self._metrics = self.table("metrics", ["txn_date"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            self._roles.row_id,
            MESSAGE_ID,
            SENT_AT,
            F.col(self._roles.time).cast("date").alias("txn_date"),
            F.col(self._roles.label).cast("boolean").alias("fraud"),
            (binarize_score(self._score, self._threshold) == 1).alias("flagged"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        prior_versions = [
            materialize(df) for df in _read_prior_state(self._current, batch, label)
        ]
        self._current.upsert(
            latest_versions(union_all([batch, *prior_versions]), self._roles), label
        )

        # Retract each transaction's prior version and add its latest. The two cancel out if nothing changed.
        changelog = [self._current.written(label).withColumn("sign", F.lit(1))]
        changelog += [df.withColumn("sign", F.lit(-1)) for df in prior_versions]
        deltas = (
            union_all(changelog)
            .filter(all_not_null(["txn_date", "fraud"]))
            .groupBy("txn_date")
            .agg(*confusion_counts(F.col("flagged"), F.col("fraud"), F.col("sign")))
        )
        by_date = union_all(
            [deltas, *_read_prior_state(self._metrics, deltas, label)]
        ).groupBy("txn_date")
        counts = by_date.agg(*(total(cell).alias(cell) for cell in CONFUSION_CELLS))
        self._metrics.upsert(
            add_precision_f1(counts).withColumn(
                WITHDRAWN, sum(map(F.col, CONFUSION_CELLS)) == 0
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self._metrics.read()


class ScoringStream(StreamJob):
    """Stores one decision per distinct message. ``fit`` is called on the first run only; later runs load its model."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        fit: Callable[[], PipelineModel],
        threshold: float = SEARCH_THRESHOLD,
        roles: Roles = Roles(),
    ):
        super().__init__(spark, store)
        self._threshold = threshold
        self._row_id = roles.row_id
        self._model = ModelStore(spark, f"{self.store}/model").load_or_fit(
            PipelineModel, fit
        )
        self._decisions = MessageLog(spark, f"{self.store}/decisions")

    def prepare(self, stream: DataFrame) -> DataFrame:
        flagged = binarize_score("score", self._threshold).alias("flagged")
        return self._model.transform(stream).select(
            MESSAGE_ID, SENT_AT, self._row_id, "score", flagged
        )

    def process(self, batch: DataFrame, label: str) -> None:
        self._decisions.admit(batch, label)

    def result(self) -> DataFrame:
        return self._decisions.read()


def _read_prior_state(
    table: StoredTable, affected_keys: DataFrame, label: str
) -> list[DataFrame]:
    """Return the pre-batch rows for ``affected_keys`` as a one-element list, or an empty list for a new table."""
    if not table.exists(before=label):
        return []
    return [filter_by_keys(table.read(before=label), affected_keys, table.key)]
