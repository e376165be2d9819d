"""Base class for streaming jobs that write to stored tables with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardtrail.storage.scratch import scratch_scope
from cardtrail.storage.table import StoredTable

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """A restartable streaming job that keeps its checkpoint and tables under ``store``.

    Every write is tagged with its micro-batch's label. When Spark replays a batch after a restart, committed writes
    are skipped and the remaining ones are retried with the same inputs.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations. Projections are pushed down to the scan here, but not in ``process``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or process available data and stop."""
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(stream).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No data has arrived yet, so process an empty batch to initialize the table's schema.
            self.process(
                self.spark.createDataFrame([], self.prepare(stream).schema), "empty"
            )
            return self.result()

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Open the named table under ``store``."""
        return StoredTable(self.spark, f"{self.store}/{name}", key)

    def _run_batch(self, batch: DataFrame, number: int) -> None:
        # Spark disables AQE for streaming queries, but foreachBatch runs ordinary batch queries that can use it.
        conf = batch.sparkSession.conf
        original_aqe = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, self.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            with scratch_scope():
                self.process(batch, f"batch-{number}")
        finally:
            conf.set(_AQE_ENABLED_KEY, original_aqe)
