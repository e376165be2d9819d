"""Streaming ingestion of delivered files into the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtrail.sources.landing import LandingTable
from cardtrail.streaming.job import StreamJob


class LandingStream(StreamJob):
    """Ingests each file from one source (``csv``, ``json`` or ``zip``) exactly once, quarantining unreadable files."""

    def __init__(self, spark: SparkSession, store: str, source: str):
        super().__init__(spark, store)
        self._source = source
        self.landing = LandingTable(spark, f"{self.store}/landing")

    def process(self, batch: DataFrame, label: str) -> None:
        self.landing.load({self._source: batch}, label=label)

    def result(self) -> DataFrame:
        return self.landing.records()
