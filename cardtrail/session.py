"""SparkSession setup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs generate more classes than the default codegen cache holds, and many of them are reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Window functions are expensive per shuffled byte, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def get_spark(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library's jobs.

    Any other session also works: results do not depend on the time zone or any other setting. On a cluster, let
    ``spark-submit`` set ``master`` and point ``spark.checkpoint.dir`` at shared storage.
    """
    builder = SparkSession.builder.appName("cardtrail").config(
        map=_DEFAULTS | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
