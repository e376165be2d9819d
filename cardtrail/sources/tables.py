"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardtrail.storage.files import SharedFolder

# Every micro-batch reads stored history, so batches should be large enough to clear a backlog in a few triggers while
# staying cheap to retry.
BATCH_BYTES_PER_CORE = 4 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(_resolve_table_path(spark, data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` as a stream that picks up new files in its directory."""
    _resolve_table_path(spark, data_dir, name)
    max_batch_bytes = (
        max_batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The file stream source requires a directory or a glob. The braces make a glob that also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not SharedFolder(spark, path).exists():
        raise FileNotFoundError(
            f"the table {name} does not exist: there is nothing at {path}"
        )
    return path
