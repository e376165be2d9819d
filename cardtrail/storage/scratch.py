"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardtrail.storage.files import TemporaryFolder

_FILES_PER_CORE = 3
_MIN_ROWS_PER_FILE = 25_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory.

    If neither is set, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/cardtrail-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, expected_rows: int = 0) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. The files last until the ``scratch_scope`` or application ends.

    Unlike ``checkpoint()``, the copy is columnar, so counts are cheap and later scans benefit from column pruning.
    If ``expected_rows`` is given, the output is split into enough files for those scans to use every core.
    """
    return _materialize_in(_scope.get(), rows, expected_rows)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete a block's intermediate results on exit. DataFrames that depend on them cannot be read afterwards.

    Yields a function that materializes a result in the enclosing scope, so that it outlives the block.
    """
    materialize_in_parent = partial(_materialize_in, _scope.get())
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield materialize_in_parent


def _materialize_in(
    scope: ExitStack | None, rows: DataFrame, expected_rows: int = 0
) -> DataFrame:
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if scope is not None:
        scope.callback(temp_dir.remove)
    target_file_count = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    rows_per_file = expected_rows and max(
        expected_rows // target_file_count, _MIN_ROWS_PER_FILE
    )
    with _shuffle_cleanup(spark):
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{temp_dir.path}/rows"
        )
    return spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup. The files are not reused after a write, so there is no need to wait for GC."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
