"""Utilities for running NumPy code over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardtrail.llm.support.arrays import lengths_to_offsets, slices_by_weight
from cardtrail.storage.shipping import ship_library

BLOCK_BYTES = 4 * 2**20

# Per-row overhead added to the text size, so blocks of empty strings are also bounded.
_ROW_BYTES = 64

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Values cached across tasks in this Python worker, keyed by (stage ID, name).
_stage_cache: dict[tuple[int | None, str], Any] = {}


def map_batches(
    rows: DataFrame,
    function: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
    **kwargs: Any,
) -> DataFrame:
    """Apply a function from this library with ``mapInArrow``, calling it as ``function(batches, **kwargs)``."""
    prepare_workers(rows.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from function(batches, **kwargs)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and limit the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)


def get_or_build_for_stage[Held](name: str, factory: Callable[[], Held]) -> Held:
    """Return the cached value for ``name``, building it once per stage in this Python worker."""
    key = _stage(), name
    if key not in _stage_cache:
        _stage_cache[key] = factory()
        release_memory()
    return _stage_cache[key]


def release_memory() -> None:
    """Evict other stages' cache entries and release unused memory so the worker does not stay at peak usage."""
    for key in [key for key in _stage_cache if key[0] != _stage()]:
        del _stage_cache[key]
    pa.default_memory_pool().release_unused()
    # Arrow's default allocator still retains tens of megabytes and cannot reuse memory freed by NumPy.
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def _stage() -> int | None:
    task_context = TaskContext.get()
    return task_context and task_context.stageId()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup whole rows into batches with about ``block_bytes`` of ``text``, which must be non-null."""
    pending_batches, pending_bytes = [], 0
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        for start, length in slices_by_weight(row_sizes, max(block_bytes // 8, 1)):
            pending_batches.append(batch.slice(start, length))
            pending_bytes += row_sizes[start : start + length].sum()
            if pending_bytes >= block_bytes:
                yield combine_batches(pending_batches)
                pending_batches, pending_bytes = [], 0
    if pending_batches:
        yield combine_batches(pending_batches)


def combine_batches(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate one or more batches into a single batch."""
    table = pa.Table.from_batches(batches)
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict of Arrow scalars. Intended for tables that store a whole block per row."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield {name: batch[name][row_index] for name in batch.schema.names}


def binary_cells(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values`` as binary values, which Spark transfers much faster than arrays."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_binary_array(
    array: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array with no nulls into flat ``dtype`` values and per-row value counts."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive slices of ``values`` with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
