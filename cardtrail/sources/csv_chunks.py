"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Spark splits the files at line boundaries, and the lines are packed into chunks. Each chunk records its final quote
state for both possible initial states, inside and outside quotes. That is enough to resolve every chunk's actual
initial state, and a chunk that starts inside quotes is merged with the previous one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardtrail.sources.csv_text import ends_in_quotes
from cardtrail.storage.scratch import materialize
from cardtrail.storage.shipping import ship_library

CHUNK_BYTES = 2**14


def read_record_chunks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each ``file`` as ``content`` chunks of complete records. ``has_header`` marks its first non-blank chunk.

    Raises ``ValueError`` if a file has an unclosed quote.
    """
    ship_library(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    packed = lines.mapInArrow(
        partial(_pack_chunks, chunk_bytes=CHUNK_BYTES),
        "file string, split long, content string",
    )
    content = F.col("content")
    chunk_metadata = {
        "chunk": F.monotonically_increasing_id(),
        "from_outside": ends_in_quotes(content),
        "from_inside": ends_in_quotes(F.concat(F.lit('"'), content)),
        "is_filled": content.rlike(r"\S"),
    }
    chunks = materialize(packed.withColumns(chunk_metadata))
    states = materialize(
        _places(chunks).filter("has_header OR starts_inside OR ends_inside")
    )
    if unclosed := states.filter("ends_inside AND is_last").first():
        raise ValueError(f"{unclosed.file} cannot be read: it leaves a quote open")

    annotated = (
        chunks.select("file", "chunk", "content")
        .join(states.drop("file"), "chunk", "left")
        .fillna(False)
    )
    contents = F.array_sort(F.collect_list(F.struct("split", "chunk", "content")))[
        "content"
    ]
    merged = annotated.filter("starts_inside OR ends_inside").groupBy("file", "run")
    merged = merged.agg(
        F.array_join(contents, "\n").alias("content"),
        F.bool_or("has_header").alias("has_header"),
    )
    return (
        annotated.filter("NOT (starts_inside OR ends_inside)")
        .select(*merged.columns)
        .union(merged)
    )


def _places(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's quote state. A chunk either ends in a fixed state, or preserves or flips its initial one."""
    by_file = Window.partitionBy("file").orderBy("split", "chunk")
    cumulative = by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    base_state = F.last(
        F.when(outside == inside, outside != F.col("turned")), ignorenulls=True
    ).over(cumulative)
    return (
        chunks.withColumn(
            "turned", F.count_if(outside & ~inside).over(cumulative) % 2 == 1
        )
        .withColumn(
            "ends_inside", F.coalesce(base_state, F.lit(False)) != F.col("turned")
        )
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(by_file))
        .select(
            *("file", "split", "chunk", "starts_inside", "ends_inside"),
            F.count_if(~F.col("starts_inside")).over(cumulative).alias("run"),
            (
                F.col("is_filled") & (F.count_if("is_filled").over(cumulative) == 1)
            ).alias("has_header"),
            F.lead("chunk").over(by_file).isNull().alias("is_last"),
        )
    )


def _pack_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for files, splits, lines in (batch.columns for batch in batches):
        chunk_ids = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // chunk_bytes
        changes = np.diff(
            [
                files.dictionary_encode().indices.to_numpy(),
                splits.to_numpy(),
                chunk_ids,
            ],
            prepend=-1,
        )
        starts = np.flatnonzero(changes.any(axis=0))
        grouped = pa.ListArray.from_arrays(
            np.append(starts, len(lines)).astype(np.int32), lines.cast(pa.string())
        )
        metadata = {"file": files.take(starts), "split": splits.take(starts)}
        yield pa.record_batch(metadata | {"content": pc.binary_join(grouped, "\n")})
