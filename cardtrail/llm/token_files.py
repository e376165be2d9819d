"""Read and write binary token files for training, with Elias-Fano encoded document boundaries.

File layout (little-endian):

1. the token ids of all documents as one array of 16-bit integers, or 32-bit if the vocabulary requires it;
2. the Elias-Fano encoded boundaries: 0, followed by each document's end offset in that array;
3. the Elias-Fano encoded document ids, relative to the first id;
4. a footer: the byte sizes of these three sections, the first document id, the bytes per token id, and ``CTOKENS1``.

This layout lets the token ids be memory-mapped from byte 0. A ``manifest`` Parquet table alongside the files lists
the files in the corpus and the global token offset at which each one starts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.llm import elias_fano
from cardtrail.llm.support.arrays import lengths_to_offsets, slices_by_weight
from cardtrail.llm.support.batches import (
    binary_cells,
    iter_rows,
    rebatch_by_bytes,
    map_batches,
)
from cardtrail.llm.support.blobs import BlobFolder
from cardtrail.llm.tokenizing import BroadcastTokenizer
from cardtrail.skew.running import running_totals
from cardtrail.storage.files import SharedFolder
from cardtrail.storage.scratch import materialize, scratch_scope

FILE_TOKENS = 2**28

_FILE_DOCUMENTS = 2**21
_TEXT_BYTES_PER_WRITE = 2**21
_TOKENS_PER_READ = 2**18
_FOOTER = struct.Struct("<QQQqQ8s")
_MAGIC = b"CTOKENS1"
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, start long"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize documents into new files at ``path`` in ascending ``doc_id`` order, and return the manifest.

    Each document is terminated by ``end_id``, so null text yields only that token. A file is closed once it reaches
    ``file_tokens``. Every row is written: duplicate ids are ordered by text, and null ids sort last.
    """
    spark = docs_df.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError(f"the end id must fit 32 unsigned bits, unlike {end_id}")
    if SharedFolder(spark, path).exists("manifest"):
        raise FileExistsError(f"{path} holds token files already")
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    input_df = docs_df.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    sort_key = F.asc_nulls_last("doc_id")
    sorted_df = input_df.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    folder = BlobFolder.at(spark, path)
    writer_options = {
        "folder": folder,
        "tokenizer": tokenizer,
        "end_id": end_id,
        "file_tokens": file_tokens,
    }
    with scratch_scope():
        files_df = materialize(
            map_batches(
                sorted_df,
                _write_files,
                "file string, n_docs long, n_tokens long",
                **writer_options,
            )
        )
        offsets_df = running_totals(files_df, ["file"], {"end": F.col("n_tokens")})
        offsets_df.selectExpr(
            "file", "n_docs", "n_tokens", "end - n_tokens AS start"
        ).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: one row per ``file``, with its ``n_docs``, ``n_tokens`` and ``start`` offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    manifest_df = read_manifest(spark, path)
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(files_df, _read_files, schema, folder=BlobFolder.at(spark, path))


class TokenFile:
    """Random-access reader for an open token file. Documents are indexed from 0."""

    def __init__(self, source: pa.NativeFile):
        size = source.size()
        footer = (
            source.read_at(_FOOTER.size, size - _FOOTER.size)
            if size >= _FOOTER.size
            else bytes(_FOOTER.size)
        )
        (
            token_bytes,
            boundary_bytes,
            doc_id_bytes,
            self._first_id,
            self._width,
            magic,
        ) = _FOOTER.unpack(footer)
        if (
            magic != _MAGIC
            or token_bytes + boundary_bytes + doc_id_bytes + _FOOTER.size != size
        ):
            raise ValueError("this is not a complete token file")
        self._source = source
        self._boundaries = elias_fano.EliasFano(
            source.read_at(boundary_bytes, token_bytes)
        )
        self._doc_ids = elias_fano.EliasFano(
            source.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def boundaries(self, start_index: int, count: int) -> np.ndarray:
        """Return the file-relative token offsets of ``count`` consecutive documents, plus the last one's end offset."""
        return self._boundaries.select(
            np.arange(start_index, start_index + count + 1)
        ).view(np.int64)

    def doc_ids(self, start_index: int, count: int) -> pa.Array:
        """Return the ids of ``count`` consecutive documents."""
        relative_ids = self._doc_ids.select(
            np.arange(start_index, min(start_index + count, len(self._doc_ids)))
        )
        parts = [
            pa.array(relative_ids.view(np.int64) + self._first_id),
            pa.nulls(count - len(relative_ids), pa.int64()),
        ]
        return pa.concat_arrays(parts)

    def tokens(self, start_index: int, count: int = 1) -> np.ndarray:
        """Return the token ids of one or more consecutive documents."""
        start, end = self._boundaries.select(
            [start_index, start_index + count]
        ).tolist()
        return np.frombuffer(
            self._source.read_at((end - start) * self._width, start * self._width),
            f"<u{self._width}",
        )


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: BlobFolder,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    width = 2 if max(tokenizer.largest_id, end_id) < 2**16 else 4
    write_batches = rebatch_by_bytes(batches, min(file_tokens, _TEXT_BYTES_PER_WRITE))
    for file_index, first_batch in enumerate(write_batches):
        file_name, sink = folder.create(file_index, ".tokens")
        doc_ids, lengths, n_docs, n_tokens = [], [], 0, 0
        with sink:
            for batch in chain([first_batch], write_batches):
                token_ids, counts = tokenizer.encode(batch["text"])
                sink.write(
                    np.insert(token_ids.astype(f"<u{width}"), np.cumsum(counts), end_id)
                )
                doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
                lengths.append(counts + 1)
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids) + len(
                    batch
                )
                if n_tokens >= file_tokens or n_docs >= _FILE_DOCUMENTS:
                    break
            sink.write(
                _build_trailer(np.concatenate(doc_ids), np.concatenate(lengths), width)
            )
        yield pa.record_batch(
            {"file": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )


def _build_trailer(doc_ids: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    encoded_boundaries = elias_fano.encode(lengths_to_offsets(lengths))
    encoded_doc_ids = elias_fano.encode((doc_ids - first_id).view(np.uint64))
    footer = _FOOTER.pack(
        lengths.sum() * width,
        len(encoded_boundaries),
        len(encoded_doc_ids),
        first_id,
        width,
        _MAGIC,
    )
    return encoded_boundaries + encoded_doc_ids + footer


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: BlobFolder
) -> Iterator[pa.RecordBatch]:
    for entry in iter_rows(batches):
        with folder.open(entry["file"].as_py()) as source:
            token_file = TokenFile(source)
            boundaries = token_file.boundaries(0, len(token_file))
            for start_index, count in slices_by_weight(
                np.diff(boundaries), _TOKENS_PER_READ
            ):
                lengths = np.diff(boundaries[start_index : start_index + count + 1])
                starts = (
                    entry["start"].as_py()
                    + boundaries[start_index : start_index + count]
                )
                token_ids = binary_cells(
                    token_file.tokens(start_index, count).astype("<u4"), lengths
                )
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids(start_index, count),
                        "start": starts,
                        "n_tokens": lengths,
                        "ids": token_ids,
                    }
                )
