"""Exact substring deduplication using longest-previous-factor arrays over a sharded suffix array.

Suffixes are compared only up to the minimum match length, so each is a fixed-width window of bytes. Windows are
sharded by their anchor (minimizer), the substring with the smallest hash. Identical windows have identical anchors,
so no match spans two shards. Adjacent windows usually share an anchor, so they are shuffled as one text segment
rather than individually. A segment whose anchor occurs nowhere else cannot match and is dropped before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import total
from cardtrail.functions.frames import ensure_parallelism
from cardtrail.llm.suffix_array import longest_previous_factors
from cardtrail.llm.support import arrays
from cardtrail.llm.support.batches import (
    BLOCK_BYTES,
    combine_batches,
    binary_cells,
    unpack_binary_array,
    iter_rows,
    rebatch_by_bytes,
    to_list_array,
    map_batches,
)
from cardtrail.llm.support.tables import choose_group_count
from cardtrail.llm.support.tally import read_totals, aggregate_counts
from cardtrail.llm.support.words import hash_words
from cardtrail.storage.scratch import materialize, scratch_scope

SHARD_WINDOWS = 2**17

# Typical segment size in bytes per window, accounting for the overlap between segments.
_BYTES_PER_WINDOW = 4

# Anchors are computed in chunks that fit in the CPU cache. A position within a chunk fits in the low bits of a hash.
_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_MIN_BYTES_LIMIT = 2**12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A segment is a run of consecutive ``windows`` from ``start`` in a block. Null ``text`` marks a known duplicate.
# Segments with a hot (skewed) anchor have a negative shard ID.
_SEGMENT_SCHEMA = (
    "shard long, document long, block long, start long, windows long, text binary"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = BLOCK_BYTES,
    shard_windows: int = SHARD_WINDOWS,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Occurrences are ordered by document ID and then by offset, so the first occurrence is always kept.
    Matches are byte-exact, may overlap, and never cross documents. Each output row has ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` as (``start``, ``end``) UTF-8 byte offsets, the remaining bytes as ``kept``, and their
    decoded form as ``text``, where a partially removed character becomes U+FFFD.

    Null text is treated as empty. Null IDs sort last, and rows with duplicate IDs are processed in input order.
    Each task holds a block of ``block_bytes`` plus one document, or a small multiple of ``shard_windows`` suffixes.
    """
    if not 8 <= min_bytes <= _MIN_BYTES_LIMIT:
        raise ValueError(
            f"min_bytes must be from 8 to {_MIN_BYTES_LIMIT}, not {min_bytes}"
        )
    texts = ensure_parallelism(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )
    schema = "n_bytes long, doc_ids array<long>, lengths array<long>, content binary"
    packed = map_batches(texts, _pack_texts, schema, block_bytes=block_bytes)
    blocks = materialize(packed.withColumn("block", F.monotonically_increasing_id()))
    with scratch_scope() as keep:
        repeats = keep(
            _find_repeats(blocks, min_bytes, shard_windows).select(
                "block", "start", "windows"
            )
        )

    def deduplicate_block(block: pa.Table, block_repeats: pa.Table) -> pa.Table:
        return _remove_spans(
            next(iter_rows(block.to_batches())), block_repeats, min_bytes
        )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    result = (
        blocks.groupBy("block")
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(deduplicate_block, schema)
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _find_repeats(blocks: DataFrame, width: int, shard_windows: int) -> DataFrame:
    n_bytes = blocks.agg(total("n_bytes")).first()[0]
    shards = choose_group_count(blocks.sparkSession, n_bytes, shard_windows)
    expected_anchors = 2 * n_bytes // (width - _anchor_bytes(width) + 2)
    totals = aggregate_counts(
        blocks, partial(_compute_anchor_loads, width=width), expected_anchors
    )
    settings = {"width": width, "shards": shards, "shard_windows": shard_windows}
    segments = map_batches(
        blocks.join(totals, "block"), _split_into_segments, _SEGMENT_SCHEMA, **settings
    )

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() < 0:
            yield from _split_hot_anchors(batches, **settings)
        else:
            yield _find_repeated_windows(combine_batches(batches), width)

    first_pass = materialize(
        segments.groupBy("shard").applyInArrow(process_shard, _SEGMENT_SCHEMA)
    )
    second_pass = (
        first_pass.filter("text IS NOT NULL")
        .groupBy("shard")
        .applyInArrow(process_shard, _SEGMENT_SCHEMA)
    )
    return first_pass.filter("text IS NULL").unionByName(second_pass)


def _pack_texts(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_bytes(batches, block_bytes):
        content, lengths = unpack_binary_array(docs["text"])
        n_docs = np.array([len(docs)])
        doc_columns = {
            "doc_ids": to_list_array(docs["doc_id"], n_docs),
            "lengths": to_list_array(lengths, n_docs),
        }
        yield pa.record_batch(
            {
                "n_bytes": [len(content)],
                **doc_columns,
                "content": [arrays.compress(content)],
            }
        )


def _unpack_texts(block: Mapping[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's decompressed bytes and document offsets."""
    return arrays.decompress(
        block["content"].as_py(), np.uint8
    ), arrays.lengths_to_offsets(block["lengths"].values.to_numpy())


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. A run's load is its byte length, plus one if the anchor recurs within it."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    loads: np.ndarray


def _anchor_bytes(width: int) -> int:
    return max(8, 2 ** ((width // 3).bit_length() - 1))


def _find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, width: int
) -> _AnchorRuns:
    """Group consecutive windows into runs by anchor, excluding windows that cross a document boundary."""
    lengths = np.diff(offsets)
    n_valid = np.maximum(lengths - width + 1, 0)
    is_valid = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_valid, lengths - n_valid]).ravel(),
    )
    runs = [
        _AnchorRuns(
            *(np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.uint64, np.int64))
        )
    ]
    for chunk_start in range(0, len(content) - width + 1, _CHUNK_SIZE):
        hashes, positions = _compute_minimizers(
            content[chunk_start : chunk_start + _CHUNK_SIZE + width - 1], width
        )
        starts, n_windows = arrays.find_runs(
            positions, is_valid[chunk_start : chunk_start + len(positions)]
        )
        anchors, is_valid_run = (
            hashes[positions[starts]],
            is_valid[chunk_start + starts],
        )
        # Periodic text repeats the same anchor, so merge consecutive occurrences into a single run.
        first_runs, n_merged = arrays.find_runs(anchors, is_valid_run)
        n_windows = arrays.run_sums(n_windows, n_merged)
        columns = (
            chunk_start + starts[first_runs],
            n_windows,
            anchors[first_runs],
            n_windows + width - 1 + (n_merged > 1),
        )
        runs.append(
            _AnchorRuns(*(column[is_valid_run[first_runs]] for column in columns))
        )
    return _AnchorRuns(*map(np.concatenate, zip(*runs)))


def _compute_minimizers(
    content: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every candidate anchor and the position of each window's leftmost minimizer."""
    hashes = np.ndarray(len(content) - 7, "<u8", content, strides=1) * _HASH_MULTIPLIER
    span, anchor_bytes = 8, _anchor_bytes(width)
    while span < anchor_bytes:
        left_hashes = hashes[:-span]
        hashes = (left_hashes ^ (left_hashes >> 29)) * _HASH_MULTIPLIER + hashes[span:]
        span *= 2
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span, n_candidates = 1, width - anchor_bytes + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return hashes, (minima & _POSITION_MASK).view(np.int64)


def _compute_anchor_loads(
    block: Mapping[str, pa.Scalar], width: int
) -> tuple[np.ndarray, np.ndarray]:
    runs = _find_anchor_runs(*_unpack_texts(block), width)
    keys, order = arrays.sort_hashes(arrays.mix_hashes(runs.anchors))
    starts, counts = arrays.find_runs(keys)
    return keys[starts], arrays.run_sums(runs.loads[order], counts)


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], width: int, shards: int, shard_windows: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        content, offsets = _unpack_texts(block)
        doc_ids = block["doc_ids"].values.fill_null(np.iinfo(np.int64).max).to_numpy()
        runs = _find_anchor_runs(content, offsets, width)
        keys, order = arrays.sort_hashes(arrays.mix_hashes(runs.anchors))
        total_loads = np.empty_like(runs.loads)
        total_loads[order] = np.repeat(
            read_totals(block["totals"]), arrays.find_runs(keys)[1]
        )

        candidates = np.flatnonzero(total_loads >= runs.windows + width)
        starts, n_windows = runs.starts[candidates], runs.windows[candidates]
        is_hot = total_loads[candidates] > _BYTES_PER_WINDOW * shard_windows
        source = content.tobytes()
        texts = [
            source[start:end]
            for start, end in zip(
                starts.tolist(), (starts + n_windows + width - 1).tolist()
            )
        ]
        segments = pa.record_batch(
            {
                "shard": (arrays.mix_hashes(runs.anchors[candidates]) % shards).view(
                    np.int64
                ),
                "document": doc_ids[np.searchsorted(offsets, starts, "right") - 1],
                "block": np.full(len(candidates), block["block"].as_py()),
                "start": starts,
                "windows": n_windows,
                "text": pa.array(texts, pa.binary()),
            }
        )
        yield segments.filter(~is_hot)
        hot_segments = _shard_and_deduplicate(segments.filter(is_hot), shards)
        yield _replaced(hot_segments, shard=~hot_segments["shard"].to_numpy())


def _split_hot_anchors(
    batches: Iterable[pa.RecordBatch], width: int, shards: int, shard_windows: int
) -> Iterator[pa.RecordBatch]:
    """Mitigate skew by splitting segments with hot anchors into single windows, each sharded by its full content."""
    for batch in batches:
        yield batch.filter(batch["text"].is_null())
        segments = _shard_and_deduplicate(batch.drop_null(), shards)
        yield segments.filter(segments["text"].is_null())
        distinct = segments.drop_null()
        for offset, count in arrays.slices_by_weight(
            distinct["windows"].to_numpy(), shard_windows
        ):
            chunk = distinct.slice(offset, count)
            suffixes, segment_ids, starts = _extract_suffixes(chunk, width)
            ones = np.ones(len(starts), np.int64)
            columns = {
                "start": starts,
                "windows": ones,
                "text": binary_cells(suffixes.ravel(), ones * width),
            }
            yield _shard_and_deduplicate(
                _replaced(chunk.drop_columns("text").take(segment_ids), **columns),
                shards,
            )


def _shard_and_deduplicate(segments: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    """Shard segments by text hash. Later duplicates get null text and are sharded by position to avoid skew."""
    segments = _sort_by_position(segments)
    encoded = segments["text"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    hashes = arrays.combine_hashes(
        *(segments[name].to_numpy().view(np.uint64) for name in ("block", "start"))
    )
    hashes[is_first] = hash_words(encoded.dictionary)
    texts = encoded.dictionary.take(pa.array(codes, mask=~is_first))
    return _replaced(segments, shard=(hashes % shards).view(np.int64), text=texts)


def _find_repeated_windows(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return a shard's runs of duplicate windows, i.e. those whose longest previous factor equals ``width``."""
    segments = _sort_by_position(segments)
    suffixes, segment_ids, starts = _extract_suffixes(segments, width)
    is_repeat = longest_previous_factors(suffixes) == width
    run_starts, n_windows = arrays.find_runs(segment_ids, is_repeat)
    run_starts, n_windows = (
        run_starts[is_repeat[run_starts]],
        n_windows[is_repeat[run_starts]],
    )
    columns = {
        "start": starts[run_starts],
        "windows": n_windows,
        "text": pa.nulls(len(run_starts), pa.binary()),
    }
    return _replaced(
        segments.drop_columns("text").take(segment_ids[run_starts]), **columns
    )


def _extract_suffixes(
    segments: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's bytes, segment index and start offset within its block."""
    content, lengths = unpack_binary_array(segments["text"])
    n_windows = segments["windows"].to_numpy()
    suffixes = sliding_window_view(content, width)[
        arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], n_windows)
    ]
    return (
        suffixes,
        arrays.lengths_to_run_ids(n_windows),
        arrays.concat_ranges(segments["start"].to_numpy(), n_windows),
    )


def _sort_by_position(segments: pa.RecordBatch) -> pa.RecordBatch:
    return segments.sort_by(
        [(name, "ascending") for name in ("document", "block", "start")]
    )


def _replaced(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def _remove_spans(
    block: Mapping[str, pa.Scalar], repeats: pa.Table, width: int
) -> pa.Table:
    content, offsets = _unpack_texts(block)
    repeats = repeats.sort_by("start")
    starts = repeats["start"].to_numpy()
    # Each window belongs to at most one run, so sorting by start also sorts the ends.
    ends = starts + repeats["windows"].to_numpy() + width - 1
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    first_runs, n_merged = arrays.find_runs(
        doc_indices, np.cumsum(starts > np.roll(ends, 1))
    )
    starts = starts[first_runs]
    ends = ends[first_runs + n_merged - 1]
    doc_indices = doc_indices[first_runs]

    lengths = np.diff(offsets)
    n_spans = np.bincount(doc_indices, minlength=len(offsets) - 1)
    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    kept = binary_cells(
        content[keep_mask], lengths - arrays.run_sums(ends - starts, n_spans)
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "n_bytes": lengths,
            "spans": to_list_array(spans, n_spans),
            "kept": kept,
        }
    )
