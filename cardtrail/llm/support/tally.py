"""Compute corpus-wide counts for the keys in each block.

A block sends each distinct key once, with its local count, to the shard that owns the key. The shard sums the counts
and responds with only the totals, in request order. Keys therefore cross the network once, a response takes about one
byte per key, and even a hot key arrives only once per block. No global count table is stored or broadcast.

With very many shards, a block would send only a key or two to each. Requests are then routed through relays. Each relay
merges the requests of many blocks for one key range, forwards them as a single block, and routes the responses back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.llm.support.arrays import (
    compress,
    decompress,
    run_sums,
    find_runs,
    sort_hashes,
)
from cardtrail.llm.support.batches import (
    combine_batches,
    binary_cells,
    unpack_binary_array,
    iter_rows,
    map_batches,
)
from cardtrail.llm.support.tables import choose_group_count
from cardtrail.storage.scratch import materialize, scratch_scope

KEYS_PER_SHARD = 2**20
MAX_SHARDS_PER_BLOCK = 2**14

# Counts are packed into one byte each. This sentinel means the actual count is stored in the ``large`` column.
_LARGE = 255

_QUESTION = "shard long, block long, small binary, large binary, keys binary"
_ANSWER = "shard long, block long, small binary, large binary, n_distinct long"
_TOTALS = "block long, totals binary, n_distinct long"

LocalCounts = Callable[[Mapping[str, pa.Scalar]], tuple[np.ndarray, np.ndarray]]


def aggregate_counts(
    blocks_df: DataFrame, local_counts: LocalCounts, expected_keys: int
) -> DataFrame:
    """Sum key counts across ``blocks_df``, a materialized table with one row per unique ``block``.

    ``local_counts`` returns a row's distinct keys, as ascending unsigned 64-bit hashes, and their counts.
    ``expected_keys`` is an upper bound on the number of keys returned across all rows. The result has one row per
    non-empty ``block``, with ``totals`` (decoded by ``read_totals``) and ``n_distinct``, which sums across blocks to
    the number of distinct keys with a nonzero count.
    """
    return _aggregate_counts(blocks_df, local_counts, expected_keys, ranges=1)


def read_totals(totals: pa.Scalar) -> np.ndarray:
    """Decode the corpus-wide count of each key in a block, in key order."""
    return (
        decompress(totals.as_py(), np.int64)
        if totals.is_valid
        else np.zeros(0, np.int64)
    )


def _aggregate_counts(
    blocks_df: DataFrame, local_counts: LocalCounts, expected_keys: int, ranges: int
) -> DataFrame:
    """Aggregate counts recursively. Each block's keys must lie within one of ``ranges`` equal-width hash ranges."""
    max_shards = ranges * MAX_SHARDS_PER_BLOCK
    relays_per_range = math.ceil(expected_keys / KEYS_PER_SHARD / max_shards)
    shards = (
        max_shards
        if relays_per_range > 1
        else choose_group_count(blocks_df.sparkSession, expected_keys, KEYS_PER_SHARD)
    )
    requests_df = map_batches(
        blocks_df,
        _emit_count_requests,
        _QUESTION,
        local_counts=local_counts,
        shards=shards,
    )
    with scratch_scope() as keep:
        if relays_per_range > 1:
            relay_id = F.expr(
                f"shard * {relays_per_range} + pmod(xxhash64(block), {relays_per_range})"
            )
            requests_df = materialize(requests_df.withColumn("shard", relay_id))
            merged_df = requests_df.groupBy("shard").applyInArrow(
                _merge_requests, "block long, keys binary, sums binary"
            )
            totals_df = _aggregate_counts(
                materialize(merged_df), _read_merged_counts, expected_keys, max_shards
            )
            responses_df = (
                requests_df.groupBy("shard")
                .cogroup(totals_df.groupBy("block"))
                .applyInArrow(_relay_responses, _ANSWER)
            )
        else:
            responses_df = requests_df.groupBy("shard").applyInArrow(
                _answer_requests, _ANSWER
            )
        return keep(responses_df.groupBy("block").applyInArrow(_gather, _TOTALS))


def _emit_count_requests(
    batches: Iterable[pa.RecordBatch], local_counts: LocalCounts, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        keys, counts = local_counts(block)
        shard_ids = (keys // np.uint64(2**64 // shards + 1)).view(np.int64)
        starts, lengths = find_runs(shard_ids)
        routing_columns = {
            "shard": shard_ids[starts],
            "block": np.full(len(starts), block["block"].as_py()),
        }
        yield pa.record_batch(
            routing_columns
            | _pack_counts(counts, lengths)
            | {"keys": binary_cells(keys, lengths)}
        )


class _CountRequests:
    """The requests received by a shard or relay, aggregated into distinct ``keys`` and the ``sums`` of their counts."""

    def __init__(self, questions: pa.Table):
        self._questions = combine_batches(questions.to_batches())
        keys, self._lengths = unpack_binary_array(self._questions["keys"], np.uint64)
        sorted_keys, self._order = sort_hashes(keys)
        starts, self._repeats = find_runs(sorted_keys)
        self.keys, self.sums = sorted_keys[starts], run_sums(
            _unpack_counts(self._questions)[self._order], self._repeats
        )

    def answers(self, totals: np.ndarray, n_distinct: int) -> pa.Table:
        response_totals = np.empty(len(self._order), np.int64)
        distinct_counts = np.zeros(len(self._lengths), np.int64)
        response_totals[self._order], distinct_counts[0] = (
            np.repeat(totals, self._repeats),
            n_distinct,
        )
        routing_columns = {name: self._questions[name] for name in ("shard", "block")}
        return pa.table(
            routing_columns
            | _pack_counts(response_totals, self._lengths)
            | {"n_distinct": distinct_counts}
        )


def _answer_requests(questions: pa.Table) -> pa.Table:
    requests = _CountRequests(questions)
    return requests.answers(requests.sums, np.count_nonzero(requests.sums))


def _merge_requests(questions: pa.Table) -> pa.Table:
    requests = _CountRequests(questions)
    return pa.table(
        {
            "block": questions["shard"][:1],
            "keys": [requests.keys.tobytes()],
            "sums": [compress(requests.sums)],
        }
    )


def _read_merged_counts(
    relay: Mapping[str, pa.Scalar],
) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(relay["keys"].as_py(), np.uint64), read_totals(relay["sums"])


def _relay_responses(questions: pa.Table, totals: pa.Table) -> pa.Table:
    return _CountRequests(questions).answers(
        read_totals(totals["totals"][0]), totals["n_distinct"][0].as_py()
    )


def _gather(answers: pa.Table) -> pa.Table:
    sorted_responses = combine_batches(answers.sort_by("shard").to_batches())
    totals = compress(_unpack_counts(sorted_responses))
    n_distinct = sorted_responses["n_distinct"].to_numpy().sum()
    return pa.table(
        {
            "block": sorted_responses["block"][:1],
            "totals": [totals],
            "n_distinct": [n_distinct],
        }
    )


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= _LARGE
    return {
        "small": binary_cells(np.minimum(counts, _LARGE).astype(np.uint8), lengths),
        "large": binary_cells(
            counts[is_large].astype(np.int64),
            run_sums(is_large.astype(np.int32), lengths),
        ),
    }


def _unpack_counts(batch: pa.RecordBatch) -> np.ndarray:
    counts = unpack_binary_array(batch["small"])[0].astype(np.int64)
    counts[counts == _LARGE] = unpack_binary_array(batch["large"], np.int64)[0]
    return counts
