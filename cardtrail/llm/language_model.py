"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every order. The
mixture weights are bucketed by the longest context seen in training and by that context's frequency. They are fitted
by expectation-maximisation on leave-one-out counts: each training document in turn is removed from the counts and
predicted from the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.columns import total
from cardtrail.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    run_sums,
    find_runs,
    mix_hashes,
    sort_hashes,
)
from cardtrail.llm.support.batches import BLOCK_BYTES, iter_rows, map_batches
from cardtrail.llm.support.tally import read_totals, aggregate_counts
from cardtrail.llm.support.words import (
    unpack_word_block,
    hash_words,
    ngram_hashes,
    build_word_blocks,
)
from cardtrail.storage.scratch import materialize, scratch_scope

MAX_ORDER = 5

# Contexts are bucketed by the log2 of their count. The last bucket is open-ended.
FREQUENCY_BUCKETS = 21

# Held-out tokens with similar ratios between their estimates are aggregated into one grid cell. Ratios are resolved
# down to 2 ** -_RATIO_BITS, with at most _GRID_CELLS cells per bucket and best estimate. As a result, fewer than
# 1,100,000 cells are collected to the driver, regardless of corpus size.
_RATIO_BITS = 12
_GRID_CELLS = 2048

_EM_STEPS = 1000
_EM_TOLERANCE = 1e-5

_END_TOKEN_HASH = hash_words(pa.array([" end "]))[0]


class ScoredCorpus(NamedTuple):
    """Per-document ``scores`` and the array of fitted mixture ``weights``.

    The array is indexed by the highest order whose context was seen, that context's frequency bucket, and the order
    being weighted, where order 0 is the uniform distribution.
    """

    scores: DataFrame
    weights: np.ndarray


class _TrainingParams(NamedTuple):
    order: int
    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> ScoredCorpus:
    """Train a model on the documents where ``held_out`` is false or null, then score every document.

    Tokens are the words, with ASCII letters lowercased, plus one end token; n-grams are identified by 64-bit hashes.
    Out-of-vocabulary words share one entry in the uniform distribution. Each input row yields one row of log10 scores:

    - ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``base_score``: the baseline probability under a unigram model with add-one smoothing;
    - ``score``: the probability under the model;
    - ``deleted_score``: the same, excluding the document's own counts. Use it to rank training documents fairly.

    Null text is treated as empty and contains only the end token. Null and duplicate ids are passed through, and
    duplicate rows are each counted. With no training documents, every token has probability 1.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")
    with scratch_scope() as keep:
        passthrough_columns = {
            "doc_id": F.col("doc_id").cast("long"),
            "held_out": held_out.eqNullSafe(True),
        }
        blocks_with_counts, training = _count(
            build_word_blocks(docs, passthrough_columns, block_bytes), order
        )
        weights = _fit_weights(
            _collect_held_out_counts(blocks_with_counts, training), order
        )
        schema = (
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double, deleted_score double"
        )
        return ScoredCorpus(
            keep(
                map_batches(
                    blocks_with_counts,
                    _score,
                    schema,
                    training=training,
                    weights=weights,
                )
            ),
            weights,
        )


def _count(blocks: DataFrame, order: int) -> tuple[DataFrame, _TrainingParams]:
    """Return the blocks joined with the training counts of their n-grams, and the training parameters."""
    is_training = ~F.col("held_out")
    n_tokens = F.col("lengths") + 1
    doc_lengths = blocks.select(F.inline(F.arrays_zip("held_out", "lengths")))
    stats = doc_lengths.agg(
        F.count_if(is_training), total(F.when(is_training, n_tokens)), total(n_tokens)
    )
    n_train_docs, n_train_tokens, n_total_tokens = stats.first()
    # Process one order at a time, highest first, to minimise peak disk usage.
    totals = {
        n: aggregate_counts(
            blocks, partial(_count_block_ngrams, width=n), n_total_tokens
        )
        for n in range(order, 0, -1)
    }
    blocks_with_counts = blocks
    for n, table in totals.items():
        blocks_with_counts = blocks_with_counts.join(
            table.select("block", F.col("totals").alias(f"totals_{n}")), "block"
        )
    return blocks_with_counts, _TrainingParams(
        order,
        n_train_docs,
        n_train_tokens,
        totals[1].agg(total("n_distinct")).first()[0],
    )


class _BlockTokens:
    """The token hashes of a block, with an end token appended to each document."""

    def __init__(self, block: Mapping[str, pa.Scalar]):
        words, lengths = unpack_word_block(block)
        self.block = block
        self.hashes = np.insert(words, np.cumsum(lengths), _END_TOKEN_HASH)
        self.lengths = lengths + 1
        self.document_trains = ~block["held_out"].values.to_numpy(zero_copy_only=False)
        self.trains = np.repeat(self.document_trains, self.lengths)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        return sort_hashes(ngram_hashes(self.hashes, self.lengths, width))

    def counts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count of the n-gram ending at each token, including and excluding its own document."""
        ngrams, sort_indices = self.ngrams(width)
        corpus_counts = np.repeat(
            read_totals(self.block[f"totals_{width}"]), find_runs(ngrams)[1]
        )
        _, in_doc_counts = find_runs(
            ngrams, lengths_to_run_ids(self.lengths)[sort_indices]
        )
        full_counts = np.empty_like(corpus_counts)
        deleted_counts = np.empty_like(corpus_counts)
        full_counts[sort_indices] = corpus_counts
        deleted_counts[sort_indices] = (
            corpus_counts
            - np.repeat(in_doc_counts, in_doc_counts) * self.trains[sort_indices]
        )
        return full_counts, deleted_counts

    def estimates(
        self, counts: Iterable[np.ndarray], training: _TrainingParams, deleted: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's estimate per order, and its bucket as a flat index into the first two weight axes."""
        is_excluded = self.document_trains & deleted
        doc_starts = lengths_to_offsets(self.lengths)[:-1]
        estimates = np.full(
            (training.order + 1, len(self.hashes)), 1 / (training.vocabulary + 1)
        )
        buckets = np.zeros(len(self.hashes), np.int32)
        context_counts = np.repeat(
            training.tokens - is_excluded * self.lengths, self.lengths
        )
        for order, count in enumerate(counts, start=1):
            estimates[order] = count / np.maximum(context_counts, 1)
            frequency_bucket = (
                np.minimum(np.frexp(context_counts)[1], FREQUENCY_BUCKETS) - 1
                if order > 1
                else 0
            )
            buckets = np.where(
                context_counts > 0,
                order * FREQUENCY_BUCKETS + frequency_bucket,
                buckets,
            )
            # Every n-gram ending in a word has a successor, so its context count equals its occurrence count.
            context_counts = np.roll(count, 1)
            context_counts[doc_starts] = training.documents - is_excluded
        return estimates, buckets


def _count_block_ngrams(
    block: Mapping[str, pa.Scalar], width: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _BlockTokens(block)
    ngrams, sort_indices = tokens.ngrams(width)
    run_starts, run_lengths = find_runs(ngrams)
    return ngrams[run_starts], run_sums(
        tokens.trains[sort_indices].astype(np.int64), run_lengths
    )


def _collect_held_out_counts(
    blocks_with_counts: DataFrame, training: _TrainingParams
) -> pa.Table:
    ratio_columns = [f"ratio_{order}" for order in range(training.order + 1)]
    schema = ", ".join(
        [
            "bucket int, cell long, tokens long",
            *(f"{name} double" for name in ratio_columns),
        ]
    )
    cells = map_batches(blocks_with_counts, _count_cells, schema, training=training)
    cell_totals = cells.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in ["tokens", *ratio_columns])
    )
    # Materialize to free the disk space used by the shuffled blocks before scoring shuffles them again.
    return materialize(cell_totals).toArrow()


def _count_cells(
    batches: Iterable[pa.RecordBatch], training: _TrainingParams
) -> Iterator[pa.RecordBatch]:
    n_levels = int(_GRID_CELLS ** (1 / training.order))
    for block in iter_rows(batches):
        tokens = _BlockTokens(block)
        counts = (tokens.counts(width)[1] for width in range(1, training.order + 1))
        estimates, buckets = tokens.estimates(counts, training, deleted=True)
        ratios, buckets = (
            np.compress(tokens.trains, estimates, axis=1),
            buckets[tokens.trains],
        )
        ratios /= ratios.max(axis=0)
        cell_ids = buckets.astype(np.int64)
        for ratio in ratios:
            bits = -np.log2(np.maximum(ratio, 2.0**-_RATIO_BITS))
            cell_ids = cell_ids * n_levels + np.minimum(
                (bits * (n_levels / _RATIO_BITS)).astype(np.int64), n_levels - 1
            )
        sorted_hashes, sort_indices = sort_hashes(mix_hashes(cell_ids.view(np.uint64)))
        run_starts, run_lengths = find_runs(sorted_hashes)
        cell_counts = {
            "bucket": buckets[sort_indices[run_starts]],
            "cell": cell_ids[sort_indices[run_starts]],
            "tokens": run_lengths,
        }
        ratio_sums = {
            f"ratio_{order}": run_sums(ratio[sort_indices], run_lengths)
            for order, ratio in enumerate(ratios)
        }
        yield pa.record_batch(cell_counts | ratio_sums)


def _fit_weights(cells: pa.Table, order: int) -> np.ndarray:
    """Fit each bucket's weights by expectation-maximisation. A pseudocount of 1 per order keeps them positive."""
    cells = cells.sort_by("cell")
    buckets = cells["bucket"].to_numpy()
    token_counts = cells["tokens"].to_numpy()
    ratios = np.column_stack(
        [cells[f"ratio_{n}"].to_numpy() / token_counts for n in range(order + 1)]
    )
    weights = np.zeros((order + 1, FREQUENCY_BUCKETS, order + 1))
    for highest_order, frequency_bucket in np.ndindex(weights.shape[:2]):
        in_bucket = buckets == highest_order * FREQUENCY_BUCKETS + frequency_bucket
        estimates = ratios[in_bucket, : highest_order + 1]
        counts = token_counts[in_bucket]
        mixture = np.full(highest_order + 1, 1 / (highest_order + 1))
        for _ in range(_EM_STEPS):
            expected_counts = 1 + mixture * (
                (counts / (estimates @ mixture)) @ estimates
            )
            previous_mixture = mixture
            mixture = expected_counts / expected_counts.sum()
            if np.abs(mixture - previous_mixture).max() < _EM_TOLERANCE:
                break
        weights[highest_order, frequency_bucket, : highest_order + 1] = mixture
    return weights


def _score(
    batches: Iterable[pa.RecordBatch], training: _TrainingParams, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    weights_by_order = weights.reshape(-1, training.order + 1).T
    for block in iter_rows(batches):
        tokens = _BlockTokens(block)
        full_counts, deleted_counts = zip(
            *(tokens.counts(width) for width in range(1, training.order + 1))
        )
        baseline_probs = (full_counts[0] + 1) / (
            training.tokens + training.vocabulary + 1
        )
        scores = {
            "doc_id": block["doc_id"].values,
            "held_out": block["held_out"].values,
            "n_tokens": tokens.lengths,
            "n_known": run_sums(np.minimum(full_counts[0], 1), tokens.lengths),
            "train_tokens": np.full(len(tokens.lengths), training.tokens),
            "base_score": run_sums(np.log10(baseline_probs), tokens.lengths),
        }
        for name, counts in {
            "score": full_counts,
            "deleted_score": deleted_counts,
        }.items():
            estimates, buckets = tokens.estimates(
                counts, training, deleted=counts is deleted_counts
            )
            interpolated_probs = sum(
                weight[buckets] * estimate
                for weight, estimate in zip(weights_by_order, estimates)
            )
            scores[name] = run_sums(np.log10(interpolated_probs), tokens.lengths)
        yield pa.record_batch(scores)
