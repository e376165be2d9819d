"""Toxicity scoring with a positive-unlabelled (PU) classifier trained on confirmed toxic documents and the corpus.

Features are hashed words and their byte prefixes, which match inflected forms in any language. Spark samples the data,
selects features overrepresented in toxic documents, and scores the corpus. ``pu_learning`` fits the weights.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.frames import ensure_parallelism
from cardtrail.llm.pu_learning import SparseMatrix, fit_non_negative
from cardtrail.llm.support.arrays import lengths_to_run_ids, find_runs, sort_hashes
from cardtrail.llm.support.batches import (
    rebatch_by_bytes,
    to_list_array,
    map_batches,
    prepare_workers,
)
from cardtrail.llm.support.words import EncodedWords, hash_words
from cardtrail.storage.scratch import materialize, scratch_scope

_BLOCK_BYTES = 2**21
_STEM_BYTES = (4, 5, 6, 7, 8)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Feature selection thresholds: minimum document frequency among toxic documents, and minimum estimated precision.
_MIN_TOXIC_DOCUMENTS = 3
_MIN_PRECISION = 0.5

# Sentinel feature assigned to every document, so its document frequency equals the document count.
_DOC_COUNT_FEATURE = 0

# Among many thousands of non-toxic words, some reach roughly this log-likelihood ratio by chance.
_NOISE_EVIDENCE = 7

# Reference length in words for normalizing term counts, so that long documents do not accumulate more noise.
_TYPICAL_WORDS = 200

# The class prior is clipped to stay at least this far from 0 and 1.
_PRIOR_MARGIN = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with sorted feature hashes in ``features`` and their ``weights``, followed by the intercept."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``, else 0).

        The score depends only on the text. Null text is treated as empty, and ids are passed through unchanged.
        """
        scored = ensure_parallelism(docs.select("doc_id", "text")).select(
            "doc_id", self._scores(docs).alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def filter(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self._scores(docs) < threshold)

    def _scores(self, docs: DataFrame) -> Column:
        prepare_workers(docs.sparkSession)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_bytes([pa.record_batch({"text": texts})], _BLOCK_BYTES)
            scores = [
                _build_feature_matrix(batch["text"], self.features).scores(self.weights)
                for batch in batches
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return toxicity(F.coalesce("text", F.lit("")))


def fit_toxicity(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    max_unlabelled: int = 30_000,
    max_features: int = 1024,
    penalty: float = 0.02,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a PU classifier with the ``doc_id`` values in ``confirmed_toxic`` as positive and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in the corpus. The model is fitted on random samples of at most
    ``max_positives`` and ``max_unlabelled`` full texts, each vectorized to at most ``max_features`` values before being
    collected. Feature selection uses document frequencies over all ``docs``. Exact duplicates and most near-duplicates
    count once throughout, so a heavily duplicated text does not bias its words towards either class.

    Null text is treated as empty. Rows with a null id are never sampled, and duplicate ids use the maximum text.
    If there are no confirmed documents, the model scores every text with the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must be from 0 to 1, not {prior}")
    prior = min(max(prior, _PRIOR_MARGIN), 1 - _PRIOR_MARGIN)
    ids = docs.select("doc_id").dropna()
    positive_ids = _sample_ids(
        ids.join(confirmed_toxic.select("doc_id"), "doc_id", "left_semi"),
        max_positives,
        seed,
        True,
    )
    with scratch_scope():
        sampled_ids = materialize(
            positive_ids.union(_sample_ids(ids, max_unlabelled, seed, False))
        )
        corpus = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        texts = corpus.join(F.broadcast(sampled_ids), "doc_id")
        texts = texts.groupBy("doc_id", "is_positive").agg(F.max("text").alias("text"))
        sample = materialize(_deduplicate_similar_texts(texts, "is_positive"))
        n_positive, n_unlabelled = sample.agg(
            F.count_if("is_positive"), F.count_if(~F.col("is_positive"))
        ).first()
        if not n_positive or not n_unlabelled:
            return ToxicityModel(
                np.zeros(0, np.uint64), np.array([np.log(prior / (1 - prior))])
            )
        features, confidence = _select_features(
            sample.filter("is_positive"),
            _deduplicate_similar_texts(corpus),
            prior,
            max_features,
        )
        schema = "is_positive boolean, identity long, columns array<int>, values array<float>"
        vectors = (
            map_batches(sample, _vectorize_batches, schema, features=features)
            .toArrow()
            .sort_by("identity")
        )
    positive, unlabelled = (
        _build_training_matrix(vectors, is_positive, confidence)
        for is_positive in (True, False)
    )
    weights = fit_non_negative(positive, unlabelled, len(features), prior, penalty)
    return ToxicityModel(features, weights * np.append(confidence, 1))


def _sample_ids(
    ids: DataFrame, sample_size: int, seed: int, is_positive: bool
) -> DataFrame:
    sampled_ids = (
        ids.distinct()
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(sample_size)
    )
    return sampled_ids.withColumn("is_positive", F.lit(is_positive))


def _deduplicate_similar_texts(texts: DataFrame, *groups: str) -> DataFrame:
    """Remove near-duplicates by keeping one ``text`` per MinHash value within each group."""
    return (
        texts.groupBy(*groups, _minhash(F.col("text")))
        .agg(F.max("text").alias("text"))
        .select(*groups, "text")
    )


def _minhash(text: Column) -> Column:
    """Compute a MinHash over word trigrams. Two texts collide with probability close to their Jaccard similarity."""
    trigrams = F.regexp_extract_all(text, F.lit(r"(?<!\S)(?=(\S++\s++\S++\s++\S++))"))
    return F.coalesce(
        F.array_min(F.transform(trigrams, lambda trigram: F.xxhash64(trigram))),
        F.xxhash64(text),
    )


def _select_features(
    toxic_docs: DataFrame, corpus: DataFrame, prior: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most overrepresented in toxic documents, and a confidence in [0, 1] for each.

    Feature values are scaled by this confidence to limit the effect of chance correlations. Frequencies are counted
    over the full ``corpus``, because a sample of n documents cannot resolve frequencies below 1/n.
    """
    toxic_counts, corpus_counts = (
        map_batches(
            texts.select("text"),
            _count_document_frequencies,
            "feature long, frequency long",
        )
        for texts in (toxic_docs, corpus)
    )
    observed = F.col("found")
    is_doc_count = F.col("feature") == _DOC_COUNT_FEATURE
    toxic_totals = toxic_counts.groupBy("feature").agg(
        F.sum("frequency").alias("found")
    )
    candidates = materialize(
        toxic_totals.filter((observed >= _MIN_TOXIC_DOCUMENTS) | is_doc_count)
    )
    candidate_counts = corpus_counts.join(F.broadcast(candidates), "feature")
    totals = materialize(
        candidate_counts.groupBy("feature", "found").agg(
            F.sum("frequency").alias("overall")
        )
    )
    doc_counts = totals.filter(is_doc_count).first()
    expected = (F.col("overall") + 1) * (doc_counts.found / doc_counts.overall)
    overrepresented = totals.filter(
        ~is_doc_count & (observed > expected * max(_MIN_PRECISION / prior, 1))
    )
    # Rank by the Poisson log-likelihood ratio.
    scored = overrepresented.select(
        "feature",
        (observed * F.log(observed / expected) - observed + expected).alias("evidence"),
    )
    top_features = (
        scored.orderBy(F.desc("evidence"), "feature").limit(max_features).toArrow()
    )
    features, order = sort_hashes(top_features["feature"].to_numpy().view(np.uint64))
    return features, 1 / (
        1 + (_NOISE_EVIDENCE / top_features["evidence"].to_numpy()[order]) ** 4
    )


def _extract_word_features(texts: pa.Array) -> tuple[EncodedWords, list[np.ndarray]]:
    """Return the case-folded words without punctuation, and one array of vocabulary hashes per feature type."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    normalized = [
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        for text in raw
    ]
    words = EncodedWords.of(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )
    stem_hashes = [
        hash_words(pc.binary_slice(words.vocabulary, 0, size), seed=size)
        for size in _STEM_BYTES
    ]
    return words, [hash_words(words.vocabulary), *stem_hashes]


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_bytes(batches, _BLOCK_BYTES):
        words, hashes_by_type = _extract_word_features(docs["text"])
        doc_indices = lengths_to_run_ids(words.lengths)
        yield pa.record_batch(
            {"feature": [_DOC_COUNT_FEATURE], "frequency": [len(docs)]}
        )
        for hashes in hashes_by_type:
            features, order = sort_hashes(hashes[words.codes])
            pair_starts, _ = find_runs(features, doc_indices[order])
            feature_starts, frequencies = find_runs(features[pair_starts])
            feature_ids = features[pair_starts[feature_starts]].view(np.int64)
            yield pa.record_batch({"feature": feature_ids, "frequency": frequencies})


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    words, hashes_by_type = _extract_word_features(texts)
    doc_indices = lengths_to_run_ids(words.lengths).astype(np.int64)
    n_columns = max(len(features), 1)
    flat_indices = []
    for hashes in hashes_by_type:
        columns = np.searchsorted(features, hashes)
        is_known = np.append(features, np.uint64(0))[columns] == hashes
        matches = np.flatnonzero(is_known[words.codes])
        flat_indices.append(
            doc_indices[matches] * n_columns + columns[words.codes[matches]]
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, n_columns)
    return SparseMatrix(
        len(texts),
        rows,
        columns,
        np.sqrt(counts / (1 + words.lengths[rows] / _TYPICAL_WORDS)),
    )


def _vectorize_batches(
    batches: Iterable[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_bytes(batches, _BLOCK_BYTES):
        matrix = _build_feature_matrix(docs["text"], features)
        lengths = np.bincount(matrix.rows, minlength=matrix.count)
        text_hashes = hash_words(docs["text"]).view(np.int64)
        flat_arrays = {
            "columns": matrix.columns.astype(np.int32),
            "values": matrix.values.astype(np.float32),
        }
        list_arrays = {
            name: to_list_array(values, lengths) for name, values in flat_arrays.items()
        }
        yield pa.record_batch(
            {"is_positive": docs["is_positive"], "identity": text_hashes} | list_arrays
        )


def _build_training_matrix(
    vectors: pa.Table, is_positive: bool, confidence: np.ndarray
) -> SparseMatrix:
    subset = vectors.filter(vectors["is_positive"].to_numpy() == is_positive)
    columns, values = (subset[name].combine_chunks() for name in ("columns", "values"))
    doc_indices = lengths_to_run_ids(columns.value_lengths().to_numpy())
    columns = columns.flatten().to_numpy()
    return SparseMatrix(
        len(subset),
        doc_indices,
        columns,
        values.flatten().to_numpy() * confidence[columns],
    )
