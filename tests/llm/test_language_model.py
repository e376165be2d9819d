import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardtrail.llm import jobs
from cardtrail.llm.language_model import FREQUENCY_BUCKETS, score_documents
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    generate_mixed_texts,
    assign_doc_ids,
    generate_text,
)
from tests.support import assert_same_rows


def ngrams(text, order):
    """Return the n-grams of length 1 to `order` ending at each token."""
    padded = [" begin"] * order + split_lowercase_words(text) + [" end"]
    return [
        [tuple(padded[end - n : end]) for n in range(1, order + 1)]
        for end in range(order + 1, len(padded) + 1)
    ]


def count_ngrams_and_contexts(texts, order):
    ngram_counts = Counter(
        ngram
        for text in texts
        for token_ngrams in ngrams(text, order)
        for ngram in token_ngrams
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    return ngram_counts, context_counts


def estimates(text, counts, order, deleted):
    (ngram_counts, context_counts), (doc_ngram_counts, doc_context_counts) = (
        counts,
        count_ngrams_and_contexts([text] * deleted, order),
    )
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in ngram_counts) + 1)
    for token_ngrams in ngrams(text, order):
        bucket, probs = (0, 0), [uniform_prob]
        for ngram in token_ngrams:
            context_count = context_counts[ngram[:-1]] - doc_context_counts[ngram[:-1]]
            probs.append(
                (ngram_counts[ngram] - doc_ngram_counts[ngram]) / max(context_count, 1)
            )
            if context_count:
                bucket = len(ngram), (
                    min(context_count.bit_length(), FREQUENCY_BUCKETS) - 1
                    if len(ngram) > 1
                    else 0
                )
        yield bucket, probs


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference(spark, order):
    rows = assign_doc_ids(generate_mixed_texts(count=30))
    rows += [rows[0], rows[0], (None, "no id at all")]
    is_held_out = {doc_id: doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows}
    scores_df, weights = score_documents(
        documents(spark, rows), F.col("doc_id") % 4 == 0, order, block_bytes=4000
    )

    ngram_counts, context_counts = counts = count_ngrams_and_contexts(
        [text for doc_id, text in rows if not is_held_out[doc_id]], order
    )
    denominator = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )
    expected = []
    for doc_id, text in rows:
        unigram_counts = [
            ngram_counts[token_ngrams[0]] for token_ngrams in ngrams(text, order)
        ]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in unigram_counts
        )
        interpolated_scores = [
            sum(
                math.log10(weights[bucket] @ probs)
                for bucket, probs in estimates(text, counts, order, deleted)
            )
            for deleted in (False, not is_held_out[doc_id])
        ]
        expected.append(
            (
                doc_id,
                is_held_out[doc_id],
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                context_counts[()],
                base_score,
                *interpolated_scores,
            )
        )
    assert_same_rows(scores_df.collect(), expected)
    assert np.allclose(weights.sum(axis=2), 1)


def test_weights_maximise_leave_one_out_likelihood(spark):
    rng = random.Random(1)
    phrases = [generate_text(rng, 4, vocabulary=200) for _ in range(40)]
    texts = [
        " ".join(
            rng.choice([rng.choice(phrases), generate_text(rng, 2)]) for _ in range(30)
        )
        for _ in range(80)
    ]
    _, weights = score_documents(
        documents(spark, assign_doc_ids(texts)), F.lit(False), block_bytes=8000
    )

    counts = count_ngrams_and_contexts(texts, 3)
    probs_by_bucket = {}
    for text in texts:
        for bucket, token_probs in estimates(text, counts, 3, deleted=True):
            probs_by_bucket.setdefault(bucket, []).append(token_probs)
    actual_loglik = optimal_loglik = 0
    for bucket, probs in probs_by_bucket.items():
        probs = np.array(probs)
        em_weights = np.full(4, 0.25)
        for _ in range(500):
            em_weights = (probs * em_weights / (probs @ em_weights)[:, None]).mean(
                axis=0
            )
        actual_loglik = actual_loglik + np.log(probs @ weights[bucket]).sum()
        optimal_loglik = optimal_loglik + np.log(probs @ em_weights).sum()
    assert actual_loglik == pytest.approx(optimal_loglik, rel=0.002)


def test_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), F.lit(True)
    ).scores.collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 0.0)
    assert score_documents(documents(spark, []), F.lit(False)).scores.collect() == []


def test_model_outperforms_add_one_smoothing_on_held_out_documents(spark, data_dir):
    held_out_df = jobs.language_model_scores(spark, data_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
