import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardtrail.llm import jobs
from cardtrail.llm.pu_learning import SparseMatrix, fit_non_negative
from cardtrail.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_table_rows


def generate_toxicity_sample(rng, is_toxic, suffixes=("", "s", "ed")):
    """Generate random text, appending made-up insults if ``is_toxic`` is set."""
    insults = [
        rng.choice(["grobble", "snarfit", "zwilch"]) + rng.choice(suffixes)
        for _ in range(3 * is_toxic)
    ]
    return " ".join([generate_text(rng, rng.randrange(5, 120)), *insults])


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_detects_unlabelled_toxic_documents(spark):
    rng = random.Random(9)
    rows = [
        (doc_id, generate_toxicity_sample(rng, doc_id % 5 == 0))
        for doc_id in range(1000)
    ]
    docs = documents(spark, [*rows, rows[0], (None, None)])
    model = fit_toxicity(
        docs,
        ids(spark, [*range(0, 1000, 15), 0, None, -1]),
        prior=0.2,
        max_unlabelled=800,
    )
    predicted = {row.doc_id: row.predicted for row in model.score(docs).collect()}
    assert sum(predicted[doc_id] == (doc_id % 5 == 0) for doc_id, _ in rows) >= 995

    clean_rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 50_000)]))
    unseen_docs = documents(
        spark,
        [*clean_rows, (None, generate_toxicity_sample(rng, True, ["ing!"]).upper())],
    )
    assert (
        model.filter(unseen_docs).collect()
        == unseen_docs.filter("doc_id IS NOT NULL").collect()
    )


def test_distinguishes_long_toxic_stem_from_benign_word_with_same_prefix(spark):
    rng = random.Random(11)

    def make_text(is_toxic):
        # The toxic stem is made up, and each occurrence gets a different suffix.
        words = [
            (
                f"grobble{generate_text(rng, 4).replace(' ', '')}"
                if is_toxic
                else "grobblin"
            )
            for _ in range(3)
        ]
        return " ".join([generate_text(rng, 60), *words])

    docs = documents(
        spark, [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(500)]
    )
    scores = (
        fit_toxicity(docs, ids(spark, range(0, 500, 10)), prior=0.2)
        .score(docs)
        .collect()
    )
    assert {row.doc_id for row in scores if row.predicted} == set(range(0, 500, 5))


def test_learns_rare_insult_with_small_unlabelled_sample(spark):
    rng = random.Random(13)
    # The made-up rare insult appears in 8 of 100 toxic texts, one of which is heavily duplicated.
    rare = [f"{generate_text(rng, 40)} vlorp vlorp vlorp" for _ in range(8)]
    texts = [
        *rare,
        *(generate_toxicity_sample(rng, i < 92) for i in range(1992)),
        *[rare[0]] * 200,
    ]
    docs = documents(spark, list(enumerate(texts)))
    toxic_ids = ids(spark, range(100))
    sampled_model, full_model = (
        fit_toxicity(docs, toxic_ids, prior=0.05, max_unlabelled=n)
        for n in (100, len(texts))
    )
    assert (
        sampled_model.filter(
            documents(spark, [(1, f"{generate_text(rng, 40)} vlorp vlorp vlorp")])
        ).count()
        == 0
    )
    assert sampled_model.features.tolist() == full_model.features.tolist()


def test_negative_class_risk_stays_non_negative():
    def make_one_hot_features(count, offset):
        return SparseMatrix(
            count, np.arange(count), offset + np.arange(count), np.ones(count)
        )

    # Every example can be memorised, so the uncorrected risk estimate would approach -prior.
    positive = make_one_hot_features(20, 0)
    unlabelled = make_one_hot_features(100, 20)
    weights = fit_non_negative(positive, unlabelled, 120, prior=0.4, penalty=0)
    assert (
        unlabelled.scores(weights).mean() - 0.4 * positive.scores(weights).mean()
        > -0.05
    )


def test_handles_no_positive_labels_and_empty_corpus(spark):
    docs = documents(spark, [(1, "text"), (2, None)])
    scores = fit_toxicity(docs, ids(spark, []), prior=0.1).score(docs).collect()
    assert [(row.score, row.predicted) for row in scores] == [
        (pytest.approx(0.1), 0)
    ] * 2
    empty_docs = documents(spark, [])
    assert (
        fit_toxicity(empty_docs, ids(spark, [1]), prior=0).score(empty_docs).collect()
        == []
    )


def test_toxicity_scores_are_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    assert sum(
        scores[row["doc_id"]].predicted == row["toxic"] for row in labels
    ) > 0.93 * len(labels)

    jobs.documents(spark, data_dir).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    flipped_df = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert {
        row.doc_id: row for row in jobs.toxicity_scores(spark, str(tmp_path)).collect()
    } == scores
