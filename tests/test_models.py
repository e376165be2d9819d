"""Test that the model jobs match NumPy reference fits or perform well on held-out customers."""

import json
from collections import defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
)
from cardtrail.ml.encoding import CategoryEncoder
from cardtrail.ml.estimators import fit_and_score
from cardtrail.operators.sampling import oversample_training
from cardtrail.plans import streams, study
from cardtrail.plans.settings import (
    AMOUNT,
    LABEL,
    SEED,
)
from cardtrail.storage.table import StoredTable
from tests import plain_models as plain
from tests.support import assert_same_rows, read_table_rows


def expected_decisions(rows, scores, *columns):
    return [
        (*(row[c] for c in columns), float(s), int(s >= 0.05))
        for row, s in zip(rows, scores)
    ]


def with_int_labels(rows):
    return [row | {LABEL: int(row[LABEL])} for row in rows]


def read_current_versions(data_dir):
    messages = sorted(
        read_table_rows(data_dir, "txn_feed"),
        key=lambda row: (row["sent_at"], row["message_id"]),
    )
    return list({row["txn_id"]: row for row in messages}.values())


@pytest.fixture(params=["999999999.99", "99999999999.99"])
def outlier_dir(request, data_dir, tmp_path):
    """Return a directory of sample transactions with one extreme amount injected into every fold's training set."""
    table = pq.read_table(f"{data_dir}/card_txns.parquet").slice(0, 3000)
    rows = table.to_pylist()
    plain.fold(rows, 0)[0][0][AMOUNT] = Decimal(request.param)
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tmp_path / "card_txns.parquet"
    )
    return str(tmp_path)


def assert_l1_optimality(gradient, coefficients, penalty):
    """Assert the KKT conditions, which are necessary and sufficient for the L1-regularized minimum."""
    active = coefficients != 0
    penalty_gradient = (
        penalty * np.sign(coefficients) * (np.arange(len(coefficients)) > 0)
    )
    assert np.abs(gradient + penalty_gradient)[active].max() < penalty / 100
    assert (np.abs(gradient[~active]) <= penalty).all()


def with_indicators(train, rows, columns):
    """Return the design matrix for ``rows`` with one-hot columns appended, and each category's column index."""
    numeric_features = plain.build_design_matrix(train, rows)
    categories = dict.fromkeys((name, row[name]) for name in columns for row in train)
    indices = {
        category: numeric_features.shape[1] + offset
        for offset, category in enumerate(categories)
    }
    design_matrix = np.hstack([numeric_features, np.zeros((len(rows), len(indices)))])
    for row_index, row in enumerate(rows):
        design_matrix[
            row_index,
            [
                indices[name, row[name]]
                for name in columns
                if (name, row[name]) in indices
            ],
        ] = 1
    return design_matrix, indices


def test_stream_scores_each_message_once(spark, any_dir):
    train = plain.labelled(read_table_rows(any_dir, "card_txns"))
    messages = list(
        {
            row["message_id"]: row for row in read_table_rows(any_dir, "txn_feed")
        }.values()
    )
    scores = plain.build_design_matrix(train, messages) @ plain.solve_ridge(
        plain.build_design_matrix(train, train), plain.labels(train)
    )
    expected = expected_decisions(messages, scores, "message_id", "txn_id")
    assert_same_rows(
        streams.stream_score_feed(spark, any_dir).collect(), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("takes_weights", [True, False])
def test_sample_weights_apply_with_or_without_estimator_support(spark, takes_weights):
    df = spark.range(10_000).selectExpr(
        "id AS txn_id", "1.0 AS x", "id % 2 = 0 AS is_fraud", "3 - id % 2 * 2 AS n"
    )
    estimator = (
        DecisionTreeClassifier()
        if takes_weights
        else MultilayerPerceptronClassifier(layers=[1, 2], seed=1)
    )
    assert fit_and_score(
        estimator, df, df, ["x"], weight="n"
    ).first().score == pytest.approx(0.75, abs=0.01)


@pytest.mark.parametrize("categories", [9, 300])
def test_decision_tree_isolates_fraud_category_at_low_and_high_cardinality(
    spark, categories
):
    df = spark.range(600).selectExpr(
        "id AS txn_id", "1.0 AS x", f"id % {categories} AS c", "c = 7 AS is_fraud"
    )
    encoded_df = CategoryEncoder(inputCols=["c"], layout="slots").fit(df).transform(df)
    scored_df = fit_and_score(
        DecisionTreeClassifier(maxDepth=1),
        encoded_df,
        encoded_df,
        ["x"],
        indicators="indicators",
    )
    assert {(row.is_fraud, row.score) for row in scored_df.collect()} == {
        (True, 1),
        (False, 0),
    }
    with pytest.raises(ValueError, match="no rows to train on"):
        fit_and_score(DecisionTreeClassifier(), encoded_df.limit(0), encoded_df, ["x"])


def test_model_selection_beats_random_baseline_and_matches_stored_results(
    spark, data_dir, tmp_path
):
    best_models = study.archives_to_selected_model(
        spark, data_dir, str(tmp_path)
    ).collect()
    results = StoredTable(spark, f"{tmp_path}/study_results").read().collect()
    assert sorted(row[:2] for row in best_models) == list(
        product(("linear", "logistic"), ("f1", "precision"))
    )
    for best in best_models:
        fold_scores = defaultdict(list)
        for row in results:
            if row.model == best.model:
                fold_scores[row.params].append(row[best.metric])
        assert (
            best.best_score
            == pytest.approx(np.mean(fold_scores[best.params]))
            == max(map(np.mean, fold_scores.values()))
        )
        assert "l2" in json.loads(best.params)
        assert best.best_score > np.mean(
            [row.test_frauds / row.test_rows for row in results]
        )
    assert_same_rows(
        study.archives_to_selected_model(spark, data_dir).collect(), best_models
    )
