"""Example-based tests for ML pipeline stages and evaluation metrics."""

import math

import numpy as np
import pytest

from cardtrail import Roles
from cardtrail.functions.frames import create_small_df
from cardtrail.ml import encoding
from cardtrail.ml.encoding import CategoryEncoder, CategoryEncoderModel
from cardtrail.ml.polynomial import PolynomialTerms
from cardtrail.ml.scaling import MedianScaler, MedianScalerModel, fit_scales
from cardtrail.operators.metrics import evaluate_scores, compute_score_metrics
from cardtrail.plans import preparation, preparation_sql
from cardtrail.storage.models import ModelStore
from tests.support import assert_matches_sql, assert_same_rows


def test_scaling_keeps_rare_values_and_drops_empty_columns(spark, tmp_path):
    values = zip(
        [1.0, 2.0, 4.0, 10.0, None], [5, 5, 5, 5, 9], [None, math.nan, None, None, None]
    )
    df = create_small_df(spark, values, "x double, rare long, empty double")
    store = ModelStore(spark, str(tmp_path))
    store.save(MedianScaler(inputCols=df.columns).fit(df))
    model = store.load(MedianScalerModel)
    assert (model.kept(), model.dropped()) == (["x", "rare"], ["empty"])
    expected = [
        (-1, 0, None),
        (-0.5, 0, None),
        (0.5, 0, None),
        (3.5, 0, None),
        (0, 4, None),
    ]
    assert model.transform(df).collect() == expected


def test_quartiles_after_median_imputation_for_varying_null_counts(spark):
    cases = [
        (non_null_count, null_count)
        for non_null_count in range(1, 10)
        for null_count in range(12)
    ]
    rows = [
        (f, float(i * i) if i < n else None)
        for f, (n, nulls) in enumerate(cases)
        for i in range(n + nulls)
    ]
    fold_scales = fit_scales(
        create_small_df(spark, rows, "fold int, x double"), ["x"], len(cases)
    )
    for (non_null_count, null_count), scales in zip(cases, fold_scales):
        values = np.arange(non_null_count) ** 2
        imputed = np.append(values, [np.median(values)] * null_count)
        assert scales["x"] == (
            len(imputed),
            null_count,
            *np.percentile(imputed, [50, 25, 75]),
            np.median(values),
        )


def test_polynomial_terms_are_ordered_by_degree(spark):
    df = create_small_df(spark, [(2.0, 5.0), (0.0, math.inf)], "a double, b double")
    assert [
        row.terms
        for row in PolynomialTerms(inputCols=["a", "b"]).transform(df).collect()
    ] == [
        [1, 2, 5, 4, 10, 25],
        [1, 0, None, 0, None, None],
    ]
    assert PolynomialTerms(inputCols=["a", "b"], degree=3).transform(df).first().terms[
        6:
    ] == [8, 20, 50, 125]


@pytest.fixture(scope="module")
def letters(spark):
    train_df = create_small_df(
        spark,
        [(1, "b"), (2, "a"), (3, None), (4, "A"), (5, "a.b")],
        "id long, c string",
    )
    test_df = create_small_df(
        spark, [(1, "a"), (2, "z"), (3, None)], "id long, c string"
    )
    return CategoryEncoder(inputCols=["c"]).fit(train_df), test_df


def test_unseen_categories_encode_as_zeros_in_every_layout(letters):
    model, df = letters
    expected_dense = [(1, [0, 1, 0, 0, 0]), (2, [0] * 5), (3, [0, 0, 0, 0, 1])]
    assert sorted(model.transform(df).collect()) == expected_dense
    assert sorted(model.transform(df, {model.layout: "slots"}).collect()) == [
        (1, [1]),
        (2, []),
        (3, [4]),
    ]
    wide_df = model.transform(df, {model.layout: "columns"})
    assert wide_df.columns == ["id", "c_A#0", "c_a#1", "c_a.b", "c_b", "c_null"]
    assert sorted(wide_df.collect()) == [
        (i, *indicators) for i, indicators in expected_dense
    ]


def test_strict_encoding_rejects_unseen_categories(letters):
    model, df = letters
    with pytest.raises(Exception, match="unknown value 'z' in c"):
        model.transform(df, {model.handleUnknown: "error"}).collect()
    unknown_df, encoded_df = model.encode_strictly(df, "id")
    assert encoded_df is None and unknown_df.collect() == [("c", "z", 1, 2)]
    assert model.encode_strictly(df.filter("id != 2"), "id").encoded.count() == 2


@pytest.mark.parametrize(
    "name", ["one_hot_fit", "one_hot_apply", "one_hot_unknown_values"]
)
def test_encoding_matches_sql_when_vocabulary_exceeds_inline_limit(
    spark, awkward_dir, sliced, monkeypatch, name
):
    monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 3)
    job = getattr(preparation, name)
    sql = getattr(preparation_sql, name.upper())
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


def test_saved_encoder_is_applied_without_refitting(
    spark, data_dir, awkward_dir, tmp_path
):
    num_categories = preparation.one_hot_fit(spark, awkward_dir, str(tmp_path)).count()
    assert (
        sum(
            ModelStore(spark, f"{tmp_path}/encoder").load(CategoryEncoderModel)["sizes"]
        )
        == num_categories
    )
    assert (
        len(
            preparation.one_hot_apply(spark, data_dir, str(tmp_path)).first().indicators
        )
        == num_categories
    )


def test_threshold_is_inclusive_and_undefined_ratios_are_zero(spark):
    df = create_small_df(
        spark,
        [(0.9, 1), (0.5, 0), (0.4, 1), (0.05, 1), (0.01, 0), (math.nan, 0)],
        "s double, y int",
    )
    metrics_df = evaluate_scores(
        df, {"s": "s"}, [0.05, 0.5, 0.95], roles=Roles(label="y")
    )
    expected = [(0.05, 0.75, 6 / 7), (0.5, 0.5, 0.4), (0.95, 0, 0)]
    assert (
        sorted(metrics_df.select("threshold", "precision", "f1").collect()) == expected
    )
    empty_input_metrics_df = evaluate_scores(
        df.limit(0), {"s": "s"}, roles=Roles(label="y")
    )
    assert empty_input_metrics_df.collect() == [("s", 0.5, 0, 0, 0, 0, 0, 0)]


def test_tied_scores_get_half_weight_in_auc(spark):
    rows = [
        (0, 0.9, True),
        (0, 0.5, True),
        (0, 0.5, False),
        (0, 0.1, False),
        (0, 0.1, None),
        (1, 0.2, False),
    ]
    metrics_df = compute_score_metrics(
        create_small_df(spark, rows, "run int, score double, is_fraud boolean"),
        ["run"],
        0.5,
    )
    assert_same_rows(
        metrics_df.collect(),
        [(0, 2, 1, 0, 1, 0.52, 0.875), (1, 0, 0, 0, 1, 0.04, None)],
    )
