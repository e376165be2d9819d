"""Test that folds keep train and test customers disjoint and that draws follow the sampling probabilities."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardtrail.functions.frames import create_small_df
from cardtrail.operators import sampling
from cardtrail.operators.folds import ExpandingFolds, explode_folds
from cardtrail.operators.sampling import (
    NoPositiveWeightsError,
    oversample_training,
    resample,
)
from cardtrail.plans import samples, samples_sql
from cardtrail.plans.settings import (
    ACCOUNT,
    CUSTOMER,
    LABEL,
    SEED,
    TIME,
    read_transactions,
)
from tests.support import run_sql, read_table_rows


def expected_draws(rows):
    labels_by_account = defaultdict(list)
    for row in rows:
        if row[ACCOUNT] is not None and row[LABEL] is not None:
            labels_by_account[row[ACCOUNT]].append(row[LABEL])
    fraud_rates = {
        account: sum(labels) / len(labels)
        for account, labels in labels_by_account.items()
    }
    total_weight = sum(fraud_rates.get(row[ACCOUNT], 0) for row in rows)
    return {
        row["txn_id"]: len(rows) * fraud_rates.get(row[ACCOUNT], 0) / total_weight
        for row in rows
    }


def assert_unbiased(draw_counts, rows):
    expected = expected_draws(rows)
    assert sum(draw_counts.values()) == len(rows)
    assert all(expected[txn_id] > 0 for txn_id, count in draw_counts.items() if count)
    for column in ("txn_id", ACCOUNT, LABEL):
        actual_counts, expected_counts = Counter(), Counter()
        for row in rows:
            actual_counts[row[column]] += draw_counts[row["txn_id"]]
            expected_counts[row[column]] += expected[row["txn_id"]]
        assert all(
            abs(actual_counts[key] - mean) <= 5 * math.sqrt(mean) + 4
            for key, mean in expected_counts.items()
        )
    # Counts from independent draws have a variance close to their mean; a deterministic allocation would not.
    variance = sum(
        (draw_counts[txn_id] - mean) ** 2 for txn_id, mean in expected.items()
    ) / len(rows)
    assert 0.7 < variance < 1.3


def test_resampling_is_weighted_by_fraud_rate(spark, any_dir, either_way):
    rows = read_table_rows(any_dir, "card_txns")
    draws = samples.weighted_resample(spark, any_dir).collect()
    assert sorted(draw.draw_no for draw in draws) == list(range(len(rows)))
    assert {draw[1:] for draw in draws} <= {
        (r["txn_id"], r[ACCOUNT], r["transaction_amount"], r[LABEL]) for r in rows
    }
    assert_unbiased(Counter(draw.txn_id for draw in draws), rows)


def test_resampling_depends_only_on_rows_and_seed(
    spark, awkward_dir, request, monkeypatch
):
    def collect_draws(df, seed=SEED):
        return sorted(resample(df, ACCOUNT, seed).select("draw_no", "txn_id").collect())

    df = read_transactions(spark, awkward_dir)
    baseline = collect_draws(df)
    assert collect_draws(df, SEED + 1) != baseline
    request.getfixturevalue("sliced")
    monkeypatch.setattr(sampling, "_MAX_LOTS_PER_PIECE", 2)
    assert collect_draws(df.orderBy(F.desc("txn_id")).repartition(7)) == baseline


def test_each_fold_oversamples_its_own_training_rows(spark, any_dir):
    rows_by_id = {row["txn_id"]: row for row in read_table_rows(any_dir, "card_txns")}
    result = samples.split_and_oversample(spark, any_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        row[:3] for row in run_sql(samples_sql.FOLD_SAMPLES, any_dir)[1]
    )
    assert {row.copies for row in result if row.role == "test"} == {1}
    for fold in range(3):
        draw_counts = Counter(
            {
                row.txn_id: row.copies
                for row in result
                if (row.fold, row.role) == (fold, "train")
            }
        )
        assert_unbiased(draw_counts, [rows_by_id[txn_id] for txn_id in draw_counts])


def _make_customers(spark, count, frauds=()):
    rows = [(i, i, i, None, i in frauds) for i in range(count)]
    schema = f"txn_id long, {CUSTOMER} long, {ACCOUNT} long, {TIME} timestamp_ntz, {LABEL} boolean"
    return create_small_df(spark, rows, schema)


def test_single_positive_weight_row_is_always_sampled(spark):
    assert [
        row.txn_id
        for row in resample(_make_customers(spark, 50, frauds=[7]), ACCOUNT).collect()
    ] == [7] * 50


def test_resampling_raises_without_positive_weights(spark):
    with pytest.raises(NoPositiveWeightsError):
        resample(_make_customers(spark, 10), ACCOUNT)
    weighted_df = sampling.add_sampling_weights(_make_customers(spark, 10), ACCOUNT)
    assert {row.draw_chance for row in weighted_df.collect()} == {None}


def test_fold_without_fraud_raises_if_strict_and_is_unchanged_otherwise(spark):
    df = _make_customers(spark, 10, frauds=[5])
    folds_df = ExpandingFolds(df, CUSTOMER).samples(df)
    with pytest.raises(NoPositiveWeightsError, match=r"\[0\]"):
        oversample_training(folds_df, ACCOUNT, 3)
    train_df = explode_folds(
        oversample_training(folds_df, ACCOUNT, 3, strict=False)
    ).filter("role = 'train' AND copies > 0")
    unchanged_rows = [(0, txn_id, 1) for txn_id in range(4)]
    assert sorted(train_df.select("fold", "txn_id", "copies").collect()) == [
        *unchanged_rows,
        (1, 5, 6),
        (2, 5, 8),
    ]


def test_remainder_customers_are_only_used_for_training(spark):
    splits = defaultdict(list)
    for row in (
        ExpandingFolds(_make_customers(spark, 10), CUSTOMER)
        .assignments()
        .orderBy(CUSTOMER)
        .collect()
    ):
        splits[row.fold, row.role].append(row[CUSTOMER])
    assert [splits[fold, "test"] for fold in range(3)] == [[4, 5], [6, 7], [8, 9]]
    assert [splits[fold, "train"] for fold in range(3)] == [
        list(range(end)) for end in (4, 6, 8)
    ]


def test_seed_randomizes_customer_order_reproducibly(spark):
    def get_customer_order(seed):
        ranked_df = ExpandingFolds(
            _make_customers(spark, 20), CUSTOMER, seed=seed
        ).ranked
        return [row[CUSTOMER] for row in ranked_df.orderBy("entity_rank").collect()]

    assert get_customer_order(1) == get_customer_order(1) != get_customer_order(2)
    assert sorted(get_customer_order(1)) == get_customer_order(None) == list(range(20))


def test_too_few_customers_fail_fold_assignment_and_leave_holdout_empty(spark):
    df = _make_customers(spark, 3)
    folds = ExpandingFolds(df, CUSTOMER)
    with pytest.raises(ValueError, match="3 folds"):
        folds.assign(df)
    assert {row.role for row in folds.hold_out(df).collect()} == {"train"}
