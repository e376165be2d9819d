"""Test quantiles, sketches, previews, and edge cases of histograms and density curves."""

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardtrail.functions.frames import create_small_df
from cardtrail.operators.density import density_curve
from cardtrail.operators.histogram import histogram
from cardtrail.operators.profile import describe, preview
from cardtrail.operators.quantiles import OrderStatistics, exact_quantiles
from cardtrail.operators.sketches import sketch_categorical, sketch_numeric
from cardtrail.plans import preparation, profiling
from tests.support import assert_same_rows, finite_values, read_table_rows

RNG = np.random.default_rng(0)
SAMPLE_SIZE = 40_001
DISTRIBUTIONS = {
    "normal": RNG.normal(size=SAMPLE_SIZE),
    "every_magnitude": RNG.choice([-1, 1], SAMPLE_SIZE)
    * 10.0 ** RNG.uniform(-320, 308, SAMPLE_SIZE),
    "neighbouring_doubles": 1 + RNG.integers(0, 5, SAMPLE_SIZE) * 2.0**-52,
    "clusters_within_clusters": 1000
    + 10.0 ** RNG.integers(-12, 0, SAMPLE_SIZE) * RNG.random(SAMPLE_SIZE),
    "mostly_zero": np.where(
        RNG.random(SAMPLE_SIZE) < 0.7, -0.0, RNG.exponential(size=SAMPLE_SIZE)
    ),
    "constant": np.full(SAMPLE_SIZE, 5.0),
}


def test_order_statistics_are_exact_across_distributions(spark):
    ranks = [0, 1, 9_999, 20_000, 30_001, SAMPLE_SIZE - 1]
    order_stats = OrderStatistics(
        spark.createDataFrame(pa.table(DISTRIBUTIONS)), list(DISTRIBUTIONS)
    )
    actual = order_stats.at({series: ranks for series in order_stats.present})
    assert actual == {
        (0, name): {rank: np.sort(values)[rank] for rank in ranks}
        for name, values in DISTRIBUTIONS.items()
    }


def test_quantiles_interpolate_and_skip_missing_values(spark):
    values = (1.0, 2.0, 4.0, 10.0, None, math.nan, math.inf)
    df = create_small_df(
        spark, [(value, None) for value in values], "x double, none double"
    )
    assert exact_quantiles(df, ["x", "none"]) == {"x": [1.75, 3.0, 5.5]}


def assert_close_in_rank(estimate, values, quantile):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_numeric_profile_is_within_error_bounds(spark, any_dir):
    rows = read_table_rows(any_dir, "card_txns")
    profile = profiling.approx_profile_numeric(spark, any_dir).collect()
    assert len(profile) == 12
    for stats in profile:
        values = finite_values(rows, stats.column_name)
        assert (stats.value_count, stats.missing_count) == (
            len(values),
            len(rows) - len(values),
        )
        assert stats.distinct_count == pytest.approx(len(set(values)), rel=0.03)
        if not len(values):
            assert stats.mean is stats.min_value is stats.q50 is None
            continue
        exact = (values.mean(), min(values), max(values))
        assert (stats.mean, stats.min_value, stats.max_value) == pytest.approx(exact)
        for quantile, estimate in {
            0.25: stats.q25,
            0.5: stats.q50,
            0.75: stats.q75,
        }.items():
            assert_close_in_rank(estimate, values, quantile)


def test_approx_categorical_profile_is_within_error_bounds(spark, any_dir):
    rows = read_table_rows(any_dir, "card_txns")
    profile = profiling.approx_profile_categorical(spark, any_dir).collect()
    assert len(profile) == 7
    for stats in profile:
        values = [row[stats.column_name] for row in rows]
        counts = Counter(
            str(v).lower() if isinstance(v, bool) else v
            for v in values
            if v is not None
        )
        assert (stats.value_count, stats.missing_count) == (
            counts.total(),
            values.count(None) + counts[""],
        )
        assert stats.distinct_count == pytest.approx(len(counts), rel=0.03)
        assert counts[stats.top_value] >= max(counts.values()) - 0.001 * counts.total()
        assert abs(stats.top_count - counts[stats.top_value]) <= 0.001 * counts.total()


def test_sketch_returns_top_value_even_when_all_values_are_distinct(spark):
    unique_col = F.col("id").cast("string")
    rare_col = F.when(F.col("id") % 400 == 0, "x").otherwise(unique_col)
    df = spark.range(200_000).select(unique_col.alias("unique"), rare_col.alias("rare"))
    profile = {row.column_name: row for row in sketch_categorical(df).collect()}
    assert (
        int(profile["unique"].top_value) in range(200_000)
        and profile["unique"].top_count <= 200
    )
    assert (
        profile["rare"].top_value == "x" and abs(profile["rare"].top_count - 500) <= 200
    )


def test_approx_preprocess_stats_are_within_error_bounds(spark, any_dir):
    rows = read_table_rows(any_dir, "card_txns")
    for stats in preparation.approx_preprocess_stats(spark, any_dir).collect():
        values = finite_values(rows, stats.feature)
        assert (stats.missing_count, stats.dropped) == (
            len(rows) - len(values),
            not len(values),
        )
        if not stats.dropped:
            imputed = np.append(values, [stats.median] * stats.missing_count)
            assert_close_in_rank(stats.median, values, 0.5)
            assert_close_in_rank(stats.q25, imputed, 0.25)
            assert_close_in_rank(stats.q75, imputed, 0.75)
            assert stats.scale == (stats.q75 - stats.q25 or 1) > 0


def test_binned_density_curves_approximate_exact_kde(spark, any_dir):
    rows = read_table_rows(any_dir, "card_txns")
    curves = (
        profiling.approx_density_curves(spark, any_dir)
        .toArrow()
        .to_pandas()
        .sort_values("point")
    )
    assert len(curves) == 3 * 2 * 200
    for (feature, label), curve in curves.groupby(["feature", "is_fraud"]):
        values = finite_values(
            [row for row in rows if row["is_fraud"] == label], feature
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min(), values.max(), 200)
        kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2)
        exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert np.allclose(curve.x, x) and np.allclose(curve.bandwidth, bandwidth)
        assert np.abs(curve.density - exact).max() < 0.001 * exact.max()


def test_preview_returns_source_rows_independent_of_partitioning(spark, awkward_dir):
    rows_by_id = {
        row["txn_id"]: tuple(row.values())
        for row in read_table_rows(awkward_dir, "card_txns")
    }
    result = profiling.preview_rows(spark, awkward_dir).collect()
    sections = {
        name: sorted((r.position, r.txn_id) for r in result if r.section == name)
        for name in ("head", "sample")
    }
    assert sections["head"] == list(enumerate(sorted(rows_by_id)[:10], start=1))
    assert [position for position, _ in sections["sample"]] == list(range(1, 11))
    assert len({txn_id for _, txn_id in sections["sample"]}) == 10
    assert_same_rows(
        [row[2:] for row in result], [rows_by_id[row.txn_id] for row in result]
    )

    repartitioned_df = spark.read.parquet(
        f"{awkward_dir}/card_txns.parquet"
    ).repartition(5)
    assert_same_rows(preview(repartitioned_df, seed=profiling.SEED).collect(), result)
    assert {row.txn_id for row in preview(repartitioned_df, seed=1).collect()} != {
        row.txn_id for row in result
    }
    assert preview(repartitioned_df.limit(3)).count() == 6


@pytest.mark.parametrize(
    "kind, number", [("decimal(18,2)", Decimal), ("long", int), ("double", float)]
)
def test_histogram_bins_capped_values_but_sums_original_values(spark, kind, number):
    amounts = [number(a) for a in (10, 10, 10, 40, 5, 0, 99, 7, 7, 200, 20)] + [None]
    df = create_small_df(spark, zip(amounts), f"amount {kind}")
    assert sorted(histogram(df, "amount", bins=4, cap=40).collect()) == [
        (0, 0, 10, 4, 19, False),
        (1, 10, 20, 3, 30, False),
        (2, 20, 30, 1, 20, False),
        (3, 30, 40, 3, 339, True),
    ]
    all_capped_df = histogram(df, "amount", bins=2, cap=0)
    assert sorted(all_capped_df.collect()) == [
        (0, -0.5, 0, 0, 0, False),
        (1, 0, 0.5, 11, 408, True),
    ]


def test_histogram_compares_bin_edges_without_precision_loss(spark):
    amounts = [
        "0.00",
        "3333333333333333.32",
        "3333333333333333.33",
        "9999999999999999.99",
    ]
    df = create_small_df(spark, zip(map(Decimal, amounts)), "amount decimal(18,2)")
    assert [
        row.txn_count for row in sorted(histogram(df, "amount", bins=3).collect())
    ] == [2, 1, 1]


def test_histogram_and_density_curve_are_empty_for_degenerate_input(spark):
    df = create_small_df(
        spark, [(None, 5.0), (None, 5.0)], "nothing decimal(18,2), constant double"
    )
    assert histogram(df, "nothing").count() == 0
    assert (
        density_curve(df, "nothing").count()
        == density_curve(df, "constant").count()
        == 0
    )


@pytest.mark.parametrize("profile", [describe, sketch_numeric])
def test_distinct_count_preserves_long_precision(spark, profile):
    assert (
        profile(create_small_df(spark, [(2**62,), (2**62 + 1,)], "id long"))
        .first()
        .distinct_count
        == 2
    )


def test_sketches_handle_empty_table(spark):
    df = create_small_df(spark, [], "`a.b` string, n double")
    assert sketch_categorical(df).collect() == [("a.b", 0, 0, 0, 0, None, None)]
    assert sketch_numeric(df).collect() == [("n", 0, 0, 0, 0, *[None] * 6)]


@pytest.mark.parametrize("profile", [describe, sketch_numeric, sketch_categorical])
def test_profile_is_empty_for_timestamp_only_table(spark, profile):
    assert (
        profile(create_small_df(spark, [(None,)], "at timestamp_ntz")).collect() == []
    )


def test_describe_handles_empty_table(spark):
    report_df = describe(
        create_small_df(spark, [], "`a.b` string, n double, at timestamp_ntz")
    )
    empty_stats = (0, 0, 0, 0, *[None] * 9)
    assert sorted(report_df.collect()) == [
        ("a.b", "categorical", *empty_stats),
        ("n", "numeric", *empty_stats),
    ]
