"""Check the jobs' physical plans for performance regressions."""

import re

import pytest

from cardtrail.operators import links
from cardtrail.operators.history import feature_table
from cardtrail.plans import charges, features, preparation, profiling, samples, scores
from cardtrail.plans.settings import ACCOUNT, read_transactions
from cardtrail.sources.deliveries import decode_csv, decode_json_lines
from cardtrail.sources.tables import read_table
from cardtrail.storage.scratch import materialize
from tests.support import get_plan_node_names, physical_plan, session_settings

# Methods with more bytes of bytecode than this are interpreted by the JVM rather than JIT-compiled.
JIT_METHOD_SIZE_LIMIT = 8_000

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (features.rolling_time, 1),
        (features.separate_simultaneous, 1),
        (features.entity_features, 2),
        (features.rolling_feature_set, 2),
        (features.cross_entity_features, 3),
        (charges.flag_repeats, 1),
        (charges.reconcile_reversals, 2),
        (profiling.approx_profile_numeric, 2),
        (preparation.one_hot_apply, 0),
        (preparation.polynomial_features, 0),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(
    spark, data_dir, job, shuffles
):
    plan = physical_plan(job(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|InArrow|InPandas", plan)


def test_four_hops_shuffle_unresolved_rows_five_times(spark, data_dir, monkeypatch):
    cached_plans = []
    materialized_plans = []
    df_class = type(spark.range(0))
    persist = df_class.persist
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df, level: cached_plans.append(get_plan_node_names(df))
        or persist(df, level),
    )
    monkeypatch.setattr(
        links,
        "materialize",
        lambda df: materialized_plans.append(get_plan_node_names(df))
        or materialize(df),
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        features.fraud_link_distance(spark, data_dir)
    plans = [*cached_plans, materialized_plans[-1]]
    # Subtract the two additional shuffles per hop, one for each entity's bounds.
    assert [nodes.count("Exchange") - 2 for nodes in plans] == [2, 1, 1, 1]
    assert not re.search("Window|Python|InArrow|InPandas", str(plans))


def test_semi_join_filters_reversal_candidates_before_shuffle(spark, data_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = physical_plan(charges.reversed_transactions(spark, data_dir))
    assert "FullOuter" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_feature_table_uses_one_shuffle_per_entity(spark, data_dir):
    features_df = feature_table(
        read_transactions(spark, data_dir), features.SPENDING_HISTORY, [ACCOUNT]
    )
    assert physical_plan(features_df).count("Exchange") == 2


def test_scan_prunes_unused_columns(spark, awkward_dir, either_way):
    plan = physical_plan(features.rolling_rows(spark, awkward_dir))
    (columns,) = set(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert re.findall(r"(\w+)#", columns) == [
        "txn_id",
        ACCOUNT,
        "transaction_date_time",
        "transaction_amount",
    ]


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    assert "PushedFilters: [IsNotNull(is_fraud)]" in physical_plan(
        scores.precision_f1(spark, data_dir)
    )
    assert "EqualNullSafe(transaction_type,REVERSAL)" in physical_plan(
        charges.reconcile_reversals(spark, data_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        features.sort_entity_time,
        samples.expanding_folds,
        samples.weighted_resample,
        profiling.density_curve,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(spark, data_dir, job):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        physical_plan(job(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "decoder, table, parser",
    [
        (decode_csv, "csv_files", "StartsWith(content"),
        (decode_json_lines, "json_files", "from_json("),
    ],
)
def test_each_file_is_parsed_once(spark, data_dir, decoder, table, parser):
    assert physical_plan(decoder(read_table(spark, data_dir, table))).count(parser) == 1


@pytest.mark.parametrize(
    "job",
    [
        features.entity_features,
        lambda spark, data_dir: decode_csv(read_table(spark, data_dir, "csv_files")),
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_dir, sliced, capsys, job
):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "100"},
    ):
        job(spark, awkward_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_SIZE_LIMIT
    )
