"""Single-pass window aggregation matches the Timeline implementation. All test data is synthetic."""

from dataclasses import replace

import pyarrow as pa
import pytest

from cardtrail import Roles
from cardtrail.operators.calendar import add_calendar
from cardtrail.operators.history import (
    SHIFTED_TIME,
    HistorySpec,
    add_history,
    feature_table,
)
from cardtrail.operators.ordering import break_timestamp_ties
from cardtrail.skew.census import MIN_HOT_KEY_ROWS_SETTING
from cardtrail.skew.running_sums import EntityWindows, with_windows
from cardtrail.skew.slices import AT
from cardtrail.skew.timeline import TrailingWindow
from tests.support import (
    assert_same_rows,
    physical_plan,
    count_shuffled_and_written_rows,
    session_settings,
)

ROLES = Roles(row_id="id", time="ts")
ENTITIES = {"account": ["account"], "shop": ["shop"]}
SPEC = HistorySpec({"amount": "amount"}, ENTITIES, second_order=True, combined=True)


def make_purchases(
    spark,
    count,
    amount="CAST(sin(id) * 900 AS decimal(18,2))",
    shop="id % 5",
    hour="pmod(hash(id), 900)",
):
    return spark.range(0, count, numPartitions=2).selectExpr(
        "id",
        "if(id % 41 = 0, NULL, id % 23) AS account",
        f"if(id % 43 = 0, NULL, string({shop})) AS shop",
        f"if(id % 47 = 0, NULL, TIMESTAMP_NTZ '2024-03-01 00:00:00' + ({hour}) * INTERVAL 1 HOUR) AS ts",
        f"if(id % 13 = 0, NULL, {amount}) AS amount",
        "string(id) AS `a.note`",
    )


def compute_history_via_timelines(df, spec=SPEC):
    shifted_df = break_timestamp_ties(df, ["account"], SHIFTED_TIME, ROLES)
    return add_calendar(
        add_history(shifted_df, spec, Roles(row_id="id", time=SHIFTED_TIME)),
        SHIFTED_TIME,
    )


@pytest.mark.parametrize(
    "amount",
    [
        "CAST(sin(id) * 900 AS decimal(18,2))",
        "CAST(sin(id) * 1e25 AS decimal(30,2))",
        "id % 3 = 0",
    ],
)
def test_feature_table_uses_one_pass_per_entity_across_arrow_batches(spark, amount):
    df = make_purchases(spark, 1_500, amount, hour="12 * pmod(hash(id), 30)")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        features_df = feature_table(df, SPEC, ["account"], ROLES)
        expected_df = compute_history_via_timelines(df)
        assert physical_plan(features_df).count("Window ") == 1
        assert features_df.dtypes == expected_df.dtypes
        assert_same_rows(features_df.collect(), expected_df.collect())


@pytest.mark.parametrize("amount", ["CAST(sin(id) * 900 AS decimal(18,2))", "sin(id)"])
def test_rows_excluded_from_output_still_contribute_to_history(spark, amount):
    df = make_purchases(spark, 300, amount).selectExpr("*", "nullif(id % 3, 0) AS mark")
    spec = HistorySpec({"amount": "amount"}, ENTITIES, time_windows=[])
    expected_df = compute_history_via_timelines(df, spec).filter("mark IS NOT NULL")
    expected_df = expected_df.withColumns(
        {name: expected_df[name].cast("double") for name in spec.columns()}
    )
    assert_same_rows(
        feature_table(df, spec, ["account"], ROLES, "mark", True).collect(),
        expected_df.collect(),
    )


def test_overflow_is_raised_only_when_window_sum_overflows():
    def compute_totals(width):
        batch = pa.record_batch(
            {"key": [1] * 4, AT: range(4), "value": [2**62 - 1] * 4}
        )
        entity = EntityWindows(
            ["key"], [[TrailingWindow("value", width, total="total")]]
        )
        (result_batch,) = with_windows(
            [batch], [*batch.schema.names, "total"], ["key"], [entity]
        )
        return result_batch.columns[-1].to_pylist()

    assert compute_totals(2) == [2**62 - 1, *[2**63 - 2] * 3]
    with pytest.raises(OverflowError):
        compute_totals(3)


def test_hot_key_does_not_trigger_extra_full_shuffle(spark):
    df = make_purchases(
        spark, 20_000, shop="if(id % 4 = 0, 0, id % 500)", hour="pmod(hash(id), 9000)"
    )
    expected = compute_history_via_timelines(df).collect()
    actual = []
    with session_settings(spark, {MIN_HOT_KEY_ROWS_SETTING: "8"}):
        row_counts = count_shuffled_and_written_rows(
            spark,
            lambda: actual.extend(
                feature_table(df, SPEC, ["account"], ROLES).collect()
            ),
        )
    assert sorted(actual) == sorted(expected)
    assert row_counts[0] < 2.3 * 20_000 and row_counts[1] == 0


@pytest.mark.parametrize(
    "hour, span, is_swept",
    [
        ("pmod(hash(id), 99000)", "2d", True),
        ("id div 100 / 3600000", "1ms", None),
        ("id % 3", "2d", False),
    ],
    ids=["long gaps", "shifts past later rows", "one burst"],
)
def test_hot_key_windows_include_full_history(spark, hour, span, is_swept):
    df = make_purchases(spark, 6_000, shop="if(id % 3 = 0, 0, id)", hour=hour)
    spec = replace(SPEC, time_windows=[span])
    expected = compute_history_via_timelines(df, spec).collect()
    with session_settings(spark, {MIN_HOT_KEY_ROWS_SETTING: "8"}):
        features_df = feature_table(df, spec, ["account"], ROLES)
        assert is_swept in (None, "MapInArrow" in physical_plan(features_df))
        assert sorted(features_df.collect()) == sorted(expected)
