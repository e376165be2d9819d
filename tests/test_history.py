"""Example-based tests and invariant checks for the history features."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardtrail import Roles
from cardtrail.functions.frames import create_small_df
from cardtrail.functions.times import duration_micros
from cardtrail.operators.history import (
    HistorySpec,
    FeatureNaming,
    add_cross_history,
    add_history,
    add_trailing,
)
from cardtrail.operators.links import add_link_distance
from cardtrail.operators.ordering import break_timestamp_ties, sort_by_entity_time
from cardtrail.operators.repeats import flag_repeats, sweep_thresholds
from cardtrail.operators.reversals import match_reversals, split_matches
from cardtrail.plans import charges, charges_sql, features
from cardtrail.schema import TRANSACTION_SCHEMA
from cardtrail.skew.timeline import TrailingWindow
from cardtrail.storage.table import StoredTable
from tests.support import assert_matches_sql, read_table_rows

ROLES = Roles(row_id="id", time="ts", amount="amount", kind="type", label="label")
ENTITIES = {"account": ["account"], "merchant": ["merchant"]}


@pytest.fixture(scope="module")
def small(spark):
    rows = [
        (1, 1, "m1", "01 00:00:00", 10.0, "PURCHASE", 0),
        (2, 1, "m1", "01 00:00:00", 10.0, "PURCHASE", 0),
        (3, 1, "m1", "01 00:01:00", 10.0, "REVERSAL", 0),
        (4, 1, "m2", "03 00:00:00", 40.0, "PURCHASE", 1),
        (5, 1, "m2", "03 12:00:00", None, "PURCHASE", 0),
        (6, 1, "m2", "04 00:00:00", 5.0, None, 0),
        (7, 2, "m1", "01 06:00:00", 0.0, "ADDRESS_VERIFICATION", 0),
        (8, 2, "m1", "02 00:00:00", 99.0, "REVERSAL", 0),
        (9, 2, None, "07 00:00:00", 7.0, "", 0),
        (10, 2, None, "07 00:00:30", 7.0, "REVERSAL", 0),
        (11, 3, "m2", "03 06:00:00", 200.0, "PURCHASE", 1),
        (12, 3, "m1", "04 06:00:00", 20.0, "PURCHASE", 0),
    ]
    parsed_rows = [
        (*row[:3], datetime.fromisoformat(f"2024-01-{row[3]}"), *row[4:])
        for row in reversed(rows)
    ]
    schema = "id long, account long, merchant string, ts timestamp_ntz, amount double, type string, label int"
    return create_small_df(spark, parsed_rows, schema)


def column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


def test_row_window_excludes_current_row_from_sum_but_not_count(small):
    result = add_trailing(
        small, ["account"], TrailingWindow("amount", 3, "sum", "n"), roles=ROLES
    )
    assert column(result, "sum") == [0, 10, 20, 20, None, 40, 0, 0, 99, 106, 0, 200]
    assert column(result, "n") == [1, 2, 3, 3, 2, 2, 1, 2, 3, 3, 1, 2]


def test_time_window_excludes_later_ties_and_lower_bound(small):
    result = add_trailing(
        small,
        ["account"],
        TrailingWindow("amount", "2D", "sum", "n", "with_row"),
        roles=ROLES,
    )
    assert column(result, "sum") == [0, 10, 20, 10, None, 40, 0, 0, 0, 7, 0, 200]
    assert column(result, "n") == [1, 2, 3, 2, 1, 2, 1, 2, 1, 2, 1, 2]
    assert column(result, "with_row") == [
        10,
        20,
        30,
        50,
        40,
        45,
        0,
        99,
        7,
        14,
        200,
        220,
    ]


def test_cross_history_propagates_merchant_fraud_to_other_accounts(small):
    result = add_cross_history(small, {"fraud": "label"}, ENTITIES, roles=ROLES)
    assert column(result, "rw_merchant_fraud_by_account") == [
        0,
        0,
        0,
        0,
        0,
        2,
        0,
        0,
        None,
        None,
        0,
        1,
    ]


def test_tie_breaking_shifts_only_second_tied_timestamp(small):
    result = break_timestamp_ties(small, ["account"], roles=ROLES)
    assert column(result, "simultaneous_trans") == [2, 2] + [1] * 10
    shifted_df = result.select("id", "ts").exceptAll(small.select("id", "ts"))
    assert shifted_df.collect() == [(2, datetime(2024, 1, 1, 0, 0, 0, 1000))]


def test_sorting_puts_nulls_last(small):
    sorted_df = sort_by_entity_time(small, ["merchant"], ROLES)
    assert [row.id for row in sorted_df.collect()] == [
        1,
        2,
        3,
        7,
        8,
        12,
        4,
        11,
        5,
        6,
        9,
        10,
    ]


def test_reversal_matching_is_one_to_many_and_null_safe(small):
    result = split_matches(
        match_reversals(small, ["account", "merchant", "amount"], ROLES)
    )
    assert column(result.reversed_charges, "id") == [1, 2, 9]
    assert column(result.unreversed_charges, "id") == [4, 5, 6, 11, 12]
    unmatched_df = result.unmatched_reversals.select(
        "reversal_id", "account", "merchant", "amount"
    )
    assert unmatched_df.collect() == [(8, 2, "m1", 99)]
    assert set(small.columns) < set(result.reversed_charges.columns)


def test_stored_reconciliation_preserves_all_charge_columns(
    spark, awkward_dir, tmp_path
):
    summary = charges.reconcile_reversals(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(summary, charges_sql.RECONCILE_REVERSALS, awkward_dir)
    result = split_matches(StoredTable(spark, f"{tmp_path}/reconciliation").read())
    assert_matches_sql(
        result.reversed_charges.drop("merge_reversal"),
        charges_sql.REVERSED_TRANSACTIONS,
        awkward_dir,
    )


def test_repeat_threshold_is_exclusive(small):
    result = sweep_thresholds(small, ["account"], [61, 0, 30, 60], ROLES)
    assert sorted(result.collect()) == [
        (0, 0, 0),
        (30, 1, 10),
        (60, 2, 17),
        (61, 3, 27),
    ]


def test_nan_amounts_are_not_flagged_as_repeats(small):
    nan_df = small.withColumn("amount", F.lit(float("nan")))
    assert not any(column(flag_repeats(nan_df, ["account"], roles=ROLES), "repeated"))


@pytest.mark.parametrize("row_id", [2, 4, 11])
def test_features_do_not_leak_current_row_label(small, row_id):
    def compute_row_features(df):
        df = add_history(
            df,
            HistorySpec({"fraud": "label"}, ENTITIES, second_order=True, combined=True),
            ROLES,
        )
        df = add_cross_history(df, {"fraud": "label"}, ENTITIES, roles=ROLES)
        df = add_link_distance(df, list(ENTITIES.values()), max_hops=2, roles=ROLES)
        return [row for row in df.drop("label").collect() if row.id == row_id]

    flipped_label = F.when(F.col("id") == row_id, 1 - F.col("label")).otherwise(
        F.col("label")
    )
    assert compute_row_features(small) == compute_row_features(
        small.withColumn("label", flipped_label)
    )


def test_spec_lists_added_columns_in_output_order(small):
    outcomes = {"amount": "amount", "fraud": "label"}
    row_windows = [3, 5]
    time_windows = ["1h", "2d"]
    spec = HistorySpec(
        outcomes, ENTITIES, row_windows, time_windows, second_order=True, combined=True
    )
    assert add_history(small, spec, ROLES).columns == small.columns + spec.columns()
    assert len(spec.columns()) == (6 * len(ENTITIES) + 2) * len(outcomes) * (
        len(row_windows) + len(time_windows)
    )


def test_second_order_features_are_skipped_without_time_windows(small):
    spec = HistorySpec(
        {"amount": "amount"},
        {"account": ["account"]},
        time_windows=[],
        second_order=True,
    )
    added_columns = add_history(small, spec, ROLES).columns[-2:]
    assert (
        added_columns
        == spec.columns()
        == ["ma_amount_account_3", "man_amount_account_3"]
    )


def test_applies_custom_feature_naming_and_rejects_collisions(small):
    compact_naming = FeatureNaming(
        "{stat}_{value}{entity}{width}",
        row_stats=("MA", "MAn"),
        time_stats=("RW", "RWn"),
    )
    spec = HistorySpec(
        {"amount": "amount"},
        {"": ["account"]},
        time_windows=["2D"],
        naming=compact_naming,
    )
    assert spec.columns() == [
        "MA_amount3",
        "MAn_amount3",
        "RW_amount2D",
        "RWn_amount2D",
    ]
    with pytest.raises(ValueError, match="ma_amount"):
        add_history(
            small,
            HistorySpec(
                {"amount": "amount"}, ENTITIES, naming=FeatureNaming("{stat}_{value}")
            ),
            ROLES,
        )


def test_duration_parsing():
    assert [duration_micros(text) for text in ("2D", "1h30min", "1.5s", "3 ms")] == [
        172_800e6,
        5_400e6,
        1.5e6,
        3_000,
    ]
    for text in ("", "2", "1M", "-1d", "0s"):
        with pytest.raises(ValueError):
            duration_micros(text)


def test_feature_table_preserves_input_columns_and_is_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        features.build_feature_table(spark, awkward_dir, str(tmp_path))
    stored_df = StoredTable(spark, f"{tmp_path}/feature_table").read()
    assert stored_df.count() == len(read_table_rows(awkward_dir, "card_txns"))
    assert {*TRANSACTION_SCHEMA.names, "sequence", "simultaneous_trans"} < set(
        stored_df.columns
    )
