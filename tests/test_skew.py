"""Splitting a hot key preserves results and distributes rows roughly evenly across tasks."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardtrail import Roles
from cardtrail.functions.frames import create_small_df
from cardtrail.functions.times import duration_micros
from cardtrail.skew import dominance, joins
from cardtrail.skew.census import MAX_UNSPLIT_ROWS, MIN_HOT_KEY_ROWS_SETTING, SkewStats
from cardtrail.skew.joins import join_on_keys, salted_lookup_join
from cardtrail.skew.pairs import skew_full_outer_join
from cardtrail.skew.running import running_totals
from cardtrail.skew.timeline import Timeline, TrailingWindow
from tests.support import assert_same_rows, session_settings

ROLES = Roles(row_id="id", time="t")
START = datetime(1969, 12, 31, 23, 59, 40)
WINDOW_SIZES = [1, 2, 3, 25, 500, "1s", "2s", "7s", "1min", "1d"]


def reference_window_aggregates(rows, width):
    """Compute trailing window aggregates over (id, key, time, value) rows in plain Python.

    Map each row ID to (sum excluding the current row, count including it, sum including it).
    """
    results = {}
    for row_id, key, time, value in rows:
        if key is None or time is None:
            results[row_id] = (None, None, None)
            continue
        history = sorted(
            (t, i, v)
            for i, k, t, v in rows
            if k == key and t is not None and (t, i) <= (time, row_id)
        )
        if isinstance(width, int):
            window_rows = history[-width:]
        else:
            window_rows = [
                row
                for row in history
                if time - row[0] < timedelta(microseconds=duration_micros(width))
            ]
        values = [v for _, _, v in window_rows if v is not None]
        results[row_id] = (
            None if value is None else sum(values) - value,
            len(values),
            sum(values),
        )
    return results


def assert_windows_match_reference(
    spark, rows, widths, schema="id long, k string, t timestamp_ntz, v long"
):
    df = create_small_df(spark, rows, schema)
    windows = [
        TrailingWindow("v", width, f"earlier{i}", f"count{i}", f"total{i}")
        for i, width in enumerate(widths)
    ]
    timeline = Timeline(df, ["k"], widths, ROLES)
    reference = [reference_window_aggregates(rows, width) for width in widths]
    expected = [
        (row[0], *(result for window in reference for result in window[row[0]]))
        for row in rows
    ]
    assert sorted(
        timeline.add_trailing(df, windows).drop("k", "t", "v").collect()
    ) == sorted(expected)
    return timeline


@settings(
    max_examples=20,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    seed=st.integers(0, 10**6),
    instants=st.sampled_from([1, 3, 40, 400]),
    widths=st.lists(st.sampled_from(WINDOW_SIZES), min_size=1, max_size=4, unique=True),
)
def test_sliced_windows_match_reference(spark, sliced, seed, instants, widths):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    rows = [
        (
            row_id,
            maybe_null(
                rng.choice(
                    ["busy", "busy", "busy", 'also "busy"', f"quiet{rng.randrange(20)}"]
                )
            ),
            maybe_null(START + timedelta(seconds=rng.randrange(instants))),
            maybe_null(rng.randrange(-5, 100)),
        )
        for row_id in rng.sample(range(-500, 500), 240)
    ]
    assert assert_windows_match_reference(spark, rows, widths).is_sliced


@pytest.mark.parametrize(
    "kind, time_of",
    [
        ("date", lambda n: date(2024, 3, 1) + timedelta(days=n)),
        (
            "timestamp",
            lambda n: datetime(2024, 3, 9, tzinfo=timezone.utc)
            + timedelta(hours=12 * n),
        ),
    ],
)
def test_time_column_supports_dates_and_timezone_aware_timestamps(
    spark, either_way, kind, time_of
):
    rows = [(i, "a", time_of(i % 13), i) for i in range(60)]
    assert_windows_match_reference(
        spark, rows, ["2d"], f"id long, k string, t {kind}, v long"
    )


def test_max_decimal_amounts_sum_exactly(spark, either_way):
    rows = [
        (i, "a", START + timedelta(seconds=i), Decimal("9999999999999999.99"))
        for i in range(80)
    ]
    assert_windows_match_reference(
        spark, rows, [30, "1min"], "id long, k string, t timestamp_ntz, v decimal(18,2)"
    )


def test_doubles_outside_window_cause_no_rounding_error(spark):
    values = [1e15, 0.1, float("nan"), float("inf"), 0.25]
    rows = [(i, "a", START + timedelta(seconds=i), v) for i, v in enumerate(values)]
    df = create_small_df(spark, rows, "id long, k string, t timestamp_ntz, v double")
    result = Timeline(df, ["k"], ["4s"], ROLES).add_trailing(
        df, [TrailingWindow("v", "4s", "earlier", "n")]
    )
    assert result.orderBy("id").select("earlier", "n").collect() == [
        (0, 1),
        (1e15, 2),
        (None, 2),
        (None, 2),
        (0.1, 2),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_double_sums_preserve_precision_at_any_magnitude(spark, either_way, ansi):
    values = [
        4e-10,
        4e-10,
        4e-10,
        1e17,
        0.1,
        0.2,
        0.0,
        None,
        -1.5e308,
        5e-324,
        5e-324,
        1e-300,
        1 / 3,
    ] * 3
    rows = [(i, "a", START + timedelta(seconds=i), v) for i, v in enumerate(values)]
    df = create_small_df(spark, rows, "id long, k string, t timestamp_ntz, v double")
    windows = [
        TrailingWindow("v", 2, "by_rows"),
        TrailingWindow("v", "2s", "by_time", total="both"),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = sorted(
            Timeline(df, ["k"], [2, "2s"], ROLES).add_trailing(df, windows).collect()
        )
    for row, prev_value in zip(actual, [0.0, *values]):
        assert (
            row.by_rows == row.by_time == (None if row.v is None else prev_value or 0)
        )
        assert row.both == pytest.approx(
            (prev_value or 0) + (row.v or 0), rel=1e-15, abs=0
        )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: half of the rows have key 0, and two thirds of those share one timestamp."""
    in_burst = (F.col("id") % 2 == 0) & (F.col("id") % 3 > 0)
    epoch_seconds = F.when(in_burst, 30_000).otherwise(
        F.pmod(F.hash("id"), F.lit(100_000))
    )
    return spark.range(120_000).select(
        "id",
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 5_000).alias("k"),
        F.timestamp_seconds(epoch_seconds).alias("t"),
        (F.col("id") % 7).alias("v"),
    )


def _run_trailing_windows(rows):
    windows = [
        TrailingWindow("v", 10, "a", "b"),
        TrailingWindow("v", "10min", "c", "d"),
        TrailingWindow("v", "10h", "e", "f"),
    ]
    return Timeline(rows, ["k"], [10, "10min", "10h"], ROLES).add_trailing(
        rows, windows, [TrailingWindow("e", "10h", "g")]
    )


def _run_large_row_window(rows):
    return Timeline(rows, ["k"], [10_000], ROLES).add_trailing(
        rows, [TrailingWindow("v", 10_000, "a", "b")]
    )


def _run_lag(rows):
    return Timeline(rows, ["k"], [2], ROLES).add_previous(rows, "gap", {"before": "id"})


def _run_running_totals(rows):
    return running_totals(
        rows, ["t", "id"], {"so_far": F.col("v")}, ["k"], {"in_all": F.col("v")}
    )


def _run_lookup(rows):
    return salted_lookup_join(
        rows, rows.groupBy("k").agg(F.sum("v").alias("sum")), ["k"], "id"
    )


def _run_full_outer_pairs(rows):
    small_df = rows.filter("id < 12").select(F.col("id").alias("other"), "k")
    return skew_full_outer_join(rows, small_df, ["k"], "id", "other", SkewStats(rows))


@pytest.mark.parametrize(
    "work",
    [
        _run_trailing_windows,
        _run_large_row_window,
        _run_lag,
        _run_running_totals,
        _run_lookup,
        _run_full_outer_pairs,
    ],
)
def test_splitting_hot_key_balances_partitions_and_preserves_result(
    spark, lopsided, work
):
    def run(min_hot_key_rows):
        shuffle_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        size_conf = {
            "spark.sql.shuffle.partitions": "32",
            MIN_HOT_KEY_ROWS_SETTING: min_hot_key_rows,
        }
        with session_settings(spark, shuffle_conf | size_conf):
            partitions = (
                work(lopsided)
                .groupBy(F.spark_partition_id())
                .agg(F.count("*"), F.sum(F.hash("*")))
                .collect()
            )
        row_count = sum(part[1] for part in partitions)
        return max(part[1] for part in partitions) / row_count, (
            row_count,
            sum(part[2] for part in partitions),
        )

    (max_share_before, unsplit_result), (max_share_after, split_result) = run(
        "1000000000"
    ), run("1000")
    assert split_result == unsplit_result
    assert max_share_before > 0.45
    assert max_share_after < 0.1


def test_hot_key_sample_size_does_not_grow_with_row_window(spark, monkeypatch):
    df = spark.range(600_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS k", "timestamp_seconds(id) AS t"
    )
    fractions, sample = [], type(df).sample
    monkeypatch.setattr(
        type(df),
        "sample",
        lambda self, f, seed: fractions.append(f) or sample(self, f, seed=seed),
    )
    with session_settings(spark, {MIN_HOT_KEY_ROWS_SETTING: "1000"}):
        assert Timeline(df, ["k"], [10_000], ROLES).is_sliced
    assert max(fractions) < 0.005


def test_hot_key_threshold_is_capped_at_max_unsplit_rows(spark):
    stats = SkewStats(spark.range(1), count=10**12)
    assert (
        stats.limit <= MAX_UNSPLIT_ROWS
        and stats.max_slices * stats.slice_rows >= stats.count
    )


@pytest.mark.parametrize("points_per_task", [40, 10_000])
def test_dominance_sums_match_brute_force(spark, monkeypatch, points_per_task):
    rng = random.Random(1)
    coords = [
        (rng.choice("aaaab"), rng.randrange(30), rng.randrange(30)) for _ in range(180)
    ]
    points = [(*coord, rng.randrange(-3, 9), None) for coord in coords[60:]]
    probes = [(*coord, 0, probe_id) for probe_id, coord in enumerate(coords[:60])]
    monkeypatch.setattr(dominance, "POINTS_PER_TASK", points_per_task)
    df = create_small_df(
        spark, points + probes, "k string, x long, y long, w long, probe long"
    )
    actual_df = (
        dominance.dominance_sums(df, ["k"], ["x"], ["y"], ["w"])
        .groupBy("probe")
        .sum("w")
    )
    assert dict(actual_df.collect()) == {
        probe_id: sum(
            w for k, x, y, w, _ in points if k == key and x < probe_x and y < probe_y
        )
        for key, probe_x, probe_y, _, probe_id in probes
    }


def test_global_running_total_is_distributed_and_matches_native_window(lopsided):
    totals_df = running_totals(lopsided, ["k", "t", "id"], {"so_far": F.col("v")})
    assert totals_df.exceptAll(
        lopsided.withColumn("so_far", F.sum("v").over(Window.orderBy("k", "t", "id")))
    ).isEmpty()
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(lopsided.sparkSession, shuffle_conf):
        totals_df = running_totals(lopsided, ["k", "t", "id"], {"so_far": F.col("v")})
        partition_sizes = [
            n
            for _, n in totals_df.groupBy(F.spark_partition_id())
            .agg(F.count("so_far"))
            .collect()
        ]
    assert sum(partition_sizes) == lopsided.count() and max(
        partition_sizes
    ) < 0.1 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, sliced, how):
    df = create_small_df(
        spark, [(i, [None, 1, 2, i][i % 4]) for i in range(200)], "id long, k long"
    )
    lookup_df = create_small_df(
        spark,
        [(None, "none"), (1, "one"), (7, "seven"), (-1, "unused")],
        "k int, name string",
    )
    assert_same_rows(
        salted_lookup_join(df, lookup_df, ["k"], "id", how).collect(),
        join_on_keys(df, lookup_df, ["k"], how).collect(),
    )


def test_high_fanout_key_is_split_even_if_missed_by_sampling(spark):
    large_df = spark.range(200_000).select(
        F.col("id").alias("a"), F.greatest("id", F.lit(9)).alias("k")
    )
    small_df = spark.range(8_000).select(
        F.col("id").alias("b"), (9 - F.col("id") % 2 * 10).alias("k")
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, shuffle_conf):
        joined_df = skew_full_outer_join(
            large_df, small_df, ["k"], "a", "b", SkewStats(large_df)
        )
        matched = F.col("a").isNotNull() & F.col("b").isNotNull()
        partitions = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(matched), F.count_if(~matched))
            .collect()
        )
    assert (
        sum(part[1] for part in partitions),
        sum(part[2] for part in partitions),
    ) == (10 * 4_000, 199_990 + 4_000)
    assert max(part[1] for part in partitions) < 10 * 4_000 / 4


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_skew_full_outer_join_emits_unmatched_rows_once(
    spark, sliced, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    counts_by_key = {
        "both": (40, 30),
        "left": (50, 0),
        "right": (0, 50),
        "tall": (60, 1),
        "wide": (1, 60),
    }
    counts_by_key |= {None: (20, 2), "few": (1, 1)}
    sides = defaultdict(list)
    for key, counts in counts_by_key.items():
        for side, count in zip("ab", counts):
            sides[side] += [(len(sides[side]) + i, key) for i in range(count)]
    left_df = create_small_df(spark, sides["a"], "a long, k string")
    right_df = create_small_df(spark, sides["b"], "b long, k string")
    expected = [
        (a, key, b)
        for key in counts_by_key
        for a in [i for i, k in sides["a"] if k == key] or [None]
        for b in [i for i, k in sides["b"] if k == key] or [None]
    ]
    assert_same_rows(
        skew_full_outer_join(
            left_df, right_df, ["k"], "a", "b", SkewStats(left_df)
        ).collect(),
        expected,
    )
