"""Helpers for comparing results."""

import math
import uuid
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def finite_values(rows, column_name):
    values = np.array([row[column_name] for row in rows], dtype=float)
    return values[np.isfinite(values)]


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as db:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = db.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal as multisets, comparing floats within ``tolerance`` and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} should be {expected_row}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_node_names(df):
    """Return the node names in a DataFrame's adaptive plan, excluding the subplans of cached relations."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [node.nodeName() for node in nodes]


def count_shuffled_and_written_rows(spark, action):
    """Run ``action`` and return the number of rows shuffled and the number written to files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def run_marker_stage():
        sc.setJobGroup(job_group, "marks a point in the sequence of stages")
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        return max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
        )

    start_stage_id, stages = run_marker_stage(), []
    action()
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        # Skipped stages are evicted from the status store first, so the lookup may fail.
        with suppress(Py4JJavaError):
            stages.append(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
