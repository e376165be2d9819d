"""Compare each job expressible in SQL with its reference query, on both sample and edge-case tables."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql

_TOPICS = (
    "profiling",
    "charges",
    "features",
    "samples",
    "scores",
    "preparation",
    "updates",
    "streams",
)


def _generate_cases():
    for topic in _TOPICS:
        jobs_module, sql_module = (
            import_module(f"cardtrail.plans.{name}") for name in (topic, f"{topic}_sql")
        )
        for name, sql in vars(sql_module).items():
            if name.isupper() and callable(
                job := getattr(jobs_module, name.lower(), None)
            ):
                yield pytest.param(job, sql, id=name.lower())


CASES = list(_generate_cases())


@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_sql_on_sample_tables(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_sql_on_edge_case_tables_with_skewed_keys(
    spark, awkward_dir, sliced, job, sql
):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
