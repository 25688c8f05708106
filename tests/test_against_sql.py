"""Check that each end-to-end job with a reference SQL query returns the same result as that query."""

import pytest

from formcast.catalog import JOBS
from tests.support import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
END_TO_END_JOBS = [
    name for name in JOBS_WITH_SQL if ".steps." not in JOBS[name].__module__
]


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)
