"""Test that each job with an equivalent SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from moodmill import jobs
from moodmill.equivalent_sql import load_statements
from tests.support import assert_same_rows, collect_rows, run_equivalent_sql

JOBS_WITH_SQL = sorted(set(jobs.__all__) & set(load_statements()))


@pytest.fixture(scope="module")
def running(spark, request):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name, data_dir):
        return collect_rows(getattr(jobs, name)(spark, data_dir))

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(running, request, name, data):
    expected = run_equivalent_sql(request.getfixturevalue(data), name)
    assert_same_rows(running[name, data].result(), expected)
