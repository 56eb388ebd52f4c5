"""Compare each job's output with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_expected_sql
from tillhouse.catalog import find_jobs
from tillhouse.expected import get_expected_sql

JOBS = find_jobs()
JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if get_expected_sql(job)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Jobs run concurrently, as one small job would leave most cores idle."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir", "empty_dir"])
def test_job_result_matches_expected_sql(request, results, name, data):
    result = results[name, data].result()
    assert result.num_rows > 0 or data != "awkward_dir"
    assert_matches_expected_sql(JOBS[name], result, request.getfixturevalue(data))
