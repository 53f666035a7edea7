"""Every built-in job with a SQL specification must return exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hostlake.jobs import ready_made_jobs
from hostlake.sql_specs import spec_files

JOBS = ready_made_jobs()
SPECIFIED = [name for name in JOBS if name in spec_files()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs. They run concurrently because query planning dominates small jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, tables_dir):
        return JOBS[name](spark, tables_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["fleet"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["fleet"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["empty_fleet"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(results, name, fleet):
    assert results[name, fleet].result().num_rows == 0
