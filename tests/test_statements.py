"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from propensity.cli import discover_jobs
from propensity.statements import get_sql_statements
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = get_sql_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since each spends most of its time waiting on small Spark stages."""

    def run_job(name: str, source: str):
        return discover_jobs()[name](spark, source).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(request, results, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_sql(STATEMENTS[name], request.getfixturevalue(tables)),
    )
