"""Test each job against its independent DuckDB SQL reference query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from epiloom.cli import jobs
from epiloom.expectations import build_expected_sql
from tests.comparing import assert_matches_expected_sql, get_physical_plan

JOBS = jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if build_expected_sql(job)]
JOBS_WITHOUT_SQL = sorted(JOBS.keys() - set(JOBS_WITH_SQL))


def compare(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_expected_sql(JOBS[name], result_df, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["feeds"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (name, feeds): pool.submit(
                compare, spark, name, request.getfixturevalue(feeds)
            )
            for name, feeds in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["odd_dir", "empty_dir", "sample_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_expected_sql(comparisons, name, feeds):
    comparisons[name, feeds].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_feeds(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
