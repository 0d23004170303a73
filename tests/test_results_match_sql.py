"""Check that report and job results match their equivalent SQL queries in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staffloom.catalog import all_jobs, equivalent_sql
from staffloom.session import settings
from tests.support import LARGE_INPUT_CONF, assert_matches_sql

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}
CONF_BY_DATASET = {"sample_dir": {}, "awkward_dir": LARGE_INPUT_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(spark, request):
    """Run the selected comparisons for one dataset concurrently, since each leaves most cores idle."""
    input_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def compare(name: str) -> None:
        job = JOBS_WITH_SQL[name]
        assert_matches_sql(job(spark, input_dir), input_dir, equivalent_sql(job))

    with settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(4) as pool:
        job_names = (
            case["name"]
            for case in selected_cases
            if case["comparisons"] == request.param
        )
        return {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_sql(comparisons, name):
    comparisons[name].result()
