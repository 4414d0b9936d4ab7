"""Tests that each query with reference SQL matches its results on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sitecast.plans.discovery import all_queries
from sitecast.plans.plain_sql import has_plain_sql, plain_sql
from tests.support.compare import assert_results_equal, run_sql

QUERIES = {name: query for name, query in all_queries().items() if has_plain_sql(name)}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected test cases, run concurrently because planning time dominates small queries."""

    def run_query(data, name):
        return QUERIES[name](spark.newSession(), data_dirs[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_query_matches_reference_sql(results, data_dirs, data, name):
    assert_results_equal(
        results[data, name].result(), run_sql(data_dirs[data], plain_sql(name))
    )
