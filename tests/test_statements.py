"""Tests that every query with reference SQL returns the same results as that SQL across several datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerfold.queries.catalog import all_queries, get_reference_sql
from tests.helpers import rounded_multiset, collect_rows, run_sql

QUERIES_WITH_STATEMENTS = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
# Maps each scenario to its Spark session and data directory fixtures.
SCENARIO_FIXTURES = {
    "small": ("spark", "small_dir"),
    "awkward": ("shuffling_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""

    def run_query(query, spark, data_dir):
        result_df = query(spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_cases = [
        case
        for case in selected_cases
        if case["data"] != "small" or "TEST_DATA_DIR" in os.environ
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query,
            QUERIES_WITH_STATEMENTS[case["name"]],
            *map(request.getfixturevalue, SCENARIO_FIXTURES[case["data"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
@pytest.mark.parametrize("data", SCENARIO_FIXTURES)
def test_query_matches_reference_sql(request, results, name, data):
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(SCENARIO_FIXTURES[data][1]),
        get_reference_sql(QUERIES_WITH_STATEMENTS[name]),
    )
    columns, rows = results[name, data].result()
    assert columns == expected_columns
    assert rounded_multiset(rows) == rounded_multiset(expected_rows)
