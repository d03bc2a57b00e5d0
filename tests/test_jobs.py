"""Test each built-in job against its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from salesmart.catalogue import get_all_jobs, get_expected_sql, get_excluded_column
from tests.support import (
    NO_BROADCAST,
    assert_same_table,
    get_query_plan,
    run_sql,
    settings,
)

JOBS = get_all_jobs()

# The edge-case ("awkward") data runs without automatic broadcast joins, in a time zone whose DST gap overlaps its timestamps.
SESSION_SETTINGS = {
    "sample": {},
    "awkward": NO_BROADCAST | {"spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}


@pytest.fixture(scope="module", params=SESSION_SETTINGS)
def results(request, spark):
    """Return the data folder and a future per selected job. Jobs on small tables are mostly idle, so they run concurrently."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [case["name"] for case in cases if case["results"] == request.param]
    with settings(spark, SESSION_SETTINGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return folder, {
            name: pool.submit(evaluate, JOBS[name], spark, folder) for name in job_names
        }


def evaluate(job, spark, folder):
    result_df = job(spark, folder)
    return result_df, result_df.toArrow()


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_reference_sql(results, name, empty_folder):
    folder, futures = results
    result_df, actual = futures[name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_query_plan(result_df)
    )
    if sql := get_expected_sql(JOBS[name]):
        excluded_column = get_excluded_column(sql)
        assert_same_table(
            actual.drop_columns(excluded_column or []), run_sql(sql, folder)
        )
        if excluded_column:
            assert_generated_column_valid(actual, excluded_column)
    else:
        assert (actual.num_rows == 0) == (folder == empty_folder)


def assert_generated_column_valid(table, column):
    """Assert that a generated column has no nulls. IDs must also be unique, and newly assigned IDs must be positive."""
    values = table[column].to_pylist()
    assert None not in values
    if column.endswith("id"):
        existing_ids = table.to_pydict().get(f"stored_{column}", [])
        assert len(set(values)) == len(values) and all(
            value > 0 for value in set(values).difference(existing_ids)
        )
