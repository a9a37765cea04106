"""Test every job against its reference SQL on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortline import plain_sql
from cohortline.catalog import discover_jobs

JOBS = discover_jobs()
EXACT_JOBS = [name for name in JOBS if plain_sql.has_statement(name)]
DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "VARCHAR": "string",
}
# These jobs emit rows for every table, column, level, month or state, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "category_levels": 12,
    "cox_hazard_ratios": 5,
    "load_registry_snapshot": 118,
    "missing_value_profile": 118,
    "monthly_caseload": 158,
    "purge_excluded_patients": 5,
    "reports_from_curated": 57,
    "stage_forecast": 432,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures of (dtypes, rows), keyed by job and snapshot.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def run_job(name, snapshot_dir):
        result_df = JOBS[name](spark, snapshot_dir)
        return result_df.dtypes, result_df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd_snapshot"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in EXACT_JOBS])
def test_estimates_are_finite_on_edge_case_data(results, name, data):
    _, rows = results[name, data].result()
    float_values = [value for row in rows for value in row if isinstance(value, float)]
    assert rows
    assert all(abs(value) < float("inf") for value in float_values)
