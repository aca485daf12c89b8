"""Tests that every job with an equivalent SQL query exactly matches DuckDB's result."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from haulbook.catalog import get_equivalent_sql, get_jobs
from tests.support import assert_same_rows, run_sql

JOBS = get_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
# Jobs with exact results that switch execution strategy when their input exceeds the size limits.
SIZE_DEPENDENT_JOBS = """
    apply_resends resend_diff gated_publish late_rows_refresh csv_file_audit duplicate_files
    scan_csv_by_header material_abc price_outliers price_elasticity route_scorecard
    transport_load_percentiles unknown_codes upsert_resends run_requests_publish
    fleet_pools material_pairs frequent_material_sets quantity_limits stream_bonus_match
""".split()
CASES = [
    *(
        (name, tables)
        for tables in ("generated", "awkward", "empty")
        for name in JOBS_WITH_SQL
    ),
    *((name, "beyond_limits") for name in SIZE_DEPENDENT_JOBS),
]


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "generated": data_dir,
        "awkward": awkward_dir,
        "beyond_limits": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(
    request, spark, cramped_spark, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases four at a time, since a job on small tables leaves the cores idle."""

    def run_job(name: str, tables: str) -> pa.Table:
        session = cramped_spark if tables == "beyond_limits" else spark
        return JOBS[name](session, folders[tables]).toArrow()

    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_equivalent_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], get_equivalent_sql(JOBS[name]))
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
