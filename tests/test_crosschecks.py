"""Check that every job with a reference SQL query exactly matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from viewledger.crosscheck import load_statement, statement_files
from viewledger.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small job cannot saturate the cores."""

    def compare(name, data_dir):
        return assert_matches_sql(
            JOBS[name](spark, data_dir), load_statement(name), data_dir
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, fixture_name): pool.submit(
            compare, name, request.getfixturevalue(fixture_name)
        )
        for name, fixture_name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables == "empty_dir"
