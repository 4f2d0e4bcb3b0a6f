"""Compare every job that can be expressed in plain SQL with its DuckDB reference query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.compare import assert_results_equal, run_sql
from tickloom.plans import catalog

JOBS = catalog.discover_jobs()


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs in a thread pool, since small jobs spend most of their time waiting."""

    def run_job(name: str, recording: str) -> pa.Table:
        return JOBS[name](spark, data_dirs[recording]).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["recording"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("recording", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if catalog.has_sql(name)])
def test_job_matches_reference_sql(results, data_dirs, name, recording):
    expected = run_sql(data_dirs[recording], catalog.sql(name))
    assert recording == "empty" or expected.num_rows > 0
    assert_results_equal(results[name, recording].result(), expected)


@pytest.mark.parametrize("recording", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if not catalog.has_sql(name)])
def test_job_without_sql_returns_no_rows_for_empty_input(results, name, recording):
    assert results[name, recording].result().num_rows == 0
