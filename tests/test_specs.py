"""Tests that every job with a SQL spec returns the same result as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blocklens.cli import JOBS
from blocklens.specs import list_spec_jobs
from tests.support import assert_frames_equal, run_spec

ORDERED_JOBS = {
    "national_summary",
    "stream_national_summary",
    "summary_display",
    "baseline_table",
    "tier_distribution",
    "risk_split",
    "labor_housing_means",
    "column_profile",
    "series_profile",
    "order_rows",
}


@pytest.fixture(scope="module")
def sources(sample, awkward, empty):
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Yield a future per selected case. Run concurrently, as small jobs leave most cores idle."""

    def run_job(job, tables):
        return JOBS[job](spark, sources[tables]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", list_spec_jobs())
def test_job_matches_sql_spec(job, tables, sources, results):
    expected = run_spec(job, sources[tables])
    assert_frames_equal(
        results[job, tables].result(), expected, ordered=job in ORDERED_JOBS
    )
    assert expected.num_rows > 0 or tables == "empty"
