"""Test that every exact job matches its reference SQL on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lexiloom.jobs import JOBS
from lexiloom.sources.inputs import SCHEMAS
from tests.building import write_inputs
from tests.comparing import SQL_BY_JOB, assert_matches_sql


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, tmp_path_factory):
    empty_dir = write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )
    return {"sample": data_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since single-threaded query planning dominates on small data."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data):
        return JOBS[name](spark, folders[data]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(results, folders, name, data):
    row_count = assert_matches_sql(
        results.pop((name, data)).result(), SQL_BY_JOB[name], folders[data]
    )
    assert row_count > 0 or data != "sample"
