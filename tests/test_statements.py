"""Test each job against its reference SQL on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter import plain_sql
from blotter.jobs import discover_jobs
from tests.comparing import assert_matches_reference_sql

JOBS = discover_jobs()
TEST_CASES = [
    (data, name)
    for data in ("awkward", "sample", "empty")
    for name in JOBS
    if plain_sql.has_statement(name) or data == "empty"
]


def check(spark, folder, name):
    # A separate session isolates temporary views. Results must not depend on its time zone.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    result_df = JOBS[name](session, folder)
    if plain_sql.has_statement(name):
        assert_matches_reference_sql(result_df, folder, name)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected checks concurrently, since one job on small data leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (p["data"], p["name"]): pool.submit(
            check, spark, request.getfixturevalue(p["data"]), p["name"]
        )
        for p in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), TEST_CASES)
def test_job_matches_reference_sql(outcomes, data, name):
    outcomes[data, name].result()
