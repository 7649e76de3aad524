"""Check that every job with a SQL spec returns exactly the same result as its spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_df_equal, connect_duckdb, get_sample_dir, write_tables
from visitledger.cli import JOBS
from visitledger.plans import repeatable
from visitledger.session import apply_settings
from visitledger.sqlspec import has_spec, build_spec_sql

JOBS_WITH_SPEC = [name for name in JOBS if has_spec(name)]

# For the messy dataset, disable auto-broadcast to exercise the large-lookup join path, and use a DST zone.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark, messy, tmp_path_factory):
    """Run the selected comparisons concurrently, since query planning dominates small jobs."""
    session = apply_settings(spark.newSession())
    if request.param == "sample":
        source_dir = get_sample_dir("sf0.01")
    elif request.param == "empty":
        source_dir = write_tables(tmp_path_factory.mktemp("empty"))
    else:
        source_dir = messy
        for key, value in NON_DEFAULT_SESSION_CONF.items():
            session.conf.set(key, value)

    def assert_matches_spec(name):
        conn = connect_duckdb(source_dir)
        conn.sql(build_spec_sql(name)).create("expected")
        expected = conn.table("expected")
        assert_df_equal(
            getattr(repeatable, name, JOBS[name])(session, source_dir), expected
        )
        assert len(expected) > 0 or request.param == "empty"

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(assert_matches_spec, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_job_matches_sql_spec(comparisons, name):
    comparisons[name].result()
