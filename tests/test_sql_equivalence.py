"""Test that every job with an equivalent SQL query returns the same rows as that query."""

from functools import partial

import pytest

from tests.comparison import assert_same_rows, run_sql
from tillcast.catalog import get_equivalent_sql, discover_jobs
from tillcast.runtime import map_concurrently

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_equivalent_sql(job)
}


def check(spark, name, folder):
    job = JOBS_WITH_SQL[name]
    try:
        assert_same_rows(
            job(spark, folder).toArrow(), run_sql(get_equivalent_sql(job), folder)
        )
    except AssertionError as error:
        error.add_note(f"in the job {name}")
        raise


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "module", sorted({job.__module__ for job in JOBS_WITH_SQL.values()})
)
def test_job_output_matches_equivalent_sql(spark, request, module, folder):
    job_names = [
        name for name, job in JOBS_WITH_SQL.items() if job.__module__ == module
    ]
    map_concurrently(
        spark, partial(check, spark, folder=request.getfixturevalue(folder)), job_names
    )
