"""Verify that each job with a DuckDB reference query returns the same rows as that query."""

import importlib

import pytest

from flockwise.plans.catalogue import get_all_jobs
from tests.support import assert_same_rows, run_sql

JOBS = get_all_jobs()

# The reference query for job ``name`` in ``module`` is the constant ``NAME`` in ``module_sql``.
SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(job, data_dir, name):
    expected = run_sql(data_dir, SQL_BY_JOB[name])
    assert job.result().columns == expected.column_names
    assert_same_rows(job.result(), expected)
