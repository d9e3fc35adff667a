"""Tests that every job with a reference SQL statement returns the same result as that SQL."""

import inspect

import pytest

from fleetlife.cli import available_jobs
from tests.compare import assert_matches_sql
from tests.job_runs import ALL_DATA_FIXTURES, parametrize_runs

JOBS = available_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@parametrize_runs(*(JOBS[name] for name in SQL_STATEMENTS), on=ALL_DATA_FIXTURES)
def test_job_matches_reference_sql(run):
    assert_matches_sql(run.table, SQL_STATEMENTS[run.name], run.data_dir)
