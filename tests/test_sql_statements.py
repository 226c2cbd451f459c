"""Tests that each job with a companion SQL file matches that query's results on both valid and malformed rows."""

from importlib.resources import files

import pytest

from rollbook.jobs import all_jobs
from rollbook.sqltext import load_sql
from tests.support import assert_matches_sql

STATEMENTS = {
    name: f"{job.__module__.split('.')[1]}/{name}" for name, job in all_jobs().items()
}
JOBS_WITH_SQL = [
    name
    for name, statement in STATEMENTS.items()
    if files("rollbook").joinpath(f"{statement}.sql").is_file()
]
JOB_OPTIONS = {
    "assessment_outcomes": {
        "categories": ["Practice Question Set", "Exam Question Set"]
    },
    "assessment_score_correction": {"dry_run": False},
    "certificate_migration_events": {"batch_ids": "all"},
    "deleted_user_purge": {"dry_run": False},
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, rough_tables, name):
    result_df = all_jobs()[name](spark, rough_tables, **JOB_OPTIONS.get(name, {}))
    assert_matches_sql(result_df, rough_tables, load_sql(STATEMENTS[name]))
