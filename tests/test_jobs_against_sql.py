"""Tests that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from plantstack.plans.catalog import JOBS
from tests.support import assert_matches_sql, check_data_dirs


def _get_reference_sql(job):
    module_name = job.__module__ + "_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if _get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, data_dirs, name):
    job = JOBS[name]
    check_data_dirs(
        spark,
        data_dirs,
        lambda data_dir: assert_matches_sql(
            job(spark, data_dir), data_dir, _get_reference_sql(job)
        ),
    )
