"""Test every job that has a reference SQL query against that query, on sample, edge-case and empty data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from civicpanel.cli import JOBS
from tests.checks import assert_matches_sql


def _get_reference_sql(job):
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if _get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, request, name, data):
    source_dir = request.getfixturevalue(f"{data}_dir")
    assert_matches_sql(
        JOBS[name](spark, source_dir),
        source_dir,
        _get_reference_sql(JOBS[name]),
        tolerance=1e-8,
    )
