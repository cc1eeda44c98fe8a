"""Every query with a reference statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from servicegrid.jobs import checks, history, reports, state, triage, writeback
from servicegrid.plans.reference_sql import reference_names, reference_sql
from tests.compare import assert_same, duck

MODULES = (state, reports, triage, writeback, checks, history)


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


FOLDERS = tuple(os.environ.get("REFERENCE_FOLDERS", "sf0.01,odd").split(","))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same(job(name)(spark, path), duck(path), reference_sql(name))
