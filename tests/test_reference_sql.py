"""Every job that has reference SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from ledgerwatch.plans import jobs
from tests.reference import duckdb_rows, mismatch

NAMES = jobs.reference_sql_names()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(jobs.reference_sql(name), data_dir)
    problem = mismatch(rows, df.columns, ref, cols)
    assert problem is None, problem
