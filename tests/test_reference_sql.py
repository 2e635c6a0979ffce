"""Each query with a reference SQL statement returns exactly what DuckDB computes from it."""

import pytest

from basketcast.plans import jobs, oracles, reports
from basketcast.streaming import jobs as stream_jobs
from compare import compare, duckdb_rows

SQL = oracles.load_all()


def job(name):
    """The job registered under ``name``: a batch job, or else a streaming job."""
    report = getattr(reports, name, None)
    if report and report.__module__ == reports.__name__:  # not what the module imports
        return report
    f = getattr(jobs, f"{name}_job", None) or getattr(jobs, name, None)
    if f is None or f.__module__ != jobs.__name__:
        f = getattr(stream_jobs, name)
    return f


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    df = job(name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(folder, SQL[name])
    diff = compare(rows, df.columns, expected, cols)
    assert diff is None, diff
