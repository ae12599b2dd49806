"""Every job with a DuckDB statement returns exactly the statement's rows."""

import importlib

import pytest

from verlake.jobs import sql as Q
from verlake.testing import compare as C

MODULES = ["verlake.jobs.flows", "verlake.jobs.history", "verlake.jobs.reports"]


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(Q.load_all()))
def test_job_matches_sql(spark, tables_dir, name):
    df = _job(name)(spark, tables_dir)
    con = C.duck_connect(tables_dir)
    cols, expected = C.duck_rows(con, Q.load(name))
    assert df.columns == cols
    got = C.spark_rows(df)
    assert got == expected, C.diff(got, expected)
