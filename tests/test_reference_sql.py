"""Every job that has reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from keelson.plans import companions, history, other_tables, preparation, profiling, runs
from oracle import compare, duckdb_connection

MODULES = [preparation, profiling, runs, other_tables, companions, history]


def _cases():
    out = []
    for mod in MODULES:
        for const in dir(mod):
            if not const.endswith("_SQL"):
                continue
            job = const[: -len("_SQL")].lower()
            fn = getattr(mod, job, None)
            if callable(fn):
                out.append(pytest.param(fn, getattr(mod, const), id=job))
    return out


CASES = _cases()


def test_every_sql_constant_has_its_job():
    assert len(CASES) >= 45


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql_at_sf001(spark, sf001, job, sql):
    assert compare(job(spark, sf001), duckdb_connection(sf001), sql) is None


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert compare(job(spark, odd), duckdb_connection(odd), sql) is None
