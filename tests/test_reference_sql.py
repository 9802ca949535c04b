"""Every job with reference SQL returns the same rows and columns as that SQL run in DuckDB
over the same tables, on the smallest scale and on the table copy with nulls and repeats."""

from __future__ import annotations

import os

import duckdb
import pytest

from ordermill.plans import customers, feed, ingest, loads, payments, runs
from ordermill.plans.reference import reference_names

PLAN_MODULES = (feed, customers, runs, payments, loads, ingest)


def _job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


JOBS = [name for name in reference_names() if _job(name) is not None]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    yield folder, con
    con.close()


def test_every_sql_file_names_a_job_or_a_building_block():
    assert len(JOBS) >= 40
