"""Each job against its DuckDB statement, on a clean extract and on the odd one
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pytest

from apmlake.plans import jobs
from apmlake.plans.oracle import ORACLE_SQL
from apmlake.sources.tables import EXTRACT_TABLES

# Jobs registered under a name that differs from their function name.
JOB_FUNCTIONS = {
    "join_node_servers": jobs.join_node_servers_job,
    "tag_application": jobs.tag_application_job,
    "entity_requests": jobs.entity_requests_job,
}


def job(name):
    return JOB_FUNCTIONS.get(name) or getattr(jobs, name)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in EXTRACT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def extract(request, data_dir):
    root = str(data_dir / request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_statement(spark, extract, name):
    root, con = extract
    result = job(name)(spark, root)
    expected = con.execute(ORACLE_SQL[name])
    assert result.columns == [d[0] for d in expected.description]
    got = sorted((norm(tuple(r)) for r in result.collect()), key=repr)
    want = sorted((norm(tuple(r)) for r in expected.fetchall()), key=repr)
    assert got == want
