"""Each query with reference SQL gives the same bag of rows as DuckDB running that SQL."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from basketry.plans import runs
from basketry.sql import reference_sql, reference_sql_names


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(cols, rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_result(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, folder, name):
    got = getattr(runs, name)(spark, folder)
    cols, expected = duckdb_result(folder, reference_sql(name))
    assert sorted(cols) == sorted(got.columns)
    actual = got.select(*cols).collect()
    assert _rows(cols, actual) == _rows(cols, expected)
