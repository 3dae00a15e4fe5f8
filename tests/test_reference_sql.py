"""Every report with reference SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pytest

from shelfwise import jobs
from shelfwise.plans.reference_sql import reference_sql, reference_sql_names


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    want = _duck(tables).sql(reference_sql(name)).fetchall()
    got = getattr(jobs, name)(spark, tables).collect()
    assert _rows(got) == _rows(want)
