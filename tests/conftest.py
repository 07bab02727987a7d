"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
lakes (and the small ``odd`` lake with nulls and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from strata.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def lake_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(int(os.environ.get("STRATA_CORES", "8")), app="strata-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    yield s


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck_rows(sql: str, lake: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(lake):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(lake, f)}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, lake: str, ordered: bool = False):
    """The query's rows equal the reference SQL's, as multisets unless ``ordered``."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, lake)
    assert list(scols) == list(dcols), (scols, dcols)
    if ordered:
        assert srows == drows
        return
    sc, dc = Counter(srows), Counter(drows)
    only_s = list((sc - dc).elements())[:5]
    only_d = list((dc - sc).elements())[:5]
    assert sc == dc, f"{len(srows)} vs {len(drows)} rows; only spark: {only_s}; only sql: {only_d}"
