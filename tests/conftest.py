"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from storeys.session import local_session
from storeys.sources.tables import TABLE_NAMES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="storeys-test-ckpt-")
    yield local_session(4, shuffle_partitions=8, app_name="storeys-tests",
                        conf={"spark.checkpoint.dir": ckpt})


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``path`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        f = os.path.join(path, f"{name}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    """A comparable, hashable form of a cell: floats rounded, containers as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return round(float(v), 6) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else "") for x in row)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[i]) for i in range(len(r))))
    return sorted(out, key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    return cols, sorted(rows, key=_key)


def assert_same(df, con, sql: str):
    """The Spark result equals the SQL result: same columns, same multiset of rows."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows against {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e
