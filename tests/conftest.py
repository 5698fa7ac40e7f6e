"""Shared fixtures: one local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
import pytest

from signalscope.session import local_session

# Python workers import test-defined clients and the package by module name.
_HERE = os.path.dirname(os.path.abspath(__file__))
os.environ["PYTHONPATH"] = os.pathsep.join(
    [_HERE, os.path.dirname(_HERE)] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])

TABLES = ["companies", "workbooks", "signal_rows", "mailbox", "articles", "query_replies",
          "model_responses", "news_digests", "run_ledger", "prompt_files", "tone_lexicon"]


def data_root(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) or 'odd' under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="signalscope-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v])
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 2e-6 * max(1.0, abs(x)):
                return False
        elif x != y:
            return False
    return True


def _pair_close(missing: Counter, extra: Counter) -> None:
    """Cancel rows that differ only in the last digit of a rounded double."""
    for row in list(missing):
        for other in list(extra):
            if missing[row] and extra[other] and _close(row, other):
                n = min(missing[row], extra[other])
                missing[row] -= n
                extra[other] -= n
    for c in (missing, extra):
        for k in [k for k, v in c.items() if v <= 0]:
            del c[k]


def assert_same(df, con, sql, columns=None):
    """Spark result equals the SQL result as a multiset (doubles to 6 places)."""
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    missing = want - got
    extra = got - want
    _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
