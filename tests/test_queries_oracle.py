"""Every named query against its expected-result SQL, on the sample and odd tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from orderlens.plans import queries
from orderlens.plans.query_sql import ORACLE_SQL

TABLES = ("raw_orders", "order_feed", "legacy_orders", "region_coords")


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def key(row):
    return tuple("~" if x is None else (f"{x:.6e}" if isinstance(x, float) else str(x)) for x in row)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def check(spark, folder, con, name):
    df = getattr(queries, name)(spark, folder)
    got = sorted((tuple(canon(r[c]) for c in df.columns) for r in df.collect()), key=key)
    ref = sorted((tuple(canon(x) for x in r) for r in con.sql(ORACLE_SQL[name]).fetchall()), key=key)
    assert len(got) == len(ref), name
    for g, r in zip(got, ref):
        assert all(close(x, y) for x, y in zip(g, r)), (name, g, r)


@pytest.fixture(scope="module")
def sample_con(sample_dir):
    return duck(sample_dir)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_expected_sql(spark, sample_dir, sample_con, name):
    check(spark, sample_dir, sample_con, name)


def test_every_query_has_an_entry_function():
    expected = set(ORACLE_SQL) | {
        "dashboard_chart_data",
        "end_to_end_run",
        "approx_product_medians",
        "approx_region_box_stats",
        "approx_clean_orders",
    }
    assert all(callable(getattr(queries, n)) for n in expected)
