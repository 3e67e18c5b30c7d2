"""Exact quantiles against a brute-force sort, on skewed and odd groups."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_from_counts

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]
NAMES = ["p0", "q1", "med", "q3", "p100"]


def brute(values, p):
    v = np.sort(np.array(values, dtype=float))
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    if lo == hi or v[lo] == v[hi]:
        return float(v[lo])
    return float((hi - pos) * v[lo] + (pos - lo) * v[hi])


def skewed_rows(n=6000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rng.choice(["a", "b", "c", "d"])
        v = rng.choice([rng.uniform(-50, 50), round(rng.uniform(0, 1e5), 2), 7.0, 0.0, -0.0, 1e12, None])
        rows.append((g, v))
    rows += [("single", 3.0), ("pair", 1.0), ("pair", 2.0), (None, 5.0), ("nulls", None)]
    return rows


@pytest.mark.parametrize("leaf_rows,fanout", [(500_000, 1024), (40, 4), (3, 2)])
def test_exact_quantiles_match_brute_force(spark, leaf_rows, fanout):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", PROBS, NAMES, leaf_rows=leaf_rows, fanout=fanout).collect()}
    groups = {}
    for g, v in rows:
        if g is not None and v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        for p, name in zip(PROBS, NAMES):
            assert got[g][name] == pytest.approx(brute(values, p), rel=1e-12, abs=1e-12), (g, p)


def test_global_quantile_and_weights(spark):
    rows = [(float(v), c) for v, c in [(1, 5), (2, 1), (3, 1), (10, 10), (4, 2)]]
    df = spark.createDataFrame(rows, "v double, c long")
    expanded = [v for v, c in rows for _ in range(c)]
    for leaf in (500_000, 2):
        got = exact_quantiles_from_counts(df, [], "v", "c", [0.5, 0.9], ["m", "p90"], leaf_rows=leaf, fanout=2).first()
        assert got.n == len(expanded)
        assert got.m == pytest.approx(brute(expanded, 0.5))
        assert got.p90 == pytest.approx(brute(expanded, 0.9))


def test_matches_spark_percentile(spark):
    df = spark.createDataFrame([(i % 7, float((i * 37) % 101)) for i in range(3000)], "g int, v double")
    got = {r.g: (r.q1, r.med) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5], ["q1", "med"], leaf_rows=10).collect()}
    ref = {r.g: tuple(r.p) for r in df.groupBy("g").agg(F.percentile("v", [0.25, 0.5]).alias("p")).collect()}
    assert got == ref


def test_approx_quantiles_rank_error(spark):
    values = [float(i) for i in range(10000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = approx_quantiles(df, [], "v", [0.5], ["m"], accuracy=1000).first()
    assert r.n == 10000
    assert abs(values.index(r.m) - 0.5 * 9999) <= 0.01 * 10000


def test_values_are_not_kept_in_memory(spark, monkeypatch):
    def persist(*args):
        raise AssertionError("the values of a group may not fit")

    df = spark.range(20_001).select(F.lit("hot").alias("g"), (F.col("id") * 7919 % 20_001).cast("double").alias("v"))
    monkeypatch.setattr(type(df), "persist", persist)
    assert exact_quantiles(df, ["g"], "v", [0.25, 0.5], ["q1", "med"]).first()[2:] == (5000.0, 10000.0)
