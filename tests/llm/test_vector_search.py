"""Search against brute force, over odd and repeated vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import vector_search as vs


def brute_force(rows, query, count):
    good = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    if query not in good:
        return None
    scores = sorted((-float((v * good[query]).sum()), i) for i, v in good.items() if i != query)
    return [(i, -s) for s, i in scores[:count]]


@pytest.mark.parametrize(("size", "blocks"), [(1500, 200), (12, 4000), (1, 4000)])
def test_search(spark, monkeypatch, size, blocks):
    monkeypatch.setattr(vs, "INDEX_BLOCK", blocks)
    monkeypatch.setattr(vs, "QUERY_BLOCK", 50)
    rng = np.random.default_rng(size)
    rows = [(i, rng.standard_normal(8).astype(np.float32).tolist()) for i in range(size)]
    if size > 100:
        rows[100:700] = [(i, rows[3][1]) for i in range(100, 700)]  # a third and more are equal
        rows[7:12] = [(7, None), (8, [0.0] * 8), (9, [float("nan")] * 8), (10, [None] + [1.0] * 7), (11, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cell string")
    found = {}
    for r in vs.nearest(table, F.col("vec_id") % 5 == 0, count=20, centroids=8).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    hits = total = 0
    for query in range(0, size, 5):
        best = brute_force(rows, query, 20)
        assert (query in found) == bool(best)
        if best:
            assert len(found[query]) == len(best)
            hits += len({i for i, _ in best} & {i for i, _ in found[query]})
            total += len(best)
    assert hits >= 0.9 * total
    if 3 < size < 100:
        assert hits == total


def test_long_vectors_are_found(spark):
    """Lengths that differ by orders of magnitude: the nearest are long and far away."""
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 8)) * rng.lognormal(0, 1.5, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vs.nearest(table, F.col("vec_id") % 10 == 0, centroids=8).collect()}
    best = {(query, i) for query in range(0, 1500, 10) for i, _ in brute_force(rows, query, 20)}
    assert len(found & best) >= 0.8 * len(best)


def test_walks_go_by_inner_product():
    rng = np.random.default_rng(0)
    sample = rng.standard_normal((400, 6))
    index = vs.MultiIndex(sample, 5)
    index.deal(dict.fromkeys(range(index.cells), 1), 10)
    query = sample[0]
    cells = index.walk(query, 1e9)
    halves = [c @ h for c, h in zip(index.centres, (query[:3], query[3:]), strict=True)]
    product = [halves[0][c // 5] + halves[1][c % 5] for c in cells]
    assert sorted(cells) == list(range(25)) and product == sorted(product, reverse=True)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(0, None)], "vec_id long, embedding array<float>")
    assert vs.nearest(table, F.lit(True)).count() == 0
