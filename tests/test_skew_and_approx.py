"""Hot keys and hot repeats, and the rank error of the approximate options."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning as C
from orderlens.operators.quantiles import exact_quantiles
from orderlens.sources.orders import RAW_ORDER_SCHEMA, read_orders


def hot_orders(spark, n=9000):
    """A third of the rows are one product with many distinct prices; a third repeat one row."""
    ids = spark.range(n)
    i = F.col("id")
    kind = i % 3
    return ids.select(
        F.when(kind == 2, F.lit("R1")).otherwise(F.format_string("H%06d", i)).alias("order_id"),
        F.when(kind == 0, F.lit("Hot Item")).when(kind == 2, F.lit("Repeat")).otherwise(F.format_string("Item %d", i % 17)).alias("product"),
        F.lit("Gadgets").alias("category"),
        F.when(kind == 2, F.lit("1")).otherwise((i % 5 + 1).cast("string")).alias("qty"),
        F.when(kind == 2, F.lit("10.00")).when(i % 11 == 0, F.lit(None)).otherwise(
            F.format_string("%.2f", (i * 7919 % 100000) / 100.0 + 1)
        ).alias("unit_price"),
        F.when(kind == 2, F.lit("5")).when(i % 13 == 0, F.lit(None)).otherwise((i % 4 * 5).cast("string")).alias("discount"),
        F.when(kind == 1, F.lit("North")).when(kind == 2, F.lit("East")).otherwise(F.lit("South")).alias("region"),
        F.lit("2023-03-01 12:00:00").cast("timestamp_ntz").alias("order_date"),
    ).select([F.col(f.name).cast(f.dataType) for f in RAW_ORDER_SCHEMA.fields])


def test_hot_product_and_hot_repeat_clean_exactly(spark):
    raw = hot_orders(spark)
    run = C.run_cleaning(raw)
    assert run.clean.where(F.col("order_id") == "R1").count() == 1
    assert run.clean.count() == raw.dropDuplicates().count()
    stats = {r.product: r for r in run.product_stats.collect()}
    prepared = run.prepared.where(F.col("product") == "Hot Item").select("unit_price").collect()
    values = np.array([r.unit_price for r in prepared if r.unit_price is not None])
    assert stats["Hot Item"].median_price == pytest.approx(float(np.median(values)), abs=1e-9)


def test_histogram_path_on_hot_group_matches_percentile(spark):
    raw = C.prepare_orders(hot_orders(spark, 30000))
    got = {
        r.product: r.m
        for r in exact_quantiles(raw, ["product"], "unit_price", [0.5], ["m"], leaf_rows=200, fanout=16).collect()
    }
    ref = {r.product: r.m for r in raw.groupBy("product").agg(F.percentile("unit_price", 0.5).alias("m")).collect() if r.product}
    assert got.keys() == {k for k in ref if ref[k] is not None}
    for k, v in got.items():
        assert v == pytest.approx(ref[k], abs=1e-9)


def acceptable(values, v, p, tol=0.01):
    """Some value equal to ``v`` lies within max(tol * n, 1) ranks of p * (n - 1).

    The floor of one rank admits the two order statistics around a middle
    position, which no data value can otherwise reach in small groups.
    """
    s = np.sort(np.asarray(values, dtype=float))
    n = len(s)
    target = p * (n - 1)
    ranks = np.nonzero(s == v)[0]
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= max(tol * n, 1.0)


def test_approx_product_medians_within_rank_error(spark, sample_dir):
    prepared = C.prepare_orders(read_orders(spark, f"{sample_dir}/raw_orders.parquet")).persist()
    approx = {r.product: r for r in C.product_statistics(prepared, method="approx").collect()}
    rows = prepared.where(F.col("product").isNotNull()).select("product", "unit_price", "discount").collect()
    by_product = {}
    for r in rows:
        by_product.setdefault(r.product, []).append(r)
    for product, rs in by_product.items():
        prices = [r.unit_price for r in rs if r.unit_price is not None]
        discounts = [r.discount for r in rs if r.discount is not None]
        a = approx[product]
        assert a.n_price == len(prices) and a.n_discount == len(discounts)
        if prices:
            assert acceptable(prices, a.median_price, 0.5)
        if discounts:
            assert acceptable(discounts, a.median_discount, 0.5)


def test_approx_clean_orders_keeps_present_values(spark, sample_dir):
    raw = read_orders(spark, f"{sample_dir}/raw_orders.parquet")
    exact = C.run_cleaning(raw)
    approx = C.run_cleaning(raw, method="approx")
    cols = ["order_id", "product", "category", "qty", "unit_price", "discount", "region", "order_date", "revenue"]
    prepared = exact.prepared.where(F.col("unit_price").isNotNull() & F.col("discount").isNotNull())
    keys = prepared.select("order_id", "product", "qty", "region", "order_date")
    a = sorted(tuple(r) for r in approx.clean.join(keys, ["order_id", "product", "qty", "region", "order_date"], "left_semi").select(*cols).collect())
    e = sorted(tuple(r) for r in exact.clean.join(keys, ["order_id", "product", "qty", "region", "order_date"], "left_semi").select(*cols).collect())
    assert a == e
    assert approx.clean.count() == exact.clean.count()
