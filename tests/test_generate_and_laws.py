"""Synthetic orders and defects, plus laws that must hold on any input."""

import math

import pytest
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_orders, dedupe_rows
from orderlens.operators import distributions as D
from orderlens.operators import summaries as S
from orderlens.sources import generate as G
from orderlens.sources.orders import REQUIRED_COLUMNS, read_orders


def within(count, n, rate, se=5.0):
    sd = math.sqrt(n * rate * (1 - rate))
    return abs(count - n * rate) <= se * sd + 1


def test_generated_orders_are_stable_and_well_formed(spark):
    a = G.generate_orders(spark, 600)
    b = G.generate_orders(spark, 600, partitions=7)
    assert a.columns == list(REQUIRED_COLUMNS)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(
        F.countDistinct("order_id").alias("ids"),
        F.min(F.col("qty").cast("int")).alias("qmin"),
        F.max(F.col("qty").cast("int")).alias("qmax"),
        F.min(F.col("unit_price").cast("double")).alias("pmin"),
        F.max(F.col("unit_price").cast("double")).alias("pmax"),
    ).first()
    assert stats.ids == 600 and stats.qmin >= 1 and stats.qmax <= 9
    assert stats.pmin >= 500 and stats.pmax < 80000


def test_noise_rates_and_disjoint_defects(spark):
    n = 30000
    base = G.generate_orders(spark, n)
    noisy = G.inject_noise(base)
    joined = base.alias("b").join(noisy.alias("n"), "order_id")
    c = joined.agg(
        F.count_if(F.col("n.unit_price").isNull()).alias("null_price"),
        F.count_if(F.col("n.unit_price").startswith("₹")).alias("rupee"),
        F.count_if(F.col("n.qty") == "0").alias("zero_qty"),
        F.count_if(F.col("n.product") != F.col("b.product")).alias("upper"),
        F.count_if(F.col("n.discount") == "150").alias("disc"),
        F.count_if(F.col("n.region") == "UNKNOWN").alias("unknown"),
        F.count_if(
            (F.col("n.unit_price").isNull() | F.col("n.unit_price").startswith("₹")).cast("int")
            + (F.col("n.qty") == "0").cast("int")
            + (F.col("n.product") != F.col("b.product")).cast("int")
            + (F.col("n.discount") == "150").cast("int")
            + (F.col("n.region") == "UNKNOWN").cast("int")
            > 1
        ).alias("overlap"),
    ).first()
    assert within(c.null_price, n, 12 / 600)
    assert within(c.rupee, n, 10 / 600)
    assert within(c.zero_qty, n, 10 / 600)
    assert within(c.upper, n, 10 / 600)
    assert within(c.disc, n, 8 / 600)
    assert within(c.unknown, n, 5 / 600)
    assert c.overlap == 0


def test_duplicates_law(spark):
    base = G.generate_orders(spark, 12000)
    dup = G.inject_duplicates(base)
    added = dup.count() - base.count()
    assert within(added, 12000, 1 / 60)
    assert sorted(dedupe_rows(dup).collect()) == sorted(base.collect())


def test_sample_orders_clean_end_to_end(spark):
    raw = G.sample_raw_orders(spark, 600)
    clean = clean_orders(raw)
    assert 0 < clean.count() < raw.count()
    assert clean.where("unit_price is null or discount is null").count() == 0


@pytest.fixture(scope="module")
def sample_clean(spark, sample_dir):
    return clean_orders(read_orders(spark, f"{sample_dir}/raw_orders.parquet"))


def test_result_does_not_depend_on_partitioning(spark, sample_dir, sample_clean):
    raw = read_orders(spark, f"{sample_dir}/raw_orders.parquet").repartition(13)
    other = clean_orders(raw)
    assert sorted(tuple(r) for r in other.collect()) == sorted(tuple(r) for r in sample_clean.collect())
    a = S.product_summary(sample_clean).collect()
    b = S.product_summary(other.repartition(3)).collect()
    assert sorted(a) == sorted(b)


def test_totals_laws(sample_clean):
    total = S.overview(sample_clean).first().total_revenue
    by_product = sum(r.total_revenue for r in S.product_summary(sample_clean).collect())
    null_product = sample_clean.where("product is null").agg(F.coalesce(F.sum("revenue"), F.lit(0.0))).first()[0]
    assert by_product + null_product == pytest.approx(total, abs=0.01 * 100)
    pivot = D.monthly_pivot(sample_clean).groupBy("product").agg(F.sum("revenue").alias("r"))
    summary = {r.product: r.total_revenue for r in S.product_summary(sample_clean).collect()}
    for r in pivot.collect():
        assert r.r == pytest.approx(summary[r.product], abs=0.01)
    regions = sum(r.order_count for r in S.region_summary(sample_clean).collect())
    assert regions == sample_clean.where("region is not null").count()


def test_equal_region_totals_are_all_green(spark):
    from tests.edge_rows import edge_frame, row

    rows = [row(f"T{i}", "Phone", "1", "10", "0", region) for i, region in enumerate(["A", "B", "C", "D"])]
    tiers = {r.region: r.tier for r in D.region_revenue_tiers(clean_orders(edge_frame(spark, rows))).collect()}
    assert set(tiers.values()) == {"green"}


def test_empty_hour_bins_are_zero_and_ties_go_to_smallest_name(spark):
    import datetime as dt

    from orderlens.operators import ranking as R
    from tests.edge_rows import edge_frame, row

    rows = [
        row("A1", "Beta", "1", "10", "0", "North", when=dt.datetime(2023, 1, 1, 8, 0)),
        row("A2", "Alpha", "1", "10", "0", "North", when=dt.datetime(2023, 1, 1, 9, 0)),
        row("A3", "Alpha", "1", "10", "0", "South", when=dt.datetime(2023, 1, 1, 16, 0)),
        row("A4", "Beta", "1", "10", "0", "South", when=dt.datetime(2023, 1, 1, 17, 0)),
    ]
    clean = clean_orders(edge_frame(spark, rows))
    grid = {(r.product, r.hour_bin): r.revenue for r in D.heatmap_pivot(clean).collect()}
    assert grid[("Alpha", "0–8")] == 0.0 and grid[("Alpha", "9–16")] == 10.0 and grid[("Beta", "17–23")] == 10.0
    ext = R.product_extremes(clean).first()
    assert (ext.top_product, ext.bottom_product) == ("Alpha", "Alpha")
    ranks = [(r.rank, r.product) for r in R.inventory_priority(clean).orderBy("rank").collect()]
    assert ranks == [(1, "Alpha"), (2, "Beta")]
    assert R.next_to_restock(clean, k=5).count() == 2
