"""Data that changes within a session, and values at the edge of what money can be."""

import pytest
from pyspark.sql import functions as F

from orderlens.functions import title_case
from orderlens.functions.numeric import exact_mean, money_sum, parse_number, parse_price
from orderlens.operators import ranking
from orderlens.operators.cleaning import run_cleaning
from orderlens.plans import queries
from orderlens.sources.orders import read_orders

COLUMNS = "order_id string, product string, category string, qty string, unit_price string, discount string, region string, order_date timestamp_ntz"


def orders(spark, price, rows=3):
    data = [(f"O{i}", "Phone", "c", "1", price if i else None, "0", "North") for i in range(rows)]
    return spark.createDataFrame(data, COLUMNS.rsplit(",", 1)[0]).withColumn("order_date", F.lit("2023-01-05 10:00:00").cast("timestamp_ntz"))


def test_replaced_orders_are_cleaned_anew(spark, tmp_path):
    path = f"{tmp_path}/raw_orders.parquet"
    for price, rows in (("10", 3), ("5000", 7)):
        orders(spark, price, rows).coalesce(1).write.mode("overwrite").parquet(path)
        run = run_cleaning(read_orders(spark, path))
        assert {r.unit_price for r in run.clean.collect()} == {float(price)}
        run.unpersist()
        assert queries.overview(spark, str(tmp_path)).first()["total_orders"] == rows


def test_very_large_money(spark):
    rows = spark.createDataFrame([(1, 0.1), (1, 0.2), (1, 1e30), (2, 1e17), (3, 0.1), (3, 0.2), (4, None)], "k int, v double")
    found = {r.k: (r.s, r.m) for r in rows.groupBy("k").agg(money_sum("v").alias("s"), exact_mean("v", 2).alias("m")).collect()}
    assert found[1] == (1e30, pytest.approx(1e30 / 3)) and found[2] == (1e17, 1e17)
    assert found[3] == (0.3, 0.15) and found[4] == (None, None)


def test_only_prices_carry_a_currency_sign(spark):
    row = spark.range(1).select(parse_number(F.lit("₹5")).alias("n"), parse_price(F.lit("₹5")).alias("p"), title_case(F.lit("MK Ⅷ")).alias("t")).first()
    assert (row.n, row.p, row.t) == (None, 5.0, "Mk Ⅷ")


def test_a_region_without_products_stays(spark):
    rows = spark.createDataFrame([("N", "A", 2.0), ("N", "B", 1.0), ("S", None, 5.0), (None, "A", 1.0)], "region string, product string, revenue double")
    found = {tuple(r) for r in ranking.top_product_per_region(rows).collect()}
    assert found == {("N", "A", 2.0), ("S", None, None)}
