"""Grouped sales summaries over clean orders.

Every summary drops null group keys (they have no name to report) and sums
revenue as exact cents, so results do not depend on row order or on the
number of partitions.  Counting and summing use map-side partial
aggregation, so a product or region holding a third of all rows costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exact_mean, hour_bin, money_sum, round_half_even


def product_summary(clean: DataFrame) -> DataFrame:
    """Per product: revenue, units, mean unit price, flagged and total orders (2 places)."""
    return (
        clean.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.sum("qty").alias("total_qty"),
            exact_mean("unit_price", 2).alias("avg_unit_price"),
            F.count_if(F.col("is_fraud")).alias("fraud_count"),
            F.count("order_id").alias("order_count"),
        )
        .select(
            "product",
            round_half_even(F.col("total_revenue"), 2).alias("total_revenue"),
            round_half_even(F.col("total_qty"), 2).alias("total_qty"),
            "avg_unit_price",
            F.col("fraud_count").cast("bigint").alias("fraud_count"),
            F.col("order_count").cast("bigint").alias("order_count"),
        )
    )


def region_summary(clean: DataFrame) -> DataFrame:
    """Per region: revenue, orders and flagged orders."""
    return (
        clean.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.count("order_id").alias("order_count"),
            F.count_if(F.col("is_fraud")).alias("fraud_count"),
        )
        .select(
            "region",
            round_half_even(F.col("total_revenue"), 2).alias("total_revenue"),
            F.col("order_count").cast("bigint").alias("order_count"),
            F.col("fraud_count").cast("bigint").alias("fraud_count"),
        )
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue by month of year and product; the same month of different years merges."""
    return (
        clean.where(F.col("product").isNotNull())
        .groupBy("order_month", "product")
        .agg(money_sum("revenue").alias("revenue"))
        .select(F.col("order_month").cast("int").alias("order_month"), "product", "revenue")
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue by day of month and product; the same day number of any month merges."""
    return (
        clean.where(F.col("product").isNotNull())
        .groupBy(F.dayofmonth("order_date").cast("int").alias("order_day"), "product")
        .agg(money_sum("revenue").alias("revenue"))
    )


def calendar_revenue(clean: DataFrame) -> DataFrame:
    """Revenue and orders by calendar month (year kept) and product."""
    return (
        clean.where(F.col("product").isNotNull())
        .groupBy(
            F.year("order_date").cast("int").alias("order_year"),
            F.month("order_date").cast("int").alias("order_month"),
            "product",
        )
        .agg(money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    )


def calendar_daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, orders and flagged orders by calendar date and product."""
    return (
        clean.where(F.col("product").isNotNull())
        .groupBy(F.to_date("order_date").alias("calendar_date"), "product")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("is_fraud")).cast("bigint").alias("fraud_count"),
        )
    )


def region_product_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, orders and flagged orders for every observed (region, product)."""
    return (
        clean.where(F.col("region").isNotNull() & F.col("product").isNotNull())
        .groupBy("region", "product")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("is_fraud")).cast("bigint").alias("fraud_count"),
        )
    )


def with_hour_bin(clean: DataFrame) -> DataFrame:
    return clean.withColumn("hour_bin", hour_bin(F.col("order_hour")))


def hour_bins(clean: DataFrame) -> DataFrame:
    """Clean orders per hour of day, with the hour's bin label."""
    return (
        clean.groupBy(F.col("order_hour").cast("int").alias("order_hour"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select("order_hour", hour_bin(F.col("order_hour")).alias("hour_bin"), "order_count")
    )


def hour_heatmap(clean: DataFrame) -> DataFrame:
    """Mean revenue per observed (product, hour bin), rounded to cents."""
    return (
        with_hour_bin(clean)
        .where(F.col("product").isNotNull())
        .groupBy("product", "hour_bin")
        .agg(exact_mean("revenue", 2).alias("revenue"))
    )


def overview(clean: DataFrame) -> DataFrame:
    """One row: clean orders, total revenue, flagged orders, sorted products and regions.

    The distinct lists are built as sets per partition and merged, so their
    size is bounded by the number of distinct names, not by the rows.
    """
    return clean.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.count_if(F.col("is_fraud")).cast("bigint").alias("total_fraud"),
        F.sort_array(F.collect_set("product")).alias("products"),
        F.sort_array(F.collect_set("region")).alias("regions"),
    ).select(
        "total_orders",
        round_half_even(F.col("total_revenue"), 2).alias("total_revenue"),
        "total_fraud",
        "products",
        "regions",
    )


def category_summary(clean: DataFrame) -> DataFrame:
    """Per category: revenue, orders, flagged orders and the flagged share (4 places)."""
    return (
        clean.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("is_fraud")).cast("bigint").alias("fraud_count"),
        )
        .select(
            "category",
            round_half_even(F.col("total_revenue"), 2).alias("total_revenue"),
            "order_count",
            "fraud_count",
            round_half_even(F.col("fraud_count") / F.col("order_count"), 4).alias("fraud_share"),
        )
    )
