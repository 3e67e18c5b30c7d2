"""Restock ranking and the extreme-value lookups behind the insights.

Rankings and arg-max lookups run on aggregated rows only (one per product,
region, hour or month).  Arg-max is an aggregate, ``min_by(key, (-value,
key))``, so ties go to the smallest key and no window or sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import money_sum, month_name, round_half_even


def restock_scores(clean: DataFrame) -> DataFrame:
    """Per product: units sold, mean unit price and ``units / mean price`` (6 places)."""
    agg = (
        clean.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.sum("qty").alias("total_qty"), F.avg("unit_price").alias("mean_unit_price"))
    )
    return agg.withColumn(
        "restock_score", round_half_even(F.try_divide(F.col("total_qty"), F.col("mean_unit_price")), 6)
    )


def inventory_priority(clean: DataFrame) -> DataFrame:
    """Products ranked 1..n by restock score, lowest first; ties by product name.

    The window runs over one row per product, the only table small enough to
    rank in a single partition.
    """
    scores = restock_scores(clean)
    w = Window.orderBy(F.col("restock_score").asc_nulls_last(), F.col("product").asc())
    return scores.select(
        F.row_number().over(w).cast("int").alias("rank"), "product", "restock_score"
    )


def next_to_restock(clean: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` products first in restock priority (top-k, so the limit is the feature)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return inventory_priority(clean).where(F.col("rank") <= k)


def _argmax(df: DataFrame, key: str, value: str) -> tuple:
    """Aggregate expressions: key of the largest and of the smallest value, ties to the smallest key."""
    hi = F.min_by(F.col(key), F.struct((-F.col(value)).alias("v"), F.col(key).alias("k")))
    lo = F.min_by(F.col(key), F.struct(F.col(value).alias("v"), F.col(key).alias("k")))
    return hi, lo


def _group_revenue(clean: DataFrame, key: str) -> DataFrame:
    return (
        clean.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(money_sum("revenue").alias("revenue"))
    )


def product_extremes(clean: DataFrame) -> DataFrame:
    """The highest- and lowest-revenue products with their revenue sums."""
    sums = _group_revenue(clean, "product")
    hi, lo = _argmax(sums, "product", "revenue")
    top_rev = F.max("revenue")
    bottom_rev = F.min("revenue")
    return sums.agg(
        hi.alias("top_product"),
        top_rev.alias("top_revenue"),
        lo.alias("bottom_product"),
        bottom_rev.alias("bottom_revenue"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0).drop("_n")


def region_extremes(clean: DataFrame) -> DataFrame:
    """Top region with its share of all revenue (null regions included in the total) and bottom region."""
    sums = clean.groupBy("region").agg(money_sum("revenue").alias("_all")).withColumn("revenue", F.when(F.col("region").isNotNull(), F.col("_all")))
    # Orders without a region only count in the total: a null place in the order is passed over.
    place = lambda value: F.when(F.col("region").isNotNull(), F.struct(value.alias("v"), "region"))
    return sums.agg(
        F.min_by("region", place(-F.col("revenue"))).alias("top_region"),
        F.max("revenue").alias("_top"),
        F.min_by("region", place(F.col("revenue"))).alias("bottom_region"),
        F.count("region").alias("_n"),
        money_sum("_all").alias("_total"),
    ).where(F.col("_n") > 0).select(
        "top_region",
        F.when(F.col("_total") > 0, F.col("_top") / F.col("_total") * F.lit(100.0)).otherwise(F.lit(0.0)).alias("top_share_pct"),
        "bottom_region",
    )


def top_fraud_region(clean: DataFrame) -> DataFrame:
    """The region with the most flagged orders (ties to the smallest name); no rows if none."""
    counts = (
        clean.where(F.col("is_fraud") & F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("fraud_count"))
    )
    return most_flagged(counts)


def most_flagged(counts: DataFrame) -> DataFrame:
    """The region with the largest ``fraud_count``, if any is above 0."""
    counts = counts.where(F.col("region").isNotNull() & (F.col("fraud_count") > 0))
    hi, _ = _argmax(counts, "region", "fraud_count")
    return counts.agg(hi.alias("region"), F.max("fraud_count").alias("fraud_count"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    ).select("region", F.col("fraud_count").cast("bigint").alias("fraud_count"))


def peak_hour(clean: DataFrame) -> DataFrame:
    """The hour of day with the most revenue (not the most orders)."""
    sums = clean.where(F.col("order_hour").isNotNull()).groupBy("order_hour").agg(money_sum("revenue").alias("revenue"))
    hi, _ = _argmax(sums, "order_hour", "revenue")
    return sums.agg(hi.alias("peak_hour"), F.max("revenue").alias("revenue"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    ).select(F.col("peak_hour").cast("int").alias("peak_hour"), "revenue")


def best_month(clean: DataFrame) -> DataFrame:
    """The month of year with the most revenue, with its English name."""
    sums = clean.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(money_sum("revenue").alias("revenue"))
    hi, _ = _argmax(sums, "order_month", "revenue")
    return sums.agg(hi.alias("best_month"), F.max("revenue").alias("revenue"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    ).select(
        F.col("best_month").cast("int").alias("best_month"),
        month_name(F.col("best_month")).alias("month_name"),
        "revenue",
    )


def most_discounted_product(clean: DataFrame) -> DataFrame:
    """The product with the highest mean discount (imputed discounts included)."""
    means = (
        clean.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.avg("discount").alias("mean_discount"))
    )
    hi, _ = _argmax(means, "product", "mean_discount")
    return means.agg(hi.alias("product"), F.max("mean_discount").alias("mean_discount"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    ).select("product", "mean_discount")


def top_product_per_region(clean: DataFrame) -> DataFrame:
    """Per region, the product with the largest revenue sum (ties to the smallest name).

    A region whose orders all lack a product stays, with nulls.
    """
    regions = clean.select("region").where(F.col("region").isNotNull()).distinct()
    sums = (
        clean.where(F.col("region").isNotNull() & F.col("product").isNotNull())
        .groupBy("region", "product")
        .agg(money_sum("revenue").alias("revenue"))
    )
    hi, _ = _argmax(sums, "product", "revenue")
    top = sums.groupBy("region").agg(hi.alias("top_product"), F.max("revenue").alias("revenue"))
    return regions.join(top, "region", "left")
