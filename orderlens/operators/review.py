"""Lists for people who look into single orders, names and days.

Flagged orders are ranked with what made them large, spellings that reports count apart are
brought together, and days with unusual revenue are marked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import money_sum, round_half_even
from orderlens.operators.lineage import cut_lineage
from orderlens.operators.quantiles import exact_quantiles_from_counts

#: Days before a date that say what revenue is usual, and the deviations from it that raise an alert.
USUAL_DAYS, ALERT_DEVIATIONS = 28, 3


def _places(rows: DataFrame, value: str) -> DataFrame:
    """Each distinct value with 1 plus the number of rows that have a larger one.

    Values are dealt to tasks by range, so no task ranks them all.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    dealt = cut_lineage(counts.repartitionByRange(F.desc(value)).withColumn("part", F.spark_partition_id()))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = dealt.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("start"))
    within = before(Window.partitionBy("part").orderBy(F.desc(value)))
    return dealt.withColumn("within", within).join(parts, "part").select(value, (F.col("start") + F.col("within") + 1).alias("place"))


def _usual(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact medians of quantity and price: for each product, and one row for all orders."""
    measures = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in ("qty", "unit_price")))
    counts = cut_lineage(clean.select("product", F.inline(measures)).groupBy("product", "measure", "value").agg(F.count(F.lit(1)).alias("n")))

    def medians(*keys: str) -> DataFrame:
        found = exact_quantiles_from_counts(counts, [*keys, "measure"], "value", "n", [0.5], ["median"])
        of = lambda measure: F.max(F.when(F.col("measure") == measure, F.col("median")))
        return found.groupBy(*keys).agg(of("qty").alias("usual_qty"), of("unit_price").alias("usual_price"))

    return medians("product"), medians()


def fraud_review(clean: DataFrame) -> DataFrame:
    """Flagged orders by falling revenue, with what is usual for their product.

    ``cause`` tells whether the quantity or the price stands out more.  Orders without a
    product are compared with all orders.  ``same_id_rows`` counts the clean orders with
    the same id: above 1, the order may have been corrected.
    """
    columns = ("order_id", "product", "region", "order_date", "qty", "unit_price", "revenue")
    flagged = cut_lineage(clean.where("is_fraud").select(*columns))
    by_product, overall = _usual(clean)
    ids = flagged.select(F.col("order_id").alias("id")).distinct()
    same_id = clean.join(ids, F.col("order_id").eqNullSafe(F.col("id")), "left_semi").groupBy(F.col("order_id").alias("id")).agg(F.count(F.lit(1)).alias("same_id_rows"))
    usual = lambda name: F.when(F.col("product").isNull(), overall.select(name).scalar()).otherwise(F.col(name)).alias(name)
    found = flagged.join(_places(flagged, "revenue"), "revenue").join(by_product, "product", "left")
    found = found.join(same_id, F.col("order_id").eqNullSafe(F.col("id")), "left").select("place", *columns, usual("usual_qty"), usual("usual_price"), "same_id_rows")
    rated = found.withColumns({"qty_ratio": F.col("qty") / F.col("usual_qty"), "price_ratio": F.col("unit_price") / F.col("usual_price")})
    return rated.select(
        F.col("place").alias("review_rank"),
        *columns,
        "usual_qty",
        "usual_price",
        "qty_ratio",
        "price_ratio",
        F.when(F.col("qty_ratio") > F.col("price_ratio"), "qty").otherwise("price").alias("cause"),
        "same_id_rows",
    )


def name_variants(clean: DataFrame) -> DataFrame:
    """Products and regions that differ from another one in case or white space only.

    ``standard_name`` is the spelling with the most orders; ties go to the smallest.
    """
    names = F.array(*(F.struct(F.lit(field).alias("field"), F.col(field).alias("value")) for field in ("product", "region")))
    values = clean.select("revenue", F.inline(names)).where("value is not null").groupBy("field", "value")
    values = values.agg(F.count(F.lit(1)).alias("order_count"), round_half_even(money_sum("revenue"), 2).alias("total_revenue"))
    alike = Window.partitionBy("field", F.lower(F.trim(F.regexp_replace("value", r"(?U)\s+", " "))))
    return (
        values.withColumn("standard_name", F.min_by("value", F.struct(-F.col("order_count"), "value")).over(alike))
        .withColumn("spellings", F.count(F.lit(1)).over(alike))
        .where("spellings > 1")
        .select("field", "value", "standard_name", "order_count", "total_revenue")
    )


def revenue_alerts(clean: DataFrame) -> DataFrame:
    """Each region's revenue on every date, and whether it departs from that of the 28 dates before.

    Flagged orders are left out, since one of them would pass for a surge.  Dates run
    without a gap from the first to the last order.  The first 28 raise no alert.
    """
    # Whole cents, so that equal days have exactly their own mean.
    cents = F.rint(F.coalesce(money_sum(F.when(~F.col("is_fraud"), F.col("revenue"))), F.lit(0.0)) * 100)
    sums = cut_lineage(clean.where("order_date is not null").groupBy("region", F.to_date("order_date").alias("day")).agg(cents.alias("cents")))
    first, last = (sums.agg(bound("day").alias("day")).scalar() for bound in (F.min, F.max))
    dates = sums.where("region is not null").select("region").distinct().select("region", F.explode(F.sequence(first, last)).alias("day"))
    days = dates.join(sums, ["region", "day"], "left").fillna(0.0, ["cents"])
    earlier = Window.partitionBy("region").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    known = lambda value: F.when(F.count("cents").over(earlier) == USUAL_DAYS, value.over(earlier))
    found = days.withColumns({"usual": known(F.avg("cents")), "spread": known(F.stddev_samp("cents"))})
    distance = F.col("cents") - F.col("usual")
    limit = ALERT_DEVIATIONS * F.col("spread")
    return found.select(
        "region",
        "day",
        (F.col("cents") / 100).alias("revenue"),
        (F.col("usual") / 100).alias("usual_revenue"),
        (F.col("spread") / 100).alias("spread"),
        F.when(distance > limit, "high").when(distance < -limit, "low").otherwise("none").alias("alert"),
    )
