"""Rule-based insight sentences and recommendations for the report.

The clean orders are read once, for their totals by product, region, hour and
month.  The sentences combine one-row results over these totals (top product,
top region, ...) through scalar subqueries, so no join is planned.  There is no
model involved: the rules are fixed templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import money_sum, round_half_even
from orderlens.operators.lineage import cut_lineage
from orderlens.operators.ranking import (
    best_month,
    most_discounted_product,
    most_flagged,
    peak_hour,
    product_extremes,
    region_extremes,
)

_TOTAL_KEYS = ("product", "region", "order_hour", "order_month")


def _totals(clean: DataFrame) -> dict[str, DataFrame]:
    """For each key a table with revenue, mean discount and flagged orders of its values.

    All come from one aggregate.  A value has one row, so functions that sum the revenue of
    orders by the key give the same result over its table.
    """
    sums = clean.groupingSets([[key] for key in _TOTAL_KEYS], *_TOTAL_KEYS).agg(
        money_sum("revenue").alias("revenue"),
        F.avg("discount").alias("discount"),
        F.count_if("is_fraud").alias("fraud_count"),
        *(F.grouping(key).alias(f"not_by_{key}") for key in _TOTAL_KEYS),
    )
    stored = cut_lineage(sums)
    return {key: stored.where(F.col(f"not_by_{key}") == 0).select(key, "revenue", "discount", "fraud_count") for key in _TOTAL_KEYS}


def _numbered(spark_df: DataFrame, sentences: list[Column]) -> DataFrame:
    one = spark_df.sparkSession.range(1)
    return one.select(F.posexplode(F.array(*sentences)).alias("pos", "sentence")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "sentence"
    )


def insights(clean: DataFrame) -> DataFrame:
    """Five sentences: top product, top region share, worst fraud region, peak hour, best month."""
    totals = _totals(clean)
    pe = product_extremes(totals["product"])
    re_ = region_extremes(totals["region"])
    fr = most_flagged(totals["region"])
    ph = peak_hour(totals["order_hour"])
    bm = best_month(totals["order_month"])
    top_product = pe.select("top_product").scalar()
    top_region = re_.select("top_region").scalar()
    share = re_.select(round_half_even(F.col("top_share_pct"), 0).cast("bigint")).scalar()
    fraud_region = fr.select("region").scalar()
    hour = ph.select("peak_hour").scalar()
    month = bm.select("month_name").scalar()
    sentences = [
        F.concat(top_product, F.lit(" generated the highest revenue.")),
        F.concat(top_region, F.lit(" region contributed "), share.cast("string"), F.lit("% of total sales.")),
        F.when(fraud_region.isNull(), F.lit("No fraudulent transactions were detected.")).otherwise(
            F.concat(F.lit("Most fraud occurred in "), fraud_region, F.lit(" region."))
        ),
        F.format_string("Peak shopping hour was %02d:00.", hour),
        F.concat(month, F.lit(" recorded the highest monthly revenue.")),
    ]
    return _numbered(clean, sentences)


def _plural(name: Column) -> Column:
    return F.when(name.endswith(F.lit("s")), name).otherwise(F.concat(name, F.lit("s")))


def recommendations(clean: DataFrame) -> DataFrame:
    """Five actions: fraud follow-up, marketing, inventory, discounts, promotions."""
    totals = _totals(clean)
    pe = product_extremes(totals["product"])
    re_ = region_extremes(totals["region"])
    fr = most_flagged(totals["region"])
    md = most_discounted_product(totals["product"])
    fraud_region = fr.select("region").scalar()
    bottom_product = pe.select("bottom_product").scalar()
    top_product = pe.select("top_product").scalar()
    discounted = md.select("product").scalar()
    bottom_region = re_.select("bottom_region").scalar()
    sentences = [
        F.when(fraud_region.isNull(), F.lit("Continue regular fraud audit schedules.")).otherwise(
            F.concat(F.lit("Investigate fraudulent transactions in "), fraud_region, F.lit("."))
        ),
        F.concat(F.lit("Boost marketing for "), bottom_product, F.lit(".")),
        F.concat(F.lit("Increase inventory for "), top_product, F.lit(".")),
        F.concat(F.lit("Reduce discounts on "), _plural(discounted), F.lit(".")),
        F.concat(F.lit("Run promotions in "), bottom_region, F.lit(".")),
    ]
    return _numbered(clean, sentences)
