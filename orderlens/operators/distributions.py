"""Chart data: full-grid pivots, box-plot statistics, revenue tiers, hot cells.

Grids are built per product by exploding a short, bounded list (the observed
months, or the three hour bins) instead of joining two tables without a key,
so the grid grows only with the number of products.  The sums behind a grid are
stored, so the orders are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import HOUR_LABELS, hour_bin, hour_bin_order, money_sum, round_half_even
from orderlens.operators.joins import join_small
from orderlens.operators.lineage import cut_lineage
from orderlens.operators.periods import SKETCH_SIZE, quartiles_of
from orderlens.operators.quantiles import approx_quantiles, exact_quantiles



def monthly_pivot(clean: DataFrame) -> DataFrame:
    """Revenue per (month of year, product) on the full grid of observed months and products; gaps are 0."""
    rows = clean.where(F.col("product").isNotNull())
    sums = cut_lineage(rows.groupBy("order_month", "product").agg(money_sum("revenue").alias("revenue")))
    months = sums.agg(F.sort_array(F.collect_set("order_month")).alias("m")).scalar()
    grid = sums.select("product").distinct().select("product", F.explode(months).alias("order_month"))
    return (
        grid.join(sums, ["order_month", "product"], "left")
        .select(
            F.col("order_month").cast("int").alias("order_month"),
            "product",
            F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def heatmap_pivot(clean: DataFrame, labels: Sequence[str] = HOUR_LABELS) -> DataFrame:
    """Mean revenue per product and hour bin, every bin present, gaps 0; ``bin_order`` 1..3."""
    rows = clean.where(F.col("product").isNotNull()).withColumn("hour_bin", hour_bin(F.col("order_hour")))
    means = cut_lineage(rows.groupBy("product", "hour_bin").agg((money_sum("revenue") / F.count(F.lit(1))).alias("revenue")))
    grid = means.select("product").distinct().select(
        "product", F.explode(F.array(*[F.lit(x) for x in labels])).alias("hour_bin")
    )
    return grid.join(means, ["product", "hour_bin"], "left").select(
        "product",
        "hour_bin",
        hour_bin_order(F.col("hour_bin"), labels).alias("bin_order"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )


def heatmap_hot_cells(pivot: DataFrame, share: float = 0.6) -> DataFrame:
    """Flag cells above ``share`` of the largest cell; label each as ``₹{thousands:.1f}K``."""
    top = pivot.agg(F.max("revenue")).scalar()
    thousands = round_half_even(F.col("revenue") / F.lit(1000.0), 1)
    return pivot.select(
        "product",
        "hour_bin",
        "revenue",
        F.coalesce(F.col("revenue") > F.lit(share) * top, F.lit(False)).alias("hot"),
        F.format_string("₹%.1fK", thousands).alias("label"),
    )


def region_box_stats(clean: DataFrame, whisker: float = 1.5, method: str = "exact") -> DataFrame:
    """Box-plot statistics of revenue per region.

    Quartiles interpolate at ``(n - 1) * p``; whiskers are the furthest
    revenues within ``whisker * IQR`` of the box, never inside the box;
    outliers lie beyond the whiskers.  Since no revenue lies between a fence
    and its whisker, outliers are the revenues beyond the fences, so one
    aggregate after the quartiles gives whiskers and outliers together.
    """
    rows = clean.where(F.col("region").isNotNull() & F.col("revenue").isNotNull())
    if method == "exact":
        q = exact_quantiles(rows, ["region"], "revenue", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    else:
        q = approx_quantiles(rows, ["region"], "revenue", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = q.select(
        "region",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    joined = join_small(rows.select("region", "revenue"), fences, "region")
    r = F.col("revenue")
    agg = joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(r >= F.col("_lo"), r)).alias("_wl"),
        F.max(F.when(r <= F.col("_hi"), r)).alias("_wh"),
        F.count_if((r < F.col("_lo")) | (r > F.col("_hi"))).alias("outliers"),
    )
    return agg.select(
        "region",
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def approx_region_box_stats(clean: DataFrame) -> DataFrame:
    """Approximate revenue quartiles per region in one bounded-memory pass."""
    rows = clean.where(F.col("region").isNotNull() & F.col("revenue").isNotNull())
    sketched = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("revenue", SKETCH_SIZE).alias("sketch"))
    return sketched.select("region", "n", *quartiles_of("sketch", "n"))


def region_totals(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(money_sum("revenue").alias("total_revenue"))
    )


def region_revenue_tiers(clean: DataFrame) -> DataFrame:
    """Tier each region by its revenue total among all totals: green <= Q1, red >= Q3, else orange."""
    totals = cut_lineage(region_totals(clean))
    q = exact_quantiles(totals, [], "total_revenue", [0.25, 0.75], ["q25", "q75"])
    q25 = q.select("q25").scalar()
    q75 = q.select("q75").scalar()
    t = F.col("total_revenue")
    return totals.select(
        "region",
        "total_revenue",
        F.when(t <= q25, F.lit("green")).when(t >= q75, F.lit("red")).otherwise(F.lit("orange")).alias("tier"),
    )


def region_positions(clean: DataFrame) -> DataFrame:
    """1-based position of each distinct non-null region in code-point order."""
    regions = clean.where(F.col("region").isNotNull()).select("region").distinct()
    return regions.select("region", F.row_number().over(Window.orderBy("region")).cast("int").alias("position"))


def region_fraud_points(clean: DataFrame) -> DataFrame:
    """Each flagged order's revenue at its region's position on the box-plot axis."""
    flagged = clean.where(F.col("is_fraud") & F.col("region").isNotNull()).select("order_id", "region", "revenue")
    return join_small(flagged, cut_lineage(region_positions(clean)), "region").select("order_id", "region", "position", "revenue")
