"""One entry function per named query: ``f(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding the order tables as ``<name>.parquet``
(``raw_orders``, ``order_feed``, ``legacy_orders``, ``region_coords``).
Queries over clean orders share one cleaning per dataset and session; jobs
that write outputs put them under the session's shared checkpoint folder
(see :mod:`orderlens.plans.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import parse_number, parse_price, title_case
from orderlens.operators import cleaning as C
from orderlens.operators import distributions as D
from orderlens.operators import insights as I
from orderlens.operators import periods as PE
from orderlens.operators import quality as Q
from orderlens.operators import ranking as R
from orderlens.operators import review as RV
from orderlens.operators import summaries as S
from orderlens.operators import trends as TR
from orderlens.plans import history as H
from orderlens.plans import jobs as J
from orderlens.plans import report as P
from orderlens.plans.workspace import (
    clean_for,
    cleaning_for,
    feed_root,
    order_feed,
    output_root,
    raw_orders,
    region_coords,
    table_path,
)
from orderlens.sources import generate as GEN
from orderlens.sources.orders import missing_columns
from orderlens.sources.outputs import read_committed, write_versioned


# ------------------------------------------------------------- jobs


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaning job: the clean table as written to the shared folder."""
    return cleaning_for(spark, base_dir).clean


def product_summary_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the product summary CSV; return its rows read back from the file."""
    clean = clean_for(spark, base_dir)
    root = output_root(spark, base_dir, "clean_orders")
    J.write_product_summary_csv(spark, clean, root)
    return spark.read.schema(P.SECTION_SCHEMAS["product_summary"]).options(**J.CSV_OPTIONS).csv(J.summary_csv_path(root))


def inventory_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the restock list as the report's inventory section; return it."""
    clean = clean_for(spark, base_dir)
    root = output_root(spark, base_dir, "report")
    J.inventory_job(spark, clean, root)
    return P.read_report_section(spark, root, "inventory_priority")


def dashboard_chart_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every chart table; return (part, row_count)."""
    clean = clean_for(spark, base_dir)
    counts = J.chart_job(spark, clean, output_root(spark, base_dir, "chart"))
    return J.counts_table(spark, counts)


def dashboard_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ten-section report; return (section, row_count)."""
    clean = clean_for(spark, base_dir)
    counts = J.report_job(spark, clean, output_root(spark, base_dir, "report"))
    return J.counts_table(spark, counts, "section")


def end_to_end_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, clean once and write every output; return (output, row_count)."""
    raw = raw_orders(spark, base_dir)
    return J.end_to_end(spark, raw, region_coords(spark, base_dir), output_root(spark, base_dir, "end_to_end"))


def read_report_section(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the product_summary section back from the newest report (written first if absent)."""
    root = output_root(spark, base_dir, "report")
    try:
        return P.read_report_section(spark, root, "product_summary")
    except P.ReportNotFoundError:
        J.report_job(spark, clean_for(spark, base_dir), root)
        return P.read_report_section(spark, root, "product_summary")


def orders_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first page (50 rows) of the exported orders, with the total count."""
    return P.orders_page(clean_for(spark, base_dir), limit=50, offset=0)


# ------------------------------------------------------ sources and steps


def load_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """(source, missing_column) for each order source lacking a required column."""
    rows = []
    for source in ("raw_orders", "legacy_orders"):
        names = spark.read.parquet(table_path(base_dir, source)).columns
        rows += [(source, col) for col in missing_columns(names)]
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("missing_column", T.StringType())])
    return spark.createDataFrame(rows, schema)


def inject_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    return GEN.inject_noise(raw_orders(spark, base_dir))


def inject_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return GEN.inject_duplicates(raw_orders(spark, base_dir))


def dedupe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.dedupe_rows(raw_orders(spark, base_dir))


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct quantity and discount texts with the numbers they parse to."""
    raw = raw_orders(spark, base_dir)
    texts = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("qty").alias("column_name"), F.col("qty").alias("raw_text")),
                F.struct(F.lit("discount").alias("column_name"), F.col("discount").alias("raw_text")),
            )
        ).alias("t")
    ).select("t.column_name", "t.raw_text")
    return (
        texts.where(F.col("raw_text").isNotNull())
        .distinct()
        .select("column_name", "raw_text", parse_number(F.col("raw_text")).alias("value"))
    )


def filter_positive_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.filter_positive_qty(raw_orders(spark, base_dir))


def _distinct_texts(spark: SparkSession, base_dir: str, col: str) -> DataFrame:
    return raw_orders(spark, base_dir).where(F.col(col).isNotNull()).select(col).distinct()


def title_case_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return _distinct_texts(spark, base_dir, "product").select("product", title_case(F.col("product")).alias("clean_product"))


def recode_region(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = _distinct_texts(spark, base_dir, "region")
    return C.recode_region(texts.withColumn("clean_region", F.col("region")), "clean_region").select("region", "clean_region")


def parse_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    return _distinct_texts(spark, base_dir, "unit_price").select("unit_price", parse_price(F.col("unit_price")).alias("price"))


def null_invalid_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = _distinct_texts(spark, base_dir, "discount")
    return C.null_invalid_discount(texts.withColumn("discount_value", F.col("discount")), "discount_value")


def impute_price_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = cleaning_for(spark, base_dir).product_stats
    return stats.select("product", "median_price", F.col("missing_prices").cast("bigint"))


def impute_price_global(spark: SparkSession, base_dir: str) -> DataFrame:
    run = cleaning_for(spark, base_dir)
    schema = T.StructType([T.StructField("global_median", T.DoubleType()), T.StructField("still_missing", T.LongType())])
    return spark.createDataFrame([(run.global_median_price, int(run.still_missing_prices))], schema)


def impute_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = cleaning_for(spark, base_dir).product_stats
    return stats.select(
        "product",
        "median_discount",
        F.coalesce(F.col("median_discount"), F.lit(C.DISCOUNT_FALLBACK)).alias("fill_value"),
        F.col("missing_discounts").cast("bigint").alias("filled_rows"),
    )


def order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_for(spark, base_dir).select("order_id", "qty", "unit_price", "discount", "revenue")


def revenue_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.revenue_stats(clean_for(spark, base_dir))


def flag_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_for(spark, base_dir).select("order_id", "revenue", "is_fraud")


def calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    dates = raw_orders(spark, base_dir).where(F.col("order_date").isNotNull()).select("order_date").distinct()
    return C.calendar_parts(dates).withColumn("order_day", F.dayofmonth("order_date").cast("int"))


def hour_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.hour_bins(clean_for(spark, base_dir))


def fraud_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.fraud_orders(clean_for(spark, base_dir))


def orders_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.orders_export(clean_for(spark, base_dir))


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.cleaning_audit(cleaning_for(spark, base_dir))


def quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quality_checks(clean_for(spark, base_dir))


def conflicting_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.conflicting_order_ids(raw_orders(spark, base_dir))


# ------------------------------------------------------------ summaries


def overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.overview(clean_for(spark, base_dir))


def product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.product_summary(clean_for(spark, base_dir))


def region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.region_summary(clean_for(spark, base_dir))


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.monthly_revenue(clean_for(spark, base_dir))


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.daily_revenue(clean_for(spark, base_dir))


def hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.hour_heatmap(clean_for(spark, base_dir))


def calendar_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.calendar_revenue(clean_for(spark, base_dir))


def calendar_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.calendar_daily_revenue(clean_for(spark, base_dir))


def region_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.region_product_revenue(clean_for(spark, base_dir))


# ------------------------------------------------------- rankings, lookups


def restock_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.restock_scores(clean_for(spark, base_dir))


def next_to_restock(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.next_to_restock(clean_for(spark, base_dir), k=1)


def top_product_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_product_per_region(clean_for(spark, base_dir))


def product_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.product_extremes(clean_for(spark, base_dir))


def region_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.region_extremes(clean_for(spark, base_dir))


def top_fraud_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_fraud_region(clean_for(spark, base_dir))


def peak_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.peak_hour(clean_for(spark, base_dir))


def best_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.best_month(clean_for(spark, base_dir))


def most_discounted_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.most_discounted_product(clean_for(spark, base_dir))


def insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.insights(clean_for(spark, base_dir))


def recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.recommendations(clean_for(spark, base_dir))


# ---------------------------------------------------- chart and map data


def monthly_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.monthly_pivot(clean_for(spark, base_dir))


def heatmap_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.heatmap_pivot(clean_for(spark, base_dir))


def heatmap_hot_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.heatmap_hot_cells(D.heatmap_pivot(clean_for(spark, base_dir)))


def region_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.region_box_stats(clean_for(spark, base_dir))


def region_revenue_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.region_revenue_tiers(clean_for(spark, base_dir))


def region_fraud_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.region_fraud_points(clean_for(spark, base_dir))


# ------------------------------------------------------ approximate options


def approx_product_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    prepared = cleaning_for(spark, base_dir).prepared
    stats = C.product_statistics(prepared, method="approx")
    return stats.select(
        "product",
        "median_price",
        "median_discount",
        F.col("n_price").cast("bigint"),
        F.col("n_discount").cast("bigint"),
    )


def approx_region_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.approx_region_box_stats(clean_for(spark, base_dir))


def approx_clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning_for(spark, base_dir, method="approx").clean


# ------------------------------------------------------------ streaming


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-category revenue, orders, flagged orders and flagged share."""
    return S.category_summary(clean_for(spark, base_dir))


# ------------------------------------------------ months, periods and sources


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales totals for all subsets of region, category, product and calendar month."""
    return TR.sales_cube(clean_for(spark, base_dir))


def revenue_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's monthly revenue against the month and the year before."""
    return TR.revenue_growth(clean_for(spark, base_dir))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's units in the next three months, and a test on the last three."""
    return TR.demand_forecast(clean_for(spark, base_dir))


def period_revenue_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate revenue quartiles per region for every calendar month, quarter and year.

    The sketches of days are written first; other periods can be read from them.
    """
    root = output_root(spark, base_dir, "revenue_sketches")
    sketches = PE.daily_sketches(clean_for(spark, base_dir))
    write_versioned(spark, root, {"daily_sketches": sketches})
    return PE.period_quartiles(read_committed(spark, root, "daily_sketches", sketches.schema))


def order_issue_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders that the cleaning drops, repairs or fails on, with the reasons."""
    return Q.order_issue_log(raw_orders(spark, base_dir))


def legacy_clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders of the older export, which has no discounts, with their sales channel."""
    return H.clean_legacy_orders(spark.read.parquet(table_path(base_dir, "legacy_orders")))


def channel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, orders and flagged orders per sales channel of the older export."""
    return H.channel_summary(legacy_clean_orders(spark, base_dir))


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders of the batch export, the feed and the older export, as one written table."""
    sources = {
        "raw_orders": raw_orders(spark, base_dir),
        "order_feed": order_feed(spark, base_dir),
        "legacy_orders": H.with_discount(spark.read.parquet(table_path(base_dir, "legacy_orders"))),
    }
    return H.write_order_history(spark, sources, output_root(spark, base_dir, "order_history"))


# ------------------------------------------------------------------ reviews


def fraud_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged orders ranked for review, with what made each one large."""
    return RV.fraud_review(clean_for(spark, base_dir))


def name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and regions that reports count apart because of case or white space."""
    return RV.name_variants(clean_for(spark, base_dir))


def revenue_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's daily revenue, marked where it departs from the four weeks before."""
    return RV.revenue_alerts(clean_for(spark, base_dir))


def revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue changes of each product, split into units, list price and discount."""
    return TR.revenue_change_drivers(clean_for(spark, base_dir))
