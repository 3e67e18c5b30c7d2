"""The dashboard report: ten sections written together, read back one at a time.

A report is one committed version of ten JSON parts (UTF-8, non-ASCII kept as
is).  Readers see either the whole newest report or, before any run, a
:class:`ReportNotFoundError`; asking for a name that is not a section raises
:class:`UnknownSectionError`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.cleaning import CLEAN_COLUMNS
from orderlens.operators.insights import insights, recommendations
from orderlens.operators.ranking import inventory_priority
from orderlens.operators.summaries import (
    daily_revenue,
    hour_heatmap,
    monthly_revenue,
    overview,
    product_summary,
    region_summary,
)
from orderlens.functions import round_half_even
from orderlens.operators.lineage import cut_lineage
from orderlens.sources.outputs import NoCommittedVersionError, latest_version, read_committed, write_versioned

ORDERS_EXPORT_COLUMNS = (
    "order_id",
    "product",
    "category",
    "region",
    "qty",
    "unit_price",
    "discount",
    "revenue",
    "is_fraud",
    "order_month",
    "order_hour",
)


class ReportNotFoundError(LookupError):
    """No report has been written under this root ('no data')."""


class UnknownSectionError(KeyError):
    """The name is not one of the report's sections ('unknown section')."""


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_STR, _DBL, _LONG, _INT, _BOOL = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()

SECTION_SCHEMAS: dict[str, T.StructType] = {
    "meta": _s(
        ("total_orders", _LONG),
        ("total_revenue", _DBL),
        ("total_fraud", _LONG),
        ("products", T.ArrayType(_STR)),
        ("regions", T.ArrayType(_STR)),
    ),
    "product_summary": _s(
        ("product", _STR),
        ("total_revenue", _DBL),
        ("total_qty", _DBL),
        ("avg_unit_price", _DBL),
        ("fraud_count", _LONG),
        ("order_count", _LONG),
    ),
    "region_summary": _s(("region", _STR), ("total_revenue", _DBL), ("order_count", _LONG), ("fraud_count", _LONG)),
    "monthly_revenue": _s(("order_month", _INT), ("product", _STR), ("revenue", _DBL)),
    "daily_revenue": _s(("order_day", _INT), ("product", _STR), ("revenue", _DBL)),
    "heatmap": _s(("product", _STR), ("hour_bin", _STR), ("revenue", _DBL)),
    "fraud_orders": _s(
        ("order_id", _STR), ("product", _STR), ("region", _STR), ("revenue", _DBL), ("order_date", _STR)
    ),
    "inventory_priority": _s(("rank", _INT), ("product", _STR), ("restock_score", _DBL)),
    "ai_insights": _s(("insights", T.ArrayType(_STR)), ("recommendations", T.ArrayType(_STR))),
    "orders": _s(
        ("order_id", _STR),
        ("product", _STR),
        ("category", _STR),
        ("region", _STR),
        ("qty", _DBL),
        ("unit_price", _DBL),
        ("discount", _DBL),
        ("revenue", _DBL),
        ("is_fraud", _BOOL),
        ("order_month", _INT),
        ("order_hour", _INT),
    ),
}

SECTIONS: tuple[str, ...] = tuple(SECTION_SCHEMAS)


def fraud_orders(clean: DataFrame) -> DataFrame:
    """Flagged orders with the order time as ``yyyy-MM-dd HH:mm`` text."""
    return clean.where(F.col("is_fraud")).select(
        "order_id",
        "product",
        "region",
        "revenue",
        F.date_format(F.col("order_date"), "yyyy-MM-dd HH:mm").alias("order_date"),
    )


def orders_export(clean: DataFrame) -> DataFrame:
    """The clean orders as exported: eleven columns, floats rounded to cents, no order time."""
    rounded = {c: round_half_even(F.col(c), 2).alias(c) for c in ("qty", "unit_price", "discount", "revenue")}
    return clean.select(*[rounded.get(c, F.col(c)) for c in ORDERS_EXPORT_COLUMNS])


def orders_page(clean: DataFrame, limit: int = 50, offset: int = 0, deep_page_rows: int = 100_000) -> DataFrame:
    """One page of the exported orders, sorted by order id then every other column.

    Each row carries the total row count and the page parameters.  Shallow
    pages use a top-k per partition; pages deeper than ``deep_page_rows`` sort
    the table across the cluster and number rows by partition, so no task or
    the driver ever holds more than one page plus one partition.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    export = orders_export(clean)
    order = [F.col(c).asc_nulls_first() for c in ORDERS_EXPORT_COLUMNS]
    total = export.agg(F.count(F.lit(1)).alias("n")).scalar()
    if offset + limit <= deep_page_rows:
        page = export.orderBy(*order).offset(offset).limit(limit)
    else:
        page = _deep_page(export, order, offset, limit)
    return page.select(
        *ORDERS_EXPORT_COLUMNS,
        total.cast("bigint").alias("total"),
        F.lit(offset).cast("int").alias("page_offset"),
        F.lit(limit).cast("int").alias("page_limit"),
    )


def _deep_page(export: DataFrame, order, offset: int, limit: int) -> DataFrame:
    """Rows at sorted positions [offset, offset + limit) without a single-task sort.

    The range-partitioned sort keeps partitions in key order; each row gets
    its partition and an increasing id inside it, the tagged rows are
    checkpointed (the ids must not change on recomputation), and a running sum
    over per-partition counts turns them into global positions.
    """
    from pyspark.sql import Window

    tagged = export.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    )
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", "_first", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_start"))
    # One row per partition of the sort: bounded by the partition count.
    placed = tagged.join(F.broadcast(starts), "_part").withColumn(
        "_pos", F.col("_start") + F.col("_mid") - F.col("_first")
    )
    return placed.where((F.col("_pos") >= offset) & (F.col("_pos") < offset + limit)).orderBy("_pos")


def ai_insights(clean: DataFrame) -> DataFrame:
    """One row holding the insight and recommendation sentences in order."""

    def ordered(df: DataFrame):
        return df.agg(
            F.transform(F.sort_array(F.collect_list(F.struct("position", "sentence"))), lambda s: s["sentence"])
        ).scalar()

    return clean.sparkSession.range(1).select(
        ordered(insights(clean)).alias("insights"), ordered(recommendations(clean)).alias("recommendations")
    )


def report_sections(clean: DataFrame) -> dict[str, DataFrame]:
    """The ten report sections, in report order, each computed from the clean rows."""
    return {
        "meta": overview(clean),
        "product_summary": product_summary(clean),
        "region_summary": region_summary(clean),
        "monthly_revenue": monthly_revenue(clean),
        "daily_revenue": daily_revenue(clean),
        "heatmap": hour_heatmap(clean),
        "fraud_orders": fraud_orders(clean),
        "inventory_priority": inventory_priority(clean),
        "ai_insights": ai_insights(clean),
        "orders": orders_export(clean),
    }


def write_report(spark: SparkSession, clean: DataFrame, root: str) -> dict[str, int]:
    """Write the ten sections as one new committed report; return rows per section."""
    sections = {name: df.select(*SECTION_SCHEMAS[name].fieldNames()) for name, df in report_sections(clean).items()}
    small = {name for name in SECTIONS if name not in ("orders", "fraud_orders")}
    return write_versioned(spark, root, sections, fmt="json", single_file=small, options={"encoding": "UTF-8"})


def read_report_section(spark: SparkSession, root: str, section: str) -> DataFrame:
    """Read one section of the report as last written, with its original column types."""
    try:
        latest_version(spark, root)
        if section not in SECTION_SCHEMAS:
            raise UnknownSectionError(f"unknown section: {section!r}")
        return read_committed(spark, root, section, SECTION_SCHEMAS[section], fmt="json")
    except NoCommittedVersionError as exc:
        raise ReportNotFoundError(f"no data: no {section} under {root}") from exc


__all__ = [
    "CLEAN_COLUMNS",
    "ORDERS_EXPORT_COLUMNS",
    "ReportNotFoundError",
    "SECTIONS",
    "SECTION_SCHEMAS",
    "UnknownSectionError",
    "ai_insights",
    "fraud_orders",
    "orders_export",
    "orders_page",
    "read_report_section",
    "report_sections",
    "write_report",
]
