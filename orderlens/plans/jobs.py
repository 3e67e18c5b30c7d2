"""Batch jobs: cleaning, restock list, chart data, map layers, report, end-to-end run.

Each job takes DataFrames and an output root, writes its outputs as one new
committed version (readers never see a partial run, a rerun replaces what
readers see), and returns the row counts of what it wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.operators.cleaning import CleaningRun, run_cleaning
from orderlens.operators.distributions import (
    heatmap_hot_cells,
    heatmap_pivot,
    monthly_pivot,
    region_box_stats,
    region_fraud_points,
)
from orderlens.operators.geo import order_points, region_markers
from orderlens.operators.ranking import inventory_priority
from orderlens.operators.summaries import product_summary
from orderlens.plans.report import write_report
from orderlens.sources.outputs import new_version_id, read_committed, write_single_file, write_versioned

# Keep leading and trailing spaces in text: they are part of product names.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_clean_orders(spark: SparkSession, clean: DataFrame, root: str) -> int:
    """Write the clean rows as a new committed Parquet version; return the row count."""
    return write_versioned(spark, root, {"clean_orders": clean})["clean_orders"]


def summary_csv_path(root: str) -> str:
    """Where the summary CSV of an output folder lies."""
    return f"{root.rstrip('/')}/product_summary.csv"


def write_product_summary_csv(spark: SparkSession, clean: DataFrame, root: str) -> int:
    """Write the product summary as one CSV file with a header row, in place of the earlier one."""
    return write_single_file(spark, product_summary(clean).orderBy("product"), summary_csv_path(root), "csv", CSV_OPTIONS)


def cleaning_job(spark: SparkSession, raw: DataFrame, root: str, **kwargs) -> tuple[CleaningRun, dict[str, int]]:
    """Clean raw orders (strict quality checks), write the clean table and the summary CSV.

    The clean rows of the returned run are read from the table as written.
    """
    run = run_cleaning(raw, **kwargs)
    folder, version, schema = f"{root}/clean_orders", new_version_id(), run.clean.schema
    counts = write_versioned(spark, folder, {"clean_orders": run.clean}, version=version)
    run.clean = read_committed(spark, folder, "clean_orders", schema, version=version)
    counts["product_summary_csv"] = write_product_summary_csv(spark, run.clean, root)
    return run, counts


def chart_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """All tables behind the dashboard figure."""
    pivot = heatmap_pivot(clean)
    return {
        "monthly_pivot": monthly_pivot(clean),
        "region_box_stats": region_box_stats(clean),
        "region_fraud_points": region_fraud_points(clean),
        "heatmap_pivot": pivot,
        "heatmap_hot_cells": heatmap_hot_cells(pivot),
    }


def chart_job(spark: SparkSession, clean: DataFrame, root: str) -> dict[str, int]:
    """Write the chart tables as one version; return their row counts."""
    tables = chart_tables(clean)
    return write_versioned(spark, root, tables, single_file=set(tables) - {"region_fraud_points"})


def map_job(spark: SparkSession, clean: DataFrame, coords: DataFrame, root: str) -> dict[str, int]:
    """Write the region marker layer and the order point layer as one version."""
    layers = {"region_markers": region_markers(clean, coords), "order_points": order_points(clean, coords)}
    return write_versioned(spark, root, layers, single_file={"region_markers"})


def inventory_job(spark: SparkSession, clean: DataFrame, root: str) -> int:
    """Write the restock priority list as the inventory section of the report under ``root``.

    The report's other sections stay as they are.
    """
    return write_versioned(spark, root, {"inventory_priority": inventory_priority(clean)}, fmt="json", single_file={"inventory_priority"})[
        "inventory_priority"
    ]


def report_job(spark: SparkSession, clean: DataFrame, root: str) -> dict[str, int]:
    """Write the ten-section report; return rows per section."""
    return write_report(spark, clean, root)


END_TO_END_OUTPUTS = (
    "clean_orders",
    "product_summary_csv",
    "inventory_priority",
    "monthly_pivot",
    "region_box_stats",
    "region_fraud_points",
    "heatmap_pivot",
    "heatmap_hot_cells",
    "region_markers",
    "order_points",
    "report",
)


def end_to_end(spark: SparkSession, raw: DataFrame, coords: DataFrame, root: str, **kwargs) -> DataFrame:
    """Validate, clean once, then write every output from the same clean rows.

    A failed quality check stops the run before anything is written.
    Returns one row per output with its row count (the report counts its
    sections).
    """
    run, counts = cleaning_job(spark, raw, root, **kwargs)
    clean = run.clean
    # The four writers only read the written clean rows: run them as
    # concurrent jobs so their small stages share the executors.
    with ThreadPoolExecutor(max_workers=4) as pool:
        inventory = pool.submit(inventory_job, spark, clean, f"{root}/report")
        chart = pool.submit(chart_job, spark, clean, f"{root}/chart")
        layers = pool.submit(map_job, spark, clean, coords, f"{root}/map")
        report = pool.submit(report_job, spark, clean, f"{root}/report")
        counts["inventory_priority"] = inventory.result()
        counts.update(chart.result())
        counts.update(layers.result())
        counts["report"] = len(report.result())
    run.unpersist()
    rows = [(name, int(counts[name])) for name in END_TO_END_OUTPUTS]
    schema = T.StructType([T.StructField("output", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def counts_table(spark: SparkSession, counts: dict[str, int], name: str = "part") -> DataFrame:
    schema = T.StructType([T.StructField(name, T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)


__all__ = [
    "END_TO_END_OUTPUTS",
    "chart_job",
    "chart_tables",
    "cleaning_job",
    "counts_table",
    "end_to_end",
    "inventory_job",
    "map_job",
    "report_job",
    "summary_csv_path",
    "write_clean_orders",
    "write_product_summary_csv",
]
