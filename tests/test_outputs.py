"""Sinks and readers: report round trip, error kinds, CSV, paging, versions."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators.cleaning import run_cleaning
from orderlens.operators.distributions import region_revenue_tiers
from orderlens.plans import jobs as J
from orderlens.plans import report as P
from orderlens.sources.orders import read_orders
from orderlens.sources.outputs import latest_version, read_committed, write_versioned


@pytest.fixture(scope="module")
def clean(spark, sample_dir):
    return run_cleaning(read_orders(spark, f"{sample_dir}/raw_orders.parquet")).clean


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_round_trip(spark, clean, scratch):
    root = os.path.join(scratch, "report-rt")
    counts = P.write_report(spark, clean, root)
    assert set(counts) == set(P.SECTIONS) and counts["meta"] == 1 and counts["ai_insights"] == 1
    for name, df in P.report_sections(clean).items():
        back = P.read_report_section(spark, root, name)
        assert back.schema == P.SECTION_SCHEMAS[name]
        expected = df.select(*P.SECTION_SCHEMAS[name].fieldNames())
        assert rows(back) == rows(expected), name


def test_report_error_kinds(spark, clean, scratch):
    with pytest.raises(P.ReportNotFoundError):
        P.read_report_section(spark, os.path.join(scratch, "never-written"), "meta")
    root = os.path.join(scratch, "report-err")
    P.write_report(spark, clean, root)
    with pytest.raises(P.UnknownSectionError):
        P.read_report_section(spark, root, "not_a_section")


def test_rerun_replaces_what_readers_see(spark, scratch):
    root = os.path.join(scratch, "versions")
    write_versioned(spark, root, {"t": spark.range(3)})
    first = latest_version(spark, root)
    write_versioned(spark, root, {"t": spark.range(5)})
    assert latest_version(spark, root) > first
    assert read_committed(spark, root, "t", None).count() == 5


def test_uncommitted_version_is_invisible(spark, scratch):
    root = os.path.join(scratch, "partial")
    write_versioned(spark, root, {"t": spark.range(2)})
    # A run that stopped after writing its data but before its marker.
    spark.range(9).write.parquet(f"{root}/version=99999999T000000000000-deadbeef/part=t")
    assert read_committed(spark, root, "t", None).count() == 2


def test_summary_csv_is_one_file_that_each_export_replaces(spark, clean, scratch):
    root = os.path.join(scratch, "csv")
    J.write_product_summary_csv(spark, clean.limit(5), root)
    J.write_product_summary_csv(spark, clean, root)
    assert [name for name in os.listdir(root) if not name.startswith(".")] == ["product_summary.csv"]
    with open(J.summary_csv_path(root), encoding="utf-8") as lines:
        assert lines.readline().strip() == "product,total_revenue,total_qty,avg_unit_price,fraud_count,order_count"
    back = spark.read.schema(P.SECTION_SCHEMAS["product_summary"]).options(**J.CSV_OPTIONS).csv(J.summary_csv_path(root))
    assert rows(back) == rows(J.product_summary(clean))


def test_a_restock_run_renews_its_section_of_the_report(spark, clean, scratch):
    root = os.path.join(scratch, "restock")
    J.inventory_job(spark, clean, root)
    assert rows(P.read_report_section(spark, root, "inventory_priority")) == rows(J.inventory_priority(clean))
    with pytest.raises(P.ReportNotFoundError):
        P.read_report_section(spark, root, "product_summary")
    P.write_report(spark, clean, root)
    some = clean.where("product < 'M'")
    J.inventory_job(spark, some, root)
    assert rows(P.read_report_section(spark, root, "inventory_priority")) == rows(J.inventory_priority(some))
    assert rows(P.read_report_section(spark, root, "product_summary")) == rows(J.product_summary(clean))


def test_pages_cover_every_row_once(spark, clean):
    total = clean.count()
    seen = []
    for offset in range(0, total + 700, 700):
        page = P.orders_page(clean, limit=700, offset=offset).collect()
        assert all(r.total == total and r.page_offset == offset and r.page_limit == 700 for r in page)
        seen += [tuple(r)[:11] for r in page]
    assert len(seen) == total
    assert sorted(seen) == sorted(tuple(r) for r in P.orders_export(clean).collect())


def test_deep_pages_equal_shallow_pages(spark, clean):
    shallow = P.orders_page(clean, limit=40, offset=1000).collect()
    deep = P.orders_page(clean, limit=40, offset=1000, deep_page_rows=10).collect()
    assert [tuple(r) for r in deep] == [tuple(r) for r in shallow]


def test_page_past_the_end_and_negative_bounds(spark, clean):
    assert P.orders_page(clean, limit=10, offset=10**6).count() == 0
    with pytest.raises(ValueError):
        P.orders_page(clean, limit=-1)
    with pytest.raises(ValueError):
        P.orders_page(clean, offset=-5)


def test_cleaning_job_reads_its_rows_from_the_written_table(spark, sample_dir, scratch):
    root = os.path.join(scratch, "cleaning-job")
    run, counts = J.cleaning_job(spark, read_orders(spark, f"{sample_dir}/raw_orders.parquet"), root)
    files = run.clean.inputFiles()
    assert files and all("/cleaning-job/clean_orders/version=" in f for f in files)
    run.unpersist()
    assert run.clean.count() == counts["clean_orders"]


def test_region_tiers_read_the_orders_once(spark, tmp_path):
    orders = spark.createDataFrame([("North", 10.0), ("South", 20.0), ("East", 30.0)], "region string, revenue double")
    orders.write.parquet(f"{tmp_path}/orders")
    tiers = region_revenue_tiers(spark.read.parquet(f"{tmp_path}/orders"))
    assert not tiers.inputFiles()
    assert rows(tiers.select("region", "tier")) == [("East", "red"), ("North", "green"), ("South", "orange")]
