"""The cleaning on hand-built rows: every branch with worked-out values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning as C
from orderlens.operators import quality as Q
from orderlens.operators.insights import insights, recommendations
from orderlens.sources.orders import MissingColumnsError, load_orders, read_orders
from tests.edge_rows import EDGE_ROWS, WHEN, edge_frame, row


@pytest.fixture(scope="module")
def edge_run(spark):
    return C.run_cleaning(edge_frame(spark))


def by_id(df):
    return {r.order_id: r for r in df.collect()}


def test_edge_rows_clean_as_worked_out(edge_run):
    rows = by_id(edge_run.clean)
    assert sorted(rows) == ["E1", "E2", "E3", "E6", "E7", "E8"]
    assert edge_run.clean.count() == 6
    assert rows["E1"].revenue == 180.0
    e2 = rows["E2"]
    assert (e2.product, e2.region, e2.discount, e2.revenue) == ("Phone", "Other", 15.0, 170.01)
    assert rows["E3"].unit_price == pytest.approx(150.005, abs=1e-12)
    assert rows["E3"].revenue == 480.02
    e6 = rows["E6"]
    assert (e6.product, e6.discount, e6.unit_price, e6.revenue) == ("Usb-C Hub", 0.0, 100.0, 100.0)
    assert rows["E7"].discount == 100.0 and rows["E7"].revenue == 0.0
    assert (rows["E8"].qty, rows["E8"].discount, rows["E8"].revenue) == (1.5, -10.0, 132.0)
    assert not any(r.is_fraud for r in rows.values())
    assert rows["E1"].order_month == 5 and rows["E1"].order_hour == 10


def test_edge_medians_and_global_fill(edge_run):
    stats = {r.product: r for r in edge_run.product_stats.collect()}
    assert stats["Phone"].median_price == pytest.approx(150.005)
    assert stats["Phone"].median_discount == 15.0
    assert stats["Usb-C Hub"].median_price is None
    assert edge_run.global_median_price == 100.0
    assert edge_run.still_missing_prices == 1


def test_no_fraud_branches_of_the_sentences(edge_run):
    ins = [r.sentence for r in insights(edge_run.clean).orderBy("position").collect()]
    rec = [r.sentence for r in recommendations(edge_run.clean).orderBy("position").collect()]
    assert ins[2] == "No fraudulent transactions were detected."
    assert rec[0] == "Continue regular fraud audit schedules."
    assert len(ins) == 5 and len(rec) == 5


def test_audit_counts(edge_run):
    audit = {r.metric: r.value for r in Q.cleaning_audit(edge_run).collect()}
    assert audit["duplicates_removed"] == 1
    assert audit["bad_qty_removed"] == 2
    assert audit["unknown_regions"] == 1
    assert audit["missing_prices"] == 2
    assert audit["invalid_discounts"] == 1
    assert audit["products_before"] == 4
    assert audit["products_after"] == 3
    assert audit["fraud_count"] == 0


def test_missing_columns_are_all_named(spark, data_dir):
    with pytest.raises(MissingColumnsError) as err:
        read_orders(spark, f"{data_dir}/sf0.001/legacy_orders.parquet")
    assert err.value.missing == ["discount"]
    df = edge_frame(spark).drop("qty", "region")
    with pytest.raises(MissingColumnsError) as err2:
        load_orders(df)
    assert err2.value.missing == ["qty", "region"]


def test_extra_columns_pass_through(spark):
    df = edge_frame(spark).withColumn("channel", F.lit("web"))
    clean = C.clean_orders(df)
    assert clean.columns[-1] == "channel"
    assert clean.columns[: len(C.CLEAN_COLUMNS)] == list(C.CLEAN_COLUMNS)


def test_zero_price_fails_the_quality_checks(spark):
    rows = [row("Z1", "Phone", "1", "0", "0", "North"), row("Z2", "Phone", "1", "5", "0", "North")]
    with pytest.raises(C.QualityCheckError) as err:
        C.run_cleaning(edge_frame(spark, rows))
    assert "price_violations" in err.value.failed
    run = C.run_cleaning(edge_frame(spark, rows), strict=False)
    checks = Q.quality_checks(run.clean).first()
    assert checks.price_violations == 1 and checks.passed is False
    with pytest.raises(C.QualityCheckError):
        Q.quality_checks(run.clean, strict=True)


def test_empty_input(spark):
    run = C.run_cleaning(edge_frame(spark, []))
    assert run.clean.count() == 0
    stats = C.revenue_stats(run.clean).first()
    assert stats.row_count == 0 and stats.mean_revenue is None and stats.threshold is None


def test_one_row_is_never_flagged(spark):
    run = C.run_cleaning(edge_frame(spark, [row("O1", "Phone", "3", "10", "0", "North")]))
    r = run.clean.first()
    assert r.revenue == 30.0 and r.is_fraud is False
    assert run.stats["std_revenue"] is None


def test_null_product_and_region(spark):
    rows = [
        row("N1", None, "1", None, None, None),
        row("N2", "Phone", "1", "10", "5", "North"),
        row("N3", "Phone", "1", "30", "15", "North"),
    ]
    clean = by_id(C.clean_orders(edge_frame(spark, rows)))
    # A null product has no product median: the global median (20) fills it.
    assert clean["N1"].unit_price == 20.0
    assert clean["N1"].discount == 0.0
    assert clean["N1"].region is None


def test_rows_sharing_an_id_both_stay(spark):
    rows = [row("D1", "Phone", "1", "10", "0", "North"), row("D1", "Phone", "2", "10", "0", "North")]
    assert C.clean_orders(edge_frame(spark, rows)).count() == 2
    conflicts = Q.conflicting_order_ids(edge_frame(spark, rows + rows[:1])).collect()
    assert [(r.order_id, r.distinct_rows, r.total_rows) for r in conflicts] == [("D1", 2, 3)]


def test_outlier_is_flagged_strictly_above_threshold(spark):
    rows = [row(f"R{i}", "Phone", "1", "100", "0", "North") for i in range(30)]
    rows.append(row("BIG", "Phone", "1", "100000", "0", "North"))
    clean = by_id(C.clean_orders(edge_frame(spark, rows)))
    assert clean["BIG"].is_fraud is True
    assert sum(r.is_fraud for r in clean.values()) == 1


def test_cleaning_leaves_no_rows_in_memory(spark):
    held = lambda: set(spark.sparkContext._jsc.sc().getPersistentRDDs().keySet().mkString(",").split(","))
    before = held()
    run = C.run_cleaning(edge_frame(spark))
    assert run.clean.count() == 6
    assert held() <= before
