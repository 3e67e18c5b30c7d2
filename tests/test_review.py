"""Reviews of orders, names and days, on rows worked out by hand and against plain Python."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from orderlens.operators import review, trends
from orderlens.plans import queries

SCHEMA = (
    "order_id string, product string, region string, qty double, unit_price double, revenue double, is_fraud boolean, order_date timestamp_ntz"
)
DAY = dt.datetime(2023, 1, 1, 12)


def order(order_id, product="Lamp", qty=1.0, price=10.0, revenue=None, flagged=False, region="North", when=DAY):
    return order_id, product, region, qty, price, qty * price if revenue is None else revenue, flagged, when


def test_review_ranks_flagged_orders_and_names_the_cause(spark):
    orders = [
        order("a"),
        order("b", qty=3.0),
        order("c", qty=90.0, flagged=True),
        order("c", qty=2.0),
        order("d", price=900.0, flagged=True),
        order("e", "Rug", price=900.0, flagged=True),
        order("f", None, price=500.0, flagged=True),
    ]
    found = {r.order_id: r for r in review.fraud_review(spark.createDataFrame(orders, SCHEMA)).collect()}
    assert {k: r.review_rank for k, r in found.items()} == {"c": 1, "d": 1, "e": 1, "f": 4}
    assert {k: r.cause for k, r in found.items()} == {"c": "qty", "d": "price", "e": "price", "f": "price"}
    assert {k: r.same_id_rows for k, r in found.items()} == {"c": 2, "d": 1, "e": 1, "f": 1}
    # Lamp quantities are 1, 3, 90, 2, 1; those of all orders have two more of 1.
    assert (found["c"].usual_qty, found["c"].usual_price, found["c"].qty_ratio) == (2.0, 10.0, 45.0)
    assert (found["f"].usual_qty, found["f"].usual_price, found["f"].price_ratio) == (1.0, 10.0, 50.0)


def test_review_lists_every_flagged_order(spark, sample_dir):
    found = queries.fraud_review(spark, sample_dir).collect()
    assert len(found) == queries.overview(spark, sample_dir).first().total_fraud > 0
    revenues = [r.revenue for r in found]
    assert all(r.review_rank == 1 + sum(x > r.revenue for x in revenues) for r in found)


def test_spellings_are_brought_together(spark):
    spellings = ["Usb  Hub", "Usb Hub", "Usb Hub", " usb hub\t", "Usbhub", "Café", "Cafe", None]
    orders = [order(str(i), name, region="north " if i else "North") for i, name in enumerate(spellings)]
    found = {(r.field, r.value): tuple(r)[2:] for r in review.name_variants(spark.createDataFrame(orders, SCHEMA)).collect()}
    assert found == {
        ("product", "Usb  Hub"): ("Usb Hub", 1, 10.0),
        ("product", "Usb Hub"): ("Usb Hub", 2, 20.0),
        ("product", " usb hub\t"): ("Usb Hub", 1, 10.0),
        ("region", "North"): ("north ", 1, 10.0),
        ("region", "north "): ("north ", 7, 70.0),
    }


def test_alerts_need_four_weeks_and_ignore_flagged_orders(spark):
    day = lambda i: DAY + dt.timedelta(i)
    orders = [order(str(i), revenue=0.1, when=day(i)) for i in range(30)]
    orders += [order("surge", revenue=5.0, when=day(30)), order("flagged", revenue=9e9, flagged=True, when=day(29))]
    orders += [order("other", region="South", flagged=True, when=day(3)), order("last", region=None, when=day(31))]
    found = {(r.region, r.day): r for r in review.revenue_alerts(spark.createDataFrame(orders, SCHEMA)).collect()}
    assert len(found) == 2 * 32
    alerts = [found["North", day(i).date()].alert for i in range(32)]
    assert alerts == ["none"] * 30 + ["high", "none"]
    assert found["North", day(27).date()].usual_revenue is None
    assert (found["North", day(28).date()].usual_revenue, found["North", day(28).date()].spread) == (0.1, 0.0)
    assert {r.revenue for r in found.values() if r.region == "South"} == {0.0}


def test_alerts_match_plain_python(spark, sample_dir):
    sums = defaultdict(float)
    clean = queries.clean_orders(spark, sample_dir).select("region", "order_date", "revenue", "is_fraud").collect()
    for r in clean:
        sums[r.region, r.order_date.date()] += 0 if r.is_fraud else r.revenue
    found = {(r.region, r.day): r for r in queries.revenue_alerts(spark, sample_dir).collect()}
    first, last = (f(r.order_date.date() for r in clean) for f in (min, max))
    assert len(found) == ((last - first).days + 1) * len({r.region for r in clean} - {None})
    for (region, day), r in found.items():
        assert r.revenue == pytest.approx(sums.get((region, day), 0.0))
        if (day - first).days >= 28:
            past = [sums.get((region, day - dt.timedelta(i)), 0.0) for i in range(1, 29)]
            assert (r.usual_revenue, r.spread) == pytest.approx((statistics.mean(past), statistics.stdev(past)))


def test_drivers_of_a_change(spark):
    month = lambda number: dt.datetime(2023, number, 5)
    orders = [
        order("a", qty=10.0, price=10.0, revenue=100.0, when=month(1)),
        order("b", qty=20.0, price=12.0, revenue=120.0, when=month(2)),
        order("c", qty=1.0, when=month(4)),
    ]
    found = {r.month.month: tuple(r)[2:] for r in trends.revenue_change_drivers(spark.createDataFrame(orders, SCHEMA)).collect()}
    # Twice the units at the old price bring 100, a price of 12 another 40, and half off takes 120.
    assert found == {2: (20.0, 100.0, 40.0, -120.0), 3: (-120.0, -120.0, 0.0, 0.0), 4: (10.0, 10.0, 0.0, 0.0)}


def test_drivers_sum_to_the_change(spark, sample_dir):
    rows = queries.revenue_change_drivers(spark, sample_dir).collect()
    assert rows and all(abs(r.revenue_change - r.units_effect - r.price_effect - r.discount_effect) < 0.021 for r in rows)
