"""Monthly subtotals, growth, forecast and period quartiles, on rows worked out by hand."""

import datetime as dt
import random

import pytest

from orderlens.operators import periods, trends
from orderlens.operators.distributions import approx_region_box_stats

SCHEMA = "product string, region string, category string, qty double, revenue double, is_fraud boolean, order_date timestamp_ntz"


def order(product, when, revenue=10.0, qty=1.0, region="North", category="Toys", flagged=False):
    return product, region, category, qty, revenue, flagged, dt.datetime.fromisoformat(when)


def month(text):
    return dt.date.fromisoformat(f"{text}-01")


def test_cube_keeps_missing_values_and_totals_apart(spark):
    orders = [
        order("Lamp", "2023-01-05", 10.0),
        order("Lamp", "2024-01-31", 5.0, region=None, flagged=True),
        order(None, "2023-01-09", 1.0, qty=2.5),
    ]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in trends.sales_cube(spark.createDataFrame(orders, SCHEMA)).collect()}
    assert found[None, None, None, None] == (16.0, 4.5, 3, 1)
    assert found["North", None, None, None] == (11.0, 3.5, 2, 0)
    assert found[None, None, "Lamp", None] == (15.0, 2.0, 2, 1)
    assert found[None, None, None, month("2023-01")] == (11.0, 3.5, 2, 0)
    assert found["North", "Toys", "Lamp", month("2023-01")] == (10.0, 1.0, 1, 0)
    # Only the first order has all four values; the others lack one and count in eight subsets each.
    assert sum(r[2] for r in found.values()) == 16 + 8 + 8


def test_growth_shows_months_without_orders(spark):
    orders = [order("Lamp", "2023-01-05", 10.0), order("Lamp", "2023-03-01", 15.0), order("Lamp", "2024-01-01", 5.0), order(None, "2024-02-02")]
    found = {r.month: tuple(r)[2:] for r in trends.revenue_growth(spark.createDataFrame(orders, SCHEMA)).collect()}
    assert len(found) == 14
    assert found[month("2023-01")] == (10.0, None, None, None, None)
    assert found[month("2023-02")] == (0.0, 10.0, -100.0, None, None)
    assert found[month("2023-03")] == (15.0, 0.0, None, None, None)
    assert found[month("2024-01")] == (5.0, 0.0, None, 10.0, -50.0)
    assert found[month("2024-02")] == (0.0, 5.0, -100.0, 0.0, None)


def seasonal(last_quantity=1.0):
    """Two years in which each month sells its own number of units."""
    for year in (2023, 2024):
        for number in range(1, 13):
            tested = year == 2024 and number > 9
            yield order("Lamp", f"{year}-{number:02}-15", qty=last_quantity if tested else 10.0 * number)
            yield order("Rug", f"{year}-{number:02}-15", qty=last_quantity if tested else 7.0)


def test_forecast_follows_seasons_and_ignores_what_it_is_tested_on(spark):
    found = {(r.product, r.month): r for r in trends.demand_forecast(spark.createDataFrame([*seasonal()], SCHEMA)).collect()}
    assert len(found) == 12
    test, future = found["Lamp", month("2024-11")], found["Lamp", month("2025-02")]
    assert (test.kind, test.predicted_units, test.actual_units, test.baseline_units) == ("test", 110.0, 1.0, 110.0)
    assert (future.kind, future.actual_units, future.baseline_units) == ("future", None, 20.0)
    assert found["Rug", month("2024-12")].predicted_units == pytest.approx(7.0)
    changed = trends.demand_forecast(spark.createDataFrame([*seasonal(500.0)], SCHEMA)).where("kind = 'test'").collect()
    assert {(r.product, r.month): r.predicted_units for r in changed} == {k: r.predicted_units for k, r in found.items() if r.kind == "test"}


def test_forecast_of_a_short_history(spark):
    found = trends.demand_forecast(spark.createDataFrame([order("Lamp", "2024-05-05", qty=4.0)], SCHEMA)).collect()
    assert len(found) == 6 and all(r.predicted_units >= 0 for r in found)
    assert trends.demand_forecast(spark.createDataFrame([], SCHEMA)).count() == 0


def test_forecast_beats_last_year(spark, sample_dir):
    from orderlens.plans.queries import demand_forecast

    tested = demand_forecast(spark, sample_dir).where("kind = 'test'")
    error, baseline = tested.selectExpr("sum(abs(predicted_units - actual_units))", "sum(abs(baseline_units - actual_units))").first()
    assert 0 < error <= baseline


def near(values, found, p, share=0.01, least=0.5):
    """Whether a value's rank is close enough to the quantile's place."""
    place = p * (len(values) - 1)
    return any(abs(i - place) <= max(share * len(values), least) for i, v in enumerate(sorted(values)) if v == found)


def test_quartiles_of_any_period(spark):
    draw = random.Random(5)
    orders = [order("Lamp", f"2023-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}", draw.random(), region=draw.choice("AAAB")) for _ in range(9000)]
    orders += [order("Lamp", "2024-02-29", float(i), region="C") for i in range(28)] + [order("Lamp", "2024-02-29", region=None)]
    sketches = periods.daily_sketches(spark.createDataFrame(orders, SCHEMA))
    given = [(dt.date(2023, 2, 3), dt.date(2023, 7, 9)), (dt.date(2023, 12, 1), dt.date(2024, 2, 29)), (dt.date(2022, 1, 1), dt.date(2022, 2, 1))]
    for chosen in (given, None):
        found = periods.period_quartiles(sketches, chosen).collect()
        assert len(found) == (5 if chosen else 2 * (12 + 4 + 1) + 3)
        for row in found:
            values = [o[4] for o in orders if o[1] == row.region and row.period_start <= o[6].date() <= row.period_end]
            assert row.n == len(values)
            assert all(near(values, row[name], p) for name, p in periods.QUARTILES.items())


def test_quartiles_of_small_groups_are_the_nearest_values(spark):
    for n in (1, 2, 3, 28, 90, 101, 400):
        orders = [order("Lamp", "2024-01-01", float(i)) for i in range(n)]
        row = approx_region_box_stats(spark.createDataFrame(orders, SCHEMA)).first()
        assert all(abs(row[name] - p * (n - 1)) <= max(0.5, 0.01 * n) for name, p in periods.QUARTILES.items())
