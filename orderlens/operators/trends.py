"""Sales by calendar month: subtotals of every kind, growth, and a forecast of demand.

Each function reads the clean orders once.  It first sums them by month and the columns
that it needs, with partial sums before the shuffle, and works on these sums from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import money_sum, round_half_even
from orderlens.operators.lineage import cut_lineage

CUBE_DIMENSIONS = ("region", "category", "product", "month")

#: Months that the forecast looks ahead, and that it is tested on.
HORIZON = 3
#: Months whose mean is a product's level.
LEVEL_MONTHS = 12
#: Weights of last year's month against the level, among which the forecast chooses.
SEASON_WEIGHTS = tuple(i / 10 for i in range(11))


def month_of(timestamp: Column | str) -> Column:
    """The first day of the calendar month."""
    return F.trunc(F.to_date(timestamp), "month")


def sales_cube(clean: DataFrame) -> DataFrame:
    """Revenue, units, orders and flagged orders for all subsets of region, category, product and month.

    Null stands for 'all'.  An order without a value in a dimension counts only where that
    dimension is not used.  The 16 subsets are made from sums by all four dimensions, not
    from the orders.
    """
    sums = clean.groupBy("region", "category", "product", month_of("order_date").alias("month")).agg(
        money_sum("revenue").alias("revenue"),
        F.sum("qty").alias("qty"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_fraud").alias("flagged"),
    )
    cube = sums.cube(*CUBE_DIMENSIONS).agg(
        round_half_even(money_sum("revenue"), 2).alias("total_revenue"),
        round_half_even(F.sum("qty"), 2).alias("total_qty"),
        F.sum("orders").alias("order_count"),
        F.sum("flagged").alias("fraud_count"),
        *(F.grouping(name).alias(f"all_{name}") for name in CUBE_DIMENSIONS),
    )
    for name in CUBE_DIMENSIONS:
        cube = cube.where((F.col(f"all_{name}") == 1) | F.col(name).isNotNull())
    return cube.drop(*(f"all_{name}" for name in CUBE_DIMENSIONS))


def _by_product(clean: DataFrame, total: Column) -> DataFrame:
    """For each product a map from month to ``total``, with the first and last month of all orders.

    A map has an entry a month at most, however many orders the product has.
    """
    sums = cut_lineage(clean.groupBy("product", month_of("order_date").alias("month")).agg(total.alias("total")).where("month is not null"))
    bounds = sums.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = F.map_from_entries(F.collect_list(F.struct("month", "total")))
    products = sums.where(F.col("product").isNotNull()).groupBy("product").agg(months.alias("months"))
    return products.select("product", "months", bounds.select("first").scalar().alias("first"), bounds.select("last").scalar().alias("last"))


def _total(month: Column) -> Column:
    """The product's total in a month, 0 without orders."""
    return F.coalesce(F.element_at("months", month), F.lit(0.0))


def _months_from(month: Column, number: int) -> Column:
    return F.add_months(month, number)


def revenue_growth(clean: DataFrame) -> DataFrame:
    """Each product's revenue in every month, and its change in percent against the month and the year before.

    Months run without a gap from the first to the last of all orders.  A change is null
    if the earlier month lies before the first or had no revenue.
    """
    months = _by_product(clean, money_sum("revenue"))
    rows = months.select("*", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))

    def earlier(number: int) -> Column:
        then = _months_from(F.col("month"), -number)
        return F.when(then >= F.col("first"), _total(then))

    found = rows.select("product", "month", _total(F.col("month")).alias("revenue"), earlier(1).alias("previous_revenue"), earlier(12).alias("year_ago_revenue"))

    def growth(name: str) -> Column:
        then = F.when(F.col(name) != 0, F.col(name))
        return (F.col("revenue") - then) / then * 100

    return found.select(
        "product",
        "month",
        "revenue",
        "previous_revenue",
        growth("previous_revenue").alias("monthly_growth_pct"),
        "year_ago_revenue",
        growth("year_ago_revenue").alias("yearly_growth_pct"),
    )


def revenue_change_drivers(clean: DataFrame) -> DataFrame:
    """Each product's revenue change against the month before, split by what caused it.

    First the units change at the old price and discount, then the list price, then the
    discount, so the three effects sum to the change.  If either month has no orders,
    all of the change counts as one of units.
    """
    sums = F.struct(F.sum("qty").alias("units"), F.sum(F.col("qty") * F.col("unit_price")).alias("gross"), money_sum("revenue").alias("net"))
    months = _by_product(clean, sums)
    rows = months.select("*", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")).where("month > first")
    rows = rows.select("product", "month", F.element_at("months", F.col("month")).alias("now"), F.element_at("months", F.add_months("month", -1)).alias("old"))
    both = F.col("now").isNotNull() & F.col("old").isNotNull()
    net = lambda when: F.coalesce(F.col(f"{when}.net"), F.lit(0.0))
    price = lambda when: F.try_divide(F.col(f"{when}.gross"), F.col(f"{when}.units"))
    share = lambda when: F.try_divide(F.col(f"{when}.net"), F.col(f"{when}.gross"))
    units, change = F.col("now.units"), net("now") - net("old")
    effects = {
        "revenue_change": change,
        "units_effect": F.when(both, (units - F.col("old.units")) * price("old") * share("old")).otherwise(change),
        "price_effect": F.when(both, units * (price("now") - price("old")) * share("old")).otherwise(0.0),
        "discount_effect": F.when(both, units * price("now") * (share("now") - share("old"))).otherwise(0.0),
    }
    return rows.select("product", "month", *(round_half_even(effect, 2).alias(name) for name, effect in effects.items()))


def _predictions(months: DataFrame, start: int, weights: Sequence[float]) -> DataFrame:
    """Units expected in the months from ``start`` after the last one, for each weight of last year's month.

    Only earlier months are used.  The level is their mean over a year, or over what there
    is of it.  A month before the first order says nothing of the season.
    """
    begin = _months_from(F.col("last"), start)
    past = F.filter(
        F.transform(F.sequence(F.lit(1), F.lit(LEVEL_MONTHS)), lambda back: F.add_months(begin, -back)), lambda month: month >= F.col("first")
    )
    level = F.coalesce(F.try_divide(F.aggregate(past, F.lit(0.0), lambda total, month: total + _total(month)), F.size(past)), F.lit(0.0))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(HORIZON - 1)), lambda i: F.add_months(begin, i)))
    rows = months.withColumn("level", level).select("*", ahead.alias("month"))
    year_ago = _months_from(F.col("month"), -12)
    season = F.when(year_ago >= F.col("first"), _total(year_ago)).otherwise(F.col("level"))
    expected = [F.greatest(F.lit(0.0), season * w + F.col("level") * (1 - w)).alias(f"expected_{i}") for i, w in enumerate(weights)]
    return rows.select("product", "month", _total(F.col("month")).alias("actual"), _total(year_ago).alias("year_ago"), *expected)


def _best_weight(months: DataFrame, start: int) -> float:
    """The weight that would have predicted the months before ``start`` best, over all products."""
    tried = _predictions(months, start - HORIZON, SEASON_WEIGHTS)
    errors = tried.agg(*(F.sum(F.abs(F.col(f"expected_{i}") - F.col("actual"))) for i in range(len(SEASON_WEIGHTS)))).first()
    return min(zip((e or 0.0 for e in errors), SEASON_WEIGHTS, strict=True))[1]


def demand_forecast(clean: DataFrame) -> DataFrame:
    """Units of each product expected in the next three months, and a test on the last three.

    A prediction lies between the same month of last year and the mean of the last twelve
    months.  How far it leans to last year is what did best in the three months before, so
    strong seasons are followed and chance ones are not.  Rows of kind ``test`` are
    predicted from orders before the months that they are tested on.
    """
    months = cut_lineage(_by_product(clean, F.sum("qty")))

    def kind(name: str, start: int, actual: Column) -> DataFrame:
        rows = _predictions(months, start, [_best_weight(months, start)])
        return rows.select("product", "month", F.lit(name).alias("kind"), F.col("expected_0").alias("predicted_units"), actual.alias("actual_units"), F.col("year_ago").alias("baseline_units"))

    return kind("test", 1 - HORIZON, F.col("actual")).unionByName(kind("future", 1, F.lit(None).cast("double")))
