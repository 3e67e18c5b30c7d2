"""Approximate revenue quartiles for any period, from sketches kept for each day.

``daily_sketches`` sums up each region's revenues of a day in a quantile sketch of bounded
size.  Sketches merge, so ``period_quartiles`` answers any range of dates from the table
of days, whose size does not depend on the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the sketches: ranks are off by some 0.3 % of the orders, and by none up to about this many.
SKETCH_SIZE = 1000

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


#: Sketches give values at fixed ranks only; these are close enough to hit any place among 100 values.
_RANKS = [(i + 0.5) / 200 for i in range(200)]


def quartiles_of(sketch: str, n: str) -> list[Column]:
    """The values nearest to the three quartiles' places among ``n`` sorted ones."""
    values = F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, _RANKS)))

    def value(p: float) -> Column:
        place = F.rint(F.lit(p) * (F.col(n) - 1))
        return F.get(values, F.floor((place + 0.5) / F.col(n) * len(_RANKS)).cast("int"))

    return [value(p).alias(name) for name, p in QUARTILES.items()]


def daily_sketches(clean: DataFrame) -> DataFrame:
    """Number and sketch of the revenues of each region and day; orders without a region are left out."""
    rows = clean.where("region is not null and revenue is not null and order_date is not null")
    sketch = F.kll_sketch_agg_double("revenue", SKETCH_SIZE)
    return rows.groupBy("region", F.to_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("n"), sketch.alias("sketch"))


def _calendar_periods(day: Column) -> Column:
    """The month, quarter and year that a day lies in."""
    starts = {unit: F.trunc(day, unit) for unit in ("month", "quarter", "year")}
    months = {"month": 1, "quarter": 3, "year": 12}
    return F.array(*(F.struct(start.alias("start"), F.date_sub(F.add_months(start, months[unit]), 1).alias("end")) for unit, start in starts.items()))


def period_quartiles(sketches: DataFrame, periods: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Exact number and approximate revenue quartiles of each region in each period.

    ``periods`` are first and last days, both included; without them, every calendar month,
    quarter and year with orders is one.  Periods may overlap.
    """
    day = F.col("day")
    if periods is None:
        around = _calendar_periods(day)
    else:
        given = F.array(*(F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in dict.fromkeys(periods)))
        around = F.filter(given, lambda x: day.between(x["start"], x["end"]))
    merged = (
        sketches.select("region", "n", "sketch", F.explode(around).alias("period"))
        .groupBy("period.start", "period.end", "region")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    return merged.select(F.col("start").alias("period_start"), F.col("end").alias("period_end"), "region", "n", *quartiles_of("sketch", "n"))
