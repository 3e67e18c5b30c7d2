"""The order cleaning steps and the cleaning job that chains them.

Steps, in order:

1. drop rows equal in every column (null equals null), keeping one;
2. parse ``qty``, ``unit_price`` and ``discount`` text into numbers;
3. keep orders with ``qty > 0``;
4. title-case product names (no trimming);
5. recode the placeholder region ``UNKNOWN`` to ``Other``;
6. fill missing prices with the product's median price, then with the median
   of all prices after that fill;
7. null discounts above 100, fill with the product's median discount, then 0;
8. net revenue, rounded to cents (halves to even);
9. flag revenues strictly above mean + 3 sample standard deviations;

plus month and hour of the order time.  Medians are exact and interpolated
(``method="approx"`` trades exactness for one bounded-memory pass) and are
taken over step 3's rows under the normalised product names.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse_number, parse_price, round_half_even, title_case
from orderlens.operators.joins import join_small
from orderlens.operators.lineage import cut_lineage, stored
from orderlens.operators.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_from_counts
from orderlens.sources.orders import REQUIRED_COLUMNS, load_orders

CLEAN_COLUMNS: tuple[str, ...] = (
    "order_id",
    "product",
    "category",
    "qty",
    "unit_price",
    "discount",
    "region",
    "order_date",
    "revenue",
    "is_fraud",
    "order_month",
    "order_hour",
)

# Default parameters of the cleaning.
FRAUD_STD_MULTIPLIER = 3.0
DISCOUNT_CEILING = 100.0
DISCOUNT_FALLBACK = 0.0
REGION_RECODES: Mapping[str, str] = {"UNKNOWN": "Other"}

# Row count up to which a per-product table is broadcast to the order rows.
BROADCAST_PRODUCT_ROWS = 500_000


class QualityCheckError(AssertionError):
    """Clean orders break a post-condition; ``failed`` names the checks."""

    def __init__(self, failed: Mapping[str, int]) -> None:
        self.failed = dict(failed)
        detail = ", ".join(f"{k}={v}" for k, v in self.failed.items())
        super().__init__(f"Quality checks failed: {detail}")


# ---------------------------------------------------------------- single steps


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows that repeat another row in every column; rows sharing only an id stay.

    Planned as a hash aggregate on all columns with map-side partial
    aggregation, so even a row repeated millions of times collapses before the
    shuffle.
    """
    return df.dropDuplicates()


def coerce_numeric(df: DataFrame, columns=("qty", "unit_price", "discount")) -> DataFrame:
    """Replace number text by doubles; anything that is not a plain number becomes null.

    Only prices may carry a currency sign.
    """
    return df.withColumns({c: parse_price(c) if c == "unit_price" else parse_number(c) for c in columns})


def filter_positive_qty(df: DataFrame, qty: str = "qty") -> DataFrame:
    """Keep rows whose quantity parses to a number above zero (text is parsed first)."""
    col = F.col(qty)
    if dict(df.dtypes)[qty] == "string":
        df = df.withColumn(qty, parse_number(col))
    return df.where(F.col(qty) > 0)


def title_case_product(df: DataFrame, product: str = "product") -> DataFrame:
    """Title-case every run of letters of the product name, without trimming."""
    return df.withColumn(product, title_case(F.col(product)))


def recode_region(df: DataFrame, region: str = "region", recodes: Mapping[str, str] = REGION_RECODES) -> DataFrame:
    """Exact, case-sensitive recoding of placeholder regions; nulls stay null."""
    col = F.col(region)
    expr = col
    for old, new in recodes.items():
        expr = F.when(col == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(region, expr)


def null_invalid_discount(df: DataFrame, discount: str = "discount", ceiling: float = DISCOUNT_CEILING) -> DataFrame:
    """Null discounts above the ceiling; the ceiling itself and negatives stay."""
    col = F.col(discount)
    if dict(df.dtypes)[discount] == "string":
        col = parse_number(col)
    return df.withColumn(discount, F.when(col <= F.lit(ceiling), col))


def order_revenue(df: DataFrame) -> DataFrame:
    """``(qty * unit_price) * (1 - discount / 100)`` in doubles, rounded to cents."""
    gross = F.col("qty") * F.col("unit_price")
    net = gross * (F.lit(1.0) - F.col("discount") / F.lit(100.0))
    return df.withColumn("revenue", round_half_even(net, 2))


def calendar_parts(df: DataFrame, ts: str = "order_date") -> DataFrame:
    """Month of year and hour of day of the order time, as written (no zone shift)."""
    return df.withColumns(
        {
            "order_month": F.month(F.col(ts)).cast("int"),
            "order_hour": F.hour(F.col(ts)).cast("int"),
        }
    )


def revenue_stats(df: DataFrame, multiplier: float = FRAUD_STD_MULTIPLIER) -> DataFrame:
    """One row: row count, mean, sample standard deviation and fraud threshold of revenue."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("revenue").alias("mean_revenue"),
        F.stddev_samp("revenue").alias("std_revenue"),
    ).withColumn("threshold", F.col("mean_revenue") + F.lit(multiplier) * F.col("std_revenue"))


def flag_fraud(df: DataFrame, threshold: float | None) -> DataFrame:
    """``is_fraud``: revenue strictly above the threshold; false when there is none."""
    if threshold is None:
        return df.withColumn("is_fraud", F.lit(False))
    return df.withColumn("is_fraud", F.coalesce(F.col("revenue") > F.lit(float(threshold)), F.lit(False)))


# ------------------------------------------------------------------ the job


def prepare_orders(raw: DataFrame) -> DataFrame:
    """Steps 1 to 5, with discounts above the ceiling already nulled."""
    orders = load_orders(raw)
    deduped = dedupe_rows(orders)
    parsed = coerce_numeric(deduped)
    kept = parsed.where(F.col("qty") > 0)
    named = recode_region(title_case_product(kept))
    return null_invalid_discount(named)


def _join_per_product(df: DataFrame, per_product: DataFrame, how: str = "left") -> DataFrame:
    """Join a materialised per-product table, broadcasting it only when it is small."""
    return join_small(df, per_product, "product", how, BROADCAST_PRODUCT_ROWS)


@dataclass
class CleaningRun:
    """Every intermediate table of one cleaning run, for audits and reports.

    ``prepared`` holds steps 1-5, ``product_stats`` one row per non-null
    product (medians, counts of present and missing values), ``clean`` the
    final rows.  The scalar statistics are plain numbers.  ``prepared`` is stored;
    ``clean`` is filled and flagged from it whenever it is read.  ``unpersist`` removes
    the stored rows, so what reads them must be done by then.
    """

    raw: DataFrame
    prepared: DataFrame
    product_stats: DataFrame
    global_median_price: float | None
    still_missing_prices: int
    stats: dict
    checks: dict
    clean: DataFrame
    unpersist: Callable[[], None]


def product_statistics(prepared: DataFrame, method: str = "exact", accuracy: int = 1000) -> DataFrame:
    """Per non-null product: price and discount medians and value counts.

    Columns: product, median_price, median_discount, n_price, n_discount,
    missing_prices, missing_discounts.  Medians are null for a product with no
    value.  ``method`` is ``"exact"`` (interpolated, skew-safe) or
    ``"approx"`` (``percentile_approx`` with the given accuracy).  Both
    medians come from one quantile computation over (product, measure) groups.
    """
    rows = prepared.where(F.col("product").isNotNull())
    counts = prepared.groupBy("product").agg(
        F.count("unit_price").alias("n_price"),
        F.count("discount").alias("n_discount"),
        F.count_if(F.col("unit_price").isNull()).alias("missing_prices"),
        F.count_if(F.col("discount").isNull()).alias("missing_discounts"),
    )
    measures = rows.select(
        "product",
        F.explode(
            F.array(
                F.struct(F.lit("price").alias("measure"), F.col("unit_price").alias("value")),
                F.struct(F.lit("discount").alias("measure"), F.col("discount").alias("value")),
            )
        ).alias("m"),
    ).select("product", "m.measure", "m.value")
    if method == "exact":
        med = exact_quantiles(measures, ["product", "measure"], "value", [0.5], ["median"])
    elif method == "approx":
        med = approx_quantiles(measures, ["product", "measure"], "value", [0.5], ["median"], accuracy)
    else:
        raise ValueError(f"unknown median method {method!r}")
    wide = med.groupBy("product").agg(
        F.max(F.when(F.col("measure") == "price", F.col("median"))).alias("median_price"),
        F.max(F.when(F.col("measure") == "discount", F.col("median"))).alias("median_discount"),
    )
    out = counts.where(F.col("product").isNotNull()).join(wide, "product", "left").select(
        "product",
        "median_price",
        "median_discount",
        "n_price",
        "n_discount",
        "missing_prices",
        "missing_discounts",
    )
    # A persisted table would also answer later runs over the same path with old values.
    return cut_lineage(out)


def global_price_median(prepared: DataFrame, product_stats: DataFrame, method: str = "exact", accuracy: int = 1000):
    """Median of all prices after the per-product fill, and how many stay missing.

    The filled rows all carry their product's median, so the median is taken
    over (price, count) pairs: present prices plus one weighted entry per
    product fill, without a second pass over the order rows.
    """
    present = prepared.where(F.col("unit_price").isNotNull()).select(F.col("unit_price").alias("v"), F.lit(1).alias("c"))
    fills = product_stats.where(F.col("median_price").isNotNull() & (F.col("missing_prices") > 0)).select(
        F.col("median_price").alias("v"), F.col("missing_prices").alias("c")
    )
    # Rows still missing a price: null product, or a product without prices.
    priced = product_stats.where(F.col("median_price").isNotNull()).select("product")
    still = _join_per_product(prepared.where(F.col("unit_price").isNull()), priced, "left_anti")
    if method == "exact":
        med = exact_quantiles_from_counts(present.unionByName(fills), [], "v", "c", [0.5], ["m"]).first()
        median = None if med is None else med["m"]
    else:
        filled = _join_per_product(prepared, product_stats.select("product", "median_price")).select(
            F.coalesce("unit_price", "median_price").alias("v")
        )
        row = approx_quantiles(filled, [], "v", [0.5], ["m"], accuracy).first()
        median = None if row is None or row["n"] == 0 else row["m"]
    return median, still.count()


def fill_missing(prepared: DataFrame, medians: DataFrame, global_median: float | None) -> DataFrame:
    """Fill prices and discounts with their product's median, then with the given median and no discount.

    ``medians`` is a stored table of ``product``, ``median_price`` and ``median_discount``,
    which stay as columns.
    """
    return _join_per_product(prepared, medians).withColumns(
        {
            "unit_price": F.coalesce("unit_price", "median_price", F.lit(global_median).cast("double")),
            "discount": F.coalesce("discount", "median_discount", F.lit(DISCOUNT_FALLBACK)),
        }
    )


def run_cleaning(
    raw: DataFrame,
    *,
    method: str = "exact",
    accuracy: int = 1000,
    fraud_multiplier: float = FRAUD_STD_MULTIPLIER,
    strict: bool = True,
) -> CleaningRun:
    """Run the whole cleaning and keep every stage.

    Barriers, in order: whole-row distinct, product medians, the global median,
    and the revenue moments together with the quality checks (one aggregate).
    Only the distinct shuffles the orders.  The prepared rows are stored once, and
    every later step reads the columns it needs.
    """
    orders = load_orders(raw)
    prepared, remove = stored(prepare_orders(orders))
    stats_pp = product_statistics(prepared, method, accuracy)
    g_median, still_missing = global_price_median(prepared, stats_pp, method, accuracy)

    fill = stats_pp.select("product", "median_price", "median_discount")
    with_revenue = order_revenue(fill_missing(prepared, fill, g_median))
    moments = with_revenue.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("revenue").alias("mean_revenue"),
        F.stddev_samp("revenue").alias("std_revenue"),
        F.count_if(F.col("unit_price").isNull() | (F.col("unit_price") <= 0)).alias("price_violations"),
        F.count_if(F.col("discount").isNull() | (F.col("discount") > DISCOUNT_CEILING)).alias("discount_violations"),
        F.count_if(F.col("region") == F.lit("UNKNOWN")).alias("unknown_regions"),
    ).first()
    mean, std = moments["mean_revenue"], moments["std_revenue"]
    threshold = None if mean is None or std is None else mean + fraud_multiplier * std
    stats = {
        "row_count": moments["row_count"],
        "mean_revenue": mean,
        "std_revenue": std,
        "threshold": threshold,
    }
    checks = {k: moments[k] for k in ("price_violations", "discount_violations", "unknown_regions")}
    if strict:
        failed = {k: v for k, v in checks.items() if v}
        if failed:
            remove()
            raise QualityCheckError(failed)

    extras = [c for c in orders.columns if c not in REQUIRED_COLUMNS]
    clean = calendar_parts(flag_fraud(with_revenue, threshold)).select(*CLEAN_COLUMNS, *extras)
    return CleaningRun(
        raw=orders,
        prepared=prepared,
        product_stats=stats_pp,
        global_median_price=g_median,
        still_missing_prices=still_missing,
        stats=stats,
        checks=checks,
        clean=clean,
        unpersist=remove,
    )


def clean_orders(raw: DataFrame, **kwargs) -> DataFrame:
    """The cleaning job's output rows: see the module docstring for the steps."""
    return run_cleaning(raw, **kwargs).clean
