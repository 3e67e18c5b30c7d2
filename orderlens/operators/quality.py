"""Data-quality views: the cleaning audit, post-condition checks, conflicting ids.

All of them are aggregates; none brings order rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse_number, parse_price, title_case
from orderlens.operators.cleaning import DISCOUNT_CEILING, CleaningRun, QualityCheckError
from orderlens.sources.orders import REQUIRED_COLUMNS

PLACEHOLDER_REGION = "UNKNOWN"


def quality_checks(clean: DataFrame, strict: bool = False) -> DataFrame:
    """Violations of the cleaning's post-conditions, and whether all pass.

    In strict mode a failure raises :class:`QualityCheckError` naming each
    failed check.
    """
    out = clean.agg(
        F.count_if(F.col("unit_price").isNull() | (F.col("unit_price") <= 0)).cast("bigint").alias("price_violations"),
        F.count_if(F.col("discount").isNull() | (F.col("discount") > DISCOUNT_CEILING)).cast("bigint").alias(
            "discount_violations"
        ),
        F.count_if(F.col("region") == F.lit("UNKNOWN")).cast("bigint").alias("unknown_regions"),
    ).withColumn(
        "passed",
        (F.col("price_violations") == 0) & (F.col("discount_violations") == 0) & (F.col("unknown_regions") == 0),
    )
    if strict:
        row = out.first()
        failed = {k: row[k] for k in ("price_violations", "discount_violations", "unknown_regions") if row[k]}
        if failed:
            raise QualityCheckError(failed)
    return out


def cleaning_audit(run: CleaningRun) -> DataFrame:
    """One row per count the cleaning reports at its stages.

    Product variety is measured on the rows with a positive quantity, before and after
    title case; missing prices and invalid discounts are those of these rows before any
    fill.  The raw rows are read and deduplicated once, then counted per product; what is
    left is one row for each product.
    """
    rows = run.raw.groupBy(*run.raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    kept = F.coalesce(parse_number("qty") > 0, F.lit(False))
    counts = rows.groupBy("product").agg(
        F.sum(F.col("_copies") - 1).alias("duplicates_removed"),
        F.count_if(~kept).alias("bad_qty_removed"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & (F.col("region") == PLACEHOLDER_REGION)).alias("unknown_regions"),
        F.count_if(kept & parse_price("unit_price").isNull()).alias("missing_prices"),
        F.count_if(kept & (parse_number("discount") > DISCOUNT_CEILING)).alias("invalid_discounts"),
    )
    summed = ("duplicates_removed", "bad_qty_removed", "unknown_regions", "missing_prices", "invalid_discounts")
    # In a struct, a missing product counts as a value too.
    names = F.when(F.col("kept") > 0, F.struct(title_case(F.col("product"))))
    found = counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in summed),
        F.count_if(F.col("kept") > 0).alias("products_before"),
        F.count_distinct(names).alias("products_after"),
    ).withColumn("fraud_count", run.clean.agg(F.count_if("is_fraud")).scalar())
    metrics = F.array(*(F.struct(F.lit(name).alias("metric"), F.col(name).cast("bigint").alias("value")) for name in found.columns))
    return found.select(F.inline(metrics))


def conflicting_order_ids(raw: DataFrame) -> DataFrame:
    """Order ids carried by two or more distinct rows, with distinct and total row counts.

    Whole rows are counted first (repeats collapse map-side), then per id.
    """
    cols = list(REQUIRED_COLUMNS)
    rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_n").alias("total_rows"))
        .where(F.col("distinct_rows") >= 2)
        .select("order_id", F.col("distinct_rows").cast("bigint"), F.col("total_rows").cast("bigint"))
    )


def order_issue_log(raw: DataFrame) -> DataFrame:
    """Every distinct raw row that the cleaning drops, repairs or fails on, with the reasons.

    ``copies`` counts its occurrences.  ``issues`` lists, in this order, what is wrong;
    ``outcome`` says what the cleaning does: it drops a row without a positive quantity,
    is stopped by a price that is not positive, and repairs the rest.  Repeats collapse
    before the shuffle, and texts are parsed once for each distinct row.
    """
    rows = raw.groupBy(*REQUIRED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    quantity, price, discount = parse_number("qty"), parse_price("unit_price"), parse_number("discount")
    found = {
        "repeated_row": F.col("copies") > 1,
        "bad_qty": ~F.coalesce(quantity > 0, F.lit(False)),
        "product_case": title_case(F.col("product")) != F.col("product"),
        "unknown_region": F.col("region") == PLACEHOLDER_REGION,
        "missing_price": price.isNull(),
        "nonpositive_price": price <= 0,
        "missing_discount": discount.isNull(),
        "invalid_discount": discount > DISCOUNT_CEILING,
    }
    logged = rows.withColumn("issues", F.array_compact(F.array(*(F.when(wrong, name) for name, wrong in found.items()))))
    outcome = F.when(F.array_contains("issues", "bad_qty"), "dropped").when(F.array_contains("issues", "nonpositive_price"), "blocking")
    return logged.where(F.size("issues") > 0).withColumn("outcome", outcome.otherwise("repaired"))
