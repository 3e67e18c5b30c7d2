"""Clean orders from sources beside the batch export: the older export, and all sources as one table.

The older export has no discount column and names the sales channel of each order.  Its
orders get an empty discount, which the cleaning then fills like any missing one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import money_sum, round_half_even
from orderlens.operators.cleaning import run_cleaning
from orderlens.sources.orders import REQUIRED_COLUMNS, MissingColumnsError, load_orders, missing_columns
from orderlens.sources.outputs import read_committed, write_versioned

#: Where the channel stands among the columns of clean orders.
CHANNEL_COLUMNS = (*REQUIRED_COLUMNS, "channel", "revenue", "is_fraud", "order_month", "order_hour")


def with_discount(legacy: DataFrame, source: str = "legacy_orders") -> DataFrame:
    """The older export with an empty discount; fails, naming them, if other columns are missing."""
    missing = [name for name in missing_columns(legacy) if name != "discount"]
    if missing:
        raise MissingColumnsError(missing, source)
    return legacy if "discount" in legacy.columns else legacy.withColumn("discount", F.lit(None).cast("string"))


def clean_legacy_orders(legacy: DataFrame) -> DataFrame:
    """Clean orders of the older export, with their channel.

    Medians and the fraud threshold are taken over these orders alone.  Rows that differ in
    the channel only are different orders.
    """
    orders = with_discount(legacy).select(*REQUIRED_COLUMNS, "channel")
    return run_cleaning(orders).clean.select(*CHANNEL_COLUMNS)


def channel_summary(clean: DataFrame) -> DataFrame:
    """Revenue, orders and flagged orders of each sales channel."""
    return clean.groupBy("channel").agg(
        round_half_even(money_sum("revenue"), 2).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_if("is_fraud").alias("fraud_count"),
    )


def merge_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Each distinct order of several sources once, with the first of them that holds it.

    Orders are compared in all eight columns and the channel; null equals null.  Copies
    collapse before the shuffle, so deliveries that repeat often cost no more than others.
    """
    ranked = []
    for rank, (name, orders) in enumerate(sources.items()):
        channel = F.col("channel") if "channel" in orders.columns else F.lit(None)
        typed = load_orders(orders.select(*REQUIRED_COLUMNS, channel.cast("string").alias("channel")), name)
        ranked.append(typed.withColumn("rank", F.lit(rank)))
    columns = [*REQUIRED_COLUMNS, "channel"]
    first = reduce(DataFrame.unionByName, ranked).groupBy(*columns).agg(F.min("rank").alias("rank"))
    return first.select(*columns, F.get(F.array(*map(F.lit, sources)), F.col("rank")).alias("source"))


def write_order_history(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Clean all sources together and write them as one table, which replaces the earlier one as a whole.

    Medians and the fraud threshold span all sources.
    """
    clean = run_cleaning(merge_sources(sources)).clean.select("source", *CHANNEL_COLUMNS)
    write_versioned(spark, root, {"order_history": clean})
    return read_committed(spark, root, "order_history", clean.schema)
