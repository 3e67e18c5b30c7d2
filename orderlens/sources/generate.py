"""Synthetic orders and the project's data defects, as distributed Spark jobs.

``generate_orders`` builds any number of seeded orders with ``spark.range``
(no driver-side data); ``inject_noise`` applies the six defects of the
project's sample data to any order table, on disjoint rows chosen by a hash
of the order id; ``inject_duplicates`` appends whole-row copies of a
deterministic sample.  Choices depend only on the key and a salt, so they
are the same on every run and every cluster layout, and rows with the same
order id get the same choices.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import hash_bucket, hash_uniform, parse_price
from orderlens.sources.orders import REQUIRED_COLUMNS

# Defect buckets out of 600 (by hash of the order id): missing price 12,
# rupee-prefixed price text 10, zero quantity 10, upper-case product 10,
# discount 150 8, region UNKNOWN 5.  A row falls into at most one bucket.
NOISE_BUCKETS = 600
NOISE_RANGES = {
    "null_price": (0, 11),
    "rupee_price": (12, 21),
    "zero_qty": (22, 31),
    "upper_product": (32, 41),
    "discount_150": (42, 49),
    "unknown_region": (50, 54),
}
DUPLICATE_ONE_IN = 60

# The sample data's vocabularies.
PRODUCTS = ("Laptop", "Phone", "Tablet", "Watch", "Earbuds")
REGIONS = ("North", "South", "East", "West")
CATEGORIES = ("Electronics", "Accessories")
DISCOUNTS = ("0", "5", "10", "15", "20", None)


def inject_noise(df: DataFrame, salt: str = "noise") -> DataFrame:
    """Apply the six defects on disjoint rows chosen by ``hash(order_id, salt) % 600``."""
    b = hash_bucket(F.col("order_id"), salt, NOISE_BUCKETS)
    df = df.withColumn("_noise", b)

    def hit(name: str):
        lo, hi = NOISE_RANGES[name]
        return F.col("_noise").between(lo, hi)

    price = parse_price(F.col("unit_price"))
    rupee = F.when(price.isNotNull(), F.format_string("₹%.2f", price)).otherwise(F.concat(F.lit("₹"), F.col("unit_price")))
    out = df.withColumns(
        {
            "unit_price": F.when(hit("null_price"), F.lit(None).cast("string"))
            .when(hit("rupee_price"), rupee)
            .otherwise(F.col("unit_price")),
            "qty": F.when(hit("zero_qty"), F.lit("0")).otherwise(F.col("qty")),
            "product": F.when(hit("upper_product"), F.upper(F.col("product"))).otherwise(F.col("product")),
            "discount": F.when(hit("discount_150"), F.lit("150")).otherwise(F.col("discount")),
            "region": F.when(hit("unknown_region"), F.lit("UNKNOWN")).otherwise(F.col("region")),
        }
    )
    return out.drop("_noise")


def inject_duplicates(df: DataFrame, salt: str = "dup", one_in: int = DUPLICATE_ONE_IN) -> DataFrame:
    """Every row once, plus one identical copy of the rows whose id hashes to bucket 0 of ``one_in``."""
    chosen = df.where(hash_bucket(F.col("order_id"), salt, one_in) == 0)
    return df.unionByName(chosen)


def generate_orders(
    spark: SparkSession,
    n: int,
    start: datetime = datetime(2023, 1, 1),
    seed: str = "7",
    partitions: int | None = None,
) -> DataFrame:
    """``n`` clean sample orders in the raw text layout, one per hour from ``start``.

    Ids are ``ORD`` plus a zero-padded sequence number; price is uniform in
    [500, 80000) with 2 decimals, quantity 1..9, and product, region,
    category and discount are uniform over the sample vocabularies.  Every
    value is a hash of the row number and a seed, so the table is the same
    for any partitioning.
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    i = F.col("id")

    def pick(values, salt):
        arr = F.array(*[F.lit(v) for v in values])
        idx = F.floor(hash_uniform(i, f"{seed}:{salt}") * F.lit(len(values))).cast("int") + 1
        return F.element_at(arr, idx)

    price = F.floor((F.lit(500.0) + hash_uniform(i, f"{seed}:price") * F.lit(79_500.0)) * 100) / 100
    qty = F.floor(hash_uniform(i, f"{seed}:qty") * 9).cast("int") + 1
    return ids.select(
        F.format_string("ORD%05d", i).alias("order_id"),
        pick(PRODUCTS, "product").alias("product"),
        pick(CATEGORIES, "category").alias("category"),
        qty.cast("string").alias("qty"),
        F.format_string("%.2f", price).alias("unit_price"),
        pick(DISCOUNTS, "discount").alias("discount"),
        pick(REGIONS, "region").alias("region"),
        F.timestamp_add("HOUR", i, F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")).alias("order_date"),
    ).select(*REQUIRED_COLUMNS)


def sample_raw_orders(spark: SparkSession, n: int = 600, **kwargs) -> DataFrame:
    """Generated orders with noise and duplicates, like the project's sample input."""
    return inject_duplicates(inject_noise(generate_orders(spark, n, **kwargs)))
