"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard draws an exponential waiting time from a hash of the key and its own
number, scaled by its weight; the shortest wins.  A shard's draw depends on no
other shard, so one more shard takes records only into itself.

Keys are compared as text.  Null keys share one shard; repeated keys stay
together.  Columns named like the result's are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a shard whose records are numbered on their own.
SLOT_BUCKETS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that holds ``key``; ``weights`` has one positive number a shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    text = key.cast("string")

    def wait(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(draw) / weight).alias("wait"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*(wait(*x) for x in enumerate(weights))))["shard"]


def assign_shards(records: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """``records`` with ``shard`` (int) and ``slot``, its gapless number in the shard from 0.

    Slots follow key order within hashed buckets of a shard.  The first pass counts
    the buckets from the keys alone; its result has at most ``SLOT_BUCKETS`` rows a
    shard, so it can be broadcast.
    """
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("slot")), F.lit(SLOT_BUCKETS))
    rows = records.drop("shard", "slot").withColumns({"shard": shard_of(F.col(key), weights), "__bucket": bucket})
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        rows.groupBy("shard", "__bucket")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("shard", "__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__first"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "__bucket").orderBy(key))
    return (
        rows.withColumn("__place", place)
        .join(F.broadcast(first), ["shard", "__bucket"])
        .withColumn("slot", F.col("__first") + F.col("__place") - 1)
        .select(*rows.drop("shard", "__bucket").columns, "shard", "slot")
    )
