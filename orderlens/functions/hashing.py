"""Stable, engine-independent hashing of keys.

Random choices that must survive reruns, repartitioning and lost executors
come from an MD5 of the key and a salt instead of ``rand()``, whose stream
depends on the partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def hash_u32(key: Column | str, salt: str) -> Column:
    """First 8 hex digits of ``md5(key || ':' || salt)`` as a non-negative integer."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(k.cast("string"), F.lit(":" + salt)))
    return F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("bigint")


def hash_uniform(key: Column | str, salt: str) -> Column:
    """A value in [0, 1) that depends only on the key and the salt."""
    return hash_u32(key, salt) / F.lit(_TWO_32)


def hash_bucket(key: Column | str, salt: str, buckets: int) -> Column:
    """A bucket number in [0, buckets) that depends only on the key and the salt."""
    return F.pmod(hash_u32(key, salt), F.lit(buckets))
