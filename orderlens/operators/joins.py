"""Joins against tables with one row per group (products, regions, ranks).

Such a table is broadcast only after counting it: below the limit every
executor gets a copy and the large side is not shuffled; above it the join
shuffles both sides and adaptive execution splits a hot key's partition.
Count the table after persisting it, so the check costs no extra scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit for broadcasting a per-group table.  A few hundred bytes a row
# keeps a broadcast well under the usual 8 MB-1 GB range.
BROADCAST_ROWS = 500_000


def maybe_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows."""
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a per-group table, broadcasting the table when small enough."""
    return big.join(maybe_broadcast(small, max_rows), on=on, how=how)
