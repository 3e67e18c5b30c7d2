"""Laws of rendezvous sharding."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm import sharding


def test_slots_have_no_gaps_and_shards_follow_weights(spark):
    keys = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"), F.lit(None).alias("text"))
    rows = sharding.assign_shards(keys.union(keys.limit(3)), [1, 1, 2]).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(slots[2]) / len(rows) == pytest.approx(0.5, abs=0.02)
    assert len(slots[0]) / len(rows) == pytest.approx(0.25, abs=0.02)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    now, grown = (sharding.shard_of(F.col("id"), [1.0] * n) for n in (9, 10))
    moves = Counter((r[0], r[1]) for r in spark.range(5000).select(now, grown).collect())
    assert all(a == b or b == 9 for a, b in moves)
    assert sum(n for (a, b), n in moves.items() if a != b) == pytest.approx(500, abs=90)


def test_odd_keys(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("", 3)], "doc_id string, slot int")
    assert sharding.assign_shards(rows, [1.0, 3.0]).count() == 3
    assert sharding.assign_shards(rows.limit(0), [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("x"), [1.0, 0.0])
