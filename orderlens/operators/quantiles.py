"""Exact and approximate quantiles per group, safe for skewed groups.

Spark's ``percentile``/``median`` aggregates are exact, but they merge every
distinct value of a group inside one task.  When one product or region holds
a third of all rows, that task holds a third of all distinct values.

``exact_quantiles`` gives the same answer (linear interpolation between the
order statistics at ``p * (n - 1)``) with bounded per-task work:

1. Count each group's rows in monotone value buckets (64 per octave, by sign).
   They are summed where the rows are, so only a few hundred counts per group
   move, however many distinct values there are.  A running sum finds the
   bucket that holds each wanted rank.
2. While a found bucket still holds many rows, split its value range into
   ``fanout`` equal sub-buckets and search again.
3. Count the values of the found buckets, a small share of all rows, and rank
   them with a window.

The rows are read once for each step, so the table should be stored or cheap
to compute.  The result is exact whatever the thresholds are; they only decide
how much work goes into each step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.lineage import cut_lineage

# Rows of a rank-target table below which it is broadcast to the scan of the
# value counts; above it the join shuffles (and adaptive execution splits a
# skewed group).
BROADCAST_TARGET_ROWS = 200_000

_V = "_q_value"
_C = "_q_count"
_TID = "_q_tid"
_RANK = "_q_rank"
_G = "_q_group"


def _log_bucket(v: Column) -> Column:
    """Monotone bucket id: 64 buckets per power of two, separately by sign."""
    mag = F.least(F.greatest(F.log2(F.abs(v)), F.lit(-1100.0)), F.lit(1100.0))
    step = F.floor(mag * F.lit(64.0))
    return (
        F.when(v > 0, F.lit(1_000_000) + step)
        .when(v < 0, F.lit(-1_000_000) - step)
        .otherwise(F.lit(0))
    )


def _buckets(rows: DataFrame, part_cols: Sequence[str], bucket: Column) -> DataFrame:
    """Each bucket's rows, entries and value range, and the rows of the part before it."""
    w = Window.partitionBy(*part_cols).orderBy("_q_b").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.groupBy(*part_cols, bucket.alias("_q_b"))
        .agg(
            F.sum(_C).alias("_q_cnt"),
            F.count(F.lit(1)).alias("_q_nd"),
            F.min(_V).alias("_q_lo"),
            F.max(_V).alias("_q_hi"),
        )
        .withColumn("_q_start", F.coalesce(F.sum("_q_cnt").over(w), F.lit(0)))
    )


def _holding(buckets: DataFrame, part_cols: Sequence[str]) -> DataFrame:
    """The bucket that holds each target's rank; the rank then counts from the bucket's start."""
    found = buckets.where((F.col(_RANK) >= F.col("_q_start")) & (F.col(_RANK) < F.col("_q_start") + F.col("_q_cnt")))
    return found.select(*part_cols, "_q_n", (F.col(_RANK) - F.col("_q_start")).alias(_RANK), "_q_lo", "_q_hi", "_q_nd")


def _first_located(rows: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """For each group and target, the log bucket holding the 0-based rank whose value the quantile needs."""
    n = F.sum("_q_cnt").over(Window.partitionBy(*keys))
    entries = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_q_n") - 1)
        entries.append(F.struct(F.lit(2 * i).alias(_TID), F.floor(pos).alias(_RANK)))
        entries.append(F.struct(F.lit(2 * i + 1).alias(_TID), F.ceil(pos).alias(_RANK)))
    # Monotone log buckets suit any value range, however skewed.
    buckets = _buckets(rows, keys, _log_bucket(F.col(_V))).withColumn("_q_n", n)
    return _holding(buckets.select("*", F.inline(F.array(*entries))), [*keys, _TID])


def _with_targets(counts: DataFrame, targets: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Rows inside each target's current range, tagged with the target.

    ``n`` is the number of targets, known from an earlier aggregate; the
    target table is broadcast only when it is that small.
    """
    t = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *[c for c in targets.columns if c not in keys])
    if n <= BROADCAST_TARGET_ROWS:
        t = F.broadcast(t)
    cond = [F.col(k) == F.col(f"_t_{k}") for k in keys]
    cond.append(F.col(_V) >= F.col("_q_lo"))
    cond.append(F.col(_V) <= F.col("_q_hi"))
    joined = counts.join(t, on=cond, how="inner")
    return joined.select(*keys, _V, _C, *[c for c in targets.columns if c not in keys])


def exact_quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    probs: Sequence[float],
    names: Sequence[str],
    *,
    leaf_rows: int = 500_000,
    fanout: int = 1024,
    max_refinements: int = 3,
) -> DataFrame:
    """Exact interpolated quantiles from a table of (keys, value, count).

    ``counts`` may repeat a (keys, value) pair; null values, NaN and null keys
    are ignored.  Returns one row per group with a column per name, plus the
    group's row count as ``n``.
    """
    keys = list(keys)
    if len(probs) != len(names):
        raise ValueError("one name per quantile is needed")
    user_keys = list(keys)
    if not keys:
        # One group over the whole table: give it a constant key so every
        # join below stays an equi-join and every window has a partition key.
        counts = counts.withColumn(_G, F.lit(0))
        keys = [_G]
    base = (
        counts.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
        .where(F.col(count) > 0)
        .select(*keys, F.col(value).cast("double").alias(_V), F.col(count).cast("bigint").alias(_C))
    )
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    part = [*keys, _TID]
    # The located targets are small; checkpointing them keeps the plan of the
    # next level flat however many levels run.
    located = cut_lineage(_first_located(base, keys, probs))
    is_open = F.col("_q_hi") > F.col("_q_lo")
    is_big = is_open & (F.col("_q_nd") > leaf_rows)
    for level in range(max_refinements + 1):
        probe = located.agg(F.count_if(is_open).alias("open"), F.count_if(is_big).alias("big")).first()
        if not probe["big"] or level == max_refinements:
            break
        cand = _with_targets(base, located.where(is_big), keys, probe["big"])
        width = F.col("_q_hi") - F.col("_q_lo")
        sub = F.floor((F.col(_V) - F.col("_q_lo")) / width * F.lit(float(fanout)))
        bucket = F.least(F.greatest(sub, F.lit(0)), F.lit(fanout - 1))
        refined = _holding(_buckets(cand.withColumn("_q_sub", bucket), [*part, "_q_n", _RANK], F.col("_q_sub")), part)
        located = cut_lineage(located.where(~is_big).unionByName(refined))
    # Final step: rank the distinct values of each located range.
    values = located.where(~is_open).select(*part, "_q_n", F.col("_q_lo").alias(_V))
    if probe["open"]:
        cand = _with_targets(base, located.where(is_open), keys, probe["open"])
        counted = cand.groupBy(*part, "_q_n", _RANK, _V).agg(F.sum(_C).alias(_C))
        w = Window.partitionBy(*part).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counted.withColumn("_q_end", F.sum(_C).over(w))
        picked = ranked.where((F.col(_RANK) >= F.col("_q_end") - F.col(_C)) & (F.col(_RANK) < F.col("_q_end")))
        values = values.unionByName(picked.select(*part, "_q_n", _V))
    aggs = []
    for i in range(len(names)):
        aggs.append(F.max(F.when(F.col(_TID) == 2 * i, F.col(_V))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col(_TID) == 2 * i + 1, F.col(_V))).alias(f"_hi{i}"))
    wide = values.groupBy(*keys).agg(F.first("_q_n").alias("n"), *aggs)
    outs = []
    for i, name in enumerate(names):
        pos = F.lit(float(probs[i])) * (F.col("n") - 1)
        lower = F.floor(pos)
        upper = F.ceil(pos)
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        interp = (upper - pos) * lo_v + (pos - lower) * hi_v
        outs.append(F.when((upper == lower) | (lo_v == hi_v), lo_v).otherwise(interp).alias(name))
    # One row per group, and never served to a later run over changed data, as a
    # cached table would be.
    return cut_lineage(wide.select(*user_keys, F.col("n").cast("bigint").alias("n"), *outs))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    **kwargs,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Matches ``percentile(value, p)`` (and pandas' ``quantile``/``median``):
    the order statistics at ranks ``floor`` and ``ceil`` of ``p * (n - 1)``
    are interpolated linearly.  Groups with no non-null value do not appear.
    """
    counts = df.select(*keys, F.col(value).alias(value), F.lit(1).alias("_q_one"))
    return exact_quantiles_from_counts(counts, keys, value, "_q_one", probs, names, **kwargs)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate quantiles with ``percentile_approx`` (one pass, bounded memory).

    Each result is a value of the data whose rank is within ``n / accuracy``
    of ``p * (n - 1)``.  Also returns the exact non-null count ``n``.
    """
    v = F.col(value).cast("double")
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    arr = F.percentile_approx(v, [float(p) for p in probs], accuracy)
    grouped = clean.groupBy(*keys) if keys else clean.groupBy()
    out = grouped.agg(F.count(F.lit(1)).alias("n"), arr.alias("_qa"))
    return out.select(*keys, "n", *[F.col("_qa")[i].alias(name) for i, name in enumerate(names)])
