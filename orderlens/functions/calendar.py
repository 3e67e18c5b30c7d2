"""Calendar parts and the report's hour bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Left-closed hour bins [0, 9), [9, 17), [17, 24) and their labels; the dash
# in each label is an en dash (U+2013).
HOUR_EDGES: tuple[int, ...] = (0, 9, 17, 24)
HOUR_LABELS: tuple[str, ...] = ("0–8", "9–16", "17–23")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bin(
    hour: Column | str,
    edges: Sequence[int] = HOUR_EDGES,
    labels: Sequence[str] = HOUR_LABELS,
) -> Column:
    """Label an hour by left-closed bins ``[edges[i], edges[i+1])``; null outside."""
    if len(edges) != len(labels) + 1:
        raise ValueError("hour bins need one more edge than labels")
    h = _col(hour)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def hour_bin_order(label: Column | str, labels: Sequence[str] = HOUR_LABELS) -> Column:
    """1-based position of a bin label in time order."""
    lab = _col(label)
    expr = None
    for i, name in enumerate(labels, start=1):
        cond = lab == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def month_name(month: Column | str) -> Column:
    """English month name ('January' .. 'December') for a month number 1..12."""
    m = _col(month)
    return F.when(
        m.between(1, 12),
        F.date_format(F.make_date(F.lit(2000), m.cast("int"), F.lit(1)), "MMMM"),
    )
