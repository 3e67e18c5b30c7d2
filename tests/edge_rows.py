"""Hand-built order rows for branches the sample tables rarely take."""

from __future__ import annotations

import datetime as dt

from orderlens.sources.orders import RAW_ORDER_SCHEMA

WHEN = dt.datetime(2023, 5, 1, 10, 0)


def row(order_id, product, qty, price, discount, region, category="Gadgets", when=WHEN):
    return (order_id, product, category, qty, price, discount, region, when)


# E1 twice (a whole-row repeat); E2..E8 each exercise one cleaning branch.
EDGE_ROWS = [
    row("E1", "Phone", "2", "100.00", "10", "North"),
    row("E1", "Phone", "2", "100.00", "10", "North"),
    row("E2", "PHONE", "1", "₹ 200.01", "150", "UNKNOWN"),
    row("E3", "Phone", "4", None, "20", "South"),
    row("E4", "Phone", "0", "9000", "0", "South"),
    row("E5", "Phone", "nan", "9000", "0", "South"),
    row("E6", "USB-C HUB", "1", "1,200", None, "East"),
    row("E7", "Watch", "1", "50", "100", "West"),
    row("E8", "Watch", "1.5", "80", "-10", "West"),
]


def edge_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else EDGE_ROWS, RAW_ORDER_SCHEMA)
