"""Orders of several sources as one table, the older export, and the log of issues."""

import os

import pytest

from edge_rows import EDGE_ROWS, edge_frame, row
from orderlens.operators.quality import order_issue_log
from orderlens.plans import history
from orderlens.sources.orders import MissingColumnsError


def legacy_frame(spark, rows):
    """Rows without a discount, each with a sales channel."""
    orders = edge_frame(spark, [r for r, _ in rows]).drop("discount")
    channels = {r[0]: channel for r, channel in rows}
    return orders.selectExpr("*", f"map({', '.join(repr(x) for pair in channels.items() for x in pair)})[order_id] as channel")


def key(found, *without):
    return sorted(str([(k, v) for k, v in r.asDict().items() if k not in without]) for r in found.collect())


def test_history_takes_each_order_once_from_its_first_source(spark, scratch):
    raw, feed = edge_frame(spark, EDGE_ROWS[:5]), edge_frame(spark, [*EDGE_ROWS[3:6], *EDGE_ROWS[5:]])
    legacy = history.with_discount(legacy_frame(spark, [(row("L1", "phone", "2", None, None, "North"), "store")]))
    root = os.path.join(scratch, "history")
    found = history.write_order_history(spark, {"raw_orders": raw, "order_feed": feed, "legacy_orders": legacy}, root)
    by_id = {r.order_id: r for r in found.collect()}
    # E4 and E5 have no valid quantity; E1 came twice.
    assert {i: r.source for i, r in by_id.items()} == {
        "E1": "raw_orders", "E2": "raw_orders", "E3": "raw_orders", "E6": "order_feed", "E7": "order_feed", "E8": "order_feed", "L1": "legacy_orders",
    }
    # The older order takes the median price and discount of phones over all sources.
    assert (by_id["L1"].unit_price, by_id["L1"].discount, by_id["L1"].channel) == (150.005, 15.0, "store")

    moved = history.write_order_history(spark, {"raw_orders": feed, "order_feed": raw, "legacy_orders": legacy}, root)
    assert key(moved, "source") == key(found, "source")


def test_older_export_keeps_its_channels(spark):
    rows = [(row("L1", "PHONE", "2", "₹100.00", None, "UNKNOWN"), "store"), (row("L2", "Phone", "1", None, None, None), "web"), (row("L3", "Phone", "₹1", "5", None, "East"), "web")]
    clean = history.clean_legacy_orders(legacy_frame(spark, [*rows, rows[0]])).cache()
    assert {r.order_id: (r.channel, r.unit_price, r.discount, r.revenue) for r in clean.collect()} == {"L1": ("store", 100.0, 0.0, 200.0), "L2": ("web", 100.0, 0.0, 100.0)}
    assert sorted(map(tuple, history.channel_summary(clean).collect())) == [("store", 200.0, 1, 0), ("web", 100.0, 1, 0)]
    with pytest.raises(MissingColumnsError, match="region"):
        history.clean_legacy_orders(clean.drop("region", "discount"))


def test_issue_log_gives_all_reasons(spark):
    found = {r.order_id: (r.copies, r.issues, r.outcome) for r in order_issue_log(edge_frame(spark, [*EDGE_ROWS, row("E9", None, "1", "0", "5", "North")])).collect()}
    assert found == {
        "E1": (2, ["repeated_row"], "repaired"),
        "E2": (1, ["product_case", "unknown_region", "invalid_discount"], "repaired"),
        "E3": (1, ["missing_price"], "repaired"),
        "E4": (1, ["bad_qty"], "dropped"),
        "E5": (1, ["bad_qty"], "dropped"),
        "E6": (1, ["product_case", "missing_price", "missing_discount"], "repaired"),
        "E9": (1, ["nonpositive_price"], "blocking"),
    }


def test_issue_log_agrees_with_the_audit(spark, sample_dir):
    from orderlens.plans import queries

    log, audit = queries.order_issue_log(spark, sample_dir), dict(map(tuple, queries.cleaning_audit(spark, sample_dir).collect()))
    copies, dropped = log.selectExpr("sum(copies - 1)", "count_if(outcome = 'dropped')").first()
    assert (copies, dropped) == (audit["duplicates_removed"], audit["bad_qty_removed"])
