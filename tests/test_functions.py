import pytest
from pyspark.sql import functions as F

from orderlens.functions import (
    hash_bucket,
    hash_uniform,
    hour_bin,
    hour_bin_order,
    month_name,
    parse_number,
    parse_price,
    round_half_even,
    title_case,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("3", 3.0),
        (" 4 ", 4.0),
        ("\t5.5\t", 5.5),
        ("-1", -1.0),
        ("+2", 2.0),
        ("1e3", 1000.0),
        ("1.5E-1", 0.15),
        ("0", 0.0),
        ("nan", None),
        ("NaN", None),
        ("N/A", None),
        ("3d", None),
        ("12d", None),
        ("1,200.00", None),
        ("two", None),
        ("", None),
        ("   ", None),
        ("Infinity", None),
        (None, None),
    ],
)
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("₹ 1200.50", 1200.5), ("₹1200.50", 1200.5), ("  99.10\t", 99.1), ("1,200.50", None), ("₹", None), ("N/A", None)],
)
def test_parse_price(spark, text, expected):
    assert one(spark, parse_price, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("USB-C HUB", "Usb-C Hub"),
        (" phone ", " Phone "),
        ("CAFÉ GRINDER", "Café Grinder"),
        ("notebook pc", "Notebook Pc"),
        ("e-reader", "E-Reader"),
        ("ssd2go drive", "Ssd2Go Drive"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, text, expected):
    assert one(spark, title_case, text) == expected


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("aBC-dEF gh1ij",), ("ÉCOLE",), (" x ",)], "p string")
    once = df.select(title_case(F.col("p")).alias("p"))
    twice = once.select(title_case(F.col("p")).alias("p"))
    assert sorted(r.p for r in once.collect()) == sorted(r.p for r in twice.collect())


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [2.5, 3.5, -2.5, 0.125, 0.375, 1.005, 2.675, 33917.705, 262536.025, 170.0085, 480.016, 1e-9, 123456789.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (0, 1, 2, 6):
        got = [r.y for r in df.select(round_half_even(F.col("x"), places).alias("y")).collect()]
        assert got == [float(np.round(v, places)) for v in values]


@pytest.mark.parametrize(
    "hour,label,order", [(0, "0–8", 1), (8, "0–8", 1), (9, "9–16", 2), (16, "9–16", 2), (17, "17–23", 3), (23, "17–23", 3)]
)
def test_hour_bins(spark, hour, label, order):
    assert one(spark, hour_bin, hour, "int") == label
    assert one(spark, hour_bin_order, label) == order


def test_hour_bin_outside_range_is_null(spark):
    assert one(spark, hour_bin, 24, "int") is None


def test_month_name(spark):
    names = spark.range(1, 13).select(month_name(F.col("id").cast("int")).alias("m")).collect()
    assert [r.m for r in names][:3] == ["January", "February", "March"]
    assert names[-1].m == "December"


def test_hashes_are_stable_and_in_range(spark):
    df = spark.range(2000).select(F.format_string("ORD%05d", "id").alias("k"))
    a = df.select(hash_uniform("k", "lat").alias("u"), hash_bucket("k", "noise", 600).alias("b"))
    b = df.repartition(7).select(hash_uniform("k", "lat").alias("u"), hash_bucket("k", "noise", 600).alias("b"))
    rows = a.collect()
    assert all(0.0 <= r.u < 1.0 and 0 <= r.b < 600 for r in rows)
    assert sorted(rows) == sorted(b.collect())
