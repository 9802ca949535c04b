"""Table-driven cases for the amount and timestamp parsers and the missing-value rule."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions import parsing

AMOUNTS = [
    ("1,950.00", Decimal("1950.00"), False),
    ("1,5", Decimal("15.00"), False),
    (" 12.5 ", Decimal("12.50"), False),
    ("1e3", Decimal("1000.00"), False),
    ("+5", Decimal("5.00"), False),
    (".5", Decimal("0.50"), False),
    ("5.", Decimal("5.00"), False),
    ("-0.0", Decimal("0.00"), False),
    ("0.00", Decimal("0.00"), False),
    ("1.005", Decimal("1.01"), False),
    ("-50.00", Decimal("-50.00"), True),
    ("-0.001", Decimal("0.00"), True),
    ("abc", None, False),
    ("$5", None, False),
    ("12d", None, False),
    ("0x1p3", None, False),
    (" ", None, False),
    (",", None, False),
    ("nan", None, False),
    ("inf", None, False),
    ("1_000", None, False),
    ("1e30", None, False),
    ("١٢", None, False),  # Arabic-Indic digits
    ("123456789012345678901234", None, False),
    (None, None, False),
]


@pytest.mark.parametrize("text,expected,negative", AMOUNTS)
def test_parse_amount(spark, text, expected, negative):
    row = (
        spark.createDataFrame([(text,)], "a string")
        .select(parsing.parse_amount("a").alias("v"), parsing.amount_is_negative("a").alias("neg"))
        .first()
    )
    assert row["v"] == expected
    assert row["neg"] is negative


TIMES = [
    ("2026-06-01 09:12:00", "2026-06-01 09:12:00"),
    ("2026-06-01  09:12:00", "2026-06-01 09:12:00"),
    ("2026-03-08 02:30:00", "2026-03-08 02:30:00"),
    ("2026-6-1 9:12:00", "2026-06-01 09:12:00"),
    ("2026-06-01", None),
    ("2024.11.23", None),
    ("2026-06-01T09:12:00", None),
    ("2026-06-01 09:12:00.5", None),
    ("2026-06-01 09:12:00 ", None),
    ("2026-02-30 00:00:00", None),
    ("2026-06-01 24:00:00", None),
    ("0000-01-01 00:00:00", None),
    ("next week", None),
    ("", None),
]


@pytest.mark.parametrize("text,expected", TIMES)
def test_parse_timestamp(spark, text, expected):
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = spark.createDataFrame([(text,)], "t string").select(
            parsing.parse_timestamp("t").cast("string").alias("v")
        ).first()["v"]
        assert got == expected, zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "text,missing", [("", True), ("N/A", True), (None, True), ("n/a", False), (" ", False), ("x", False)]
)
def test_is_missing(spark, text, missing):
    got = spark.createDataFrame([(text,)], "t string").select(parsing.is_missing("t").alias("m")).first()["m"]
    assert got is missing


def test_delivery_date(spark):
    rows = spark.createDataFrame(
        [("drop/orders_20250216_s00.csv",), ("upload/webshop_20260101_000001.csv",), ("drop/orders.csv",)],
        "f string",
    ).select(parsing.delivery_date("f").cast("string").alias("d")).collect()
    assert [r["d"] for r in rows] == ["2025-02-16", "2026-01-01", None]
