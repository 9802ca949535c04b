"""The state that the feed stream keeps. The lines are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

from ordermill.streaming import feeds
from ordermill.workspace import fresh_dir


def line(number, order, amount, updated, file="drop/orders_20250910_s01.csv"):
    return (order, "buyer", amount, "paid", "2025-09-10 08:00:00", updated, "web", file, number)


def test_versions_are_judged_when_they_arrive(spark):
    landing, root = fresh_dir(spark, "landing"), fresh_dir(spark, "stream")
    first = [line(2, "kept", "1,000.5", "2025-09-10 09:00:00"), line(3, "spoiled", "3", "2025-09-10 09:00:00"), line(4, "lost", "4", "soon")]
    second = [line(5, "spoiled", "-3", "2025-09-10 10:00:00"), line(6, "kept", "7", "2025-09-10 08:30:00"), line(4, "lost", "4", "soon")]
    for lines in (first, second):
        spark.createDataFrame(lines, feeds.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        store = feeds.run_feed_stream(spark, landing, root)
    versions = {r["order_id"]: r for r in store.versions.read(spark).collect()}
    assert {k: (r["line_no"], r["reasons"], r["money"]) for k, r in versions.items()} == {
        "kept": (2, [], Decimal("1000.50")),
        "spoiled": (5, ["amount_negative"], Decimal("-3.00")),
    }
    assert store.versions.read(spark).columns == ["order_id", "file_name", "line_no", "cursor", "reasons", "order_date", "money"]
    assert versions["kept"]["cursor"] == datetime(2025, 9, 10, 9) and versions["kept"]["order_date"] == date(2025, 9, 10)
    assert [tuple(r) for r in feeds.serving_now(spark, store).collect()] == [(date(2025, 9, 10), 1, Decimal("1000.50"))]
    assert {tuple(r) for r in feeds.reject_counts_now(spark, store).collect()} == {("amount_negative", 1), ("bad_cursor", 1)}
