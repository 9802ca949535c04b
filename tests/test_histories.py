"""Order statuses against payments over time, and customer profiles as they were known.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ordermill.operators import customers, payments

UPDATES = "customer_id string, full_name string, email string, phone string, province_code string, segment string, updated_at timestamp_ntz, ingested_at timestamp_ntz, source string"


def day(n: int) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=n)


def test_conflicts_between_status_and_payments(spark):
    versions = {
        "charged late": [(1, "pending"), (2, "paid"), (5, "shipped")],
        "never charged": [(1, "paid"), (3, "paid"), (4, None)],
        "charged before": [(1, "pending"), (2, "paid")],
        "two at once": [(1, "paid"), (1, "pending"), (2, "paid")],
        "charged on change": [(1, "pending"), (3, "paid")],
        "in order": [(1, "pending")],
        "": [(1, "paid")],
    }
    history = [(order, i, status, day(at)) for order, found in versions.items() for i, (at, status) in enumerate(found, 1)]
    attempts = [
        ("charged late", "failed", 1), ("charged late", "succeeded", 4), ("charged late", "succeeded", 6),
        ("charged before", "succeeded", 0), ("charged on change", "succeeded", 3), ("in order", "failed", 1), (None, "succeeded", 1),
    ]
    history = spark.createDataFrame(history, "order_id string, version_no int, status string, changed_at timestamp_ntz")
    attempts = spark.createDataFrame([(o, s, day(at)) for o, s, at in attempts], "order_id string, status string, attempted_at timestamp_ntz")
    found = payments.status_conflicts(history, attempts)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("charged late", "paid_without_payment", day(2), day(4), 172800),
            ("charged late", "captured_not_paid", day(5), None, None),
            ("never charged", "paid_without_payment", day(1), day(4), 259200),
            ("charged before", "captured_not_paid", day(1), day(2), 86400),
            ("two at once", "paid_without_payment", day(1), None, None),
        ],
        key=str,
    )


def _update(customer, segment, updated, ingested, source="web"):
    return (customer, "Name", None, None, "P01", segment, day(updated), day(ingested), source)


def test_profiles_as_known_at_every_moment(spark):
    rows = [
        _update("a", "consumer", 1, 1), _update("a", "consumer", 1, 1), _update("a", "vip", 5, 5),
        _update("a", "smb", 3, 7),  # late: ends the first version earlier
        _update("a", "consumer", 3, 8),  # corrected: the first version is as before again
        _update("a", "vip", 9, 9),  # nothing new
        _update("b", None, 2, 4), _update("b", None, 2, 4, "shop"), _update("b", "vip", 1, 6),
    ]
    updates = spark.createDataFrame(rows, UPDATES)
    known = customers.profile_history_as_known(updates).persist()
    first = known.where("customer_id = 'a' AND segment = 'consumer'").orderBy("recorded_from")
    assert [(r.valid_to, r.recorded_from, r.recorded_to) for r in first.collect()] == [
        (None, day(1), day(5)), (day(5), day(5), day(7)), (day(3), day(7), day(8)), (day(5), day(8), None),
    ]
    columns = ["customer_id", *customers.ATTRIBUTES, "valid_from", "valid_to"]
    for n in range(11):
        then = F.lit(day(n))
        standing = known.where((F.col("recorded_from") <= then) & (F.col("recorded_to").isNull() | (F.col("recorded_to") > then)))
        want = customers.profile_history(updates.where(F.col("ingested_at") <= then))
        assert sorted(map(str, standing.select(*columns).collect())) == sorted(map(str, want.select(*columns).collect()))
