"""Estimates stay within their stated error, and samples are fair. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from math import ceil

from ordermill.operators import marts, quality

DAYS = [date(2025, 4, n) for n in (1, 2, 3)]


def test_daily_estimates_against_exact_figures(spark):
    r = random.Random(5)
    # One guest account holds a third of the orders; the last day has a single one.
    orders = [(DAYS[i % 2], "guest" if i % 3 == 0 else f"c{r.randrange(9000)}", Decimal(r.randrange(1, 90000)) / 100) for i in range(40000)]
    orders.append((DAYS[2], "guest", Decimal("7.00")))
    table = spark.createDataFrame(orders, "order_date date, customer_id string, amount decimal(18,2)").repartition(8)
    amounts, names = defaultdict(list), defaultdict(set)
    for day, customer, amount in orders:
        amounts[day].append(amount)
        names[day].add(customer)

    customers = {x.order_date: x for x in marts.approx_daily_customers(table).collect()}
    assert {day: x.orders for day, x in customers.items()} == {day: len(a) for day, a in amounts.items()}
    assert all(abs(customers[day].customers - len(n)) <= 0.05 * len(n) for day, n in names.items())

    for x in marts.approx_value_quantiles(table).collect():
        values = sorted(amounts[x.order_date])
        for p, value in ((0.5, x.p50), (0.9, x.p90), (0.99, x.p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert min(abs(i - ceil(p * len(values))) for i in ranks) <= max(1, 0.01 * len(values))


def test_every_reject_is_as_likely_in_the_sample(spark):
    rejects = [("f.csv", i, f"o{i}", ["missing_value"] + ["bad_timestamp"] * (i < 3)) for i in range(40)]
    table = spark.createDataFrame(rejects, "file_name string, line_no bigint, order_id string, reasons array<string>").cache()
    drawn = Counter()
    for seed in range(60):
        rows = quality.sample_per_reason(table, k=10, seed=seed).collect()
        assert Counter(r.reason for r in rows) == {"missing_value": 10, "bad_timestamp": 3}
        assert len({(r.reason, r.line_no) for r in rows}) == 13
        drawn.update(r.line_no for r in rows if r.reason == "missing_value")
    # 15 draws are expected for each of the 40, with a deviation of 3.4.
    assert len(drawn) == 40 and max(drawn.values()) < 33
