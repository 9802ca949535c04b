"""Loads of a small feed over three deliveries, checked against rows worked out by hand.

The feed is made up for the tests. Each line is there for one rule, which its order id names.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.operators import quality
from ordermill.operators import incremental as inc
from ordermill.plans import loads
from ordermill.workspace import fresh_dir

WED, THU, SAT = (f"drop/orders_202509{day}_s01.csv" for day in ("10", "11", "13"))
SCHEMA = (
    "order_id string, customer_id string, amount string, status string, created_at string, "
    "updated_at string, channel string, file_name string, line_no bigint"
)


def line(file, number, order, amount="20.00", at="10 09:00", status="paid", created="2025-09-10 08:00:00", channel="web"):
    """One feed line; ``at`` is the day of September and the time of the change."""
    updated = f"2025-09-{at}:00" if at[0].isdigit() else at
    return (order, "buyer", amount, status, created, updated, channel, file, number)


FEED = [
    # Loaded by the first run.
    line(WED, 2, "plain"),
    line(WED, 2, "plain"),
    line(WED, 3, "newest version", "10.00", "10 10:00", status="pending"),
    line(WED, 4, "newest version", "12.00", "10 15:00", status="cancelled"),
    line(WED, 5, "first of a tie", "1.00", "10 11:00"),
    line(WED, 6, "first of a tie", "2.00", "10 11:00"),
    line(WED, 7, "many digits", "12,345.6"),
    line(WED, 8, "half a cent", "0.005"),
    line(WED, 9, "spoiled later", "5.00"),
    # Rejected by the first run, one rule each.
    line(WED, 10, "lacks channel", channel=""),
    line(WED, 11, "lacks status", status="N/A"),
    line(WED, 12, "below zero", "-0.01"),
    line(WED, 13, "in words", "ten"),
    line(WED, 14, "no such day", created="2025-02-30 10:00:00"),
    line(WED, 15, "no change time", at="soon"),
    # The second delivery: newer versions, and lines at or below the first run's watermark of 15:00.
    line(THU, 2, "newest version", "15.00", "11 09:00", created="2025-09-09 08:00:00"),
    line(THU, 3, "lacks channel", "30.00", "11 10:00", channel="app"),
    line(THU, 4, "spoiled later", "", "11 09:30"),
    line(THU, 5, "late", "40.00", "10 12:00", created="2025-09-09 09:00:00"),
    line(THU, 6, "on the mark", "50.00", "10 15:00"),
    line(THU, 7, "plain", "free", "10 14:00"),
    line(THU, 8, "first of a tie", "3.00", "10 13:00"),
    line(THU, 9, "no change time", at="later"),
    # The third delivery has nothing new.
    line(SAT, 2, "very late", "60.00", "08 08:00", created="2025-09-08 07:00:00"),
]
COUNTS = ["validated", "clean", "dirty", "skipped", "set_aside"]
FACT = {"plain": "20.00", "newest version": "15.00", "first of a tie": "1.00", "many digits": "12345.60", "half a cent": "0.01", "spoiled later": "5.00", "lacks channel": "30.00"}
FULL = {"newest version": "15.00", "first of a tie": "3.00", "many digits": "12345.60", "half a cent": "0.01", "lacks channel": "30.00", "late": "40.00", "on the mark": "50.00", "very late": "60.00"}
FACT_DAYS = [(date(2025, 9, 9), 1, "15.00"), (date(2025, 9, 10), 6, "12401.61")]
FULL_DAYS = [(date(2025, 9, 8), 1, "60.00"), (date(2025, 9, 9), 2, "55.00"), (date(2025, 9, 10), 5, "12428.61")]


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    spark.createDataFrame(FEED, SCHEMA).write.parquet(f"{folder}/order_feed.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def replay(spark, feed_dir):
    return loads.replayed_store(spark, feed_dir)


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/order_feed.parquet")


def _counts(row):
    return tuple(row[c] for c in COUNTS)


def _amounts(rows):
    found = [(r["order_id"], str(r["amount"])) for r in rows.collect()]
    assert len(found) == len(dict(found))
    return dict(found)


def _days(rows):
    """Rows of a daily table in the order they come."""
    return [(r["order_date"], r["count"], str(r["total_amount"])) for r in rows.collect()]


def test_one_run_over_the_whole_feed(spark, feed_dir):
    run = loads.incremental_clean_load(spark, feed_dir).first()
    assert (run["validated"], run["clean"], run["dirty"], run["set_aside"]) == (14, 8, 6, 2)
    assert run["watermark"] == datetime(2025, 9, 11, 10)


def test_daily_replay_equals_runs_made_one_by_one(spark, feed_dir, replay):
    runs = inc.read_runs(spark, replay).orderBy("batch_id").collect()
    assert [_counts(r) for r in runs] == [(11, 6, 5, 0, 1), (3, 2, 1, 4, 1), (0, 0, 0, 1, 0)]
    assert [r["watermark"] for r in runs] == [datetime(2025, 9, 10, 15), datetime(2025, 9, 11, 10), datetime(2025, 9, 11, 10)]
    assert [r["delivery_date"].day for r in runs] == [10, 11, 13]

    one_by_one = inc.LoadStore(fresh_dir(spark, "one-by-one"))
    for name in (WED, THU, SAT):
        inc.run_loads(spark, _lines(spark, feed_dir).where(F.col("file_name") == name), one_by_one)
    separate = inc.read_runs(spark, one_by_one).orderBy("batch_id").collect()
    assert [(*_counts(r), r["watermark"]) for r in separate] == [(*_counts(r), r["watermark"]) for r in runs]
    columns = [c for c in inc.STAGING_COLUMNS if c != "batch_date"] + ["batch_id"]
    staged = [sorted(map(tuple, inc.read_staging(spark, s).select(*columns).collect())) for s in (replay, one_by_one)]
    assert staged[0] == staged[1]
    assert [row[0] for row in staged[0]].count("newest version") == 2


def test_rejects_name_the_rules_broken(spark, replay):
    rejects = {(r["order_id"], r["batch_id"]): r["reasons"] for r in inc.read_rejects(spark, replay).collect()}
    assert rejects == {
        ("lacks channel", 1): ["missing_value"],
        ("lacks status", 1): ["missing_value"],
        ("below zero", 1): ["amount_negative"],
        ("in words", 1): ["amount_not_numeric"],
        ("no such day", 1): ["bad_timestamp"],
        ("no change time", 1): ["bad_cursor"],
        ("no change time", 2): ["bad_cursor"],
        ("spoiled later", 2): ["missing_value"],
    }


def test_reruns_add_nothing(spark, feed_dir):
    rows = loads.rerun_idempotence_check(spark, feed_dir).orderBy("run").collect()
    assert [(r["run"], r["new_keys"], r["total_rows"], r["duplicate_keys"]) for r in rows] == [(1, 8, 8, 0), (2, 0, 8, 0), (3, 0, 8, 0)]


def test_second_run_changes_nothing(spark, feed_dir):
    lines, store = _lines(spark, feed_dir), inc.LoadStore(fresh_dir(spark, "second-run"))
    inc.run_loads(spark, lines, store)
    rejects = inc.read_rejects(spark, store).count()
    second = inc.run_loads(spark, lines, store).first()
    assert [second[c] for c in COUNTS if c != "skipped"] == [0, 0, 0, 0]
    assert inc.read_rejects(spark, store).count() == rejects == 8
    inc.run_loads(spark, lines, store, kind=inc.FULL)
    assert inc.read_rejects(spark, store).count() == rejects


def test_a_load_scans_the_feed_twice(spark, feed_dir):
    counted = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    lines = _lines(spark, feed_dir).mapInArrow(count, SCHEMA)
    inc.run_loads(spark, lines, inc.LoadStore(fresh_dir(spark, "scans")), by_date=True)
    assert counted.value == 2 * len(FEED)


def test_a_load_without_dates_scans_the_feed_once(spark, feed_dir):
    counted = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    lines, store = _lines(spark, feed_dir), inc.LoadStore(fresh_dir(spark, "scan"))
    newest = inc.plan_runs(lines, "1900-01-01 00:00:00", 1, by_date=False)[0].watermark
    assert inc.run_loads(spark, lines.mapInArrow(count, SCHEMA), store).first()["watermark"] == newest
    assert counted.value == len(FEED)
    # Nothing is above the watermark now, so it stays; nor does an empty feed change it.
    assert inc.run_loads(spark, lines, store).first()["watermark"] == newest
    assert inc.run_loads(spark, lines.limit(0), store).first()["watermark"] == newest


def test_fields_of_skipped_lines_do_not_travel(spark, feed_dir):
    lines = _lines(spark, feed_dir)
    runs = inc.plan_runs(lines, "2025-09-10 15:00:00", 1, by_date=False)
    skipped = inc.run_outcome(inc.with_run(spark, lines, runs, by_date=False)).where("load_status = 'skipped'").collect()
    assert len(skipped) == len({(r["file_name"], r["line_no"]) for r in skipped}) > 0
    assert {r[c] for r in skipped for c in inc.FEED_COLUMNS} == {None}


def test_publishing_cleans_the_feed_once(spark, feed_dir, monkeypatch):
    counted = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    lines = _lines(spark, feed_dir).mapInArrow(count, SCHEMA)
    monkeypatch.setattr(loads, "_lines", lambda spark, data_dir: lines)
    assert loads.partitioned_serving_publish(spark, feed_dir).count() > 0
    assert counted.value == len(FEED)


def test_stop_before_commit_then_retry_loads_once(spark, feed_dir):
    row = loads.crash_retry_recovery(spark, feed_dir).first()
    assert (row["committed_batches"], row["staging_rows"], row["staging_orders"]) == (1, 8, 8)


def test_backfill_hides_earlier_batches(spark, feed_dir):
    assert _amounts(loads.backfill_rebuild(spark, feed_dir)) == FULL


def test_fact_and_daily_serving(spark, feed_dir):
    assert _amounts(loads.fact_table_refresh(spark, feed_dir)) == FACT
    assert _days(loads.fact_daily_serving(spark, feed_dir)) == FACT_DAYS
    assert _days(loads.raw_to_serving_refresh(spark, feed_dir)) == FULL_DAYS


def test_grain_and_reconciliation_tell_repeated_orders(spark, feed_dir):
    grain = {r["stage"]: (r["total_rows"], r["unique_orders"], r["grain_ok"]) for r in loads.check_grain(spark, feed_dir).collect()}
    assert grain == {"staging": (8, 7, False), "fact": (7, 7, True)}
    # Serving built from staging counts both versions of one order: 12.00 more than the fact has.
    assert loads.check_reconciliation(spark, feed_dir).first() == (Decimal("12416.61"), Decimal("12428.61"), False)
    fact = spark.createDataFrame([(Decimal("1.10"),)], "amount decimal(18,2)")
    total = lambda *values: spark.createDataFrame([(v and Decimal(v),) for v in values], "total_amount decimal(28,2)")
    assert quality.reconciliation(fact, total("0.60", None, "0.50")).first()["matches"]
    assert not quality.reconciliation(fact, total("1.11")).first()["matches"]


def test_parity_lists_every_row_that_differs(spark, feed_dir):
    rows = {(r["side"], r["order_date"], r["count"], str(r["total_amount"])) for r in loads.check_table_parity(spark, feed_dir).collect()}
    assert rows == {("left_only", *d) for d in FULL_DAYS} | {("right_only", *d) for d in FACT_DAYS}
    gap = {r["order_date"].day: (r["gap_orders"], str(r["gap_amount"])) for r in loads.late_row_revenue_gap(spark, feed_dir).collect()}
    assert gap == {8: (1, "60.00"), 9: (1, "40.00"), 10: (-1, "27.00")}


def test_quality_suite_passes_on_a_full_load(spark, feed_dir):
    checks = loads.quality_check_suite(spark, feed_dir).collect()
    assert len(checks) == 7
    assert all(c["passed"] and c["failures"] == 0 for c in checks)


def test_published_dates_and_their_ranges(spark, feed_dir):
    assert _amounts(loads.partitioned_serving_publish(spark, feed_dir)) == FULL
    some = loads.fact_daily_serving_partitioned(spark, feed_dir, date(2025, 9, 9), date(2025, 9, 10))
    assert _days(some) == FULL_DAYS[1:]
    assert "PartitionFilters: [isnotnull(order_date" in some._jdf.queryExecution().toString()
    assert loads.fact_daily_serving_partitioned(spark, feed_dir, date(2025, 9, 11), date(2026, 1, 1)).count() == 0


def test_merge_equals_full_refresh(spark, feed_dir):
    merged = loads.fact_incremental_merge(spark, feed_dir)
    full = loads.fact_table_refresh(spark, feed_dir)
    assert sorted(map(tuple, merged.select(*full.columns).collect())) == sorted(map(tuple, full.collect()))


def test_compaction_keeps_every_row(spark, feed_dir, replay):
    compacted = loads.staging_compaction(spark, feed_dir)
    before = inc.read_staging(spark, replay).select(*inc.STAGING_COLUMNS)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, before.collect()))


def test_restatements(spark, feed_dir):
    rows = [tuple(r) for r in loads.revenue_restatements(spark, feed_dir).orderBy("order_date", "revision").collect()]
    money, wed, thu = Decimal, date(2025, 9, 10), date(2025, 9, 11)
    assert rows == [
        (date(2025, 9, 9), 1, thu, 1, money("15.00"), money("15.00")),
        (wed, 1, wed, 6, money("12383.61"), money("12383.61")),
        (wed, 2, thu, 6, money("12401.61"), money("18.00")),
    ]


def test_orders_never_loaded(spark, feed_dir):
    rows = {r["order_id"]: tuple(r)[1:] for r in loads.orders_never_loaded(spark, feed_dir).collect()}
    wed, thu, sat = date(2025, 9, 10), date(2025, 9, 11), date(2025, 9, 13)
    assert rows == {
        "lacks status": (1, 0, 0, 1, 0, ["missing_value"], wed),
        "below zero": (1, 0, 0, 1, 0, ["amount_negative"], wed),
        "in words": (1, 0, 0, 1, 0, ["amount_not_numeric"], wed),
        "no such day": (1, 0, 0, 1, 0, ["bad_timestamp"], wed),
        "no change time": (2, 2, 0, 0, 0, [], thu),
        "late": (1, 0, 1, 0, 0, [], thu),
        "on the mark": (1, 0, 1, 0, 0, [], thu),
        "very late": (1, 0, 1, 0, 0, [], sat),
    }


def test_orders_never_loaded_keeps_null_and_empty_ids_apart(spark, table_dir):
    rows = [line(WED, n, i, at=f"10 1{n}:00") for n, i in enumerate([None, None, "", "", ""], 2)]
    folder = table_dir({"order_feed": spark.createDataFrame(rows, SCHEMA)})
    found = {r["order_id"]: (r["lines"], r["rejected"], r["superseded"]) for r in loads.orders_never_loaded(spark, folder).collect()}
    assert found == {None: (2, 1, 1), "": (3, 1, 2)}


def test_backfill_preview(spark, feed_dir):
    rows = {r["order_id"]: (r["action"], r["changed_columns"], r["old_amount"], r["new_amount"]) for r in loads.backfill_preview(spark, feed_dir).collect()}
    money = Decimal
    assert rows == {
        "plain": ("remove", [], money("20.00"), None),
        "spoiled later": ("remove", [], money("5.00"), None),
        "first of a tie": ("change", ["amount", "updated_at"], money("1.00"), money("3.00")),
        "late": ("add", [], None, money("40.00")),
        "on the mark": ("add", [], None, money("50.00")),
        "very late": ("add", [], None, money("60.00")),
    }


def test_a_run_taken_back_leaves_orders_of_later_runs(spark, feed_dir):
    found = loads.bad_run_rollback(spark, feed_dir, date(2025, 9, 10), date(2025, 9, 10))
    assert _amounts(found) == {"newest version": "15.00", "lacks channel": "30.00"}
    assert found.where("restored").isEmpty()
