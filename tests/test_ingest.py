"""CSV uploads, API pages and the JSON-lines export on small made-up inputs with the
faults these sources carry, and an exact round trip of the export."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from ordermill.operators import cleaning, fields, uploads
from ordermill.operators.fields import field_inventory
from ordermill.plans import ingest
from ordermill.sources.http import fetch_pages

HEADER = "order_id,customer_id,amount,status,created_at,updated_at,channel"


def test_split_records_follows_quotes_and_binds_by_name():
    # Made-up upload: BOM, CRLF, a quoted comma, doubled quotes, an embedded newline,
    # a blank line, a short row and a long row.
    content = (
        "﻿" + HEADER + "\r\n"
        'O1,C1,"1,250.00",paid,2026-01-01 10:00:00,2026-01-01 10:00:00,"say ""hi"""\r\n'
        "\r\n"
        'O2,C2,5.00,paid,2026-01-01 10:00:00,2026-01-01 10:00:00,"two\nlines"\n'
        "O3,C3,5.00,paid\n"
        "O4,C4,5.00,paid,a,b,web,extra\n"
        "O5,C5,,N/A,x,y,\n"
    )
    rows = list(uploads.split_records("f.csv", content))
    assert [r[1] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0][2:] == ("O1", "C1", "1,250.00", "paid", "2026-01-01 10:00:00", "2026-01-01 10:00:00", 'say "hi"', False, None)
    assert rows[1][8] == "two\nlines"
    assert rows[2][2:] == (*([None] * 7), True, "O3,C3,5.00,paid")
    assert rows[3][9:] == (True, "O4,C4,5.00,paid,a,b,web,extra")
    assert rows[4][2:9] == ("O5", "C5", "", "N/A", "x", "y", "")


def test_split_records_swapped_and_missing_columns():
    swapped = "order_id,customer_id,status,amount,created_at,updated_at\nO1,C1,paid,9.99,t1,t2\n"
    (row,) = list(uploads.split_records("g.csv", swapped))
    assert row[2:9] == ("O1", "C1", "9.99", "paid", "t1", "t2", None)


def test_upload_records_take_the_latest_receipt(spark):
    files = spark.createDataFrame(
        [
            ("u.csv", dt.datetime(2026, 1, 1, 6), HEADER + "\nO1,C1,1.00,paid,a,b,web\n"),
            ("u.csv", dt.datetime(2026, 1, 2, 6), HEADER + "\nO1,C1,2.00,paid,a,b,web\nO2,C2,3.00,paid,a,b,app\n"),
        ],
        "file_name string, received_at timestamp_ntz, content string",
    )
    got = uploads.upload_records(files).orderBy("record_no").select("record_no", "amount").collect()
    assert [(r[0], r[1]) for r in got] == [(1, "2.00"), (2, "3.00")]
    repeats = uploads.repeated_receipts(files).first()
    assert (repeats["receipts"], repeats["identical"]) == (2, False)


RESPONSES = "response_id bigint, url string, attempt int, requested_at timestamp_ntz, status_code int, error string, body string"


def _responses(spark):
    t = dt.datetime(2026, 1, 1, 6)
    page = json.dumps(
        [
            {"order_id": "O1", "customer_id": "C1", "amount": 1.005, "status": "paid", "created_at": "2026-01-01 10:00:00",
             "updated_at": "2026-01-01 10:00:00", "items": [{"sku": "A", "qty": 1, "unit_price": 1.0}], "note": None},
            {"order_id": 7, "amount": "1,250.00", "items": "none", "coupon": "X"},
            {"order_id": "O3", "amount": True, "note": "line\nbreak é"},
        ]
    )
    # Made-up fetch log: a 500 retried to 200, a 404 then another attempt, a timeout,
    # an object instead of an array, truncated JSON and an empty array.
    return spark.createDataFrame(
        [
            (1, "u1", 1, t, 500, None, "oops"),
            (2, "u1", 2, t, 200, None, page),
            (3, "u2", 1, t, 404, None, "not found"),
            (4, "u2", 2, t, 404, None, "not found"),
            (5, "u3", 1, t, None, "timeout", None),
            (6, "u4", 1, t, 200, None, '{"data": []}'),
            (7, "u5", 1, t, 200, None, '[{"order_id": "O9"'),
            (8, "u6", 1, t, 200, None, "[]"),
        ],
        RESPONSES,
    )


def test_json_export_round_trips_clean_orders(spark, data_root):
    folder = os.path.join(data_root, "odd")
    exported = ingest.fact_jsonl_export(spark, folder)
    schema = "order_id string, customer_id string, amount decimal(18,2), status string, created_at timestamp_ntz, updated_at timestamp_ntz, channel string, order_date date"
    back = exported.select(F.from_json("json", schema).alias("j")).select("j.*")
    clean = cleaning.clean_orders(spark.read.parquet(f"{folder}/order_feed.parquet"))
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    keys = json.loads(exported.first()["json"]).keys()
    assert list(keys) == cleaning.CLEAN_COLUMNS


def test_multi_source_union_dedups_across_sources(spark, table_dir):
    t = "2026-01-01 10:00:00"
    later = "2026-01-02 10:00:00"
    # Made-up inputs for all three sources.
    feed = spark.createDataFrame(
        [
            ("O1", "C1", "10.00", "paid", t, t, "web", "drop/orders_20260101_s00.csv", 2),
            ("O2", "C2", "20.00", "paid", t, t, "web", "drop/orders_20260101_s00.csv", 3),
            ("O3", "C3", "30.00", "paid", t, t, "", "drop/orders_20260101_s00.csv", 4),
        ],
        "order_id string, customer_id string, amount string, status string, created_at string, "
        "updated_at string, channel string, file_name string, line_no bigint",
    )
    no_channel = '"order_id","customer_id",amount,status,created_at,updated_at\n'
    files = spark.createDataFrame(
        [
            ("upload/webshop_20260102_000001.csv", dt.datetime(2026, 1, 2), HEADER + f"\nO1,C1,11.00,paid,{t},{later},app\nO2,C2,99.00,paid,{t},{t},app\n"),
            ("upload/webshop_20260102_000002.csv", dt.datetime(2026, 1, 2), no_channel + f"O4,C4,40.00,paid,{t},{t}\n"),
        ],
        "file_name string, received_at timestamp_ntz, content string",
    )
    body = json.dumps([{"order_id": "O5", "customer_id": "C5", "amount": 50, "status": "paid", "created_at": t, "updated_at": t}])
    responses = spark.createDataFrame([(1, "u1", 1, dt.datetime(2026, 1, 2), 200, None, body)], RESPONSES)
    folder = table_dir({"order_feed": feed, "feed_files": files, "api_responses": responses})
    rows = {r["order_id"]: r for r in ingest.multi_source_clean_orders(spark, folder).collect()}
    # O1: the upload's later version wins; O2: equal cursors, the feed line comes first;
    # O3: an empty channel in the feed is missing; O4 and O5 lack channel by source.
    assert sorted(rows) == ["O1", "O2", "O4", "O5"]
    assert (rows["O1"]["source"], rows["O1"]["amount"]) == ("upload", Decimal("11.00"))
    assert (rows["O2"]["source"], rows["O2"]["amount"]) == ("feed", Decimal("20.00"))
    assert rows["O4"]["channel"] is None and rows["O5"]["source"] == "api"
    assert rows["O5"]["amount"] == Decimal("50.00")


def test_every_delivered_row_has_one_fate(spark, table_dir):
    t, later = "2026-01-01 10:00:00", "2026-01-02 10:00:00"
    name = "drop/orders_20260101_s00.csv"
    # Made-up rows: each id says what becomes of it.
    feed = [
        ("loaded", "C", "1.00", "paid", t, t, "web", name, 2),
        ("loaded", "C", "1.00", "paid", t, t, "web", name, 2),
        ("loaded", "C", "1.00", "paid", t, t, "web", name, 2),
        ("replaced by upload", "C", "1.00", "paid", t, t, "web", name, 3),
        ("rejected", "C", "-1.00", "paid", t, t, "web", name, 4),
        ("no cursor", "C", "1.00", "paid", t, "soon", "web", name, 5),
    ]
    upload = f"{HEADER}\nreplaced by upload,C,2.00,paid,{t},{later},app\nmalformed\nreplaced by api,C,1.00,paid,{t},{t},app\n"
    body = json.dumps([{"order_id": "replaced by api", "customer_id": "C", "amount": 5, "status": "paid", "created_at": t, "updated_at": later}, {"order_id": "no cursor"}])
    folder = table_dir(
        {
            "order_feed": spark.createDataFrame(feed, "order_id string, customer_id string, amount string, status string, created_at string, updated_at string, channel string, file_name string, line_no bigint"),
            "feed_files": spark.createDataFrame([("u.csv", dt.datetime(2026, 1, 2), upload)], "file_name string, received_at timestamp_ntz, content string"),
            "api_responses": spark.createDataFrame([(1, "u1", 1, dt.datetime(2026, 1, 2), 200, None, body)], RESPONSES),
        }
    )
    assert {(r["source"], r["fate"]): r["n"] for r in ingest.row_fate_report(spark, folder).collect()} == {
        ("feed", "loaded"): 1,
        ("feed", "repeated"): 2,
        ("feed", "superseded"): 1,
        ("feed", "rejected"): 1,
        ("feed", "bad_cursor"): 1,
        ("upload", "loaded"): 1,
        ("upload", "malformed"): 1,
        ("upload", "superseded"): 1,
        ("api", "loaded"): 1,
        ("api", "bad_cursor"): 1,
    }
    assert ingest.multi_source_clean_orders(spark, folder).count() == 3


class StubServer:
    """Made-up server: u-ok answers an array, u-404 a client error, u-500 fails twice and
    then answers, u-down never answers. Each task works on its own copy."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, timeout):
        n = self.calls[url] = self.calls.get(url, 0) + 1
        if url == "u-ok":
            return 200, json.dumps([{"order_id": "O1"}]), None
        if url == "u-404":
            return 404, "not found", None
        if url == "u-500":
            return (500, "busy", None) if n <= 2 else (200, "[]", None)
        return None, None, "timeout"


def test_fetch_retries_only_transient_errors(spark):
    urls = spark.createDataFrame([("u-ok",), ("u-404",), ("u-500",), ("u-down",), ("u-ok",)], "url string")
    got = {r["url"]: r for r in fetch_pages(urls, fetch=StubServer(), backoff=0.0).collect()}
    assert len(got) == 4
    assert (got["u-ok"]["attempts"], got["u-ok"]["status_code"]) == (1, 200)
    assert (got["u-404"]["attempts"], got["u-404"]["status_code"]) == (1, 404)
    assert (got["u-500"]["attempts"], got["u-500"]["status_code"]) == (3, 200)
    assert (got["u-down"]["attempts"], got["u-down"]["status_code"], got["u-down"]["error"]) == (3, None, "timeout")


class BusyServer:
    """Made-up server that answers with the number of requests open at the time."""

    def __init__(self):
        self.open = []

    def __call__(self, url, timeout):
        self.open.append(url)
        time.sleep(0.05)
        answer = 200, str(len(self.open)), None
        self.open.remove(url)
        return answer


def test_a_task_has_several_requests_open(spark):
    urls = spark.range(40).selectExpr("concat('u-', id) as url")
    rows = fetch_pages(urls, fetch=BusyServer(), at_once=8).collect()
    assert {r["url"] for r in rows} == {f"u-{i}" for i in range(40)}
    assert 1 < max(int(r["body"]) for r in rows) <= 8


def test_urls_that_belong_together_are_fetched_by_one_task(spark):
    urls = spark.range(60).selectExpr("concat(id % 6, '-', id) as url")
    fetched = fetch_pages(urls, fetch=BusyServer(), urls_per_task=10, together=F.substring("url", 1, 1))
    tasks = fetched.select(F.substring("url", 1, 1).alias("group"), F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() == 6


def test_fields_are_counted_before_they_leave_a_batch():
    batch = pa.record_batch([pa.array(['{"id": 1}'] * 50), pa.array([None, *range(49)], pa.timestamp("us"))], ["record", "seen_at"])
    (found,) = fields._fields([batch])
    assert {(r["path"], r["n"], r["records"], r["last_seen"]) for r in found.to_pylist()} == {(p, 50, 50, dt.datetime(1970, 1, 1, 0, 0, 0, 48)) for p in ("$", "$.id")}


def test_fields_of_records_with_their_kinds(spark):
    records = [
        ('{"id": "x", "items": [{"sku": "a", "n": 1}, {"sku": null}], "id": 7}', dt.datetime(2025, 5, 1)),
        ('{"items": [], "ok": true, "n\\ud800": ' + "9" * 5000 + "}", dt.datetime(2025, 5, 3)),
        ("[1.5, [null]]", dt.datetime(2025, 5, 2)),
    ]
    found = field_inventory(spark.createDataFrame(records, "record string, seen_at timestamp_ntz")).collect()
    assert {(r.path, r.kind): (r.n, r.records, r.first_seen.day, r.last_seen.day) for r in found} == {
        ("$", "object"): (2, 2, 1, 3), ("$", "array"): (1, 1, 2, 2), ("$[]", "number"): (1, 1, 2, 2), ("$[]", "array"): (1, 1, 2, 2),
        ("$[][]", "null"): (1, 1, 2, 2), ("$.id", "number"): (1, 1, 1, 1), ("$.items", "array"): (2, 2, 1, 3), ("$.items[]", "object"): (2, 1, 1, 1),
        ("$.items[].sku", "string"): (1, 1, 1, 1), ("$.items[].sku", "null"): (1, 1, 1, 1), ("$.items[].n", "number"): (1, 1, 1, 1),
        ("$.ok", "boolean"): (1, 1, 3, 3), ("$.n?", "number"): (1, 1, 3, 3),
    }
