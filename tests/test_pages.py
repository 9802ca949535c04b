"""Pages fetched again, and the order items in them. All pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from ordermill.plans import ingest
from ordermill.streaming import pages
from ordermill.streaming.api import RESPONSE_SCHEMA
from ordermill.workspace import fresh_dir

T0 = dt.datetime(2026, 5, 1)


def _page(*ids):
    return json.dumps([{"order_id": i} for i in ids])


def _attempt(response_id, url, attempt, status, body, hour=0):
    return (response_id, url, attempt, T0 + dt.timedelta(hours=hour), status, None, body)


LOG = [
    _attempt(1, "grows", 1, 200, _page("A", "B")),
    _attempt(2, "grows", 2, 200, _page("A", "B", "C")),
    _attempt(3, "fails later", 1, 200, _page("D")),
    _attempt(4, "fails later", 2, 500, "busy"),
    _attempt(5, "fails later", 3, 200, '[{"order_id": "cut'),
    _attempt(6, "fails later", 4, 200, '{"order_id": "E"}'),
    _attempt(7, "emptied", 1, 200, _page("F")),
    _attempt(8, "emptied", 2, 200, "[]"),
    _attempt(9, "never", 1, None, None),
    _attempt(10, "never", 2, 404, "[]"),
    _attempt(11, "same number", 5, 200, _page("G"), hour=2),
    _attempt(12, "same number", 5, 200, _page("H"), hour=1),
    _attempt(13, "same time", 5, 200, _page("I")),
    _attempt(14, "same time", 5, 200, _page("J")),
]
CURRENT = {("grows", 0, "A", 2), ("grows", 1, "B", 2), ("grows", 2, "C", 2), ("fails later", 0, "D", 3), ("same number", 0, "G", 11), ("same time", 0, "J", 14)}


def _current(spark, store):
    rows = store.current_records(spark).collect()
    assert len(rows) == len(CURRENT)
    return {(r.url, r.position, r.order_id, r.response_id) for r in rows}


@pytest.mark.parametrize(("seed", "per_file", "files_per_batch"), [(None, 3, 1), (1, 1, 4), (2, 5, 1)])
def test_records_follow_the_best_success_in_any_arrival_order(spark, seed, per_file, files_per_batch):
    log = LOG[:]
    if seed:
        random.Random(seed).shuffle(log)
    landing, root = fresh_dir(spark, "landing"), fresh_dir(spark, "stream")
    for i in range(0, len(log), per_file):
        spark.createDataFrame(log[i : i + per_file], RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i == per_file:
            pages.run_page_stream(spark, landing, root, files_per_batch)
    assert _current(spark, pages.run_page_stream(spark, landing, root, files_per_batch)) == CURRENT
    assert _current(spark, pages.run_page_stream(spark, landing, root, files_per_batch)) == CURRENT


def test_a_stop_between_write_and_commit_loses_and_repeats_nothing(spark, monkeypatch):
    landing, root = fresh_dir(spark, "landing"), fresh_dir(spark, "stream")
    for part in (LOG[:7], LOG[7:]):
        spark.createDataFrame(part, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    with monkeypatch.context() as patch:

        def stop(self, spark, batch_id):
            raise RuntimeError("stopped")

        patch.setattr(pages.PageStore, "commit", stop)
        with pytest.raises(Exception, match="stopped"):
            pages.run_page_stream(spark, landing, root, 1)
    assert pages.PageStore(root).current_records(spark).count() == 0
    store = pages.run_page_stream(spark, landing, root, 1)
    assert _current(spark, store) == CURRENT
    assert spark.read.text(store.lines).count() == 7  # F was landed in the first batch; readers no longer see it


class Server:
    """Made-up server: answers by url, the n-th request getting the n-th answer."""

    def __init__(self, answers):
        self.answers, self.sent = answers, Counter()

    def __call__(self, url, timeout):
        assert timeout == 5.0
        self.sent[url] += 1
        status, body = self.answers[url][self.sent[url] - 1]
        return status, body, None if status else "timeout"


def test_fetch_and_land(spark):
    answers = {
        "two": [(500, "busy"), (200, _page("A", "B"))],
        "none": [(200, "[]")],
        "gone": [(404, "[]"), (200, _page("X"))],
        "down": [(None, None), (503, ""), (None, None), (200, _page("X"))],
        "object": [(200, "{}")],
    }
    urls = spark.createDataFrame([(u,) for u in [*answers, "two"]], "url string")
    out = fresh_dir(spark, "landed")
    landed = ingest.fetch_and_land(spark, urls, out, fetch=Server(answers), backoff=0.0)
    rows = {(r.url, r.position, r.requests, r.status_code, r.landed, r.order_id) for r in landed.pages.collect()}
    assert rows == {
        ("two", 0, 2, 200, True, "A"),
        ("two", 1, 2, 200, True, "B"),
        ("none", None, 1, 200, True, None),
        ("gone", None, 1, 404, False, None),
        ("down", None, 3, None, False, None),
        ("object", None, 1, 200, False, None),
    }
    assert landed.records == 2
    assert {(r.url, r.status_code, r.body) for r in landed.failures.collect()} == {("gone", 404, "[]"), ("down", None, None), ("object", 200, "{}")}
    nothing = ingest.fetch_and_land(spark, urls.where("url = 'gone'"), out, fetch=Server(answers), backoff=0.0)
    assert nothing.records == 0
    assert sorted(json.loads(r.value)["order_id"] for r in spark.read.text(f"{out}/records").collect()) == ["A", "B"]


def _order(order_id, updated, lines, **more):
    return {"order_id": order_id, "updated_at": updated, "created_at": "2026-05-02 23:59:59", "customer_id": "C1", "status": "paid", "items": lines} | more
