"""CSV exports read from a folder. All files are made up for the tests."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from ordermill.functions.csv_text import open_after
from ordermill.operators import uploads
from ordermill.plans.csv_loads import column_places, load_csv_folder, release_quarantined
from ordermill.sources.csv_folder import CsvFolder

HEADER = "order_id,customer_id,amount,status,created_at,updated_at,channel"
T1, T2 = "2026-03-01 10:00:00", "2026-03-02 10:00:00"


def _write(folder, files: dict) -> str:
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


@pytest.fixture()
def small_splits(spark):
    """Has files cut every few hundred bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("line", "from_closed", "from_open"),
    [
        ("a,b,c", False, True),
        ('a,"b', True, False),
        ('a,"b",c', False, False),
        ('a"b,c"', False, False),
        ('"a""b', True, False),
        ('"a"x"b,"', True, True),
        ('""', False, True),
        ('","', False, True),
        ("", False, True),
        ('b",c', False, False),
    ],
)
def test_open_quotes_at_line_end(line, from_closed, from_open):
    assert (open_after(line, False), open_after(line, True)) == (from_closed, from_open)


def _random_file(seed: int) -> str:
    r = random.Random(seed)
    values = ["x", "", "1,250.00", 'say "hi"', "two\nlines", "\n\n", "a\r\nb", "bare\rreturn", 'inch 5"', "long " * 30, '"', "é日", "end\r"]
    lines = [HEADER]
    for _ in range(120):
        fields = [r.choice(values) if r.random() < 0.3 else "plain" for _ in range(r.choice([7] * 12 + [2, 9]))]
        quote = lambda f: '"' + f.replace('"', '""') + '"'
        lines.append(",".join(quote(f) if any(c in f for c in ',\n"') and f != 'inch 5"' or f.endswith("\r") or r.random() < 0.1 else f for f in fields))
        lines += [""] * (r.random() < 0.05)
    end = r.choice(["\n", "\r\n"])
    return "﻿" * (seed % 2) + end.join(lines) + r.choice(["", end, f'{end}O1,"never closed,\n{"text " * 300}'])


def test_records_do_not_depend_on_where_files_are_cut(spark, tmp_path, small_splits):
    texts = {f"day {i}/a+b%20 é{i}.csv": _random_file(i) for i in range(6)}
    source = CsvFolder(spark, _write(tmp_path / "in", texts), str(tmp_path / "work"))
    assert source.splits.count() > 60
    got = source.records(HEADER.split(","), source.headers())
    expected = [row for name, text in texts.items() for row in uploads.split_records(name, text)]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_load_with_hand_worked_rows(spark, tmp_path, small_splits):
    filler = "".join(f"F{i},C9,1.00,paid,{T1},{T1},web\n" for i in range(40))
    folder = _write(
        tmp_path / "in",
        {
            "p/a.csv": f'{HEADER}\nO1,C1,"1,250.00",paid,{T1},{T1},"web, or ""app"""\n{filler}O2,C2,5.00,pending,{T1},{T1},"two\n{"lines " * 200}"\nO3,C3,7.00\n',
            "p/b.csv": f"﻿{HEADER}\r\nO2,C2,6.00,paid,{T1},{T2},web\r\nO4,C4,-1.00,paid,{T1},{T1},web\r\nO5,C5,1.00,paid,{T1},soon,web\r\nO1,C1,9.99,paid,{T1},{T1},app",
            "p/no_channel.csv": "order_id,customer_id,amount,status,created_at,updated_at\nO8,C8,1.00,paid,a,b\n",
            "p/swapped.csv": "order_id,customer_id,status,amount,created_at,updated_at,channel\nO9,C9,paid,1.00,a,b,web\n",
            "p/header_only.csv": HEADER,
            "empty.csv": "",
        },
    )
    load = load_csv_folder(spark, folder)
    orders = {r.order_id: r for r in load.orders.collect() if r.order_id[0] == "O"}
    assert {i: (r.amount, r.channel, r.file_name, r.record_no) for i, r in orders.items()} == {
        "O1": (Decimal("1250.00"), 'web, or "app"', "p/a.csv", 1),
        "O2": (Decimal("6.00"), "web", "p/b.csv", 1),
    }
    rejects = {(r.file_name, r.record_no): (r.reasons, r.raw) for r in load.rejects.collect()}
    assert rejects == {
        ("p/a.csv", 43): (["malformed"], "O3,C3,7.00"),
        ("p/b.csv", 2): (["amount_negative"], None),
        ("p/b.csv", 3): (["bad_cursor"], None),
    }
    assert {r.file_name: r.verdict for r in load.quarantined.collect()} == {"p/no_channel.csv": "missing_columns", "p/swapped.csv": "reordered", "empty.csv": "missing_columns"}
    report = {r.file_name: (r.records, r.loaded, r.set_aside, r.replaced) for r in load.report.collect()}
    assert report == {"p/a.csv": (43, 41, 1, 1), "p/b.csv": (4, 1, 2, 1), "p/header_only.csv": (0, 0, 0, 0)} | dict.fromkeys(["p/no_channel.csv", "p/swapped.csv", "empty.csv"], (0, 0, 0, 0))


def test_a_missing_folder_fails_the_run(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_csv_folder(spark, os.path.join(tmp_path, "nowhere"))


def test_headers_that_tell_their_columns():
    assert column_places(HEADER) == [0, 1, 2, 3, 4, 5, 6, 7]
    assert column_places('status, Order ID ,"AMOUNT",note,customer_id,created at,updated_at') == [1, 4, 2, 0, 5, 6, -1, 7]
    assert column_places(f"{HEADER},Channel") is None
    assert column_places(f"{HEADER},amount") is None
    assert column_places(HEADER.replace("amount", "total")) is None
    assert column_places("") is None


def test_quarantined_files_released_by_column_names(spark, tmp_path, small_splits):
    folder = _write(
        tmp_path / "in",
        {
            "good.csv": f"{HEADER}\nO1,C1,1.00,paid,{T1},{T1},web\nO2,C2,2.00,paid,{T1},{T1},web\n",
            "no_channel.csv": f"order_id,customer_id,amount,status,created_at,updated_at\nO1,C1,9.00,paid,{T1},{T2}\nO2,C2,9.00,paid,{T1},{T1}\nO3,,1.00,paid,{T1},{T1}\nO4,C4\n",
            "renamed.csv": f'Channel,note,Order ID,customer_id,status,amount,created_at,updated_at\napp,"x,\ny",O5,C5,paid,"1,000.00",{T1},{T1}\n,,O6,C6,paid,1.00,{T1},{T1}\n,,O7,C7,paid,1.00,{T1},soon\n',
            "unclear.csv": f"id,{HEADER[9:]}\nO9,C9,1.00,paid,{T1},{T1},web\n",
        },
    )
    once = release_quarantined(spark, load_csv_folder(spark, folder))
    want = {
        "O1": (Decimal("9.00"), None, "no_channel.csv", 1, True),
        "O2": (Decimal("2.00"), "web", "good.csv", 2, False),
        "O5": (Decimal("1000.00"), "app", "renamed.csv", 1, True),
    }
    for release in (once, release_quarantined(spark, once)):
        assert {r.order_id: (r.amount, r.channel, r.file_name, r.record_no, r.released) for r in release.orders.collect()} == want
        assert {r.file_name: r.verdict for r in release.quarantined.collect()} == {"unclear.csv": "missing_columns"}
    assert {(r.file_name, r.record_no): (r.reasons, r.raw) for r in once.rejects.collect()} == {
        ("no_channel.csv", 3): (["missing_value"], None),
        ("no_channel.csv", 4): (["malformed"], "O4,C4"),
        ("renamed.csv", 2): (["missing_value"], None),
        ("renamed.csv", 3): (["bad_cursor"], None),
    }
    assert {r.file_name: (r.records, r.loaded, r.set_aside, r.replaced) for r in once.report.collect()} == {"no_channel.csv": (4, 2, 2, 0), "renamed.csv": (3, 1, 2, 0)}
