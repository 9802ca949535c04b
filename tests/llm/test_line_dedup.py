import re
from collections import defaultdict

import pytest
from ordermill.llm import line_dedup
from tests.llm.texts import frame, words

STRIP = re.compile(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    holders = defaultdict(set)
    key = lambda line: STRIP.sub("", line).translate(LOWER)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(k := key(line)) >= 20 and len(holders[k]) >= 3 and i != max(holders[k])
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not gone(i, x)]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_matches_brute_force(spark, partitions):
    menu, notice = "Home | About us | Contact us", "all rights reserved, éééé 2020"
    texts = [None, "", "\n\n", "short\nshort"]
    for i in range(60):
        lines = [words(i, 6), menu if i % 2 else f"  {menu.upper()}\t", words(i % 20, 5), "tiny"]
        texts.append("\n".join(lines + [notice] * (i % 3)))
    texts += ["x" * 300_000 + "\n" + menu, menu + "\r\n" + menu]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = line_dedup.drop_repeated_lines(frame(spark, texts)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == expected(list(enumerate(texts)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "a line of more than twenty letters"
    docs = frame(spark, [line] * 3 + ["other"])
    doubled = docs.union(docs).union(docs.selectExpr("CAST(null AS long)", "text", "lang", "source", "n_chars", "n_lines"))
    got = line_dedup.drop_repeated_lines(doubled).collect()
    assert len(got) == 12
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_dropped) for r in got if r.n_dropped) == [(-1, 1)] * 3 + [(0, 1)] * 2 + [(1, 1)] * 2
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
