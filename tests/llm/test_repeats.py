import random
from collections import Counter

import pytest
from ordermill.llm import repeats
from ordermill.llm.suffixes import suffix_order
from tests.llm.texts import frame, words


def test_suffix_order():
    r = random.Random(2)
    for _ in range(500):
        text = bytes(r.choice(b"ab\xffa") for _ in range(r.randint(0, 50)))
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def expected(texts: list, length: int) -> dict:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = {}
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] > (gone[i - 1] if i else 0) for i in range(len(d)))
        out[n] = (len(d), sum(gone), spans, bytes(x for x, g in zip(d, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("most_runs", [64, 3])
def test_matches_brute_force(spark, monkeypatch, most_runs):
    monkeypatch.setattr(repeats, "MOST_RUNS", most_runs)
    passage, long = words(900, 40), words(901, 300)
    texts = [None, "", "é" * 300, "a" * 500, words(1, 3) * 60]
    for i in range(30):
        texts.append(f"{words(i, 50)} {passage[i % 5 :]} {words(i + 50, 20)} {long[i * 40 : i * 40 + 350]} {words(i + 99, 40)}")
    texts += [texts[8], texts[9][:400], texts[10] + texts[10], words(77, 150)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeated_strings(frame(spark, texts)).collect()}
    assert got == expected(texts, 200)


def test_runs_are_cut_to_what_another_has():
    # Around "anchor" the first two have 12 bytes in common, the third only 7 with either.
    runs = [b"xx--anchor++++yy", b"z--anchor++++", b"q-anchor#"]
    assert repeats.longest_common_starts([b"abcd", b"b", b"abd", b""]) == [2, 0, 2, 0]
    found = repeats.windows_in_common(runs, [4, 3, 2], 8)
    assert [m.tolist() for m in found] == [[i in (2, 3, 4, 5, 6) for i in range(9)], [i in (1, 2, 3, 4, 5) for i in range(6)], [False, False]]


def test_columns_with_a_dot_or_a_space(spark):
    docs = frame(spark, [words(1, 100)] * 2).selectExpr("*", "1 AS `a.b`", "2 AS `c d`")
    got = repeats.remove_repeated_strings(docs)
    assert {"a.b", "c d"} <= set(got.columns)
    assert {r["a.b"] for r in got.collect()} == {1}


def test_repeated_rows_and_empty_table(spark):
    docs = frame(spark, [words(1, 100), words(2, 100)])
    assert {r.n_removed for r in repeats.remove_repeated_strings(docs).collect()} == {0}
    assert all(r.n_removed == r.n_bytes for r in repeats.remove_repeated_strings(docs.union(docs)).collect())
    assert repeats.remove_repeated_strings(docs.limit(0)).count() == 0
