import math
import re
from collections import Counter

import pytest
from ordermill.llm import ranking
from tests.llm.texts import frame, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def expected(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_documents, n_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for q, text in queries:
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n_documents // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c
            )
            scores += [(-score, i)] * (score > 0)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up_texts():
    texts = [None, "", "... !!", "Éa été À-la carte", "ÉA x9"] + [f"common {words(i % 70, 5 + i % 40)} Common-word {'x9 ' * (i % 4)}" for i in range(300)]
    return texts + ["common " * 50_000 + words(3, 9), "only common"]


@pytest.mark.parametrize(("postings", "partitions"), [(4_000_000, 3), (50, 1), (500, 9)])
def test_matches_brute_force(spark, monkeypatch, postings, partitions):
    monkeypatch.setattr(ranking, "POSTINGS_AT_ONCE", postings)
    texts = made_up_texts()
    asked = [(i, f"{words(i, 6)} {words(i + 1, 3)} common common word") for i in range(12)] + [(12, "common"), (13, "été x9 É"), (14, None), (15, "?"), (16, "nowhere")]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    got = ranking.rank_documents(frame(spark, texts).repartition(partitions), queries, k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(list(enumerate(texts)), asked, 7)


def test_queries_in_several_blocks(spark):
    asked = [(i, words(i, 8)) for i in range(30)]
    texts = made_up_texts()
    got = ranking.rank_documents(frame(spark, texts), spark.createDataFrame(asked, "item_id long, text string"), block_bytes=500)
    assert sorted(map(tuple, got.collect())) == expected(list(enumerate(texts)), asked, 10)


def test_accumulators_stop_before_common_terms():
    import numpy as np

    every = np.arange(1000)
    rare = (np.array([3, 5]), np.array([900, 800]), 900)
    common = (every, np.full(1000, 10), 10)
    made, exact = ranking._answer([rare, common], 1000, 2, 0)
    assert made.tolist() == [3, 5]
    assert exact.tolist() == [910, 810]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = frame(spark, ["red apple", "green pear"])
    queries = spark.createDataFrame([(1, "apple"), (1, "apple"), (None, "pear")], "item_id long, text string")
    without_id = docs.selectExpr("CAST(null AS long) AS doc_id", "text", "lang", "source", "n_chars", "n_lines")
    got = ranking.rank_documents(docs.union(docs).union(without_id), queries).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in got if r.item_id] == [(1, 1, None), (1, 2, 0), (1, 3, 0)]
    assert len(got) == 6
    assert ranking.rank_documents(docs.limit(0), queries).count() == 0
    assert ranking.rank_documents(docs, queries.limit(0)).count() == 0
