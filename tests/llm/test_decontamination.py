import random

from ordermill.llm.decontamination import benchmark_leaks, drop_leaking_documents
from tests.llm.texts import frame, words


def changed(text: str, every: int) -> str:
    return " ".join(f"changed{i}" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_finds_exact_and_changed_passages_only(spark):
    items = [words(1000 + i, n) for i, n in enumerate([13, 16, 30, 60, 200, 5])]
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, ""), (0, items[0])], "item_id long, text string")
    hidden = [items[0], items[1].upper().replace(" ", ", "), changed(items[2], 6), changed(items[3], 5), items[4], " ".join(items[4].split()[50:70])]
    texts = [None, "", *(f"{words(i, 80)} {x} {words(50 + i, 80)}" for i, x in enumerate(hidden))]
    texts += [words(i + 70, 300) for i in range(20)] + [" ".join(items[3].split()[:9]), items[5], words(7, 40_000) + " " + items[1]]
    random.Random(1).shuffle(texts[8:])
    docs = frame(spark, texts)
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs.union(docs), benchmark).collect()}
    expected = {(2, 0), (3, 1), (4, 2), (5, 3), (6, 4), (7, 4)} | {(len(texts) - 1, 1)}
    assert found == expected
    kept = {r.doc_id for r in drop_leaking_documents(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in expected}
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_long_passages_and_rows_that_share_an_id(spark):
    long = words(1, 6000)
    benchmark = spark.createDataFrame([(1, long), (1, words(2, 30)), (None, words(3, 30))], "item_id long, text string")
    texts = [f"start {long} end", f"{words(5, 50)} {words(2, 30)}", f"{words(3, 30)} {words(6, 50)}", words(7, 90)]
    docs = spark.createDataFrame([(i, t, "x") for i in (None, 4) for t in texts], "doc_id long, text string, leaking_doc string")
    found = benchmark_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.overlap_words) for r in found} == {(i, item, n) for i in (None, 4) for item, n in ((1, 6000), (None, 30))}
    kept = drop_leaking_documents(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, texts[3]), (4, texts[3])]
