import hashlib

import numpy as np
import pytest
from ordermill.llm import fingerprints as fp
from tests.llm.texts import frame, words


def exact(a: str, b: str) -> float:
    sets = []
    for text in (a, b):
        w = text.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0


def test_estimates_and_merging():
    a, b, c = words(1, 3000), words(2, 1500), words(3, 40)
    one, both, short = fp.fingerprint_arrays([a, a + " " + b, c])
    assert fp.resemblance(one, both) == pytest.approx(exact(a, a + " " + b), abs=0.12)
    assert fp.containment(one, both) == pytest.approx(1, abs=0.15)
    assert fp.distinct_shingles(one) == pytest.approx(2996, rel=0.2) and fp.distinct_shingles(short) == 36
    merged = fp.merge([one, fp.fingerprint_arrays([b])[0]])
    assert len(np.intersect1d(merged, both)) > 250
    assert np.array_equal(fp.from_text(fp.to_text(one)), one)


@pytest.mark.parametrize("partitions", ["1", "6"])
def test_neighbours_match_a_plain_loop(spark, partitions):
    texts = [words(i // 3, 30 + i) for i in range(40)] + [None, "", "one", "é " * 100, words(5, 50_000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.doc_id: r for r in fp.compare_with_edits(frame(spark, texts)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        changed = text[: len(text) - cut] + following[:cut]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert got[i].near_edited == pytest.approx(exact(text, changed), abs=1e-9 if len(text) < 2000 else 0.15)
        assert got[i].near_next == pytest.approx(exact(text, following), abs=1e-9 if len(text + following) < 2000 else 0.15)


def test_single_repeated_and_missing_ids(spark):
    one = fp.compare_with_edits(frame(spark, ["a b c d e f g h i"])).first()
    assert one.near_next == 1
    docs = frame(spark, ["a b c", "d e f", "g h i"])
    odd = docs.union(docs).union(docs.selectExpr("CAST(null AS long)", "text", "lang", "source", "n_chars", "n_lines"))
    assert fp.compare_with_edits(odd).count() == 9
    assert fp.compare_with_edits(docs.limit(0)).count() == 0
