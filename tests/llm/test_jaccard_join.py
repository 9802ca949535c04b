import random

import numpy as np
import pytest
from ordermill.llm import components, jaccard_join
from tests.llm.texts import frame, words


def expected(texts: list, size: int, percent: int) -> dict:
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    lowest = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                low = min(lowest[i], lowest[j])
                if a and b and (lowest[i], lowest[j]) != (low, low) and 100 * len(a & b) >= percent * len(a | b):
                    lowest[i] = lowest[j] = low
                    changed = True
    return {i: (len(s), low) for i, (s, low) in enumerate(zip(sets, lowest, strict=True))}


def edited(text: str, share: float, seed: int) -> str:
    """The text with some words replaced, made up for the tests."""
    r = random.Random(seed)
    return " ".join(f"new{r.random()}" if r.random() < share else w for w in text.split())


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, size, percent):
    texts = [None, "", " ", "one", "one", "One  two", "x y z w v"]
    for i, n in enumerate([8, 14, 25, 60, 130, 400, 900]):
        base = words(i, n)
        texts += [base, base.upper(), *[edited(base, share, j) for j, share in enumerate([0.005, 0.01, 0.02, 0.03, 0.04, 0.06] * 2)]]
    passage = words(99, 60)
    texts += [f"{words(200 + i, 70)} {passage}" for i in range(25)]
    got = jaccard_join.near_duplicate_groups(frame(spark, texts), words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(texts, size, percent)


@pytest.mark.parametrize("block", [3, 2000])
def test_links_between_copies_that_are_not_alike_their_hub(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "HUB_BLOCK", block)
    r = random.Random(11)
    texts = []
    for family in range(4):
        base = words(family, [40, 70, 150, 420][family]).split()
        places = r.sample(range(len(base)), 9)
        for _ in range(45):
            copy = base[:]
            for place in r.sample(places, r.randint(0, 6)):
                copy[place] = f"edit{place}"
            texts.append(" ".join(copy[r.choice([0, 0, 0, 3, 9]) :]))
    got = jaccard_join.near_duplicate_groups(frame(spark, texts), words=4, percent=85).collect()
    want = expected(texts, 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len({low for _, low in want.values()}) > 20


def test_similar_sets_always_share_a_signature():
    r = np.random.default_rng(5)
    for size in [7, 9, 12, 20, 33, 64, 100, 170, 256, 700, 3000]:
        for _ in range(40):
            a = r.integers(0, 2**64, size, np.uint64)
            lost = r.integers(0, int(size * 0.15) + 1)
            added = max(0, int((size - lost) / 0.85 - size))
            b = np.unique(np.concatenate((a[lost:], r.integers(0, 2**64, added, np.uint64))))
            assert len(np.intersect1d(a, b)) >= 0.85 * len(np.union1d(a, b))
            if lost + added:
                found, of = jaccard_join.signatures([np.unique(a), b], 85)
                common = np.intersect1d(found[of == 0], found[of == 1])
                assert (1 + (common & np.uint64(1))).sum() >= 2


def test_components_of_a_long_path_and_repeated_rows(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    docs = frame(spark, [words(1, 30)] * 3)
    assert [r.component_id for r in jaccard_join.near_duplicate_groups(docs.union(docs)).collect()] == [0] * 6
    assert jaccard_join.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_large_sets_at_the_threshold_share_enough_signatures(percent):
    bands = jaccard_join.size_bands(percent, 30_000)
    large = bands[bands[:, 2] == 1, 0]
    assert max(jaccard_join.missed_odds(percent, int(n)) for n in [*large, *(large[1:] - 1)]) < 1e-9
    r = np.random.Generator(np.random.PCG64(5))
    for size in r.integers(large[0], 12_000, 60):
        only = int(size) * (100 - percent) // (100 + percent)
        elements = r.integers(0, 2**63, size + only, dtype=np.uint64)
        found, of = jaccard_join.signatures([np.sort(elements[:size]), np.sort(elements[only:])], percent)
        assert len(np.intersect1d(found[of == 0], found[of == 1])) >= 4


def test_sketches_never_differ_in_more_bits_than_their_sets_in_elements():
    r = np.random.default_rng(3)
    for size in [1, 5, 60, 300, 4000]:
        for changed in [0, 1, size // 5, size]:
            a = r.integers(0, 2**64, size, np.uint64)
            b = np.concatenate((a[changed:], r.integers(0, 2**64, changed, np.uint64)))
            bits = sum(int(x).bit_count() for x in (jaccard_join.sketch(a) ^ jaccard_join.sketch(b)).view(np.uint64))
            assert bits <= len(np.setxor1d(a, b))
            assert changed != size // 5 or changed == 0 or size > 300 or bits > changed
