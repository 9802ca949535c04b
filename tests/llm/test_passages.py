import numpy as np
from ordermill.llm import passages
from tests.llm.texts import frame, words


def changed(text: str, every: int) -> str:
    return " ".join(f"changed{i}" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_compact_windows_match_their_definition():
    hashes = np.random.default_rng(4).permutation(400).astype(np.uint64)
    shortest = 23
    wide = {}
    for c in range(400):
        a, b = c, c
        while a > 0 and hashes[a - 1] > hashes[c]:
            a -= 1
        while b < 399 and hashes[b + 1] > hashes[c]:
            b += 1
        if b - a + 1 >= shortest:
            wide[c] = a, c, b
    assert sorted(passages.compact_windows(np.array(sorted(wide)), hashes, 0, 400)) == sorted(wide.values())


def test_finds_repeated_passages_only(spark):
    quote, edited, short = words(1, 70), words(2, 120), words(3, 30)
    texts = [None, "", "one"]
    texts += [f"{words(10 + i, 90)} {quote} {words(40 + i, 90)}" for i in range(15)]
    texts += [f"{words(70 + i, 60)} {changed(edited, 60 + i)} {words(90 + i, 60)}" for i in range(5)]
    texts += [f"{words(110 + i, 100)} {short}" for i in range(5)] + [words(130 + i, 400) for i in range(10)]
    texts += [words(150, 20_000) + " " + quote, quote, texts[30]]
    docs = frame(spark, texts)
    rows = passages.repeated_passages(docs.union(docs)).collect()
    found = {r.doc_id for r in rows} | {r.other_id for r in rows}
    assert found == {*range(3, 23), 30, 38, 39, 40}
    for r in rows:
        if r.doc_id in range(3, 18) and r.other_id in range(3, 18):
            assert abs(r.first_word - 90) < 20 and 70 <= r.n_words < 90 and r.similarity >= 0.8
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def reported(spark, texts: list[str]) -> dict[int, list]:
    """The word ranges that each document has in the results."""
    found = {i: [] for i in range(len(texts))}
    for r in passages.repeated_passages(frame(spark, texts)).collect():
        found[r.doc_id].append((r.first_word, r.first_word + r.n_words))
        found[r.other_id].append((r.other_first_word, r.other_first_word + r.other_n_words))
    return found


def test_close_passages_and_edited_copies_are_found(spark):
    one, two, copied = words(200, 60), words(201, 55), words(202, 400)
    texts = [f"{words(210 + i, 80)} {one} {words(220 + i, 20)} {two} {words(230 + i, 80)}" for i in range(2)]
    texts += [copied, changed(copied, 33)]
    found = reported(spark, texts)
    for i in range(2):
        assert {(80, 140), (160, 215)} <= set(found[i])
    for i in (2, 3):
        assert {w for a, b in found[i] for w in range(a, b)} >= set(range(5, 390))


def test_family_of_edited_passages_is_found_whole(spark):
    """Each copy is like the original, in the middle of all ids, but not like the other copies."""
    original = words(300, 60).split()
    family = [[*original[: 10 + 2 * i], f"edit{i}", *original[11 + 2 * i :]] for i in range(20)]
    family.insert(10, original)
    texts = [f"{words(310 + i, 70)} {' '.join(p)} {words(340 + i, 70)}" for i, p in enumerate(family)]
    assert all(reported(spark, texts).values())


def test_passages_at_the_threshold_are_hardly_ever_missed():
    assert passages.missed_odds(80) < 1e-5


def test_documents_linked_by_way_of_others_have_one_class(spark):
    """Each text shares 54 words with the next one, and fewer than fifty with all others."""
    long = words(400, 140).split()
    texts = [" ".join(long[6 * i : 6 * i + 60]) for i in range(12)] + [words(401, 70)] * 2 + [words(402, 70)]
    classes = {}
    for r in passages.repeated_passages(frame(spark, texts)).collect():
        for i in (r.doc_id, r.other_id):
            classes.setdefault(i, set()).add(r.class_id)
    assert classes == {**{i: {0} for i in range(12)}, 12: {12}, 13: {12}}


def test_shared_stretches_start_and_end_with_shared_shingles_of_one_row():
    shared = np.ones(200, bool)
    shared[[0, 1, 60, 61, 62, 99, 100, 101]] = False
    first, last = passages.shared_stretches(shared, np.array([0, 100, 140, 200]), 46, 80)
    assert list(zip(first.tolist(), last.tolist(), strict=True)) == [(2, 99), (140, 200)]


def test_alike_passages_have_a_long_equal_run():
    assert passages.equal_run(46, 80) == 21


def test_stretches_with_too_many_breaks_are_left_out():
    """A break costs shingles in both texts, so runs of twenty can't make a passage; runs of forty can."""
    for run, kept in ((20, []), (40, [(0, 175)])):
        shared = np.tile(np.arange(run + 5) < run, 4)[: 4 * run + 15]
        first, last = passages.possible_stretches(~shared, np.array([0, len(shared)]), 46, 80)
        assert list(zip(first.tolist(), last.tolist(), strict=True)) == kept


def test_a_quarter_of_the_shingles_tells_which_stretches_to_keep():
    values = np.random.default_rng(7).integers(0, 2**63, 4000).astype(np.uint64)
    counted = passages._counted(values)
    assert counted.mean() < 0.3
    alone = np.ones(4000, bool)
    alone[1000:1100] = False
    first, last = passages.possible_stretches(counted & alone, np.array([0, 4000]), 46, 80)
    assert len(first) == 1 and 900 < first[0] <= 1000 and 1100 <= last[0] < 1200


def test_a_difference_with_a_shingle_from_elsewhere_counts_once():
    """Three differences of nine shingles each, with one in the middle that some other text has."""
    shared = np.ones(180, bool)
    for a in (40, 90, 140):
        shared[a : a + 9] = False
        shared[a + 4] = True
    first, last = passages.possible_stretches(~shared, np.array([0, 180]), 46, 78)
    assert list(zip(first.tolist(), last.tolist(), strict=True)) == [(0, 180)]
