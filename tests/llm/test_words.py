import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from ordermill.llm import words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbBé \n\t ", max_size=40)), max_size=8)


@given(TEXTS)
def test_equal_words_have_equal_hashes(texts):
    hashes = words.word_hashes(pa.array(texts, pa.string()))
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("A", "a").replace("B", "b")) for t in texts]
    assert [len(x) for x in hashes] == [len(x) for x in split]
    pairs = {(w, int(h)) for ws, hs in zip(split, hashes, strict=True) for w, h in zip(ws, hs, strict=True)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


@given(TEXTS)
def test_equal_shingles_have_equal_hashes(texts):
    sets = words.shingle_sets(pa.array(texts, pa.string()), 3)
    for text, found in zip(texts, sets, strict=True):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        assert len(found) == len({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
