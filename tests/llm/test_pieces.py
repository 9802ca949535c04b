import hashlib

import pytest
import sentencepiece
from ordermill.llm import pieces
from sentencepiece import sentencepiece_model_pb2
from tests.llm.texts import frame

TEXTS = [None, "", " ", "a", "  two  spaces ", "Ünïcode ▁ <s> </s> 日本語 🙂\x00\n\ttab", "word " * 30_000, " x"]


def test_same_ids_and_texts_as_the_library(spark):
    model = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = {r.doc_id: r for r in pieces.encoding_digests(frame(spark, TEXTS), model).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
        assert got[i].n_source_bytes == len((text or "").encode())


def test_decodes_like_the_library(spark):
    model = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = frame(spark, TEXTS)
    rows = pieces.encode_documents(docs.union(docs), model, decode=True).collect()
    assert len(rows) == 2 * len(TEXTS)
    assert all(r.decoded == library.decode(library.encode(TEXTS[r.doc_id] or "")) for r in rows)
    assert pieces.encode_documents(docs.limit(0), model, decode=True).count() == 0


def test_spans_cut_the_text_at_pieces(spark):
    rows = pieces.encode_documents(frame(spark, TEXTS[:-2]), pieces.default_model()).collect()
    own = pieces.encoder(pieces.default_model())
    for r in rows:
        data = (TEXTS[r.doc_id] or "").encode()
        starts = [0, *r.ends][: len(r.ends)]
        assert b"".join(data[a:b] for a, b in zip(starts, r.ends, strict=True)) == data
        for i, a, b in zip(r.ids, starts, r.ends, strict=True):
            piece = own.processor.id_to_piece(i)
            assert piece.startswith("<0x") or data[a:b].decode().replace(" ", "▁") == piece or (a == 0 and "▁" + data[a:b].decode().replace(" ", "▁") == piece)


@pytest.mark.parametrize("text", ["ﬁne ①２ Å  ｶﾞ ", "  lead", "plain", "é ­½"])
def test_character_map_normalises_like_the_library(text):
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    spec = sentencepiece_model_pb2.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec
    own = pieces.Normaliser(pieces.CharacterMap.parse(spec.precompiled_charsmap), True, True)
    normalised = rules.normalize(text)
    assert len(own.align(text)) == len(normalised.encode()) + 1
