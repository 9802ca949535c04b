"""SentencePiece encoding that keeps, for every piece, its span of bytes in the original text.

The normaliser replaces the longest matching prefix through the model's compiled character map
and records which source byte each normalised byte came from. The sentencepiece library cuts the
text into pieces; their lengths add up along the normalised text and project to source spans.

Defined results: a null text is encoded as an empty one, which has no pieces.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from ordermill.llm.words import text_slices

SPACE = "▁".encode()
DIGEST = "n_tokens long, ids_sha256 string, decoded_sha256 string, n_source_bytes long"


@dataclass
class CharacterMap:
    """A compiled map from byte strings to replacements: a double-array trie, then the replacements."""

    units: np.ndarray
    replacements: bytes

    @staticmethod
    def parse(blob: bytes) -> CharacterMap | None:
        if not blob:
            return None
        size = int.from_bytes(blob[:4], "little")
        return CharacterMap(np.frombuffer(blob[4 : 4 + size], "<u4"), blob[4 + size :])

    def longest_prefix(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that ``data`` has at ``start``."""
        units, found = self.units, None
        unit = int(units[0])
        node = (unit >> 10) << ((unit & 512) >> 6)
        for i in range(start, len(data)):
            node ^= data[i]
            if node >= len(units):
                break
            unit = int(units[node])
            if unit & 0x800000FF != data[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                at = int(units[node]) & 0x7FFFFFFF
                found = i + 1 - start, self.replacements[at : self.replacements.index(b"\0", at)]
        return found


@dataclass
class Normaliser:
    characters: CharacterMap | None
    dummy_prefix: bool
    trim_spaces: bool

    def mapped(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The text after the character map, and the source byte at which each of its bytes begins."""
        if self.characters is None:
            return data, np.arange(len(data) + 1)
        out, origin, i = bytearray(), [], 0
        while i < len(data):
            found = self.characters.longest_prefix(data, i)
            if found is None:
                n = 1 + (data[i] >= 0xC0) + (data[i] >= 0xE0) + (data[i] >= 0xF0)
                found = n, data[i : i + n]
            out += found[1]
            origin += [i] * len(found[1])
            i += found[0]
        return bytes(out), np.array([*origin, len(data)], np.int64)

    def align(self, text: str) -> np.ndarray:
        """For each byte of the normalised text and its end, the source byte it came from."""
        mapped, origin = self.mapped(text.encode())
        values = np.frombuffer(mapped, np.uint8)
        space = values == 32
        width = np.where(space, len(SPACE), 1)
        if self.trim_spaces and len(values):
            first = space & np.concatenate(([True], space[:-1]))
            width[first] = 0
            width[len(mapped.rstrip(b" ")) :] = 0
        aligned = np.repeat(origin[:-1], width)
        if self.dummy_prefix and len(aligned):
            aligned = np.concatenate((np.full(len(SPACE), aligned[0]), aligned))
        end = origin[len(mapped.rstrip(b" "))] if self.trim_spaces else origin[-1]
        return np.concatenate((aligned, [end]))


class PieceEncoder:
    """A tokenizer model with its normaliser and the length of every piece."""

    def __init__(self, model_file: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.processor.serialized_model_proto())
        spec = model.normalizer_spec
        self.normaliser = Normaliser(CharacterMap.parse(spec.precompiled_charsmap), spec.add_dummy_prefix, spec.remove_extra_whitespaces)
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.Type.BYTE
        self.widths = np.array([1 if p.type == byte else len(p.piece.encode()) for p in model.pieces])
        self.decimals = [str(i) for i in range(len(model.pieces))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First source byte of each piece, and the byte after its last."""
        cuts = self.normaliser.align(text)[np.concatenate(([0], np.cumsum(self.widths[ids])))] if ids else np.zeros(1, np.int64)
        return cuts[:-1], cuts[1:]


@functools.lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder for each model and Python worker."""
    return PieceEncoder(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encoded(batches: Iterator[pa.RecordBatch], model_file: str, decode: bool) -> Iterator[pa.RecordBatch]:
    own = encoder(model_file)
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            part = batch.slice(a, b - a)
            texts = [x or "" for x in part["text"].to_pylist()]
            ids = own.encode(texts)
            ends = [own.spans(t, x)[1].astype(np.int32) for t, x in zip(texts, ids, strict=True)]
            cuts = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in ids]))), pa.int32())
            flat = pa.array(itertools.chain.from_iterable(ids), pa.int32()), pa.array(np.concatenate(ends))
            found = pa.record_batch([part["doc_id"], *(pa.ListArray.from_arrays(cuts, x) for x in flat)], ["doc_id", "ids", "ends"])
            yield found.append_column("decoded", pa.array(own.processor.decode(ids, num_threads=1), pa.string())) if decode else found


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """``doc_id``, the piece ids, and the byte of the UTF-8 text at which each piece ends. A piece
    begins where the one before it ends; the first begins at 0. With ``decode`` also ``decoded``, the text that
    the ids stand for: the normalised one, whose spaces and some characters may differ from the source."""
    return docs.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text").mapInArrow(
        lambda batches: _encoded(batches, model_file, decode), f"doc_id {dict(docs.dtypes)[id_col]}, ids array<int>, ends array<int>" + ", decoded string" * decode
    )


def _digests(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    own = encoder(model_file)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            part = batch.slice(a, b - a)
            texts = [x or "" for x in part["text"].to_pylist()]
            ids = own.encode(texts)
            covered = [int((ends - starts).sum()) for starts, ends in map(own.spans, texts, ids)]
            columns = [
                part["doc_id"],
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([digest(",".join([own.decimals[i] for i in x])) for x in ids], pa.string()),
                pa.array([digest(x) for x in own.processor.decode(ids, num_threads=1)], pa.string()),
                pa.array(covered, pa.int64()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_source_bytes"])


def encoding_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of pieces, SHA-256 of the ids joined by commas and of the text decoded
    from them, and the source bytes that the pieces' spans cover."""
    return docs.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text").mapInArrow(
        lambda batches: _digests(batches, model_file), f"doc_id {dict(docs.dtypes)[id_col]}, {DIGEST}"
    )
