"""Language identification with string kernels.

Two texts are alike by the n-grams that both contain: the kernel is the number of shared n-grams
(one to four bytes, hashed) over the geometric mean of their numbers. Kernel ridge regression,
one language against the rest, is fitted on a bounded sample through Nyström landmarks. Scoring a
batch is two matrix products: with the landmarks, then with the coefficients.

Defined results: a text that is null or has no letter is ``und`` with score 0, as is every text if
there was nothing to learn from. Repeated rows and ties get equal results; of equal scores the
first language in alphabetical order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm.words import text_bytes, text_slices

DIMENSIONS = 1 << 14
ORDERS = (1, 2, 3, 4)
UNKNOWN = "und"
#: Letters lower-cased, bytes of non-ASCII letters as they are, all else as a space.
FOLD = np.full(256, 32, np.uint8)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)


def presence(texts: pa.Array) -> np.ndarray:
    """For each text a row of 0 and 1: the hashed n-grams that it contains."""
    data = text_bytes(texts)
    folded = FOLD[data.values].astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(data.offsets))
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    codes = np.zeros(len(folded), np.uint32)
    for n in ORDERS:
        codes = codes[: len(folded) - n + 1] | (folded[n - 1 :] << np.uint32(8 * (n - 1)))
        whole = row[: len(codes)] == row[n - 1 :]
        slots = ((codes * np.uint32(2654435761)) ^ np.uint32(n * 0x1F35)) >> np.uint32(18)
        found[row[: len(codes)][whole], slots[whole]] = 1
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, found: np.ndarray) -> np.ndarray:
        scale = lambda x: np.sqrt(np.maximum(x.sum(axis=1), 1))
        return (found @ self.landmarks.T.astype(np.float32)) / scale(found)[:, None] / scale(self.landmarks.astype(np.float32))

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        known = [bool(self.languages and t and any(map(str.isalpha, t))) for t in texts.to_pylist()]
        if not any(known):
            return [UNKNOWN] * len(known), [0.0] * len(known)
        scores = np.clip((self.kernel(presence(texts)) @ self.weights + 1) / 2, 0, 1)
        best = scores.argmax(axis=1)
        return (
            [self.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)],
            [float(s[i]) if k else 0.0 for s, i, k in zip(scores, best, known, strict=True)],
        )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            part = batch.slice(a, b - a)
            rows = [np.packbits(x > 0).tobytes() for x in presence(part["text"])]
            yield pa.record_batch([part["lang"], pa.array(rows, pa.binary())], ["lang", "found"])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400, landmarks: int = 192, ridge: float = 1e-4) -> LanguageModel:
    """Learns from about ``per_language`` different texts of each language, drawn by their hash, and
    at most twice as many in all; what reaches the driver is a fixed number of bits for each."""
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.uint8), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sample = texts.filter(draw < share[F.col("lang")]).dropDuplicates(["lang", "text"]).limit(2 * per_language * len(counts))
    rows = sorted((r.lang, bytes(r.found)) for r in sample.mapInArrow(_packed, "lang string, found binary").collect())
    languages = sorted({lang for lang, _ in rows})
    found = np.unpackbits(np.frombuffer(b"".join(f for _, f in rows), np.uint8)).reshape(len(rows), DIMENSIONS)
    chosen = np.unique(np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)) if rows else []
    model = LanguageModel(languages, found[chosen], np.zeros((len(chosen), len(languages))))
    across, within = model.kernel(found.astype(np.float32)).astype(float), model.kernel(found[chosen].astype(np.float32)).astype(float)
    target = np.array([[1.0 if lang == x else -1.0 for x in languages] for lang, _ in rows]).reshape(len(rows), len(languages))
    model.weights = np.linalg.lstsq(across.T @ across + ridge * len(rows) * (within + 1e-6 * np.eye(len(chosen))), across.T @ target, rcond=None)[0]
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """``keep`` (all columns by default), then ``lang_pred`` and ``score`` for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(F.struct(*(keep or [F.col(f"`{c}`") for c in docs.columns])).alias("row"), F.col(text_col).alias("text"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                for c in range(a, b, 128):
                    part = batch.slice(c, min(128, b - c))
                    langs, scores = shared.value.predict(part["text"])
                    yield pa.record_batch([part["row"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    schema = T.StructType([kept.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(predicted, schema).select("row.*", "lang_pred", "score")
