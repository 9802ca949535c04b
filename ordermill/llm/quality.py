"""A quality classifier learned without labels.

Several simple labellers look at a text and vote good, bad or nothing. How far each can be trusted
is unknown, so expectation-maximisation estimates it from the votes of all documents: only the
number of documents with each pattern of votes is needed. The resulting probabilities are the
labels on which a linear scorer over hashed features of the text is trained.

Defined results: a null, empty or blank text has quality 0. Equal texts have equal quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm.words import shingle_hashes, text_bytes, text_slices, word_hashes

#: Of each labeller: the measure, and the values at and beyond which it votes good and bad.
LABELLERS = {
    "symbols_per_word": (0.03, 0.2),
    "exclamations_per_word": (0.03, 0.2),
    "capitals_in_a_row_share": (0.1, 0.3),
    "repeated_shingle_share": (0.15, 0.4),
    "commonest_word_share": (0.15, 0.3),
    "doubled_word_share": (0.02, 0.15),
    "words_per_sentence": (40.0, 120.0),
    "punctuation_share": (0.06, 0.15),
}
GOOD, BAD, ABSTAIN = 0, 1, 2
DIMENSIONS = 1 << 12
SHAPE_ORDERS = (2, 3, 4)
#: Kinds of byte: space 0, lower case 1, upper case 2, digit 3, end of sentence 4, other punctuation
#: of prose 5, symbols 6 and up.
SHAPES = np.full(256, 1, np.uint32)
SHAPES[:128] = [6 + i % 10 for i in range(128)]
SHAPES[[0x20, *range(9, 14)]] = 0
SHAPES[97:123], SHAPES[65:91], SHAPES[48:58] = 1, 2, 3
SHAPES[[ord(c) for c in ".?"]] = 4
SHAPES[[ord(c) for c in ",;:'\"-()"]] = 5


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The labellers' measures of each text (a row each), and its number of words."""
    data, words = text_bytes(texts), word_hashes(texts)
    shape, n = SHAPES[data.values], np.diff(words.offsets)
    of = lambda mask: sums(mask, data.offsets)
    some = np.maximum(n, 1)
    exclamations = of(data.values == ord("!"))
    capitals = np.concatenate(([False], (shape[1:] == 2) & (shape[:-1] == 2)))[: len(shape)]
    shingles = shingle_hashes(words, 4)
    distinct = np.array([len(np.unique(x)) for x in shingles])
    commonest = np.array([np.unique(x, return_counts=True)[1].max(initial=1) for x in words])
    doubled = np.concatenate((words.values[1:] == words.values[:-1], [False]))[: len(words.values)]
    doubled[np.maximum(words.offsets[1:][n > 0] - 1, 0)] = False
    return np.stack(
        [
            (of(shape > 5) - exclamations) / some,
            exclamations / some,
            of(capitals) / np.maximum(of((shape == 1) | (shape == 2)), 1),
            1 - distinct / np.maximum(np.diff(shingles.offsets), 1),
            (commonest - 1) / some,
            sums(doubled, words.offsets) / some,
            n / np.maximum(of(shape == 4) + exclamations, 1),
            of(shape > 4) / np.maximum(of(shape > 0), 1),
        ],
        axis=1,
    ), n


def votes(measured: np.ndarray) -> np.ndarray:
    good, bad = np.array(list(LABELLERS.values())).T
    return np.where(measured <= good, GOOD, np.where(measured >= bad, BAD, ABSTAIN))


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text with each pattern of votes is good, by expectation-maximisation
    over the labellers' reliabilities. Labellers vote bad on clear signs only, so it starts from
    votes of which a bad one counts three times."""
    in_favour, against = (patterns == GOOD).sum(axis=1), 3 * (patterns == BAD).sum(axis=1)
    good = (in_favour + 0.5) / (in_favour + against + 1)
    for _ in range(rounds):
        logs = []
        for p in (good, 1 - good):
            weight = p * counts
            seen = np.stack([((patterns == v) * weight[:, None]).sum(axis=0) + 1 for v in (GOOD, BAD, ABSTAIN)])
            chance = seen / seen.sum(axis=0)
            logs.append(np.log(weight.sum() + 1) + np.log(np.take_along_axis(chance, patterns, axis=0)).sum(axis=1))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def features(texts: pa.Array, measured: np.ndarray) -> np.ndarray:
    """Hashed features: the root of each shape n-gram's share of the text, and the measures in steps."""
    data = text_bytes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(data.offsets))
    shape = SHAPES[data.values]
    found = np.zeros(len(texts) * DIMENSIONS)
    codes = shape
    for n in SHAPE_ORDERS:
        codes = codes[: len(shape) - n + 1] * np.uint32(31) + shape[n - 1 :]
        whole = row[: len(codes)] == row[n - 1 :]
        slots = (codes[whole] * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(20)
        found += np.bincount(row[: len(codes)][whole] * DIMENSIONS + slots, minlength=len(found))
    found = np.sqrt(found.reshape(len(texts), DIMENSIONS) / np.maximum(np.diff(data.offsets), 1)[:, None] / len(SHAPE_ORDERS))
    steps = np.minimum(measured / np.array(list(LABELLERS.values())).T[1] * 8, 15).astype(int)
    slots = (steps + 16 * np.arange(steps.shape[1])) * 40503 % DIMENSIONS
    np.add.at(found, (np.arange(len(texts))[:, None], slots), 0.5)
    return found


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.weights + self.bias, -50, 50)))


def train(found: np.ndarray, label: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> QualityModel:
    """Logistic regression on uncertain labels, the two classes with equal weight in all."""
    weights, bias = np.zeros(found.shape[1]), 0.0
    balance = label / max(label.sum(), 1e-9) + (1 - label) / max((1 - label).sum(), 1e-9)
    balance /= balance.sum()
    speed, speed_bias = np.zeros_like(weights), 0.0
    for _ in range(rounds):
        error = (QualityModel(weights, bias).score(found) - label) * balance
        speed = 0.9 * speed - 4 * (found.T @ error + decay * weights)
        speed_bias = 0.9 * speed_bias - 4 * error.sum()
        weights, bias = weights + speed, bias + speed_bias
    return QualityModel(weights, bias)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            for c in range(a, b, 256):
                yield batch.slice(c, min(256, b - c))


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pattern of votes with its number of texts in these batches; blank texts don't vote."""
    found: dict[bytes, int] = {}
    for part in _slices(batches):
        measured, n = measures(part["text"])
        for pattern, count in zip(*np.unique(votes(measured)[n > 0], axis=0, return_counts=True), strict=True):
            key = pattern.astype(np.uint8).tobytes()
            found[key] = found.get(key, 0) + int(count)
    yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["votes", "texts"])


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes and features of each text. Most features of a text are zero; only the others are returned, with their slots."""
    for part in _slices(batches):
        measured, n = measures(part["text"])
        found = features(part["text"], measured)[n > 0].astype(np.float32)
        slots = [np.flatnonzero(x) for x in found]
        columns = [
            [v.astype(np.uint8).tobytes() for v in votes(measured)[n > 0]],
            [s.astype(np.uint16).tobytes() for s in slots],
            [x[s].tobytes() for x, s in zip(found, slots, strict=True)],
        ]
        yield pa.record_batch([pa.array(c, pa.binary()) for c in columns], ["votes", "slots", "features"])


def fit(docs: DataFrame, text_col: str = "text", training_rows: int = 4000) -> QualityModel:
    """Estimates the labellers from all documents, then trains the scorer on about
    ``training_rows`` different texts (twice as many at most), drawn by their hash. A text that many
    documents repeat is one row, so it can't crowd out the others."""
    texts = docs.select(F.col(text_col).alias("text"))
    seen = texts.mapInArrow(_patterns, "votes binary, texts long").groupBy("votes").agg(F.sum("texts").alias("texts")).collect()
    if not seen:
        return QualityModel(np.zeros(DIMENSIONS), 0.0)
    patterns = np.array([list(r.votes) for r in seen])
    good = label_model(patterns, np.array([r.texts for r in seen], float))
    label = {bytes(r.votes): p for r, p in zip(seen, good, strict=True)}
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sample = texts.filter(draw < training_rows / sum(r.texts for r in seen)).dropDuplicates(["text"]).limit(2 * training_rows)
    rows = sample.mapInArrow(_training_rows, "votes binary, slots binary, features binary").collect()
    if not rows:
        return QualityModel(np.zeros(DIMENSIONS), 0.0)
    found = np.zeros((len(rows), DIMENSIONS))
    for row, r in zip(found, rows, strict=True):
        row[np.frombuffer(r.slots, np.uint16)] = np.frombuffer(r.features, np.float32)
    return train(found, np.array([label[bytes(r.votes)] for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) added; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "quality"]
    kept = docs.select(F.struct(*columns).alias("row"), F.col(text_col).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            measured, n = measures(part["text"])
            quality = np.where(n > 0, shared.value.score(features(part["text"], measured)), 0.0)
            yield pa.record_batch([part["row"], pa.array(quality, pa.float64())], ["row", "quality"])

    return kept.mapInArrow(scored, T.StructType([kept.schema["row"], T.StructField("quality", T.DoubleType())])).select("row.*", "quality")
