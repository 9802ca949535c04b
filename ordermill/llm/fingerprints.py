"""Document fingerprints: the k smallest hashes of a text's five-word shingles.

Fingerprints of parts merge into that of the whole. Two of them estimate how alike two texts are,
how much of one the other contains, and one estimates the number of distinct shingles. With at
most k shingles all of this is exact.

Defined results: a null text is an empty one; two texts without words are alike (1), a text with
words and one without are not (0). Rows that share an id follow one another in the order of a
hash of their texts. A null id comes last.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.words import shingle_sets

K = 256
SHINGLE_WORDS = 5
NO_ID = -(2**63)
NEIGHBOURS = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_shingles double"
)


def fingerprint_arrays(texts: list[str | None], k: int = K) -> list[np.ndarray]:
    return [x[:k] for x in shingle_sets(pa.array(texts, pa.string()), SHINGLE_WORDS)]


def merge(parts: list[np.ndarray], k: int = K) -> np.ndarray:
    """The fingerprint of several parts together."""
    return np.unique(np.concatenate(parts))[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Shared shingles over all shingles of both texts, estimated from the smallest k of both."""
    smallest = merge([a, b], k)
    if not len(smallest):
        return 1.0
    return float((np.isin(smallest, a, assume_unique=True) & np.isin(smallest, b, assume_unique=True)).mean())


def distinct_shingles(a: np.ndarray, k: int = K) -> float:
    """The number of distinct shingles; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) / ((float(a[-1]) + 1) / 2**64)


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Share of the first text's shingles that the second has."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge([a, b], k), k) / distinct_shingles(a, k))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype(">u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">u8").astype(np.uint64)


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as many code points from the start of another."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by bucket, each followed by the one to compare it with; ``guest`` rows end a bucket."""
    last = None
    for whole in batches:
        for start in range(0, len(whole), 256):
            batch = whole.slice(start, 256)
            rows = list(zip(*(batch[c].to_pylist() for c in ("bucket", "guest", "doc_id", "text")), strict=True))
            prints = fingerprint_arrays([r[3] for r in rows])
            pairs = []
            for row, own in zip(rows, prints, strict=True):
                if last and last[0][0] == row[0] and not last[0][1]:
                    pairs.append((*last, row[3] or "", own))
                last = row, own
            changed = [edited(row[3] or "", following) for row, _, following, _ in pairs]
            out = []
            for (row, own, _, other), text, new in zip(pairs, changed, fingerprint_arrays(changed), strict=True):
                out.append((row[2], len(row[3] or ""), hashlib.sha256(text.encode()).hexdigest(), to_text(own), to_text(new), resemblance(own, new), resemblance(own, other), distinct_shingles(own)))
            columns = list(zip(*out, strict=True)) or [()] * 8
            kinds = [batch["doc_id"].type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 3]
            names = ["doc_id", *(x.split()[0] for x in NEIGHBOURS.split(", "))]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's fingerprint, that of its edited text, and its likeness to both that text and
    the document next in descending id; after the last comes the first.

    Ids are cut into buckets of about equal size. The first document of the next bucket is also
    sent to the bucket before it, so every document meets its follower without one global order.
    """
    order = F.coalesce(F.col("doc_id"), F.lit(NO_ID))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = texts.select(order.alias("position"))
    cuts = ids.agg(F.percentile_approx("position", [i / parts for i in range(1, parts)] or [0.5], 10 * parts + 1000)).first()[0]
    cuts = F.array(*[F.lit(x).cast("long") for x in sorted(set(cuts or []))])
    bucket = lambda position: F.size(F.filter(cuts, lambda cut: cut < position))
    firsts = sorted(((r.bucket, r.first) for r in ids.groupBy(bucket(F.col("position")).alias("bucket")).agg(F.max("position").alias("first")).collect()), reverse=True)
    guests = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    seat = lambda where, guest: F.struct(where.cast("int").alias("bucket"), F.lit(guest).alias("guest"))
    invited = F.create_map(*[F.lit(x) for pair in guests.items() for x in pair]) if guests else F.create_map(F.lit(0), F.lit(0))
    seats = F.when(order.isin(*guests), F.array(seat(bucket(order), False), seat(invited[order], True))).otherwise(F.array(seat(bucket(order), False)))
    return (
        texts.select("doc_id", "text", F.explode(seats).alias("seat"))
        .select("seat.bucket", "seat.guest", "doc_id", "text")
        .repartitionById(parts, F.col("bucket"))
        .sortWithinPartitions("bucket", "guest", order.desc(), F.xxhash64("text"))
        .mapInArrow(_compared, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {NEIGHBOURS}")
    )
