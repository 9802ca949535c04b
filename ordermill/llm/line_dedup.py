"""Drops lines that many documents repeat, such as menus, notices and licence texts.

Each document sends one small row per distinct line: a hash, its id and the line's positions.
These rows are range-partitioned by hash and document and sorted, so that one pass meets the
documents of a hash from the largest id down and knows which of them keeps the line. A hash on a
third of all rows spans several partitions; each partition then learns from a summary of two rows
per partition how many documents come before and after it. What returns to the documents is a
compressed bitmap of the lines to keep, not text.

Defined results: a null or empty text is one empty line. Rows that share an id are one document.
A null id counts as the smallest. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.membership import same

LINE_SPACE = b" \t\n\x0b\x0c\r"
KEY = "line_key binary, document long, version long, positions array<int>"
NO_ID = -(2**63)


def _line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """One row for each distinct line of a document that is long enough."""
    for batch in batches:
        keys, documents, versions, positions = [], [], [], []
        for document, version, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found: dict[bytes, list[int]] = {}
            for i, line in enumerate((text or "").encode().split(b"\n")):
                line = line.strip(LINE_SPACE).lower()
                if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
                    found.setdefault(hashlib.blake2b(line, digest_size=16).digest(), []).append(i)
            keys += found
            positions += found.values()
            documents += [document] * len(found)
            versions += [version] * len(found)
        yield pa.record_batch(
            [pa.array(keys, pa.binary()), pa.array(documents, pa.int64()), pa.array(versions, pa.int64()), pa.array(positions, pa.list_(pa.int32()))],
            ["line_key", "document", "version", "positions"],
        )


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last hash of a sorted partition with their numbers of documents."""
    first_document = key = document = None
    runs: list[list] = []
    for batch in batches:
        for k, d in zip(batch["line_key"].to_pylist(), batch["document"].to_pylist(), strict=True):
            if not runs:
                first_document = d
            if k != key:
                runs[1:] = [[k, 0]]
                key, document = k, None
            if d != document:
                runs[-1][1] += 1
                document = d
    if runs:
        first = runs[0][0]
        yield pa.record_batch(
            [pa.array([first] * len(runs), pa.binary()), pa.array([first_document] * len(runs), pa.int64()), pa.array([k for k, _ in runs], pa.binary()), pa.array([n for _, n in runs], pa.int64())],
            ["first_key", "first_document", "line_key", "documents"],
        )


def _outside(edges: list) -> dict[tuple, dict]:
    """For each partition, named by its first row: how many documents of its first hash earlier
    partitions hold, and how many of its last hash later ones hold."""
    by_key = defaultdict(list)
    for e in edges:
        by_key[bytes(e.line_key)].append((bytes(e.first_key), e.first_document, e.documents))
    found: dict[tuple, dict] = defaultdict(dict)
    for key, parts in by_key.items():
        if len(parts) > 1:
            parts.sort(key=lambda p: (p[0], -p[1]))
            total, before = sum(p[2] for p in parts), 0
            for first, document, n in parts:
                found[first, document][key] = (before, total - before - n)
                before += n
    return dict(found)


def _dropped(batches: Iterator[pa.RecordBatch], min_docs: int, outside: dict) -> Iterator[pa.RecordBatch]:
    """Of every hash, the rows after its first document, if enough documents hold it."""
    edges: dict | None = None
    key = document = None
    rank = 0
    held: list[tuple] = []  # rows of the hash whose number of documents isn't known to suffice yet
    for batch in batches:
        out: list[tuple] = []
        for k, d, v, p in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if edges is None:
                edges = outside.get((k, d), {})
            if k != key:
                if held and rank + edges.get(key, (0, 0))[1] >= min_docs:
                    out += held
                held, key, document, rank = [], k, None, edges.get(k, (0, 0))[0]
            if d != document:
                rank, document = rank + 1, d
            if rank >= min_docs:
                out += held
                held = []
                out.append((d, v, p))
            elif rank > 1:
                held.append((d, v, p))
        yield _rows(out)
    if held and rank + edges.get(key, (0, 0))[1] >= min_docs:
        yield _rows(held)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    documents, versions, positions = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.record_batch(
        [pa.array(documents, pa.int64()), pa.array(versions, pa.int64()), pa.array(positions, pa.list_(pa.int32()))],
        ["document", "version", "positions"],
    )


def _bitmap(positions: list[int]) -> bytes:
    """Compressed whole bytes of bits, one for each line up to the last that is dropped; 1 keeps the line."""
    keep = np.ones(max(positions) // 8 * 8 + 8, bool)
    keep[positions] = False
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def kept_lines(text: str | None, bitmap: bytes | None) -> str:
    """The lines of a text that its bitmap keeps; lines beyond the bitmap's end stay."""
    if bitmap is None:
        return text or ""
    lines = (text or "").split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return "\n".join([x for i, x in enumerate(lines) if i >= len(keep) or keep[i]])


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Documents that lose lines: ``document``, ``version`` (a hash of the text), ``n_dropped``, ``bitmap``.

    A line's key is the line without outer white space, A-Z lower-cased. A key of at least
    ``min_chars`` code points in at least ``min_docs`` documents stays only in the largest id.
    """
    lines = (
        docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long").alias("document"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
        .mapInArrow(lambda batches: _line_keys(batches, min_chars), KEY)
        .repartitionByRange("line_key", F.desc("document"))
        .sortWithinPartitions("line_key", F.desc("document"))
        .checkpoint()
    )
    edges = lines.select("line_key", "document").mapInArrow(_edges, "first_key binary, first_document long, line_key binary, documents long")
    outside = _outside(edges.collect())
    dropped = lines.mapInArrow(lambda batches: _dropped(batches, min_docs, outside), "document long, version long, positions array<int>")
    bitmap = F.udf(_bitmap, "binary", useArrow=True)
    return (
        dropped.groupBy("document", "version")
        .agg(F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"))
        .select("document", "version", F.size("positions").cast("long").alias("n_dropped"), bitmap("positions").alias("bitmap"))
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the kept lines as text, and ``n_lines`` (before) and ``n_dropped`` added."""
    found = keep_bitmaps(docs, id_col, text_col, min_chars, min_docs).alias("found")
    texts = docs.alias("docs")
    text = F.col(f"docs.{text_col}")
    joined = texts.join(
        found,
        same(F.coalesce(F.col(f"docs.{id_col}"), F.lit(NO_ID)).cast("long"), F.col("found.document")) & (F.xxhash64(text) == F.col("found.version")),
        "left",
    )
    kept = F.when(F.col("found.bitmap").isNull(), F.coalesce(text, F.lit(""))).otherwise(F.udf(kept_lines, "string", useArrow=True)(text, F.col("found.bitmap")))
    n_lines = F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1)).cast("long")
    return joined.select(
        *[kept.alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")],
        n_lines.alias("n_lines"),
        F.coalesce(F.col("found.n_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
