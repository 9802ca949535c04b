"""Removes every byte that lies in a long string which also starts somewhere else.

Each 200-byte window of a text is assigned to its smallest hash of 40 bytes, its anchor. Equal
windows have equal anchors wherever they are, so only texts around anchors that occur twice are
looked at. Neighbouring windows with one anchor form a run. Equal runs are counted together. Where
different runs share an anchor, each is cut to what another one also has around the anchor, and the
order of the suffixes of what is left shows which windows they share. Where an anchor has very many
different runs, as at the ends of a passage that a third of all documents quote, their windows are
sorted over all tasks instead, and equal neighbours found in one pass.

Defined results: a null text is an empty one. Rows that share an id are judged as separate texts;
rows that are equal in id and text too. Removing may cut a character; the text form leaves out
what is then no longer UTF-8.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm.membership import key_filter, may_contain, repeated_keys, same
from ordermill.llm.suffixes import suffix_order
from ordermill.llm.words import BYTE_CODES, mix, powers, text_bytes, text_slices
from ordermill.workspace import fresh_dir

GRAM = 40
#: Bits of a hash that give way to its position; they allow texts of 256 MB.
PLACE_BITS = np.uint64(28)
#: Anchors with more different runs than this are counted window by window.
MOST_RUNS = 64
CODES = mix(BYTE_CODES + np.arange(256, dtype=np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first window's start in the row, windows, anchor hash, and the anchor's place in the run."""
    data = text_bytes(texts)
    n = len(data.values)
    if n < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data.values] * powers("up", n))))
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers("down", n)[: n - GRAM + 1])
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    smallest = sliding_minimum((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & low
    row = np.repeat(np.arange(len(texts)), np.diff(data.offsets))[: len(smallest)]
    valid = np.arange(len(smallest)) + length <= data.offsets[row + 1]
    starts = np.flatnonzero(valid)
    if not len(starts):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    anchor = smallest[starts].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(starts) != 1))))
    rows = row[starts[first]]
    windows = np.diff(np.concatenate((first, [len(starts)])))
    return rows, starts[first] - data.offsets[rows], windows, mix(grams[anchor[first]]), anchor[first] - starts[first]


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            yield pa.record_batch([pa.array(anchored_runs(batch["text"].slice(a, b - a), length)[3].view(np.int64))], ["anchor"])


RUN = "document long, version long, start int, windows int, anchor long, content binary"


def _runs(batches: Iterator[pa.RecordBatch], length: int, repeated: np.ndarray, with_text: bool) -> Iterator[pa.RecordBatch]:
    """The runs whose anchor may occur again, each with a hash of its content."""
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            part = batch.slice(a, b - a)
            runs = anchored_runs(part["text"], length)
            keep = may_contain(repeated, runs[3])
            rows, starts, windows, anchors, places = (column[keep] for column in runs)
            data = text_bytes(part["text"])
            whole = data.values.tobytes()
            begin = starts + data.offsets[rows]
            texts = [whole[i:j] for i, j in zip(begin.tolist(), (begin + windows + length - 1).tolist(), strict=True)]
            keys = pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())
            at = pa.array(rows)
            columns = [part["document"].take(at), part["version"].take(at), pa.array(starts, pa.int32()), pa.array(windows, pa.int32()), pa.array(anchors.view(np.int64)), keys]
            names = [x.split()[0] for x in RUN.split(", ")]
            if with_text:
                columns, names = [*columns, pa.array(places, pa.int32()), pa.array(texts, pa.binary())], [*names, "place", "text"]
            yield pa.record_batch(columns, names)


def _with_anchor(batches: Iterator[pa.RecordBatch], inside: np.ndarray, outside: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows whose anchor is in one filter and not in the other."""
    for batch in batches:
        anchors = batch["anchor"].to_numpy().view(np.uint64)
        keep = may_contain(inside, anchors)
        if outside is not None:
            keep &= ~may_contain(outside, anchors)
        yield batch.filter(pa.array(keep))


def common_start(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from the start."""
    same_up_to, differ_by = 0, min(len(a), len(b))
    if a[:differ_by] == b[:differ_by]:
        return differ_by
    while differ_by - same_up_to > 1:
        middle = (same_up_to + differ_by) // 2
        if a[same_up_to:middle] == b[same_up_to:middle]:
            same_up_to = middle
        else:
            differ_by = middle
    return same_up_to


def longest_common_starts(texts: list[bytes]) -> list[int]:
    """For each string, the longest start that another one has too; in sorted order that is a neighbour."""
    longest, order = [0] * len(texts), sorted(range(len(texts)), key=texts.__getitem__)
    for a, b in zip(order, order[1:], strict=False):
        n = common_start(texts[a], texts[b])
        longest[a], longest[b] = max(longest[a], n), max(longest[b], n)
    return longest


def windows_in_common(runs: list[bytes], places: list[int], length: int) -> list[np.ndarray]:
    """For runs around one anchor, given its place in each: whether each window is in another run too.

    A common window has the anchor at the same place, so it lies within what two runs have in common to both sides of it.
    """
    before = longest_common_starts([r[:p][::-1] for r, p in zip(runs, places, strict=True)])
    after = longest_common_starts([r[p:] for r, p in zip(runs, places, strict=True)])
    found = [np.zeros(len(r) - length + 1, bool) for r in runs]
    cut = [i for i in range(len(runs)) if before[i] + after[i] >= length]
    pieces = [runs[i][places[i] - before[i] : places[i] + after[i]] for i in cut]
    for i, marks in zip(cut, shared_windows(pieces, length), strict=True):
        start = places[i] - before[i]
        found[i][start : start + len(marks)] = marks
    return found


def shared_windows(runs: list[bytes], length: int) -> list[np.ndarray]:
    """For each run, whether each of its windows also starts at another place in these runs."""
    text = b"\xff".join(runs) + b"\xff"
    begins = np.concatenate(([0], np.cumsum([len(r) + 1 for r in runs])))
    order = suffix_order(text)
    found = np.zeros(len(text), bool)
    for a, b in zip(order, order[1:], strict=False):
        if text[a : a + length] == text[b : b + length]:
            found[a] = found[b] = True
    return [found[a : a + len(r) - length + 1] for a, r in zip(begins, runs, strict=False)]


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by anchor; each group is small."""
    group: list[tuple] = []

    def judged() -> list[tuple]:
        marks = windows_in_common([g[2] for g in group], [g[4] for g in group], length)
        return [(g[1], np.packbits(m | (g[3] > 1)).tobytes()) for g, m in zip(group, marks, strict=True) if g[3] > 1 or m.any()]

    for batch in batches:
        out: list[tuple] = []
        for r in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "text", "copies", "place")), strict=True):
            if group and group[0][0] != r[0]:
                out += judged()
                group = []
            group.append(r)
        yield pa.record_batch([pa.array([x[k] for x in out], pa.binary()) for k in (0, 1)], ["content", "marks"])
    if group:
        out = judged()
        yield pa.record_batch([pa.array([x[k] for x in out], pa.binary()) for k in (0, 1)], ["content", "marks"])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            rows = [
                (hashlib.blake2b(text[i : i + length], digest_size=16).digest(), content, i, copies)
                for content, text, copies in zip(*(batch.slice(start, 1024)[c].to_pylist() for c in ("content", "text", "copies")), strict=True)
                for i in range(len(text) - length + 1)
            ]
            kinds = pa.binary(), pa.binary(), pa.int32(), pa.int64()
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["window", "content", "place", "copies"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last window of a partition, once if they are equal."""
    edges: list[bytes] = []
    for batch in batches:
        if len(batch):
            edges = [*edges[:1], *(batch["window"][i].as_py() for i in (0, -1))]
            edges = [edges[0], edges[-1]]
    yield pa.record_batch([pa.array(sorted(set(edges)), pa.binary())], ["window"])


def _repeated_windows(batches: Iterator[pa.RecordBatch], across: set[bytes]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by window; those whose window is on another row, or in a run that occurs more than once."""
    last: tuple | None = None
    used = False
    for batch in batches:
        out = []
        for row in zip(*(batch[c].to_pylist() for c in ("window", "content", "place", "copies")), strict=True):
            equal = last is not None and last[0] == row[0]
            if equal and not used:
                out.append(last)
            last, used = row, equal or row[3] > 1 or row[0] in across
            if used:
                out.append(row)
        yield pa.record_batch([pa.array([r[1] for r in out], pa.binary()), pa.array([r[2] for r in out], pa.int32())], ["content", "place"])


def _marks(places: list[int]) -> bytes:
    bits = np.zeros(max(places) + 1, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def covered_spans(starts: list[int], marks: list[bytes], length: int) -> list[tuple[int, int]]:
    """The byte spans that the marked windows of a document cover, merged where they touch."""
    if not marks:
        return []
    marked = np.flatnonzero(np.unpackbits(np.frombuffer(b"".join(marks), np.uint8)))
    bits = np.array([8 * len(m) for m in marks])
    at = np.unique(marked + np.repeat(np.array(starts) - np.cumsum(bits) + bits, bits)[marked])
    gaps = np.flatnonzero(np.diff(at) > length)
    return list(zip(at[np.concatenate(([0], gaps + 1))].tolist(), (at[np.concatenate((gaps, [-1]))] + length).tolist(), strict=True))


CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            part, rows = batch.slice(a, b - a), []
            for text, runs in zip(part["text"].to_pylist(), part["runs"].to_pylist(), strict=True):
                data, at, kept = (text or "").encode(), 0, []
                spans = covered_spans(*([r[k] for r in runs or []] for k in ("start", "marks")), length)
                for start, end in spans:
                    kept.append(data[at:start])
                    at = end
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), len(spans), kept))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.record_batch([part["row"], *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))], ["row", *(x.split()[0] for x in CUT.split(", "))])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``docs`` without its text, and ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    the remaining bytes as ``kept``. ``length`` is that of the repeated strings, above 40 bytes."""
    spark = docs.sparkSession
    document, version = F.coalesce(F.col(id_col), F.lit(-(2**63))).cast("long"), F.xxhash64(text_col)
    texts = docs.select(document.alias("document"), version.alias("version"), F.col(text_col).alias("text"))
    anchors = texts.select("text").mapInArrow(lambda batches: _anchors(batches, length), "anchor long")
    repeated = key_filter(spark, repeated_keys(anchors, "anchor"), "anchor")
    runs = texts.mapInArrow(lambda batches: _runs(batches, length, repeated.value, True), f"{RUN}, place int, text binary")
    stored = f"{fresh_dir(spark, 'repeated-strings')}/runs"
    runs.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.first("place").alias("place"), F.first("text").alias("text")).write.parquet(stored)
    contents = spark.read.parquet(stored)
    sizes = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.sum("copies").alias("runs")).filter("runs > 1").checkpoint()
    several, many = (key_filter(spark, sizes.filter(F.col("contents") > n), "anchor") for n in (0, MOST_RUNS))
    few = contents.mapInArrow(lambda batches: _with_anchor(batches, several.value, many.value), contents.schema).repartition("anchor").sortWithinPartitions("anchor")
    found = few.mapInArrow(lambda batches: _compared(batches, length), "content binary, marks binary")
    hot = contents.mapInArrow(lambda batches: _with_anchor(batches, many.value), contents.schema)
    windows = hot.mapInArrow(lambda batches: _windows(batches, length), "window binary, content binary, place int, copies long")
    windows = windows.repartitionByRange("window", "content").sortWithinPartitions("window").checkpoint()
    # Two rows at most for each partition; a window at the edge of two partitions is in both.
    edges = Counter(bytes(r.window) for r in windows.select("window").mapInArrow(_edges, "window binary").collect())
    across = {window for window, n in edges.items() if n > 1}
    places = windows.mapInArrow(lambda batches: _repeated_windows(batches, across), "content binary, place int").groupBy("content").agg(F.collect_list("place").alias("places"))
    found = found.union(places.select("content", F.udf(_marks, "binary", useArrow=True)("places"))).checkpoint()
    placed = texts.mapInArrow(lambda batches: _runs(batches, length, repeated.value, False), RUN).distinct().join(found, "content")
    by_text = placed.groupBy("document", "version").agg(F.collect_list(F.struct("start", "marks")).alias("runs")).alias("found")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col and f"{c} " not in CUT]).alias("row"), F.col(text_col).alias("text"), document.alias("document"), version.alias("version")).alias("docs")
    joined = rows.join(by_text, same(F.col("docs.document"), F.col("found.document")) & (F.col("docs.version") == F.col("found.version")), "left").select("row", "text", "runs")
    return joined.mapInArrow(lambda batches: _cut(batches, length), T.StructType([rows.schema["row"], *T.StructType.fromDDL(CUT)])).select("row.*", *[x.split()[0] for x in CUT.split(", ")])
