"""Finds benchmark passages in training documents, even if some of their words were changed.

Fixed masks select some of the words in a window of twelve and ignore the others, so a changed word
in an ignored place leaves the hash as it was. Hashes that also occur in the benchmark are hits.
The words around them are compared with the benchmark passage at the same alignment, word by word.

Words are lower-cased runs of ASCII letters and digits and of all other letters; punctuation only
separates them. Defined results: null and empty texts have no leaks. Benchmark passages shorter
than the masks aren't searched for, as chance alone would find them. Repeated rows are found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.membership import key_filter, may_contain
from ordermill.llm.words import BASE, Rows, mix, text_slices, word_hashes

#: Places of the selected words. Any 13 words with two changed ones keep a window that one of the masks accepts.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 6, 7, 8), (0, 1, 4, 5, 8, 9), (0, 2, 3, 7, 8, 11), (0, 3, 4, 6, 9, 10))
SPAN = 12
SEPARATORS = np.zeros(256, bool)
SEPARATORS[:128] = [not chr(i).isalnum() for i in range(128)]


def seeds(words: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and word position of every mask on every window that lies within a row."""
    counts = np.diff(words.offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - words.offsets[row]
    found = []
    for m, mask in enumerate(MASKS):
        at = np.flatnonzero(place + mask[-1] < counts[row])
        total = np.full(len(at), m + 1, np.uint64)
        for j in mask:
            total = total * np.uint64(BASE) + words.values[at + j]
        found.append((mix(total), row[at], place[at]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = word_hashes(batch["text"], SEPARATORS)
        hashes, row, place = seeds(words)
        long = np.diff(words.offsets)[row] >= SPAN
        columns = [batch["passage"].take(pa.array(row[long])), pa.array(hashes[long].view(np.int64)), pa.array(place[long])]
        yield pa.record_batch(columns, ["passage", "seed", "item_place"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = word_hashes(batch["text"], SEPARATORS)
        yield pa.record_batch([batch["item_id"], batch["passage"], pa.array([x.view(np.int64) for x in words], pa.list_(pa.int64()))], ["item_id", "passage", "item_words"])


def _hits(batches: Iterator[pa.RecordBatch], benchmark: np.ndarray, reach: int) -> Iterator[pa.RecordBatch]:
    """One row for each run of hits in a document, with the words within ``reach`` of it."""
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            part = batch.slice(a, b - a)
            words = word_hashes(part["text"], SEPARATORS)
            hashes, row, place = seeds(words)
            hit = np.flatnonzero(may_contain(benchmark, hashes))
            hit = hit[np.lexsort((place[hit], row[hit]))]
            hashes, row, place = hashes[hit], row[hit], place[hit]
            cuts = np.flatnonzero((np.diff(row) != 0) | (np.diff(place) > reach)) + 1
            rows = []
            for x in np.split(np.arange(len(hit)), cuts) if len(hit) else []:
                own = words.values[words.offsets[row[x[0]]] : words.offsets[row[x[0]] + 1]].view(np.int64)
                low = max(0, place[x[0]] - reach)
                rows.append((row[x[0]], low, own[low : place[x[-1]] + SPAN + reach], hashes[x].view(np.int64), place[x]))
            rows = list(zip(*rows, strict=True)) or [()] * 5
            lists = [pa.array(c, pa.list_(pa.int64())) for c in rows[2:]]
            yield pa.record_batch([part["doc_id"].take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int64()), *lists], ["doc_id", "first_place", "words", "seeds", "places"])


def best_overlap(words: np.ndarray, item: np.ndarray, shift: int, percent: int) -> tuple[int, int, int]:
    """The longest stretch of the item of which ``percent`` % of the words are the same in the document:
    its first word in the item, length and equal words. ``shift`` is the item's start among ``words``."""
    low, high = max(0, -shift), min(len(item), len(words) - shift)
    same = words[low + shift : high + shift] == item[low:high]
    gain = np.concatenate(([0], np.cumsum(np.where(same, 100 - percent, -percent))))
    lowest = np.minimum.accumulate(gain)
    highest = np.maximum.accumulate(gain[::-1])[::-1]
    best, i = (0, 0), 0
    for j in range(len(gain)):
        while i < j and lowest[i] > highest[j]:
            i += 1
        if highest[j] >= lowest[i] and j - i > best[0]:
            best = j - i, i
    length, start = best
    return int(low + start), int(length), int(same[start : start + length].sum())


def _verified(batches: Iterator[pa.RecordBatch], min_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, (words, item, shift) in enumerate(zip(batch["words"], batch["item_words"], batch["shift"].to_pylist(), strict=True)):
            item = item.values.to_numpy()
            start, length, same = best_overlap(words.values.to_numpy(), item, shift, percent)
            if length >= min(min_words, len(item)):
                rows.append((i, start, length, same))
        rows = list(zip(*rows, strict=True)) or [()] * 4
        at = pa.array(rows[0], pa.int64())
        yield pa.record_batch([batch["doc_id"].take(at), batch["item_id"].take(at), *(pa.array(c, pa.int64()) for c in rows[1:])], ["doc_id", "item_id", "item_start", "overlap_words", "equal_words"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 13, percent: int = 80) -> DataFrame:
    """One row for each document and benchmark passage that it holds: where the longest common
    stretch starts in the passage, its words, and how many are equal. At least ``min_words`` words
    (or the whole passage) must be common, ``percent`` % of them equal."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}", f"item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    items = benchmark.select("item_id", "text", F.xxhash64("text").alias("passage")).distinct()
    item_seeds = items.select("passage", "text").distinct().mapInArrow(_seeds, "passage long, seed long, item_place long").checkpoint()
    wanted = key_filter(docs.sparkSession, item_seeds, "seed")
    reach = 2 * min_words
    runs = texts.mapInArrow(lambda batches: _hits(batches, wanted.value, reach), f"{kinds[0]}, first_place long, words array<long>, seeds array<long>, places array<long>")
    runs = runs.withColumn("run", F.xxhash64("doc_id", "first_place", "words")).dropDuplicates(["run"]).checkpoint()
    hits = runs.select("run", "first_place", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("run", "first_place", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    aligned = hits.join(item_seeds, "seed").select("run", "passage", (F.col("place") - F.col("item_place") - F.col("first_place")).alias("shift")).distinct()
    passages = items.mapInArrow(_passages, f"{kinds[1]}, passage long, item_words array<long>")
    compared = aligned.join(runs.select("run", "doc_id", "words"), "run").join(passages, "passage")
    found = compared.mapInArrow(lambda batches: _verified(batches, min_words, percent), f"{', '.join(kinds)}, item_start long, overlap_words long, equal_words long")
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("overlap_words", "equal_words", "item_start")).alias("best"))
    return best.select("doc_id", "item_id", "best.*")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage. Only texts decide, so ids may repeat or be null."""
    text = docs[text_col]
    leaks = benchmark_leaks(docs.select(F.xxhash64(text).alias("doc_id"), text.alias("text")), benchmark).select("doc_id").distinct()
    return docs.join(leaks, F.xxhash64(text) == leaks["doc_id"], "left_anti")
