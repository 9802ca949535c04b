"""Finds passages of fifty words or more that several documents hold, exactly or nearly.

A text is read as a sequence of five-word shingles. Passages that are alike have most shingles in
common, so a first pass keeps only the stretches of each text in which enough shingles occur in
another text too. What is left is a small part of most corpora. Equal stretches are one piece from
then on, however many documents quote them.

Two passages that are alike also have a run of equal shingles (`equal_run`). In every window of that
length one shingle has the smallest hash; a Cartesian tree gives the widest stretch in which it does. The
run reaches far enough to one side of it, so the shingles on each side are the signatures. Pieces with a
signature are compared, shingle by shingle, with one of them, the hub. Passages that the hub lacks get a
hub of their own. Pieces with a common signature that nothing has linked by then are compared with each
other, unless they can't have enough in common. So documents that share a passage are always linked,
directly or by way of others.

Defined results: null and short texts have no passages. A passage starts and ends with shingles that
both documents have. Rows that share an id are one document, and repeats within one document don't
count. Repeated rows give no further results. A document that is linked already may have another passage
left out, if the hubs have all its shingles, but further apart. The last comparison grows with the square
of the pieces that have a long phrase in common and yet no passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import components
from ordermill.llm.membership import key_filter, may_contain, repeated_keys
from ordermill.llm.repeats import sliding_minimum
from ordermill.llm.words import Rows, mix, shingle_hashes, text_bytes, text_slices, word_hashes
from ordermill.workspace import fresh_dir

SHINGLE_WORDS = 5
COUNTED = 4
NO_ID = -(2**63)


def equal_run(shortest: int, percent: int) -> int:
    """The least length of the longest run of equal shingles in two passages that are ``percent`` % alike.

    Where one run ends and the next begins, each passage has at least four shingles that the other lacks.
    """
    least = -(-2 * percent * shortest // (100 + percent))
    breaks = lambda common: common * (100 - percent) // percent // (2 * (SHINGLE_WORDS - 1))
    return min(-(-common // (breaks(common) + 1)) for common in range(least, 8 * least))


def missed_odds(percent: int, shortest: int = 46) -> float:
    """The odds that two passages exactly ``percent`` % alike share no signature: none while they have an equal run
    longer than a shingle."""
    return float(equal_run(shortest, percent) <= SHINGLE_WORDS)


def shared_stretches(shared: np.ndarray, offsets: np.ndarray, shortest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches that passages may lie in: at least ``shortest`` shingles, of which
    ``percent`` % are ``shared``, the first and the last included. Overlapping ones are merged."""
    return _gainful(100 * shared - percent, shared, offsets, shortest)


def possible_stretches(missing: np.ndarray, offsets: np.ndarray, shortest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The same if only some shingles are known, those ``missing`` in all other texts.

    Where a passage lacks a shingle, the two passages differ in at least four shingles on each side, and in all shingles
    between two missing ones unless they differ in two places. So each missing shingle stands for up to five.
    """
    places = np.flatnonzero(missing)
    gain = np.full(len(missing), 100 - percent)
    gain[places] -= percent * np.minimum(np.diff(places, prepend=-SHINGLE_WORDS), SHINGLE_WORDS)
    return _gainful(gain, ~missing, offsets, shortest)


def _gainful(gains: np.ndarray, shared: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that begin and end with ``shared`` shingles and lose nothing in sum."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(shared)) + row
    # Between two rows the sum falls so far that no stretch reaches across.
    gain = np.full(len(shared) + len(offsets) - 1, -(2**36))
    gain[at] = gains
    total = np.concatenate(([0], np.cumsum(gain)))
    best_after = np.maximum.accumulate(total[::-1])
    starts = at[shared]
    ends = len(total) - 1 - np.searchsorted(best_after, total[starts])
    ends = starts[np.searchsorted(starts, ends) - 1] + 1
    long = ends - starts >= shortest
    depth = np.bincount(starts[long], minlength=len(total)) - np.bincount(ends[long], minlength=len(total))
    inside = (np.cumsum(depth)[:-1] > 0)[at]
    first = inside & np.concatenate(([True], ~inside[:-1] | (np.diff(row) > 0)))[: len(inside)]
    last = inside & np.concatenate((~inside[1:] | (np.diff(row) > 0), [True]))[: len(inside)]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def signatures(shingles: Rows, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the shingles whose hash is the smallest of some ``width`` neighbours in their row, and all hashes."""
    n, hashes = len(shingles.values), mix(shingles.values)
    if n < width:
        return np.empty(0, np.int64), hashes
    row = np.repeat(np.arange(len(shingles.offsets) - 1), np.diff(shingles.offsets))
    inside = np.flatnonzero(row[: n - width + 1] == row[width - 1 :])
    # Hashes by rank leave room for the place, which decides between equal ones.
    ranks = np.unique(hashes, return_inverse=True)[1].astype(np.uint64)
    smallest = sliding_minimum((ranks << np.uint64(32)) | np.arange(n, dtype=np.uint64), width)[inside] & np.uint64(2**32 - 1)
    return np.unique(smallest).astype(np.int64), hashes


def compact_windows(places: np.ndarray, hashes: np.ndarray, row_start: int, row_end: int) -> list[tuple[int, int, int]]:
    """First, smallest and last place of the stretches around ``places`` (of one row, rising), by a
    Cartesian tree. Smaller hashes next to a stretch are themselves among the places."""
    found, stack = [], []
    for c in [*places.tolist(), None]:
        while stack and (c is None or hashes[stack[-1][1]] > hashes[c]):
            first, low = stack.pop()
            found.append((first, low, (row_end if c is None else c) - 1))
        if c is not None:
            stack.append((stack[-1][1] + 1 if stack else row_start, c))
    return found


def alike_stretches(x: np.ndarray, y: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray, shortest: int, percent: int) -> Iterator[tuple[int, int, int, int, float]]:
    """The longest stretches that are alike from one run of equal shingles to another, none inside another.

    Run ``i`` has ``n[i]`` shingles, from ``x[i]`` in ``a`` and ``y[i]`` in ``b``.
    """
    reached = -1
    for i in range(len(x)):
        shared, ends = np.cumsum(n[i:]), x[i:] + n[i:]
        low, high = np.minimum.accumulate(y[i:]), np.maximum.accumulate(y[i:] + n[i:])
        one, other = ends - x[i], high - low
        alike = (np.minimum(one, other) >= shortest) & (100 * shared >= percent * (one + other - shared))
        for j in np.flatnonzero(alike)[::-1].tolist():
            if i + j <= reached:
                break
            in_a, in_b = np.unique(a[x[i] : ends[j]]), np.unique(b[low[j] : high[j]])
            common = len(np.intersect1d(in_a, in_b, assume_unique=True))
            if 100 * common >= percent * (len(in_a) + len(in_b) - common):
                reached = i + j
                yield int(x[i]), int(one[j]), int(low[j]), int(other[j]), common / (len(in_a) + len(in_b) - common)
                break


def compare(a: np.ndarray, b: np.ndarray, matches: list[tuple[int, int]], shortest: int, percent: int) -> list[tuple[int, int, int, int, float]]:
    """Passages that two shingle sequences share: start and length in both, and similarity.

    ``matches`` are places with the same shingle. They tell how far apart a passage lies in the two
    sequences; every other shingle is matched with its equal that is nearest to the place expected.
    """
    found: list[tuple[int, int, int, int, float]] = []
    order = np.argsort(b, kind="stable")
    ranked = b[order]
    rank = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
    keys = rank * len(b) + order
    at = np.minimum(np.searchsorted(ranked, a), len(b) - 1)
    known = np.flatnonzero(ranked[at] == a)
    base = rank[at[known]] * len(b)
    seeds = np.array(sorted(set(matches), key=lambda m: (m[1] - m[0], m[0])), np.int64)
    for group in np.split(seeds, np.flatnonzero(np.diff(seeds[:, 1] - seeds[:, 0]) > shortest) + 1):
        if all(any(s <= x < s + n and t <= y < t + k for s, n, t, k, _ in found) for x, y in group.tolist()):
            continue
        group = group[np.argsort(group[:, 0], kind="stable")]
        after = np.searchsorted(group[:, 0], known)
        left, right = group[np.maximum(after - 1, 0)], group[np.minimum(after, len(group) - 1)]
        nearest = np.where((np.abs(known - left[:, 0]) <= np.abs(right[:, 0] - known))[:, None], left, right)
        expected = known + nearest[:, 1] - nearest[:, 0]
        wanted = base + np.clip(expected, 0, len(b) - 1)
        above = np.searchsorted(keys, wanted)
        places = []
        for k in (np.maximum(above - 1, 0), np.minimum(above, len(b) - 1)):
            places.append(np.where(keys[k] - order[k] == base, order[k], -(2**40)))
        place = np.where(np.abs(places[0] - expected) < np.abs(places[1] - expected), places[0], places[1])
        near = np.abs(place - expected) <= shortest
        x, y = known[near], place[near]
        if not len(x):
            continue
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(x) != 1) | (np.diff(y) != 1))))
        found += alike_stretches(x[starts], y[starts], np.diff(np.append(starts, len(x))), a, b, shortest, percent)
    return found



def _shingles(texts: pa.Array) -> Rows:
    return shingle_hashes(word_hashes(texts), SHINGLE_WORDS)


def _unpacked(column: pa.Array) -> Rows:
    data = text_bytes(column)
    return Rows(data.values.view(np.uint64), data.offsets // 8)


def _counted(values: np.ndarray) -> np.ndarray:
    """One shingle in ``COUNTED`` tells well enough which stretches to keep."""
    return values & np.uint64(COUNTED - 1) == 0


def _text_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counted shingles of each text, once each."""
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            found = [np.unique(x[_counted(x)]) for x in _shingles(batch["text"].slice(a, b - a))]
            yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], ["shingle"])


STRETCH = "document long, start int, shingles binary"


def _cut(documents: pa.Array, starts: np.ndarray, shingles: Rows, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    row = np.searchsorted(shingles.offsets, first, "right") - 1
    packed = [shingles.values[a:b].tobytes() for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    places = starts[row] + first - shingles.offsets[row]
    return pa.record_batch([documents.take(pa.array(row)), pa.array(places, pa.int32()), pa.array(packed, pa.binary())], [x.split()[0] for x in STRETCH.split(", ")])


def _stretches(batches: Iterator[pa.RecordBatch], seen: np.ndarray, shortest: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each text that may hold a passage, by the counted shingles."""
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            part = batch.slice(a, b - a)
            shingles = _shingles(part["text"])
            missing = _counted(shingles.values)
            missing[missing] = ~may_contain(seen, shingles.values[missing])
            yield _cut(part["document"], np.zeros(len(part), np.int64), shingles, *possible_stretches(missing, shingles.offsets, shortest, percent))


def _stretch_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(x) for x in _unpacked(batch["shingles"])]
        at = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
        yield pa.record_batch([batch["document"].take(at), pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))], ["document", "shingle"])


def _pieces(batches: Iterator[pa.RecordBatch], seen: np.ndarray, shortest: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The stretches cut once more, by all their shingles."""
    for batch in batches:
        shingles = _unpacked(batch["shingles"])
        yield _cut(batch["document"], batch["start"].to_numpy(), shingles, *shared_stretches(may_contain(seen, shingles.values), shingles.offsets, shortest, percent))


def sides(hashes: np.ndarray, places: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n`` shingles that end at each place and of those that start there, and which of them lie in one row."""
    row = np.searchsorted(offsets, places, "right") - 1
    starts = np.concatenate((places - n + 1, places))
    whole = (starts >= np.tile(offsets[row], 2)) & (starts + n <= np.tile(offsets[row + 1], 2))
    total = np.zeros(len(starts), np.uint64)
    for j in range(n):
        total = mix(total + hashes[np.clip(starts + j, 0, len(hashes) - 1)])
    return total + np.repeat(np.arange(2, dtype=np.uint64), len(places)), whole


def _signed_places(shingles: Rows, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the signatures, in order, and all hashes. One that comes again within ``width`` shingles counts once."""
    places, hashes = signatures(shingles, width)
    row = np.searchsorted(shingles.offsets, places, "right") - 1
    order = np.lexsort((places, hashes[places], row))
    again = (np.diff(row[order]) == 0) & (np.diff(hashes[places[order]]) == 0) & (np.diff(places[order]) <= width)
    return np.sort(places[order[np.concatenate(([True], ~again))[: len(order)]]]), hashes


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The signatures of each piece, once each."""
    for batch in batches:
        shingles = _unpacked(batch["shingles"])
        places, hashes = _signed_places(shingles, width)
        keys, whole = sides(hashes, places, shingles.offsets, width // 2 + 1)
        row = np.tile(np.searchsorted(shingles.offsets, places, "right") - 1, 2)[whole]
        found = np.unique(np.stack((row.astype(np.uint64), keys[whole])), axis=1)[1]
        yield pa.record_batch([pa.array(found.view(np.int64))], ["signature"])


WINDOW = "piece long, low long, high long, signature long, first int, place int, last int, near binary"


def _windows(batches: Iterator[pa.RecordBatch], width: int, seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Signatures that other pieces may have too, with the stretches around them."""
    for batch in batches:
        shingles = _unpacked(batch["shingles"])
        places, hashes = _signed_places(shingles, width)
        cuts, out = np.searchsorted(places, shingles.offsets), []
        for r in range(len(batch)):
            start, end = int(shingles.offsets[r]), int(shingles.offsets[r + 1])
            out += [(r, x - start, c - start, y - start, c) for x, c, y in compact_windows(places[cuts[r] : cuts[r + 1]], hashes, start, end)]
        r, first, place, last, c = np.array(out, np.int64).reshape(-1, 5).T
        if not len(c):
            continue
        keys, kept = sides(hashes, c, shingles.offsets, width // 2 + 1)
        kept &= may_contain(seen, keys)
        around = c[:, None] + np.arange(1 - width, width)
        in_row = (around >= shingles.offsets[r][:, None]) & (around < shingles.offsets[r + 1][:, None])
        near = np.where(in_row, hashes[np.clip(around, 0, len(hashes) - 1)] >> np.uint64(56), 0).astype(np.uint8)
        near = pa.array([x.tobytes() for x in near], pa.binary()).take(pa.array(np.tile(np.arange(len(c)), 2)[kept]))
        r, first, place, last = (np.tile(x, 2)[kept] for x in (r, first, place, last))
        ids = [batch[name].take(pa.array(r)) for name in ("piece", "low", "high")]
        yield pa.record_batch([*ids, pa.array(keys[kept].view(np.int64)), *(pa.array(x, pa.int32()) for x in (first, place, last)), near], [x.split()[0] for x in WINDOW.split(", ")])


PASSAGE = "piece long, other long, first int, n int, other_first int, other_n int, similarity double"


def _verified(batches: Iterator[pa.RecordBatch], shortest: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for *ids, a, b, m in zip(batch["piece"].to_pylist(), batch["other"].to_pylist(), _unpacked(batch["shingles"]), _unpacked(batch["other_shingles"]), batch["matches"].to_pylist(), strict=True):
            rows += [(*ids, *found) for found in compare(a, b, [(i["place"], i["other_place"]) for i in m], shortest, percent)]
        kinds = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.float64()]
        yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], [x.split()[0] for x in PASSAGE.split(", ")])


def _stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Rows written once and read back. As Parquet, rows of small numbers take a fraction of the room of a checkpoint."""
    folder = folder or _new_folder(rows)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _new_folder(rows: DataFrame) -> str:
    return f"{fresh_dir(rows.sparkSession, 'passages')}/rows"


def _emptied(rows: DataFrame, folder: str) -> None:
    """Gives back the room of stored rows that nothing reads any more."""
    rows.sparkSession.range(0).write.mode("overwrite").parquet(folder)


def _pieces_of(texts: DataFrame, shortest: int, percent: int, folder: str) -> DataFrame:
    """Every stretch that may hold a passage shared with another document: ``document``, ``start``, ``shingles``.

    They are cut from longer stretches in ``folder`` whenever they are read.
    """
    spark = texts.sparkSession
    counted = texts.select("text").mapInArrow(_text_shingles, "shingle long")
    seen = key_filter(spark, repeated_keys(counted, "shingle"), "shingle")
    stretches = _stored(texts.mapInArrow(lambda batches: _stretches(batches, seen.value, shortest, percent), STRETCH), folder)
    held = stretches.mapInArrow(_stretch_shingles, "document long, shingle long").groupBy("shingle").agg(F.min("document").alias("low"), F.max("document").alias("high"))
    shared = key_filter(spark, held.filter("low <> high"), "shingle")
    return stretches.mapInArrow(lambda batches: _pieces(batches, shared.value, shortest, percent), STRETCH)


def _fitting(windows: DataFrame, width: int) -> DataFrame:
    """Rows with another piece's window as ``hub``: which piece that is, where, and whether a run of ``width`` equal shingles is there."""
    room = F.least(F.col("place") - F.col("first"), F.col("hub.place") - F.col("hub.first")) + F.least(F.col("last") - F.col("place"), F.col("hub.last") - F.col("hub.place")) + 1
    two_documents = F.least("low", "hub.low") < F.greatest("high", "hub.high")
    equal = F.expr(f"exists(sequence(1, {width}), i -> substring(near, i, {width}) = substring(hub.near, i, {width}))")
    named = windows.filter(F.col("piece") != F.col("hub.piece")).withColumn("fits", two_documents & (room >= width) & equal)
    return named.withColumn("other", F.col("hub.piece")).withColumn("other_place", F.col("hub.place")).drop("hub")


def _candidates(windows: DataFrame) -> DataFrame:
    """Pairs of pieces with the places of their equal runs."""
    return windows.filter("fits").groupBy("piece", "other").agg(F.collect_set(F.struct("place", "other_place")).alias("matches"))


def _compared(pairs: DataFrame, contents: DataFrame, shortest: int, percent: int) -> DataFrame:
    return _stored(_with_shingles(pairs, contents).mapInArrow(lambda batches: _verified(batches, shortest, percent), PASSAGE))


def _beyond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles each piece has in common with its hub, and those that the hub lacks."""
    for batch in batches:
        common, beyond = [], []
        for a, b in zip(_unpacked(batch["shingles"]), _unpacked(batch["other_shingles"]), strict=True):
            a = np.unique(a)
            beyond.append(np.setdiff1d(a, b).view(np.int64))
            common.append(len(a) - len(beyond[-1]))
        yield pa.record_batch([batch["piece"], batch["other"], pa.array(common, pa.int32()), pa.array(beyond, pa.list_(pa.int64()))], ["piece", "hub_piece", "common", "beyond"])


def _with_shingles(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    others = contents.select(F.col("piece").alias("other"), F.col("shingles").alias("other_shingles"))
    return pairs.join(contents.select("piece", "shingles"), "piece").join(others, "other")


def _alike_pieces(contents: DataFrame, shortest: int, percent: int) -> DataFrame:
    """Passages that pieces share with the hubs of their signatures, and those that these leave out."""
    spark, width = contents.sparkSession, equal_run(shortest, percent)
    signed = contents.select("shingles").mapInArrow(lambda batches: _signatures(batches, width), "signature long")
    seen = key_filter(spark, repeated_keys(signed, "signature"), "signature")
    pieces = contents.select("piece", "shingles", F.col("low.document").alias("low"), F.col("high.document").alias("high"))
    windows = _stored(pieces.mapInArrow(lambda batches: _windows(batches, width, seen.value), WINDOW))
    # A piece whose signatures are frequent is like most others: the least edited copy.
    sizes = windows.groupBy("signature").agg(F.count(F.lit(1)).alias("rows"))
    weights = windows.select("piece", "signature").join(sizes, "signature").groupBy("piece").agg(F.sum("rows").alias("weight"))
    windows = windows.join(weights, "piece")
    row = F.struct("weight", "piece", "low", "high", "first", "place", "last", "near")
    grouped = _stored(_fitting(windows.join(windows.groupBy("signature").agg(F.max(row).alias("hub")), "signature"), width))
    found = _compared(_candidates(grouped), contents, shortest, percent)

    parts = found.groupBy("piece", "other").agg(F.collect_set(F.struct("first", "n")).alias("parts"))
    inside = F.expr("coalesce(exists(parts, p -> place >= p.first and place < p.first + p.n), false)")
    rest = grouped.join(parts, ["piece", "other"], "left").withColumn("left", ~inside).drop("parts", "fits", "other_place").withColumnRenamed("other", "hub_piece")
    rest = _stored(rest.join(rest.filter("left").select("signature").distinct(), "signature"))
    pairs = rest.select("piece", F.col("hub_piece").alias("other")).distinct()
    beyond = _stored(_with_shingles(pairs, contents).mapInArrow(_beyond, "piece long, hub_piece long, common int, beyond array<long>"))
    # Passages that the hub lacks have shingles that it lacks; one of the pieces with such a shingle is their hub.
    keys = beyond.select("piece", "hub_piece", F.explode("beyond").alias("shingle"))
    second = keys.groupBy("hub_piece", "shingle").agg(F.min("piece").alias("partner"), F.max("piece").alias("last_piece")).filter("partner <> last_piece")
    linked = keys.join(second, ["hub_piece", "shingle"]).filter("piece <> partner").select("piece", "partner", "hub_piece").distinct()
    partners = rest.select("signature", F.col("piece").alias("partner"), row.alias("hub"))
    by_key = rest.filter("left").join(linked, ["piece", "hub_piece"]).join(partners, ["signature", "partner"])
    found = found.union(_compared(_candidates(_fitting(by_key, width)), contents, shortest, percent))
    # Pieces that are alike by now have one class. Others are compared if they can have enough in common:
    # what the hub has too, unless that is too little, and then a shingle that the hub lacks.
    def classed(rows: DataFrame, piece: str, name: str) -> DataFrame:
        named = classes.select(F.col("node").alias(piece), F.col("component").alias(name))
        return rows.join(named, piece, "left").withColumn(name, F.coalesce(name, piece))

    classes = components(found.select(F.col("piece").alias("a"), F.col("other").alias("b")))
    apart = F.col("class") != F.col("partner_class")
    least = -(-2 * percent * shortest // (100 + percent))
    left = classed(rest.filter("left").join(beyond.select("piece", "hub_piece", "common"), ["piece", "hub_piece"]), "piece", "class")
    by_signature = left.filter(F.col("common") >= least).join(classed(partners, "partner", "partner_class"), "signature").filter(apart)
    few = keys.join(left.filter(F.col("common") < least).select("piece", "hub_piece", "class").distinct(), ["piece", "hub_piece"])
    others = classed(keys.withColumnRenamed("piece", "partner"), "partner", "partner_class")
    linked = few.join(others, ["hub_piece", "shingle"]).filter(apart).select("piece", "partner", "hub_piece").distinct()
    by_key = left.join(linked, ["piece", "hub_piece"]).join(partners, ["signature", "partner"])
    columns = ["piece", "low", "high", "first", "place", "last", "near", "hub"]
    rest_pairs = _candidates(_fitting(by_signature.select(columns).union(by_key.select(columns)), width))
    return found.union(_compared(rest_pairs, contents, shortest, percent))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages that documents share: ``doc_id``, ``other_id``, both places (first word, words), the Jaccard
    similarity, and ``class_id``, the smallest id among all documents linked by passages.

    Equal passages are each given with one document that has them. Every document with a passage is in
    the rows, and any two that share one have the same class.
    """
    shortest = min_words - SHINGLE_WORDS + 1
    texts = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long").alias("document"), F.col(text_col).alias("text"))
    folder = _new_folder(texts)
    pieces = _pieces_of(texts, shortest, percent, folder).withColumn("piece", F.xxhash64("shingles"))
    place = F.struct("document", "start")
    contents = _stored(pieces.groupBy("piece").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.first("shingles").alias("shingles")))
    pieces = _stored(pieces.select("piece", "document", "start"))
    _emptied(texts, folder)
    ends = contents.select("piece", "low", "high", (F.length("shingles") / 8).cast("int").alias("n"))

    other = F.when(F.col("document") != F.col("low.document"), F.col("low")).when((F.col("start") != F.col("low.start")) & (F.col("document") != F.col("high.document")), F.col("high"))
    copies = pieces.join(ends, "piece").withColumn("to", other).filter("to is not null")
    copies = copies.select(place.alias("one"), "to", F.lit(0).alias("first"), "n", F.lit(0).alias("other_first"), F.col("n").alias("other_n"), F.lit(1.0).alias("similarity"))

    found = _alike_pieces(contents, shortest, percent)
    others = ends.select(F.col("piece").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    alike = found.join(ends.drop("n"), "piece").join(others, "other")
    one = F.when((F.col("low.document") == F.col("other_low.document")) & (F.col("high.document") != F.col("other_low.document")), F.col("high")).otherwise(F.col("low"))
    to = F.when(one["document"] == F.col("other_low.document"), F.col("other_high")).otherwise(F.col("other_low"))
    alike = alike.select(one.alias("one"), to.alias("to"), "first", "n", "other_first", "other_n", "similarity")

    own_id = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    words = lambda c: (F.col(c) + SHINGLE_WORDS - 1).cast("long")
    found = _stored(copies.union(alike).distinct())
    classes = components(found.select(F.col("one.document").alias("a"), F.col("to.document").alias("b")))
    return found.join(classes, F.col("one.document") == F.col("node")).select(
        own_id("one.document").alias("doc_id"),
        own_id("to.document").alias("other_id"),
        (F.col("one.start") + F.col("first")).cast("long").alias("first_word"),
        words("n").alias("n_words"),
        (F.col("to.start") + F.col("other_first")).cast("long").alias("other_first_word"),
        words("other_n").alias("other_n_words"),
        "similarity",
        own_id("component").alias("class_id"),
    )
