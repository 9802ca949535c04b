"""Finds all documents whose sets of word shingles are nearly equal, without comparing all pairs.

Two sets with a Jaccard similarity of at least 85 % differ in few elements for their size. Sets of
about equal size are therefore cut alike: a hash deals the elements into partitions, so many that
most have at most one difference, and each partition into parts. What a partition holds without
one of its parts is a signature. Two similar sets share at least one, whichever elements differ.
For that the number of signatures must grow with the sets. Larger sets are cut into partitions with
one expected difference each, and a fixed number of these partitions are signatures as they are. Two
similar sets then share enough of them but for odds of less than one in 10**9 (`missed_odds`).

The work then runs on shared signatures only. Equal sets are one node. In every group of nodes with
the same signature one node, usually the least edited copy, is the hub, and all others are compared
with it. That finds nearly all links in a number of steps linear in the number of nodes. What is
left are links between two nodes of which at least one isn't linked to the hub. Two such nodes have
elements in common that the hub lacks, or one is so short that only a few sizes come into question.
So candidates are looked up by what nodes have beyond the hub, rarest elements first, which copies
with different edits don't share. No pairs are enumerated within a group, and no link is lost.
Every link is checked on the full sets.

Defined results: a text without words has an empty set and no links. Texts with fewer words than a
shingle have one shingle. Rows that share an id each get their own result.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.components import components
from ordermill.llm.membership import key_filter, may_contain, repeated_keys
from ordermill.llm.words import mix, shingle_sets, text_slices

#: Sets whose sizes lie between neighbouring bounds are cut alike.
BAND_GROWTH = 1.3
#: A large set has so many partitions as signatures, except those that hold fewer elements.
LARGE_PARTITIONS, LEAST_ELEMENTS = 128, 3
#: Below this similarity too few partitions would stay equal, and all sets are treated as small ones.
LARGE_PERCENT = 80
#: So many nodes are compared with one copy of their hub's text; a larger group is dealt to several tasks.
HUB_BLOCK = 2000
#: Length of a set's sketch in 64-bit words.
SKETCH_WORDS = 8


def size_bands(percent: int, largest: int) -> np.ndarray:
    """For every band: smallest size, partitions, parts of each (1: large sets), and partitions that a set may leave out."""
    bands, low = [], 1
    while low <= largest:
        high = max(low + 1, int(low * BAND_GROWTH))
        differing = 2 * (high - 1) * (100 - percent) // (100 + percent)
        if percent >= LARGE_PERCENT and 5 * differing >= 4 * LARGE_PARTITIONS:
            bands.append((low, max(differing, LARGE_PARTITIONS), 1, 0))
        else:
            spare = (differing // 2 + 1) // 8
            bands.append((low, (differing // 2 + 1 + 2 * spare) * (differing > 0), 2 if high > 100 else 4, spare))
        low = high
    return np.array(bands)


def missed_odds(percent: int, size: int) -> float:
    """The odds that two large sets of that size, exactly ``percent`` % alike, share no signature."""
    bands = size_bands(percent, size)
    partitions = bands[np.searchsorted(bands[:, 0], size, "right") - 1, 1]
    differing = 2 * size * (100 - percent) / (100 + percent)
    equal = (size - differing / 2) / partitions
    few = sum(math.exp(-equal) * equal**k / math.factorial(k) for k in range(LEAST_ELEMENTS))
    return (1 - math.exp(-differing / partitions) * (1 - few)) ** LARGE_PARTITIONS


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and the number of the set that each belongs to.

    A set belongs to the band of its size, and to the next one if that may hold similar sets.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    bands = size_bands(percent, int(sizes.max(initial=1)) * 2)
    own = np.searchsorted(bands[:, 0], sizes, "right") - 1
    near_next = sizes * 100 >= percent * bands[np.minimum(own + 1, len(bands) - 1), 0]
    which = np.concatenate((np.flatnonzero(sizes), np.flatnonzero((sizes > 0) & near_next & (own + 1 < len(bands)))))
    band = own[which] + (np.arange(len(which)) >= np.count_nonzero(sizes))
    large = bands[band, 2] == 1
    small = (bands[band, 1] > 0) & ~large
    parts = [f(sets, which[rows], band[rows], bands) for f, rows in ((_small_signatures, small), (_large_signatures, large)) if rows.any()]
    none = (np.empty(0, np.uint64), np.empty(0, np.int64))
    return tuple(np.concatenate(columns) for columns in zip(none, *parts, strict=True))


def _large_signatures(sets: list[np.ndarray], which: np.ndarray, band: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The contents of the first partitions; they are even numbers."""
    elements = np.concatenate([sets[i] for i in which])
    view = np.repeat(np.arange(len(which)), [len(sets[i]) for i in which])
    dealt = mix(elements ^ np.uint64(0x5851F42D4C957F2D))
    partition = (dealt >> np.uint64(32)).astype(np.int64) * bands[band, 1][view] >> 32
    used = partition < LARGE_PARTITIONS
    slot = (view * LARGE_PARTITIONS + partition)[used]
    content = np.zeros(len(which) * LARGE_PARTITIONS, np.uint64)
    np.add.at(content, slot, mix(elements[used]))
    enough = np.flatnonzero(np.bincount(slot, minlength=len(content)) >= LEAST_ELEMENTS)
    row = enough // LARGE_PARTITIONS
    place = (band[row] * 1_000_003 + enough % LARGE_PARTITIONS) * 4
    return mix(content[enough] + mix(place.astype(np.uint64))) & ~np.uint64(1), which[row]


def _small_signatures(sets: list[np.ndarray], which: np.ndarray, band: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What partitions hold without one of their parts.

    A set leaves out its ``spare`` partitions with the smallest contents, which unrelated sets share
    by chance; there are twice as many partitions to spare as one set leaves out. With two parts to a
    partition, each difference takes away one common signature at most, so similar sets have two or
    more in common; they are even numbers. Small sets have four parts and odd signatures, of which
    one may be all.
    """
    _, partitions, parts, spare = bands[band].T
    elements = np.concatenate([sets[i] for i in which])
    view = np.repeat(np.arange(len(which)), [len(sets[i]) for i in which])
    first = np.concatenate(([0], np.cumsum(partitions * 4)))
    dealt = mix(elements ^ np.uint64(0x5851F42D4C957F2D))
    partition = (dealt >> np.uint64(32)).astype(np.int64) * partitions[view] >> 32
    slot = first[view] + partition * 4 + (dealt & np.uint64(3)).astype(np.int64) % parts[view]
    content, count = np.zeros(first[-1], np.uint64), np.bincount(slot, minlength=first[-1]).reshape(-1, 4)
    np.add.at(content, slot, mix(elements))
    content = content.reshape(-1, 4)
    row = np.repeat(np.arange(len(which)), partitions)
    real = np.arange(4) < parts[row][:, None]
    without = content.sum(axis=1, dtype=np.uint64)[:, None] - content
    left = np.where(real, count.sum(axis=1)[:, None] - count, np.iinfo(np.int64).max)
    order = np.lexsort((left.min(axis=1), row))
    kept = np.zeros(len(row), bool)
    kept[order] = np.arange(len(row)) - np.repeat(first[:-1] // 4, partitions) >= spare[row]
    place = (band[row] * 1_000_003 + np.arange(len(row)) - first[row] // 4)[:, None] * 4 + np.arange(4)
    found = mix(without + mix(place.astype(np.uint64))) & ~np.uint64(1) | (parts[row] == 4).astype(np.uint64)[:, None]
    used = real & kept[:, None]
    return found[used], np.broadcast_to(which[row][:, None], used.shape)[used]


def set_key(elements: np.ndarray) -> int:
    """A 64-bit name for a set; two different sets share one with a chance of 2**-64."""
    return int.from_bytes(hashlib.blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)


def _described(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            part = batch.slice(a, b - a)
            sets = shingle_sets(part["text"], words)
            found, of = signatures(sets, percent)
            order = np.argsort(of, kind="stable")
            ends = np.cumsum(np.bincount(of, minlength=len(sets)))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(found[order].view(np.int64)))
            keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
            yield pa.record_batch([part["doc_id"], keys, pa.array([len(s) for s in sets], pa.int64()), lists], ["doc_id", "node", "n_shingles", "signatures"])


def _shared(batches: Iterator[pa.RecordBatch], repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The signatures that may occur on another row."""
    for batch in batches:
        lists = batch["signatures"]
        values = lists.flatten()
        keep = may_contain(repeated, values.to_numpy().view(np.uint64))
        nodes = np.repeat(batch["node"].to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()))
        sizes = np.repeat(batch["n_shingles"].to_numpy(), np.diff(lists.offsets.to_numpy()))
        yield pa.record_batch([pa.array(values.to_numpy()[keep]), pa.array(nodes[keep].astype(np.int64)), pa.array(sizes[keep])], ["signature", "node", "size"])


def _texts(batches: Iterator[pa.RecordBatch], words: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts of the wanted nodes, compressed: they take a third of the room of their shingle hashes."""
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            part = batch["text"].slice(a, b - a)
            sets = shingle_sets(part, words)
            keys = np.array([set_key(s) for s in sets], np.int64)
            keep = np.flatnonzero(may_contain(wanted, keys.view(np.uint64)) & np.array([len(s) > 0 for s in sets]))
            packed = [zlib.compress(part[int(i)].as_py().encode(), 1) for i in keep]
            yield pa.record_batch([pa.array(keys[keep]), pa.array(packed, pa.binary())], ["node", "packed"])


def _similar(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            keep = []
            for a, b in zip(_unpacked(part["packed"], words), _unpacked(part["other"], words), strict=True):
                at = np.searchsorted(b, a)
                shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield part.select([c for c in part.schema.names if c not in ("packed", "other")]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes that are similar enough, judged on their whole sets."""
    one, two = texts.alias("one"), texts.alias("two")
    both = pairs.join(one, F.col("a") == F.col("one.node")).join(two, F.col("b") == F.col("two.node"))
    both = both.select(*pairs.columns, F.col("one.packed").alias("packed"), F.col("two.packed").alias("other"))
    return both.mapInArrow(lambda batches: _similar(batches, words, percent), pairs.schema)


def _elements(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            sets = _unpacked(batch["packed"].slice(start, 256), words)
            yield pa.record_batch([pa.array(np.concatenate(sets).view(np.int64))], ["element"])


def _unpacked(packed: pa.Array, words: int) -> list[np.ndarray]:
    return shingle_sets(pa.array([zlib.decompress(x) for x in packed.to_pylist()], pa.binary()), words)


def sketch(elements: np.ndarray) -> np.ndarray:
    """For every bit, whether an odd number of elements falls on it.

    Elements in common cancel out, so two sets differ in at least as many elements as their sketches in bits.
    """
    bits = 64 * SKETCH_WORDS
    odd = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _compared(batches: Iterator[pa.RecordBatch], words: int, percent: int, repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each node against its hub, whose text comes first: elements in common, whether they link, and what it may share with others beyond the hub.

    A node that links to another has at least ``percent`` % of its elements in common with it, so at least
    ``need`` of those that the hub lacks. Two nodes that share so many share one even if each leaves out its
    last ``need - 1``, in an order common to all. Elements of no other node come first in that order and are dropped.
    """
    hub = np.empty(0, np.uint64)
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            sizes, common, hub_sizes, beyond, sketches = [], [], [], [], []
            is_hub = pc.is_null(part["node"]).to_numpy(zero_copy_only=False)
            for own, new_hub in zip(_unpacked(part["packed"], words), is_hub, strict=True):
                if new_hub:
                    hub = own
                at = np.minimum(np.searchsorted(hub, own), len(hub) - 1)
                inside = hub[at] == own
                rest = own[~inside]
                seen = may_contain(repeated, rest)
                need = max(1, -(-percent * len(own) // 100) - int(inside.sum()))
                sizes.append(len(own))
                common.append(int(inside.sum()))
                hub_sizes.append(len(hub))
                sketches.append(sketch(own))
                beyond.append(rest[seen][: max(0, len(rest) - need + 1 - int((~seen).sum()))].view(np.int64))
            found = [pa.array(c, pa.int64()) for c in (sizes, common, hub_sizes)] + [pa.array(c, pa.list_(pa.int64())) for c in (beyond, sketches)]
            rows = pa.record_batch([part["node"], part["hub"], part["primary"], *found], ["node", "hub", "primary", "size", "common", "hub_size", "beyond", "sketch"])
            yield rows.filter(pa.array(~is_hub))


def _with_hubs(members: DataFrame) -> DataFrame:
    """``node`` and ``hub`` for every group that a node is in, and ``primary``, the first of its hubs.

    The hub is the node whose signatures most others have: in a family of edited copies, the least edited.
    """
    sizes = members.groupBy("signature").agg(F.count(F.lit(1)).alias("rows"))
    weight = members.join(sizes, "signature").groupBy("node").agg(F.sum("rows").alias("weight"))
    ranked = members.join(weight, "node").select("signature", "node", F.struct("weight", "node").alias("rank"))
    hubs = ranked.groupBy("signature").agg(F.max("rank").alias("hub"))
    near = ranked.join(hubs, "signature").select("node", "hub").distinct()
    primary = F.max("hub").over(Window.partitionBy("node"))["node"]
    return near.select("node", F.col("hub.node").alias("hub"), primary.alias("primary"))


def similar_nodes(nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of the sets that link to a different set."""
    spark = nodes.sparkSession
    repeated = key_filter(spark, repeated_keys(nodes.select(F.explode("signatures").alias("signature")), "signature"), "signature")
    rows = nodes.select("node", "n_shingles", "signatures").mapInArrow(lambda batches: _shared(batches, repeated.value), "signature long, node long, size long")
    shared = rows.distinct()
    groups = shared.groupBy("signature").agg(F.count(F.lit(1)).alias("nodes")).filter("nodes > 1").select("signature")
    members = shared.join(groups, "signature").checkpoint()
    wanted = key_filter(spark, members.select("node").distinct(), "node")
    texts = docs.mapInArrow(lambda batches: _texts(batches, words, wanted.value), "node long, packed binary").dropDuplicates(["node"]).checkpoint()
    elements = key_filter(spark, repeated_keys(texts.mapInArrow(lambda batches: _elements(batches, words), "element long"), "element"), "element")

    near = _with_hubs(members).filter("node <> hub").checkpoint()
    blocks = near.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / HUB_BLOCK).alias("blocks")).checkpoint()
    # One row for each hub of more than a block, so at most one for HUB_BLOCK nodes.
    dealt = near.join(F.broadcast(blocks.filter("blocks > 1")), "hub", "left")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))).join(texts, "node")
    first = blocks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).join(texts.withColumnRenamed("node", "hub"), "hub")
    columns = ["hub", "block", "node", "primary", "packed"]
    first = first.withColumns({"node": F.lit(None).cast("long"), "primary": F.lit(None).cast("long")})
    in_blocks = dealt.select(*columns).union(first.select(*columns)).repartition("hub", "block").sortWithinPartitions("hub", "block", F.asc_nulls_first("node"))
    schema = "node long, hub long, primary long, size long, common long, hub_size long, beyond array<long>, sketch array<long>"
    compared = in_blocks.mapInArrow(lambda batches: _compared(batches, words, percent, elements.value), schema).checkpoint()

    is_linked = 100 * F.col("common") >= percent * (F.col("size") + F.col("hub_size") - F.col("common"))
    links = compared.filter(is_linked).select(F.col("node").alias("a"), F.col("hub").alias("b")).checkpoint()
    named = compared.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")).withColumn("linked", is_linked).checkpoint()
    new = _links(_open_pairs(named, percent), texts, words, percent)
    return components(links.union(new))


def _open_pairs(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes with a common hub that may link though their components don't yet."""
    right = {c: f"other_{c}" for c in ("node", "size", "common", "component", "primary", "sketch")}
    # Nodes with the same first hub are paired there and nowhere else.
    here = F.col("component") != F.col("other_component")
    here &= (F.col("primary") != F.col("other_primary")) | (F.col("primary") == F.col("hub"))
    here &= 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    # Sets that link differ in few elements for their sizes, and their sketches in no more bits.
    bits = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_WORDS))
    here &= (100 + percent) * bits <= (100 - percent) * (F.col("size") + F.col("other_size"))
    pair = [F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")]

    beyond = compared.select("hub", F.explode("beyond").alias("element"), *right)
    mixed = beyond.groupBy("hub", "element").agg(*[f(c).alias(f"{name}_{c}") for c in ("component", "primary") for name, f in (("low", F.min), ("high", F.max))])
    mixed = mixed.filter("low_component <> high_component AND (low_primary <> high_primary OR low_primary = hub)").select("hub", "element")
    beyond = beyond.join(mixed, ["hub", "element"])
    by_element = beyond.join(beyond.withColumnsRenamed(right), ["hub", "element"]).filter(here & (F.col("component") < F.col("other_component")))

    # Without a common element beyond the hub, the elements in common with the hub must do for both.
    most = F.floor(F.col("common") * (100 + percent) / percent).cast("long") - F.col("size")
    least = F.ceil(F.col("size") * percent / 100).cast("long")
    sizes = compared.filter(~F.col("linked") & (most >= least)).select("hub", F.explode(F.sequence(least, most)).alias("other_size"), *right)
    others = compared.select("hub", *right).withColumnsRenamed(right)
    enough = F.col("other_common") * (100 + percent) >= percent * (F.col("size") + F.col("other_size"))
    by_size = sizes.join(others, ["hub", "other_size"]).filter(here & enough)
    return by_element.select(*pair).union(by_size.select(*pair)).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents link if at least ``percent`` % of all shingles of ``words`` words in either are in both.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    nodes = texts.mapInArrow(lambda batches: _described(batches, words, percent), f"doc_id {kind}, node long, n_shingles long, signatures array<long>").checkpoint()
    found = similar_nodes(nodes.filter("node IS NOT NULL"), texts.select("text"), words, percent)
    smallest = nodes.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("lowest")).join(found, "node", "left")
    linked = smallest.filter("component IS NOT NULL").groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = smallest.join(linked, "component", "left").select("node", F.coalesce("component_id", "lowest").alias("component_id"))
    return nodes.select("doc_id", "node", "n_shingles").join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
