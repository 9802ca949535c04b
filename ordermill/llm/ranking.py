"""Ranks all documents for each of a set of query texts, best matches first.

A first pass counts in how many documents each query term occurs. In the second pass every task
indexes blocks of its own documents in memory and answers all queries on them, term at a time with
the rarest term first. Each document met gets an accumulator that sums its score. Once the terms
that are left can't lift a new document to the score that the k-th best one has already, no more
accumulators are made; those that exist are updated to their exact scores. Tasks return their k
best documents for a query, and the best of these are the result, so texts are never shuffled.

A document scores ``weight * part`` for each term of the query, repeats included:

* ``weight``: ``floor(1000 * ln((2N + 2) / (2 df + 1)))``, for a term in ``df`` of ``N`` documents
* ``part``: ``10**9 tf div (1000 tf + 8 m)``, for a term that occurs ``tf`` times in the document
* ``m``: ``25 + 75 n N div L``, for a document of ``n`` of the ``L`` terms of all documents

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased.
They are compared by 64-bit hashes. Documents without terms aren't counted in ``N``.

Queries are sent to the tasks in blocks of limited size; each block reads the documents once more.

Defined results: a null or empty text has no terms and is never found, and a query without terms
finds nothing. Rows that share an id are documents of their own; a null id counts as the smallest.
Queries with equal id and text are one query. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.words import text_slices, word_hashes

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[c for c in range(128) if not chr(c).isalnum()]] = True
QUERY_BLOCK_BYTES = 8 << 20
POSTINGS_AT_ONCE = 4_000_000
NO_ID = -(2**63)
DOCUMENTS, ALL_TERMS = -1, -2  # what the first pass counts beside terms


@dataclass
class Queries:
    """Query ``i`` asks for ``terms[offsets[i]:offsets[i + 1]]``, each as often as ``repeats`` says."""

    ids: list
    vocabulary: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Queries:
        texts = rows.column("text").combine_chunks()
        hashes = word_hashes(texts, IS_BREAK)
        vocabulary, term = np.unique(hashes.values, return_inverse=True)
        row = np.repeat(np.arange(len(texts)), np.diff(hashes.offsets))
        pairs, repeats = np.unique(row * max(1, len(vocabulary)) + term, return_counts=True)
        row, terms = np.divmod(pairs, max(1, len(vocabulary)))
        return cls(rows.column("query").to_pylist(), vocabulary, terms, repeats, np.searchsorted(row, np.arange(len(texts) + 1)))


@dataclass
class Postings:
    """Documents of one block with the query terms in them, sorted by term and document."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    documents: np.ndarray
    counts: np.ndarray


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[Postings]:
    """Blocks of documents, cut where the number of postings reaches what one block should hold."""
    parts: list[tuple] = []
    found = rows = 0

    def block() -> Postings:
        ids, lengths, terms, documents, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(terms, kind="stable")
        return Postings(ids, lengths, terms[order], documents[order], counts[order])

    for batch in batches:
        ids = batch["document"].to_numpy(zero_copy_only=False)
        for start, stop in text_slices(batch["text"]):
            hashes = word_hashes(batch["text"].slice(start, stop - start), IS_BREAK)
            lengths = np.diff(hashes.offsets)
            term = np.searchsorted(vocabulary, hashes.values)
            known = np.flatnonzero(term < len(vocabulary))
            known = known[vocabulary[term[known]] == hashes.values[known]]
            document = np.repeat(np.arange(stop - start), lengths)[known]
            pairs, counts = np.unique(term[known] * (stop - start) + document, return_counts=True)
            terms, documents = np.divmod(pairs, stop - start)
            parts.append((ids[start:stop], lengths, terms, documents + rows, counts))
            rows += stop - start
            found += len(pairs)
            if found >= POSTINGS_AT_ONCE:
                yield block()
                parts, found, rows = [], 0, 0
    if parts:
        yield block()


def _term_counts(batches: Iterator[pa.RecordBatch], queries: Broadcast) -> Iterator[pa.RecordBatch]:
    """In how many documents each query term occurs, how many have terms, and how many terms they have."""
    vocabulary = queries.value.vocabulary
    totals = np.zeros(len(vocabulary), np.int64)
    documents = terms = 0
    for block in _postings(batches, vocabulary):
        totals += np.bincount(block.terms, minlength=len(vocabulary))
        documents += int(np.count_nonzero(block.lengths))
        terms += int(block.lengths.sum())
    held = np.flatnonzero(totals)
    yield pa.record_batch(
        [pa.array(np.concatenate((held, [DOCUMENTS, ALL_TERMS])), pa.int64()), pa.array(np.concatenate((totals[held], [documents, terms])), pa.int64())],
        ["term", "n"],
    )


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids; equal scores by rising id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _answer(terms: list[tuple], size: int, k: int, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that may be among the ``k`` best, with their exact scores.

    ``terms`` holds documents, scores and highest score of each term, rarest first. A document that
    scores less than ``to_beat`` is of no use.
    """
    left = np.cumsum([top for _, _, top in reversed(terms)])[::-1]
    sums = np.zeros(size, np.int64)
    for i, (documents, scores, _) in enumerate(terms):
        reached = max(to_beat, int(np.partition(sums, -k)[-k]) if size >= k else 0)
        if left[i] < reached:
            break
        sums[documents] += scores
    else:
        i = len(terms)
    made = np.flatnonzero(sums)
    exact = sums[made]
    for documents, scores, _ in terms[i:]:
        at = np.minimum(np.searchsorted(documents, made), len(documents) - 1)
        exact += np.where(documents[at] == made, scores[at], 0)
    return made, exact


def _local_best(batches: Iterator[pa.RecordBatch], queries: Broadcast, weights: Broadcast, n_documents: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a partition for every query."""
    q, weight = queries.value, weights.value
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(q.ids)
    for block in _postings(batches, q.vocabulary):
        m = np.array([25 + 75 * n * n_documents // n_terms for n in block.lengths.tolist()], np.int64)
        part = 1_000_000_000 * block.counts // (1000 * block.counts + 8 * m[block.documents])
        held, first = np.unique(block.terms, return_index=True)
        if not len(held):
            continue
        score = part * weight[block.terms]
        postings = {t: (block.documents[a:b], score[a:b]) for t, a, b in zip(held.tolist(), first, [*first[1:], len(score)], strict=True)}
        tops = dict(zip(held.tolist(), np.maximum.reduceat(score, first).tolist(), strict=True))
        for i in range(len(q.ids)):
            own = slice(q.offsets[i], q.offsets[i + 1])
            asked = [(-weight[t], t, r) for t, r in zip(q.terms[own].tolist(), q.repeats[own].tolist(), strict=True) if t in postings]
            if not asked:
                continue
            terms = [(postings[t][0], postings[t][1] * r, tops[t] * r) for _, t, r in sorted(asked)]
            scores, ids = best[i]
            made, exact = _answer(terms, len(block.ids), k, int(scores[-1]) if len(scores) == k else 0)
            best[i] = _best(np.concatenate((scores, exact)), np.concatenate((ids, block.ids[made])), k)
    query = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
    yield pa.record_batch(
        [pa.array(query, pa.int64()), *[pa.array(np.concatenate([b[j] for b in best]) if best else [], pa.int64()) for j in (1, 0)]],
        ["query", "document", "score"],
    )


def _rank_block(docs: DataFrame, rows: pa.Table, k: int) -> DataFrame:
    spark = docs.sparkSession
    queries = Queries.of(rows)
    shared = spark.sparkContext.broadcast(queries)
    counts = dict(docs.mapInArrow(lambda batches: _term_counts(batches, shared), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n = counts.get(DOCUMENTS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(queries.vocabulary))], np.int64)
    weights = spark.sparkContext.broadcast(weights)
    n_terms = max(1, counts.get(ALL_TERMS, 0))
    found = docs.mapInArrow(lambda batches: _local_best(batches, shared, weights, n, n_terms, k), "query long, document long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "document")
    ids = spark.createDataFrame(pa.table({"query": pa.array(range(len(queries.ids)), pa.int64()), "id": rows.column("query")}))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(F.broadcast(ids), "query").select("id", "rank", F.nullif("document", F.lit(NO_ID)).alias("document"), "score")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """For each query its ``k`` best documents that score above 0: the query's id, ``rank`` from 1, the
    document's id and ``score``. Equal scores are ranked by rising document id."""
    texts = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("document"), docs[text_col].alias("text"))
    asked = queries.select(queries[query_id_col].alias("query"), queries[query_text_col].alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    block = F.pmod(F.xxhash64("query", "text"), F.lit(blocks))
    ranked = [_rank_block(texts, asked.filter(block == b).toArrow(), k) for b in range(blocks)]
    return reduce(DataFrame.union, ranked).toDF(query_id_col, "rank", id_col, "score")
