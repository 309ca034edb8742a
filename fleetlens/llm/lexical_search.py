"""Ranked search: the documents whose terms match each query best.

A rare term counts more than a common one, and a term that makes up much of a
short document more than one lost in a long text.  Scores are whole numbers, so
the ranking is the same in every run.

The first pass over the documents counts what the weights need: documents, terms
and how many documents hold each query term.  In the second, every task indexes
its share of the documents in segments and keeps the best of each query in a heap.
Within a segment

* each term's list has an upper bound, and the lists whose bounds together stay
  below the heap's last score are not essential: a document found only there
  cannot enter the heap, so candidates come from the other lists alone;
* lists are packed in blocks with a bound each, from the highest count and the
  shortest document in the block.  A candidate that stays too low with the bound
  of its block is rejected, and blocks without other candidates stay packed.

At the end the heaps of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import plain_columns, read_texts, store
from fleetlens.llm.words import batches_by_size, find_words, hash_words, text_bytes

BEST = 20
QUERY_TERMS = 2_000_000
SEGMENT_BYTES = 16_000_000
SEGMENT_DOCUMENTS = 1 << 16
BLOCK = 64
HEAPS_AT_ONCE = 1_000

# Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
_BETWEEN = np.ones(256, bool)
_BETWEEN[0x30:0x3A] = _BETWEEN[0x41:0x5B] = _BETWEEN[0x61:0x7B] = _BETWEEN[0x80:] = False


@dataclass
class Queries:
    """``terms`` holds the sorted hashes of all terms; each query is an id, places in ``terms`` and how often each occurs."""

    terms: np.ndarray
    queries: list[tuple[int, np.ndarray, np.ndarray]]


@dataclass
class Corpus:
    """What scores depend on: documents with a term, terms in all, and a weight for each query term."""

    documents: int
    length: int
    weights: np.ndarray


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of each text, and n + 1 bounds into them."""
    words = find_words(*text_bytes(column), between=_BETWEEN)
    return hash_words(words), words.first


def _known(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of terms; and text, place in ``terms`` and count of each known term, by text."""
    hashes, bounds = _terms(column)
    sizes = np.diff(bounds)
    place = np.searchsorted(terms, hashes)
    known = terms[np.minimum(place, len(terms) - 1)] == hashes if len(terms) else np.zeros(len(hashes), bool)
    pairs, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes)[known] * max(1, len(terms)) + place[known], return_counts=True)
    return sizes, *np.divmod(pairs, max(1, len(terms))), counts


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batches_by_size(batch, "text"):
            hashes, bounds = _terms(part.column("text"))
            yield pa.record_batch([part.column("item_id"), pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["item_id", "terms"])


def _read_queries(rows: list) -> Queries:
    """Texts that share an id are one query of all their terms."""
    hashes: dict[int, list[np.ndarray]] = {}
    for row in rows:
        hashes.setdefault(row.item_id, []).append(np.frombuffer(row.terms, np.uint64))
    own = {item: np.unique(np.concatenate(parts), return_counts=True) for item, parts in hashes.items()}
    terms = np.unique(np.concatenate([t for t, _ in own.values()])) if own else np.zeros(0, np.uint64)
    return Queries(terms, [(item, np.searchsorted(terms, t), n) for item, (t, n) in own.items()])


def _count(shared):
    """Per task the number of documents holding each query term (by place), of documents with a term (-1) and of terms (-2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in batches_by_size(batch, "text"):
                sizes, _, found, _ = _known(part.column("text"), terms)
                holding += np.bincount(found, minlength=len(terms))
                documents, length = documents + int(np.count_nonzero(sizes)), length + int(sizes.sum())
        used = np.flatnonzero(holding)
        yield pa.record_batch([pa.array(np.concatenate([used, [-1, -2]])), pa.array(np.concatenate([holding[used], [documents, length]]))], ["place", "n"])
    return run


def _weights(n: dict[int, int], terms: int) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * n.get(-1, 0) + 2) / (2 * n.get(k, 0) + 1))) for k in range(terms)], np.int64)


def _describe(docs: DataFrame, queries: Queries) -> Corpus:
    counted = docs.select("text").mapInArrow(_count(docs.sparkSession.sparkContext.broadcast(queries)), "place long, n long")
    n = {r.place: r.n for r in counted.groupBy("place").agg(F.sum("n").alias("n")).collect()}
    return Corpus(n.get(-1, 0), n.get(-2, 0), _weights(n, len(queries.terms)))


def _share(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """A term's part of the score before its weight; it rises with the count and falls with the document's norm."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


class Segment:
    """The packed lists of some documents: their places in the segment and counts, by term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray, corpus: Corpus, n_terms: int):
        self.ids = ids
        self.norm = 75 + 25 * sizes * corpus.documents // max(1, corpus.length)
        order = np.argsort(terms, kind="stable")
        self.docs, self.counts = docs[order].astype(np.uint16), counts[order].astype(np.min_scalar_type(int(counts.max(initial=0))))
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        blocks = -(-np.diff(self.first) // BLOCK)
        self.block_of = np.concatenate([[0], np.cumsum(blocks)])
        within = np.arange(self.block_of[-1]) - np.repeat(self.block_of[:-1], blocks)
        starts = np.repeat(self.first[:-1], blocks) + BLOCK * within
        self.bounds = np.zeros(0, np.int64)
        self.list_bounds = np.zeros(n_terms, np.int64)
        if len(starts):
            most = np.maximum.reduceat(self.counts, starts).astype(np.int64)
            self.bounds = _share(most, np.minimum.reduceat(self.norm[self.docs], starts))
            held = np.flatnonzero(blocks)
            self.list_bounds[held] = np.maximum.reduceat(self.bounds, self.block_of[:-1][held])

    def unpack(self, at: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and score shares of the entries at the given places."""
        docs = self.docs[at]
        return docs, _share(self.counts[at].astype(np.int64), self.norm[docs])

    def add(self, term: int, weight: int, docs: np.ndarray, scores: np.ndarray, least: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Add a term to the ``scores`` of candidates ``docs`` (ascending), rejecting those that stay below ``least`` with their block's bound."""
        a, b = self.first[term], self.first[term + 1]
        at = np.searchsorted(self.docs[a:b], docs.astype(np.uint16))
        bound = np.append(self.bounds[self.block_of[term]:self.block_of[term + 1]], 0)[np.where(at < b - a, at // BLOCK, -1)]
        stay = scores + weight * bound >= least
        docs, scores, at = docs[stay], scores[stay], at[stay] + a
        hit = np.flatnonzero(at < b)
        hit = hit[self.docs[at[hit]] == docs[hit]]
        scores[hit] += weight * self.unpack(at[hit])[1]
        return docs, scores

    def search(self, terms: np.ndarray, weights: np.ndarray, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that may be among the ``best``; ``least`` is the lowest score that still counts."""
        bounds = weights * self.list_bounds[terms]
        order = np.argsort(bounds, kind="stable")[np.count_nonzero(bounds <= 0):]
        terms, weights, below = terms[order], weights[order], np.concatenate([[0], np.cumsum(bounds[order])])
        if not len(terms) or below[-1] < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        sums = np.zeros(len(self.ids), np.int64)
        todo = len(terms)
        while todo and below[todo] >= least:  # the essential lists, the strongest first
            todo -= 1
            docs, shares = self.unpack(slice(self.first[terms[todo]], self.first[terms[todo] + 1]))
            sums[docs] += weights[todo] * shares
            if np.count_nonzero(sums) >= best:  # sums of some terms are already a lower bound
                least = max(least, int(np.partition(sums, -best)[-best]))
        docs = np.flatnonzero((sums > 0) & (sums + below[todo] >= least))
        scores = sums[docs]
        for k in range(todo - 1, -1, -1):
            docs, scores = self.add(terms[k], weights[k], docs, scores, least - below[k])
        return docs, scores


def _merge(ids: np.ndarray, scores: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:best]
    return ids[order], scores[order]


def _segments(batches: Iterator[pa.RecordBatch], corpus: Corpus, terms: np.ndarray) -> Iterator[Segment]:
    parts, size, documents = [], 0, 0
    for batch in batches:
        for piece in batches_by_size(batch, "text"):
            for part in (piece.slice(k, SEGMENT_DOCUMENTS) for k in range(0, piece.num_rows, SEGMENT_DOCUMENTS)):
                if parts and (size > SEGMENT_BYTES or documents + part.num_rows > SEGMENT_DOCUMENTS):
                    yield Segment(*map(np.concatenate, zip(*parts)), corpus, len(terms))
                    parts, size, documents = [], 0, 0
                sizes, docs, found, counts = _known(part.column("text"), terms)
                parts.append((part.column("doc_id").to_numpy(), sizes, docs + documents, found, counts))
                size, documents = size + part.column("text").nbytes, documents + part.num_rows
    if parts:
        yield Segment(*map(np.concatenate, zip(*parts)), corpus, len(terms))


def _search(shared, corpus: Corpus, best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        none = np.zeros(0, np.int64)
        heaps = {item: (none, none) for item, _, _ in queries.queries}
        for segment in _segments(batches, corpus, queries.terms):
            for item, terms, repeats in queries.queries:
                ids, scores = heaps[item]
                least = int(scores[-1]) if len(scores) == best else 1
                docs, found = segment.search(terms, repeats * corpus.weights[terms], best, least)
                if len(docs):
                    heaps[item] = _merge(np.concatenate([ids, segment.ids[docs]]), np.concatenate([scores, found]), best)
        for item, (ids, scores) in heaps.items():
            yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])
    return run


def _best_of(found: DataFrame, best: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
           item_text_col: str = "text", best: int = BEST, query_terms: int = QUERY_TERMS) -> DataFrame:
    """The ``best`` documents for every item: item_id, rank (from 1), doc_id and score.

    Documents without any of an item's terms are not ranked.  Equal scores rank by
    doc_id, and repeated rows each take a rank.  Null texts have no terms, rows
    without an id are left out, and texts that share an item_id are one query.
    Other columns are ignored.  Queries are sent to all tasks; those with more than
    ``query_terms`` terms in all take several passes.
    """
    spark = docs.sparkSession
    docs = plain_columns(docs, doc_id=F.col(id_col).cast("long"), text=text_col).where("doc_id is not null")
    items = plain_columns(items, item_id=F.col(item_id_col).cast("long"), text=item_text_col).where("item_id is not null").distinct()
    asked = store(items.mapInArrow(_query_terms, "item_id long, terms binary"), "queries")
    passes = -(-(asked.agg(F.sum(F.octet_length("terms"))).first()[0] or 0) // (8 * query_terms)) or 1
    found = None
    for k in range(passes):
        queries = _read_queries(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect())
        corpus = _describe(docs, queries)
        heaps = docs.mapInArrow(_search(spark.sparkContext.broadcast(queries), corpus, best), "item_id long, doc_id long, score long")
        found = heaps if found is None else found.union(heaps)
    some = _best_of(found.withColumn("heaps", F.floor(F.spark_partition_id() / HEAPS_AT_ONCE)), best, "item_id", "heaps")
    return _best_of(some.drop("rank", "heaps"), best, "item_id").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents of the whole table for every benchmark item."""
    return search(read_texts(spark, data_dir, "documents"), read_texts(spark, data_dir, "benchmark"))
