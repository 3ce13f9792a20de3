"""Ranked search of documents for queries by the words they share.

What a term adds to a document's score, its impact, depends on how often it occurs and on the length
of the document. Every document folds the impacts of its terms into a sketch of fixed width, keeping
the largest impact of each cell that terms are hashed to. Looking a query's terms up in a sketch gives
a bound that no score exceeds; the lookups of all queries in all sketches of a batch are one matrix
product. Documents are then scored exactly in descending order of their bounds, until the bounds fall
below the scores that a query has found already.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm.stored import store
from sojourn.llm.words import Words, find_words, mix, text_slices

TOP = 50
#: Cells of a sketch.
WIDTH = 1024
#: Queries and terms of queries that one pass over the documents broadcasts at most.
BLOCK_QUERIES = 1000
BLOCK_TERMS = 200_000

_FILTER_BITS = 20
_FIRST_LOOK = 2 * TOP

# Terms are runs of ASCII letters and digits and of all other characters; only A to Z are folded.
_TERM = np.full(256, 32, dtype=np.uint8)
_TERM[0x80:] = np.arange(0x80, 256)
_TERM[48:58] = np.arange(48, 58)
_TERM[97:123] = _TERM[65:91] = np.arange(97, 123)


def _terms(data: np.ndarray, offsets: np.ndarray) -> Words:
    return find_words(_TERM[data], offsets)


@dataclass(frozen=True)
class Queries:
    """Queries as lists of distinct terms: those of query q are term[first[q]:first[q + 1]]."""

    ids: np.ndarray
    vocabulary: np.ndarray
    first: np.ndarray
    term: np.ndarray
    filled: np.ndarray

    def known(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, occurrences) of the queries' terms in texts, by text and then term."""
        near = np.flatnonzero(self.filled[words.hashes >> np.uint64(64 - _FILTER_BITS)])
        hashes = words.hashes[near]
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        same = self.vocabulary[place] == hashes
        text = np.searchsorted(words.first, near[same], "right") - 1
        pairs, count = np.unique(text * len(self.vocabulary) + place[same], return_counts=True)
        return pairs // len(self.vocabulary), pairs % len(self.vocabulary), count


def read_queries(rows: list[tuple[int, str]]) -> Queries:
    """Queries from (id, text); rows that repeat an id form one query with all their terms."""
    ids = np.unique(np.array([i for i, _ in rows], dtype=np.int64))
    owner, hashes = [], []
    at = 0
    for _, data, offsets in text_slices(pa.array([text for _, text in rows], pa.string())):
        words = _terms(data, offsets)
        row = at + np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        owner.append(np.searchsorted(ids, np.array([i for i, _ in rows], dtype=np.int64)[row]))
        hashes.append(words.hashes)
        at += len(offsets) - 1
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.unique(np.concatenate(owner) * max(len(vocabulary), 1) + term)
    owner, term = pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1)
    filled = np.zeros(1 << _FILTER_BITS, dtype=bool)
    filled[vocabulary >> np.uint64(64 - _FILTER_BITS)] = True
    return Queries(ids, vocabulary, np.searchsorted(owner, np.arange(len(ids) + 1)), term, filled)


def _count(queries) -> Callable:
    """Per task: documents with a term, terms of all documents, and documents of each query term."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.value.vocabulary)
        counts = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                words = _terms(data, offsets)
                counts[size:] += np.count_nonzero(np.diff(words.first)), len(words.hashes)
                if len(words.hashes):
                    counts[:size] += np.bincount(queries.value.known(words)[1], minlength=size)
        found = np.flatnonzero(counts)
        yield pa.record_batch({"term": pa.array(found, pa.int64()), "n": pa.array(counts[found])})

    return emit


@dataclass(frozen=True)
class Weights:
    """Statistics of the documents and the weight of each query term."""

    documents: int
    terms: int
    weight: np.ndarray

    def impacts(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What terms that occur count times add in documents of so many terms, for weight 1."""
        norm = 50 + 50 * length * self.documents // self.terms
        return 1_000_000_000 * count // (1000 * count + 20 * norm)


def weigh(docs: DataFrame, queries) -> Weights:
    rows = docs.mapInArrow(_count(queries), "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    size = len(queries.value.vocabulary)
    counts = np.zeros(size + 2, dtype=np.int64)
    for term, n in rows:
        counts[term] = n
    documents, terms = map(int, counts[size:])
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in counts[:size]]
    return Weights(documents, terms, np.array(weight, dtype=np.int64))


class Ranking:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: Queries, weights: Weights, top: int, width: int) -> None:
        self.queries, self.weights, self.top, self.width = queries, weights, top, width
        self.cell = (mix(queries.vocabulary) % np.uint64(width)).astype(np.int64)
        self.lookups = np.zeros((width, len(queries.ids)), dtype=np.float32)
        owner = np.repeat(np.arange(len(queries.ids)), np.diff(queries.first))
        np.add.at(self.lookups, (self.cell[queries.term], owner), weights.weight[queries.term])
        # Sums of 32-bit numbers may fall short by their rounding.
        self.slack = 1 + 1.2e-7 * (width + 2)
        self.query = self.score = self.doc = np.zeros(0, dtype=np.int64)
        self.enough = np.ones(len(queries.ids), dtype=np.int64)
        self.rescored = 0

    def add(self, ids: np.ndarray, words: Words) -> None:
        """Rank texts with their ids."""
        text, term, count = self.queries.known(words)
        impact = self.weights.impacts(count, np.diff(words.first)[text])
        sketches = np.zeros((len(ids), self.width), dtype=np.float32)
        np.maximum.at(sketches, (text, self.cell[term]), impact)
        bounds = (sketches @ self.lookups) * self.slack
        doc, query = np.nonzero(bounds >= self.enough)
        bound = bounds[doc, query]
        order = np.lexsort((-bound, query))
        doc, query, bound = doc[order], query[order], bound[order]
        keys = text * len(self.queries.vocabulary) + term
        look = _FIRST_LOOK
        while len(doc):
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            now = rank < look
            self._keep(query[now], self._exact(doc[now], query[now], keys, impact), ids[doc[now]])
            left = ~now & (bound >= self.enough[query])
            doc, query, bound = doc[left], query[left], bound[left]
            look *= 2

    def _exact(self, doc: np.ndarray, query: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Exact scores of (doc, query) pairs, in blocks of bounded size."""
        self.rescored += len(doc)
        size = self.queries.first[query + 1] - self.queries.first[query]
        scores = np.zeros(len(doc), dtype=np.int64)
        ends = np.cumsum(size)
        start = 0
        while start < len(doc):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + 1_000_000)))
            part, own = slice(start, end), size[start:end]
            begin = np.cumsum(own) - own
            term = self.queries.term[np.arange(own.sum()) + np.repeat(self.queries.first[query[part]] - begin, own)]
            wanted = np.repeat(doc[part], own) * len(self.queries.vocabulary) + term
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            added = np.where(keys[place] == wanted, self.weights.weight[term] * impact[place], 0)
            scores[part] = np.add.reduceat(added, begin)
            start = end
        return scores

    def _keep(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        found = score > 0
        query, score, doc = (np.concatenate((old, new[found])) for old, new in
                             ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.top - 1
        self.enough[query[last]] = score[last]
        kept = rank < self.top
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]


_RANKED = "item_id long, doc_id long, score long, task int"


def _rank(queries, weights: Weights, top: int, width: int) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(queries.value, weights, top, width)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch["text"]):
                words = _terms(data, offsets)
                if len(words.hashes):
                    ranking.add(ids[row : row + len(offsets) - 1], words)
        yield pa.record_batch({
            "item_id": queries.value.ids[ranking.query], "doc_id": ranking.doc, "score": ranking.score,
            "task": np.zeros(len(ranking.doc), dtype=np.int32),
        })

    return emit


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks whose size is bounded, rows of one id together."""
    block, ids, size = [], set(), 0
    rows = items.where("item_id is not null and text is not null").select("item_id", "text")
    for item, text in rows.distinct().orderBy("item_id").toLocalIterator():
        if item not in ids and (len(ids) >= BLOCK_QUERIES or size >= BLOCK_TERMS):
            yield block
            block, ids, size = [], set(), 0
        block.append((item, text))
        ids.add(item)
        size += len(text) // 6 + 1
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = TOP, width: int = WIDTH) -> DataFrame:
    """(item_id, rank, doc_id, score) of the top documents for each item of items(item_id, text).

    Only scores above 0 count; equal ones rank by doc_id. Null texts have no terms. Rows without
    doc_id count in the statistics but are not ranked; rows that repeat one are ranked each. Items
    without id or terms find nothing. Further columns are ignored. More items than one broadcast may
    hold are searched in several passes over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items):
        queries = spark.sparkContext.broadcast(read_queries(block))
        if len(queries.value.vocabulary):
            weights = weigh(texts.select("text"), queries)
            ranked = texts.where("doc_id is not null").mapInArrow(
                _rank(queries, weights, top, width), _RANKED)
            found = found.union(store(_merged(ranked, top), "ranked"))
        queries.unpersist()
    return found


def _merged(ranked: DataFrame, top: int) -> DataFrame:
    """The top rows of all tasks, first within groups of tasks, so that no task reads them all."""
    best = (F.desc("score"), F.asc("doc_id"))
    group = F.pmod(F.spark_partition_id(), F.lit(64))
    first = F.row_number().over(Window.partitionBy("item_id", "task").orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*best))
    return (
        ranked.withColumn("task", group).withColumn("first", first).where(F.col("first") <= top)
        .withColumn("rank", rank).where(F.col("rank") <= top)
        .select("item_id", "rank", "doc_id", "score")
    )
