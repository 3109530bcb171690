"""Ranked search of all documents by range-maximum tables over posting lists.

Documents are indexed in blocks. Each term's posting list has a sparse table that gives its
largest score in any interval of documents at once. The sum of these maxima over a query's terms
bounds every document of the interval. The search takes the most promising interval first, cuts
it at the document with the largest single score, and stops when no interval can reach the best
documents found so far. Short intervals are scored whole.

Queries are held in blocks of bounded size and sent to the tasks. The documents' words are read
once for each block of queries; what remains is each document's counts of the queries' terms.
A task keeps its best documents over all its blocks, so later blocks are cut off sooner.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices
from ordermesh.llm.byte_bpe import spread
from ordermesh.llm.words import words_of
from ordermesh.sources.storage import cut_lineage

#: Queries and their distinct terms in one block.
BLOCK_QUERIES, BLOCK_TERMS = 5_000, 500_000
#: Documents and postings in one block of the index; a document is never cut.
BLOCK_DOCS, BLOCK_POSTINGS = 8_192, 1 << 20
#: Intervals of up to so many documents are scored whole; intervals that a query opens at a time.
SHORT, OPEN = 256, 8


def term_weight(documents: int, holding: int) -> int:
    """A term's weight by the number of documents with any term, and of those that hold this one."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weight: np.ndarray, count: np.ndarray, size: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What ``count`` occurrences of a term add to the score of a document with ``size`` terms."""
    norm = 10 + 90 * size * documents // max(terms, 1)
    return weight * (1_000_000_000 * count // (1000 * count + 8 * norm))


class Queries:
    """A block of queries as numbered terms; ``terms[starts[q]:starts[q] + sizes[q]]`` are those of query q."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.numbers = ids, {}
        own = [[self.numbers.setdefault(w, len(self.numbers)) for w in dict.fromkeys(words_of(t))] for t in texts]
        self.sizes = np.array([len(x) for x in own], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.array([t for x in own for t in x], np.int64)


class PostingIndex:
    """Posting lists of one block of documents, in one array by term and document, with their range-maximum tables."""

    def __init__(self, docs: int, term: np.ndarray, doc: np.ndarray, score: np.ndarray):
        order = np.lexsort((doc, term))
        self.docs, self.score = docs, score[order]
        self.key = term[order] * (docs + 1) + doc[order]
        # Level k holds the place of the largest score among 2**k postings from each place on.
        self.levels = [np.arange(len(order), dtype=np.int32)]
        while 2 ** len(self.levels) <= min(docs, len(order)):
            half = 2 ** (len(self.levels) - 1)
            left, right = self.levels[-1][:-half], self.levels[-1][half:]
            self.levels.append(np.where(self.score[left] >= self.score[right], left, right))
        self.starts = np.cumsum([0, *map(len, self.levels)])
        self.table = np.concatenate(self.levels)

    def postings(self, term: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The place of each term's first posting from a document on."""
        return np.searchsorted(self.key, term * (self.docs + 1) + doc)

    def largest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of the largest score in each range of postings, none of them empty."""
        level = np.frexp((end - first).astype(float))[1] - 1
        left, right = self.table[self.starts[level] + first], self.table[self.starts[level] + end - 2**level]
        return np.where(self.score[left] >= self.score[right], left, right)


class Search:
    """The best documents of each query over all blocks that are searched."""

    def __init__(self, queries: Queries, top: int):
        self.queries, self.top = queries, top
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        #: The score that a document needs to be among the best of each query.
        self.needed = np.ones(len(queries.ids), np.int64)

    def _pairs(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every term of every listed query: the place in the list, and the term."""
        sizes = self.queries.sizes[query]
        return np.repeat(np.arange(len(query)), sizes), self.queries.terms[spread(self.queries.starts[query], sizes)]

    def _bounds(self, index: PostingIndex, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The summed maxima of each interval, and the document with the largest of them."""
        at, term = self._pairs(query)
        first, end = index.postings(term, low[at]), index.postings(term, high[at])
        some = first < end
        at, most = at[some], index.largest(first[some], end[some])
        bound = np.bincount(at, index.score[most], len(query)).astype(np.int64)
        order = np.lexsort((-index.score[most], at))
        lead = order[np.concatenate(([True], np.diff(at[order]) > 0))] if len(order) else order
        split = low.copy()
        split[at[lead]] = index.key[most[lead]] % (index.docs + 1)
        return bound, split

    def _read(self, index: PostingIndex, ids: np.ndarray, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Score every document of the intervals and keep the best."""
        at, term = self._pairs(query)
        first = index.postings(term, low[at])
        counts = index.postings(term, high[at]) - first
        hits, owner = spread(first, counts), np.repeat(at, counts)
        width = int((high - low).max(initial=1))
        score = np.bincount(owner * width + index.key[hits] % (index.docs + 1) - low[owner], index.score[hits], len(query) * width).astype(np.int64)
        score = score.reshape(-1, width)
        row, column = np.nonzero(score >= self.needed[query][:, None])
        self.keep(np.concatenate((self.query, query[row])), np.concatenate((self.doc, ids[low[row] + column])), np.concatenate((self.score, score[row, column])))

    def keep(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.top - 1
        self.needed[query[full]] = score[full]
        self.query, self.doc, self.score = (x[rank < self.top] for x in (query, doc, score))

    def add(self, index: PostingIndex, ids: np.ndarray) -> None:
        """Search one block, whose documents have these ids."""
        query = np.flatnonzero(self.queries.sizes > 0)
        low, high = np.zeros(len(query), np.int64), np.full(len(query), index.docs)
        bound, split = self._bounds(index, query, low, high)
        while len(query):
            likely = bound >= self.needed[query]
            query, low, high, bound, split = (x[likely] for x in (query, low, high, bound, split))
            order = np.lexsort((-bound, query))
            query, low, high, bound, split = (x[order] for x in (query, low, high, bound, split))
            now = np.arange(len(query)) - np.searchsorted(query, query) < OPEN
            short = now & (high - low <= SHORT)
            cut = now & ~short
            self._read(index, ids, np.concatenate((query[short], query[cut])), np.concatenate((low[short], split[cut])), np.concatenate((high[short], split[cut] + 1)))
            parts = [np.concatenate(x) for x in ((query[cut], query[cut]), (low[cut], split[cut] + 1), (split[cut], high[cut]))]
            parts = [x[parts[1] < parts[2]] for x in parts]
            found = self._bounds(index, *parts)
            query, low, high, bound, split = (np.concatenate((x[~now], y)) for x, y in zip((query, low, high, bound, split), (*parts, *found), strict=True))


def _counts(docs: DataFrame, queries: Queries) -> DataFrame:
    """Per document its number of terms, and the queries' terms in it with their numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.numbers)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        for part, texts in text_slices(batches):
            sizes, terms, counts = [], [], []
            for text in texts:
                words = words_of(text)
                found, each = np.unique(np.array([t for t in map(get, words) if t is not None], np.int32), return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(each.astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                                             ["doc_id", "size", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<int>")


def _search(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(query, doc_id, score) of each task's best documents for each of ``queries``."""
    spark = docs.sparkSession
    counted = cut_lineage(_counts(docs, queries), "term-counts")
    totals = counted.agg(F.count_if(F.col("size") > 0).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(len(queries.numbers), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(totals.documents, holding)
    shared = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight = shared.value
        found = Search(known, top)
        held, postings = [], 0

        def index() -> None:
            ids, sizes = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            each, terms, counts = (np.concatenate([h[i] for h in held]) for i in (2, 3, 4))
            doc = np.repeat(np.arange(len(ids)), each)
            # Documents of one language and length stand together, so that intervals have tighter bounds.
            frequent = terms[np.lexsort((-counts, doc))[np.cumsum(each) - each]]
            order = np.lexsort((sizes, frequent))
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            score = impacts(weight[terms], counts.astype(np.int64), sizes[doc], totals.documents, totals.terms)
            found.add(PostingIndex(len(ids), terms.astype(np.int64), place[doc], score), ids[order])

        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                terms = batch.column(2)
                held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), terms.value_lengths().to_numpy(),
                             terms.flatten().to_numpy(), batch.column(3).flatten().to_numpy()))
                postings += len(held[-1][3])
                if postings >= BLOCK_POSTINGS or 1024 * len(held) >= BLOCK_DOCS:
                    index()
                    held, postings = [], 0
        if held:
            index()
        yield pa.RecordBatch.from_arrays([pa.array([known.ids[q] for q in found.query.tolist()], pa.int64()), pa.array(found.doc), pa.array(found.score)], ["item_id", "doc_id", "score"])

    some = counted.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    return some.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id") -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents for each item's text.

    A term is a run of ASCII digits and letters and of non-ASCII characters, with A-Z in lower case. Equal scores
    rank by ascending doc_id, and documents that share no term with the item are not listed. Texts
    that are null or without terms match nothing. Repeated items count once, and different texts of one item
    share its ranks; documents without id
    are counted but not listed, and rows that repeat an id are documents of their own.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).where("item_id is not null and text is not null").distinct()
    found, ids, texts, terms = [], [], [], 0

    def close() -> None:
        found.append(cut_lineage(_search(docs, Queries(ids, texts), top), "ranked"))

    for row in asked.orderBy("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        terms += len(set(words_of(row.text)))
        if len(ids) >= BLOCK_QUERIES or terms >= BLOCK_TERMS:
            close()
            ids, texts, terms = [], [], 0
    if ids or not found:
        close()
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
