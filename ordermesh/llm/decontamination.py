"""Benchmark decontamination with a BM25 index of the test items and block-max WAND.

The test items are the indexed side and every training passage is a query. Scores are BM25
sums divided by the item's score for itself: 1 means that a passage has all of the item's
words, and one threshold fits short and long items. All items above it are retrieved, then
question and answer are compared with the passage word by word.

Items are indexed in blocks of bounded size; each block is sent to the tasks, which go over all
documents. The documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices
from ordermesh.llm.byte_bpe import spread
from ordermesh.llm.words import words_of

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach, and of its question's and answer's words.
THRESHOLD, QUESTION, ANSWER = 0.6, 0.6, 0.5
#: Items and words in one block of the index, and postings that share a maximum.
BLOCK_ITEMS, BLOCK_WORDS, POSTINGS = 20_000, 2_000_000, 32


@dataclass
class Item:
    item_id: int
    question: list[bytes]
    answer: list[bytes]


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of a part's words that stand in runs of three (or the whole part) also found in the passage."""
    if not part:
        return 1.0
    size = min(3, len(part))
    there = set(zip(*(passage[i:] for i in range(size)), strict=False))
    covered = {i + k for i, run in enumerate(zip(*(part[j:] for j in range(size)), strict=False)) if run in there for k in range(size)}
    return len(covered) / len(part)


class Postings:
    """Items that hold a term, in order, with weights and the largest weight of every ``POSTINGS`` of them."""

    __slots__ = ("items", "weights", "most", "block_most")

    def __init__(self, items: list[int], weights: list[float]):
        self.items, self.weights, self.most = items, weights, max(weights)
        self.block_most = [max(weights[i:i + POSTINGS]) for i in range(0, len(weights), POSTINGS)]

    def seek(self, at: int, item: int) -> int:
        """The first posting from ``at`` on whose item is not below ``item``; whole blocks are skipped."""
        n = len(self.items)
        while at < n and self.items[min(n, (at // POSTINGS + 1) * POSTINGS) - 1] < item:
            at = (at // POSTINGS + 1) * POSTINGS
        while at < n and self.items[at] < item:
            at += 1
        return min(at, n)


class ItemIndex:
    """BM25 postings of one block of items.

    ``frequency`` has the number of items with each term and ``n`` the number of all items, over
    every block, and ``mean_words`` their mean length.
    """

    def __init__(self, items: list[Item], frequency: dict[bytes, int], n: int, mean_words: float, threshold: float = THRESHOLD):
        self.items, self.threshold = items, threshold
        self.terms: dict[bytes, int] = {}
        lists: list[tuple[list[int], list[float]]] = []
        rare: list[tuple[int, int, float]] = []
        self.common = np.zeros(len(items))
        self.longest = 16
        for i, item in enumerate(items):
            words = item.question + item.answer
            self.longest = max(self.longest, len(words))
            counts: dict[bytes, int] = {}
            for w in words:
                counts[w] = counts.get(w, 0) + 1
            # A passage may hold a word once that an item repeats, so presence counts, not frequency.
            norm = K1 * (1 - B + B * len(words) / mean_words)
            weights = {w: np.log1p((n - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c * (K1 + 1) / (c + norm) for w, c in counts.items()}
            whole = sum(weights.values())
            left = 0.0
            for w in sorted(weights, key=lambda w: (weights[w], w)):
                weight = weights[w] / whole
                t = self.terms.setdefault(w, len(self.terms))
                if t == len(lists):
                    lists.append(([], []))
                lists[t][0].append(i)
                lists[t][1].append(weight)
                # The lightest words, up to half the threshold, can't decide alone whether an item is reached.
                if left + weight <= threshold / 2:
                    left += weight
                else:
                    rare.append((t, i, weight))
            self.common[i] = left
        self.postings = [Postings(*x) for x in lists]
        rare.sort()
        terms = np.array([t for t, _, _ in rare], np.int64)
        self.rare_items = np.array([i for _, i, _ in rare], np.int64)
        self.rare_weights = np.array([w for _, _, w in rare])
        self.rare_starts = np.searchsorted(terms, np.arange(len(lists)))
        self.rare_counts = np.bincount(terms, minlength=len(lists))

    def likely(self, codes: np.ndarray, stretch: np.ndarray) -> np.ndarray:
        """Stretches k for which k and k + 1 together may reach an item, by the deciding words' weights.

        ``codes`` are term numbers (-1: none) and ``stretch`` says where each word lies, rising.
        """
        known = np.flatnonzero(codes >= 0)
        known = known[self.rare_counts[codes[known]] > 0]
        counts = self.rare_counts[codes[known]]
        hits = spread(self.rare_starts[codes[known]], counts)
        n = len(self.items)
        key, group = np.unique(np.repeat(stretch[known], counts) * n + self.rare_items[hits], return_inverse=True)
        sums = np.bincount(group, self.rare_weights[hits], len(key))
        needed = self.threshold - self.common[key % n] - 1e-9
        after = np.searchsorted(key, key + n)
        beside = np.where(key[np.minimum(after, len(key) - 1)] == key + n, sums[np.minimum(after, len(key) - 1)], 0) if len(key) else sums
        both = key[sums + beside >= needed] // n
        # An item may also lie wholly in the later stretch of a pair.
        return np.unique(both)

    def search(self, terms: set[int]) -> list[tuple[int, float]]:
        """All items whose score for these terms reaches the threshold, by block-max WAND."""
        cursors = [[p.items[0], 0, p] for p in (self.postings[t] for t in terms)]
        found, end = [], len(self.items)
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for k, (_, _, p) in enumerate(cursors):
                bound += p.most
                if bound >= self.threshold - 1e-9:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # The blocks that hold the pivot's item may rule it out, and every item up to their nearest end.
            bound, nearest = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            for _, at, p in cursors[:pivot + 1]:
                place = p.seek(at, item)
                if place < len(p.items):
                    block = place // POSTINGS
                    bound += p.block_most[block]
                    nearest = min(nearest, p.items[min(len(p.items), (block + 1) * POSTINGS) - 1] + 1)
            if bound < self.threshold - 1e-9:
                target = max(nearest, item + 1)
            else:
                score = 0.0
                for c in cursors[:pivot + 1]:
                    place = c[2].seek(c[1], item)
                    if place < len(c[2].items) and c[2].items[place] == item:
                        score += c[2].weights[place]
                if score >= self.threshold - 1e-9:
                    found.append((item, score))
                target = item + 1
            for c in cursors[:pivot + 1]:
                c[1] = c[2].seek(c[1], target)
                c[0] = c[2].items[c[1]] if c[1] < len(c[2].items) else end
            cursors = [c for c in cursors if c[0] < end]
        return found

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text, the items it holds, with the best score, both overlaps and the passage's first and end word."""
        words = [words_of(t) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # Passages are pairs of neighbouring stretches as long as the longest item, so one holds any item whole.
        stretches = sizes // self.longest + 2
        first = np.cumsum(stretches) - stretches + 1
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        get = self.terms.get
        codes = np.fromiter((get(w, -1) for w in chain.from_iterable(words)), np.int64, len(owner))
        out: list[list[dict]] = [[] for _ in texts]
        best: dict[tuple[int, int], dict] = {}
        for k in self.likely(codes, first[owner] + place // self.longest).tolist():
            doc = int(np.searchsorted(first, k, "right")) - 1
            start = (k - int(first[doc])) * self.longest
            passage = words[doc][start:start + 2 * self.longest]
            for i, score in self.search({t for w in passage if (t := get(w)) is not None}):
                item = self.items[i]
                question, answer = overlap(item.question, passage), overlap(item.answer, passage)
                if question >= QUESTION and answer >= ANSWER and score > best.get((doc, i), {"score": 0})["score"]:
                    best[doc, i] = {"item_id": item.item_id, "score": min(1.0, score), "question": question, "answer": answer,
                                    "first_word": start, "end_word": start + len(passage)}
        for (doc, _), leak in sorted(best.items()):
            out[doc].append(leak)
        return out


LEAK = "array<struct<item_id:long,score:double,question:double,answer:double,first_word:long,end_word:long>>"
_LEAK = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()),
                            ("answer", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())]))


def item_indexes(items: DataFrame, threshold: float = THRESHOLD) -> Iterator[ItemIndex]:
    """Index blocks over (item_id, question, answer), with term statistics over all items.

    Items without words, or without id, are left out. Spark counts the terms; the items arrive
    in order of their ids, a block at a time, each with the frequencies of its own terms.
    """
    blank = F.regexp_replace(F.translate(F.concat_ws(" ", "question", "answer"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                             r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    items = items.where("item_id is not null").select("item_id", "question", "answer", F.split(F.trim(blank), " ").alias("words"))
    items = items.where("words[0] != ''").dropDuplicates(["item_id", "question", "answer"])
    totals = items.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean")).first()
    terms = items.select("item_id", "question", "answer", F.explode(F.array_distinct("words")).alias("term"))
    counted = terms.join(terms.groupBy("term").agg(F.count("*").alias("n")), "term")
    rows = counted.groupBy("item_id", "question", "answer").agg(F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("terms"))
    held, words, frequency = [], 0, {}
    for row in rows.orderBy("item_id", "question", "answer").toLocalIterator():
        held.append(Item(row.item_id, words_of(row.question), words_of(row.answer)))
        words += len(held[-1].question) + len(held[-1].answer)
        frequency |= {t.encode(): n for t, n in row.terms.items()}
        if len(held) >= BLOCK_ITEMS or words >= BLOCK_WORDS:
            yield ItemIndex(held, frequency, totals.n, totals.mean, threshold)
            held, words, frequency = [], 0, {}
    if held:
        yield ItemIndex(held, frequency, totals.n, totals.mean, threshold)


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``row``, a struct of all columns of ``docs``, and ``leaks``, the test items that its text holds.

    ``items`` has item_id, question and answer; a null answer, or one without words, counts as
    found. Texts that are null or hold no item have an empty list; repeated rows stay.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.array().cast(LEAK).alias("leaks"))
    kind = rows.schema["row"].dataType.simpleString()
    spark = docs.sparkSession

    def scan(found: DataFrame, index: ItemIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in text_slices(batches, text, row="row"):
                leaks = [old + new for old, new in zip(part.column(1).to_pylist(), shared.value.leaks(texts), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(leaks, _LEAK)], ["row", "leaks"])

        return found.select("row", "leaks").mapInArrow(search, f"row {kind}, leaks {LEAK}")

    return reduce(scan, item_indexes(items, threshold), rows)


def question_and_answer(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """(item_id, question, answer) of items given as one text: the last sentence is the answer."""
    last = r"^([\s\S]*[.!?\n])\s*([^.!?\n]+[.!?]*\s*)$"
    split = F.col(text).rlike(last)
    return benchmark.select("item_id", F.when(split, F.regexp_extract(text, last, 1)).otherwise(F.col(text)).alias("question"),
                            F.when(split, F.regexp_extract(text, last, 2)).alias("answer"))
