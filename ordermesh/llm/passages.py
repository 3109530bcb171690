"""Passages that repeat across documents, found by compact windows.

Under a hash function, the smallest shingle of a stretch of text stays the smallest for every
stretch around it up to the next smaller shingle on either side. These stretches form a compact
window, a node of the Cartesian tree over the text's hashes, and a text has few windows that are
as wide as the shortest passage sought. Two documents with a common passage have windows with
the same smallest shingle under every hash function, and nearly the same passage under most.

Windows are sorted by hash value; each is linked with the first of its value and with the one before
it, never with all. The first holds however many tasks a value's windows are spread over.
Links of two documents whose intervals overlap under enough hash functions give candidate
passages, which are then compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices
from ordermesh.llm.idsets import rows_by_id
from ordermesh.llm.shingles import SIZE, mixed, shingle_runs
from ordermesh.sources.storage import cut_lineage

#: Shortest passage in words, hash functions, and how many of them must agree on a passage.
PASSAGE_WORDS, HASHES, ENOUGH = 50, 4, 2
#: Share of a passage's shingles that the other document must have.
SIMILAR = 0.75


def compact_windows(values: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Windows at least ``width`` wide over each text's hashes: (text, centre, first, last), in order.

    ``values`` are 32-bit hashes of all texts, ``counts`` their numbers. Of overlapping windows with
    equal hashes, which a repeated phrase yields, the first is kept.
    """
    n = len(counts)
    starts = np.cumsum(counts + 1) - counts
    # Zeros between texts end every window there; the place in the low half makes the leftmost minimum the smallest.
    line = np.zeros(int(counts.sum()) + n + 1, np.uint64)
    owner = np.repeat(np.arange(n), counts)
    at = np.arange(len(values)) + owner + 1
    line[at] = np.maximum(values, 1)
    value = line.copy()
    line = line << np.uint64(32) | np.arange(len(line), dtype=np.uint64)
    levels = [line]
    while 2 ** len(levels) <= max(width, int(counts.max(initial=0)) + 1) and 2 ** len(levels) <= len(line):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    top = int(width).bit_length() - 1
    if top >= len(levels) or len(line) < width:
        return (np.zeros(0, np.int64),) * 4
    least = np.minimum(levels[top][:len(line) - width + 1], levels[top][width - 2**top:][:len(line) - width + 1])
    centre = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    centre = centre[np.concatenate(([True], centre[1:] != centre[:-1])) & (value[centre] > 0)]
    own = value[centre]
    first, last = centre.copy(), centre.copy()
    for k in range(len(levels) - 1, -1, -1):
        span, level = 2**k, levels[k] >> np.uint64(32)
        to = np.maximum(first - span, 0)
        first = np.where((first >= span) & (level[np.minimum(to, len(level) - 1)] >= own), to, first)
        to = np.minimum(last + 1, len(level) - 1)
        last = np.where((last + 1 < len(level)) & (level[to] >= own), last + span, last)
    repeats = np.zeros(len(centre), bool)
    repeats[1:] = (own[1:] == own[:-1]) & (centre[1:] <= last[:-1])
    centre, first, last = (x[~repeats] for x in (centre, first, last))
    text = np.searchsorted(starts, centre, "right") - 1
    return text, centre - starts[text], first - starts[text], last - starts[text]


def _windows(docs: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)
        for part, texts in text_slices(batches):
            values, counts, _ = shingle_runs(texts)
            ids = part.column(0).to_numpy()
            begins = np.cumsum(counts) - counts
            for k, seed in enumerate(seeds):
                text, centre, first, last = compact_windows((values * seed) >> np.uint64(32), counts, width)
                yield pa.RecordBatch.from_arrays([
                    pa.array(values[begins[text] + centre].view(np.int64)), pa.array(np.full(len(text), k, np.int8)), pa.array(ids[text]),
                    *(pa.array(x.astype(np.int32)) for x in (centre, first, last))], ["shingle", "hash", "doc_id", "centre", "first", "last"])

    return docs.mapInArrow(find, "shingle long, hash byte, doc_id long, centre int, first int, last int")


def _overlap(rows: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
    """Links (doc_id, other_id, hash, first, last, shift) of rows (shingle, hash, doc_id, centre, first, last)."""
    left = np.minimum(rows[:, 3] - rows[:, 4], others[:, 3] - others[:, 4])
    right = np.minimum(rows[:, 5] - rows[:, 3], others[:, 5] - others[:, 3])
    return [rows[:, 2], others[:, 2], rows[:, 1], rows[:, 3] - left, rows[:, 3] + right, others[:, 3] - rows[:, 3]]


def _links(windows: DataFrame) -> DataFrame:
    """Each window with the first of its shingle and hash function, and with the last of the document before it there.

    The intervals are the stretches around the common shingle that both windows cover. A task knows
    the first of every value but that which it begins with, as earlier tasks may have some too. Those
    windows get their first in a join of their own, with at most two values a task.
    """
    names = ["doc_id", "other_id", "hash", "first", "last", "shift"]
    order = ["shingle", "hash", "doc_id", "centre"]

    def batch_of(columns: list[np.ndarray], open_rows: np.ndarray) -> pa.RecordBatch:
        n, left = len(columns[0]), len(open_rows)
        own = [pa.concat_arrays([pa.array(c), pa.nulls(left, pa.int64())]) for c in columns]
        return pa.RecordBatch.from_arrays([*own, *(pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(c)]) for c in open_rows.T)], [*names, *(f"own_{c}" for c in (*order, "first", "last"))])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 6), np.int64)
        begun = None
        for batch in batches:
            if not len(batch):
                continue
            rows = np.vstack((kept, np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])))
            begun = rows[0, :2].copy() if begun is None else begun
            at = np.arange(len(rows))
            new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(1)))
            lead = np.maximum.accumulate(np.where(new, at, 0))
            run = np.maximum.accumulate(np.where(new | np.concatenate(([True], rows[1:, 2] != rows[:-1, 2])), at, 0))
            fresh, unsure = at >= len(kept), (rows[:, :2] == begun).all(1)
            first = np.flatnonzero(fresh & ~unsure & (rows[lead, 2] != rows[:, 2]))
            before = np.flatnonzero(fresh & (run > lead) & (unsure | (run - 1 != lead)))
            yield batch_of(_overlap(rows[np.concatenate((first, before))], rows[np.concatenate((lead[first], run[before] - 1))]), rows[fresh & unsure])
            # The value's first window, the last of the document before, and the last of all go on to the next batch.
            kept = rows[np.unique([lead[-1], max(run[-1] - 1, lead[-1]), len(rows) - 1])]
        if begun is not None:
            yield batch_of([np.zeros(0, np.int64)] * 6, kept[:1])

    schema = ", ".join(f"{c} long" for c in (*names, *(f"own_{c}" for c in (*order, "first", "last"))))
    found = cut_lineage(windows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(link, schema), "window-links")
    unsure = found.where("own_shingle is not null").select("own_shingle", "own_hash", F.struct("own_doc_id", "own_centre", "own_first", "own_last").alias("own"))
    firsts = cut_lineage(unsure.groupBy("own_shingle", "own_hash").agg(F.min("own").alias("lead")), "first-windows")
    both = unsure.join(F.broadcast(firsts), ["own_shingle", "own_hash"]).where("own.own_doc_id != lead.own_doc_id")
    part = lambda one, other: F.least(*(F.col(f"{x}.own_{one}") - F.col(f"{x}.own_{other}") for x in ("own", "lead")))
    late = both.select(F.col("own.own_doc_id").alias("doc_id"), F.col("lead.own_doc_id").alias("other_id"), F.col("own_hash").alias("hash"),
                       (F.col("own.own_centre") - part("centre", "first")).alias("first"), (F.col("own.own_centre") + part("last", "centre")).alias("last"),
                       (F.col("lead.own_centre") - F.col("own.own_centre")).alias("shift"))
    return found.where("doc_id is not null").select(names).unionAll(late)


def _passages(links: DataFrame) -> DataFrame:
    """Overlapping intervals of two documents, joined, where enough hash functions take part."""
    order = Window.partitionBy("doc_id", "other_id").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = links.withColumn("new", F.when(F.col("first") <= reach, 0).otherwise(1))
    joined = starts.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (joined.groupBy("doc_id", "other_id", "passage")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.bit_or(F.expr("shiftleft(1, cast(hash as int))")).alias("hashes"),
                 F.min(F.col("first") + F.col("shift")).alias("other_first"), F.max(F.col("last") + F.col("shift")).alias("other_last"))
            .where(F.bit_count("hashes") >= ENOUGH).drop("passage", "hashes"))


def common_stretches(mine: np.ndarray, other: np.ndarray, width: int, similar: float = SIMILAR) -> list[tuple[int, int, float]]:
    """Separate stretches of ``mine``, ``width`` long at least, with more than the share ``similar`` in ``other``: start, end, share.

    The stretch with the most shingles beyond that share comes first out of the whole, then out of what lies on either side.
    """
    there = np.isin(mine, other)
    gain = np.concatenate(([0.0], np.cumsum(np.where(there, 1 - similar, -similar))))
    found, left = [], [(0, len(mine))]
    while left:
        low, high = left.pop()
        if high - low < width:
            continue
        part = gain[low:high + 1]
        end = int(np.argmax(part - np.minimum.accumulate(part)))
        start, end = low + int(np.argmin(part[:end + 1])), low + end
        if end > start:
            left += [(low, start), (end, high)]
            if end - start >= width:
                found.append((start, end, float(there[start:end].mean())))
    return sorted(found)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least ``words`` words that occur, nearly alike, in other documents.

    One row per passage: doc_id, first_word, end_word, other_id, other_first_word, shared. ``other_id``
    is the first document with the passage; that document's own row names one of the others. Texts
    that are null or shorter have no passages; rows without doc_id take no part, and rows with
    one doc_id count as one document.
    """
    width = words - SIZE + 1
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    windows = cut_lineage(_windows(docs, width), "compact-windows")
    found = cut_lineage(_passages(_links(windows)), "passages")
    wanted = found.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id")).distinct()

    # Half of each hash tells the shingles of two passages apart, and halves what is moved.
    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            values, counts, _ = shingle_runs(texts)
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, (values >> np.uint64(32)).astype(np.uint32).view(np.int32))], ["doc_id", "run"])

    sequences = cut_lineage(rows_by_id(docs, wanted).mapInArrow(runs, "doc_id long, run array<int>"), "shingle-runs")
    part = lambda run, first, last: F.slice(run, F.greatest(F.col(first), F.lit(0)).cast("int") + 1, (F.col(last) - F.greatest(F.col(first), F.lit(0)) + 1).cast("int"))
    mine = found.join(sequences, "doc_id").withColumn("mine", part("run", "first", "last")).drop("run")
    theirs = sequences.withColumnRenamed("doc_id", "other_id")
    both = mine.join(theirs, "other_id").withColumn("other", part("run", "other_first", "other_last"))
    names = ["doc_id", "first_word", "end_word", "other_id", "other_first_word", "other_end_word", "shared"]

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, first, other, other_first, a, b in zip(*batch.columns, strict=True):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                for start, end, share in common_stretches(a, b, width):
                    places = np.flatnonzero(np.isin(b, a[start:end]))
                    at, to = first.as_py() + start, max(0, other_first.as_py())
                    rows.append((doc.as_py(), at, at + end - start + SIZE - 1, other.as_py(), to + int(places[0]), to + int(places[-1]) + SIZE, share))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if i == 6 else pa.int64()) for i, c in enumerate(columns)], names)

    verified = cut_lineage(both.select("doc_id", "first", "other_id", "other_first", "mine", "other").mapInArrow(
        verify, ", ".join(f"{c} {'double' if c == 'shared' else 'long'}" for c in names)), "verified-passages")
    first = verified.groupBy(F.col("other_id").alias("doc_id"), F.col("other_first_word").alias("first_word")).agg(
        F.min_by(F.struct(F.col("other_end_word").alias("end_word"), F.col("doc_id").alias("other_id"), F.col("first_word").alias("other_first_word"), "shared"),
                 F.struct("doc_id", "first_word")).alias("x")).select("doc_id", "first_word", "x.*")
    return verified.select(first.columns).unionAll(first)
