"""Near-duplicate documents with an LSH forest over MinHash signatures.

Each document has several signatures of a few min-hashes. Every signature gives one sorted
order of all documents (a tree of the forest). Documents that share a longest common prefix
there are neighbours, and neighbours are candidates. How deep a prefix must be adapts to the
region: where few documents share the first values, all of them are compared; in a crowd,
those that stand next to each other and so share the longest prefixes. Every candidate pair is
confirmed on the full shingle sets.

In a crowd, a text and its separately edited copies may stand far apart: the copies are like the
text, but not like each other. So each member of a crowd that links have not joined is also
compared with the crowd's most central documents, those that agree with most of its common
min-hashes. This is repeated with the members still apart until it adds no link. Two members may
also be more like each other than like the rest, as when many texts follow one template. So the members
get signatures once more, without the shingles of the crowd's central documents: only what is left
tells such a pair apart, and one common min-hash of it makes a candidate.

Texts with equal shingle sets are brought together first and take part once. Orders are cut
into ranges of equal size, so no value, however common, falls to one task; documents at the
cuts are compared in a pass of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices
from ordermesh.llm.components import connected_components
from ordermesh.llm.idsets import rows_by_id
from ordermesh.llm.shingles import mixed, shingle_sets
from ordermesh.sources.storage import cut_lineage

#: Sorted orders, and min-hashes in each signature.
TREES, DEPTH = 16, 6
#: Neighbours share at least so many min-hashes; regions of up to ALL documents are compared
#: pair by pair, larger ones within NEXT places.
LEAST, ALL, NEXT = 2, 12, 3
#: Central documents of a larger region that all its members are compared with at a time.
CENTRES = 2
#: Four bits of each of 64 min-hashes travel with a document; neighbours that agree in fewer than
#: AGREE of them are no candidates. Documents at the limit of 75 % agree in 49, give or take 3.4.
SKETCH, AGREE = 64, 33
#: Min-hashes of what sets a member of a crowd apart.
OWN = 32
#: Percentage of the union that two documents must share.
SIMILAR = 75


def signatures(values: np.ndarray, counts: np.ndarray, hashes: int = TREES * DEPTH) -> np.ndarray:
    """``hashes`` min-hashes for each non-empty set, as 32-bit values; ``DEPTH`` of them make a signature."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(starts), hashes), np.uint32)
    seeds = mixed(np.arange(1, hashes + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
    for k, seed in enumerate(seeds if len(starts) else []):
        out[:, k] = np.minimum.reduceat((values * seed) >> np.uint64(32), starts)
    return out


def agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many of the sketches' four-bit values each pair of rows agrees."""
    differ = left ^ right
    return ((differ & 15) == 0).sum(1) + ((differ >> 4) == 0).sum(1)


def _profiles(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the set, and the signatures (null for an empty set)."""
    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            values, counts = shingle_sets(texts)
            has = counts > 0
            starts = (np.cumsum(counts) - counts)[has]
            prints = np.zeros((len(counts), 2), np.uint64)
            if len(starts):
                prints[has, 0] = np.add.reduceat(values, starts)
                prints[has, 1] = np.add.reduceat(mixed(values), starts)
            hashes = signatures(values, counts)
            bits = (hashes[:, :SKETCH] & 15).astype(np.uint8)
            rows, sketches = iter(hashes.astype(">u4")), iter(bits[:, ::2] << 4 | bits[:, 1::2])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts), pa.array([p.tobytes() for p in prints], pa.binary()),
                 pa.array([next(rows).tobytes() if x else None for x in has], pa.binary()),
                 pa.array([next(sketches).tobytes() if x else None for x in has], pa.binary())],
                ["doc_id", "n_shingles", "print", "signature", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n_shingles long, print binary, signature binary, sketch binary")


def neighbours(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs (places in the sorted order) among rows of (tree, min-hashes...)."""
    n = len(keys)
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    region = np.concatenate(([0], np.cumsum((keys[1:, :1 + LEAST] != keys[:-1, :1 + LEAST]).any(1))))
    size = np.bincount(region)[region]
    a, b = [], []
    for step in range(1, ALL):
        near = np.flatnonzero((region[step:] == region[:-step]) & ((size[step:] <= ALL) | (step <= NEXT)))
        if not len(near):
            break
        a.append(near)
        b.append(near + step)
    return np.concatenate([*a, np.zeros(0, np.int64)]), np.concatenate([*b, np.zeros(0, np.int64)])


def _candidates(profiles: DataFrame, trees: int = TREES) -> DataFrame:
    """Distinct pairs (a, b), a < b, of neighbours in any order."""
    width = 4 * DEPTH
    rows = profiles.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "signature", "sketch")
    rows = rows.select("tree", F.expr(f"concat(substring(signature, tree * {width} + 1, {width}), sketch)").alias("key"), "doc_id")

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs, and as rows with a key those documents at the range's two ends that may have neighbours beyond."""
        kept, edge, first = None, 2 * ALL, True
        schema = ["a", "b", "tree", "key"]

        def border(rows: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([rows.column(2), pa.nulls(len(rows), pa.int64()), rows.column(0), rows.column(1)], schema)

        for batch in batches:
            if kept is not None:
                batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
            elif first:
                yield border(batch.slice(0, edge))
                first = False
            old = 0 if kept is None else len(kept)
            data = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), -1)
            hashes, sketch = np.ascontiguousarray(data[:, :width]).view(">u4"), data[:, width:]
            ids = batch.column(2).to_numpy()
            a, b = neighbours(np.column_stack((batch.column(0).to_numpy(), hashes)))
            a, b = a[b >= old], b[b >= old]
            alike = agreement(sketch[a], sketch[b]) >= AGREE
            a, b = ids[a[alike]], ids[b[alike]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.binary())], schema)
            kept = batch.slice(max(0, len(batch) - edge))
        if kept is not None:
            yield border(kept)

    kinds = "a long, b long, tree int, key binary"
    found = rows.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id").mapInArrow(pairs, kinds)
    found = cut_lineage(found, "neighbours")
    ends = found.where("b is null").select("tree", "key", F.col("a").alias("doc_id")).distinct()
    ends = ends.coalesce(1).sortWithinPartitions("tree", "key", "doc_id").mapInArrow(pairs, kinds)
    return found.unionAll(ends).where("a < b").select("a", "b").distinct()


def central(region: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Places of the ``CENTRES`` rows of each region whose four-bit values are the most common there."""
    order = np.argsort(region, kind="stable")
    values = np.stack((sketch & 15, sketch >> 4), 2).reshape(len(sketch), -1).astype(np.int64) + 16 * np.arange(2 * sketch.shape[1])
    found = [np.zeros(0, np.int64)]
    for rows in np.split(order, np.flatnonzero(np.diff(region[order])) + 1):
        own = values[rows]
        score = np.bincount(own.ravel(), minlength=1)[own].sum(1)
        found.append(rows[np.argsort(-score, kind="stable")[:CENTRES]])
    return np.concatenate(found)


def _crowds(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """(region, doc_id, sketch) for regions of more than ``ALL`` documents that ``labels`` do not all join."""
    places = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = _labelled(profiles.select("doc_id", "signature", "sketch"), labels).select("doc_id", "component", "sketch", "signature", places)
    rows = rows.select(F.expr(f"xxhash64(tree, substring(signature, tree * {4 * DEPTH} + 1, {4 * LEAST}))").alias("region"), "doc_id", "component", "sketch")
    apart = rows.groupBy("region").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(apart.where((F.col("n") > ALL) & (F.col("low") < F.col("high"))).select("region"), "region", "left_semi").drop("component")


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the component of their doc_id, which is the document itself where it has no links."""
    return rows.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _centres(members: DataFrame) -> DataFrame:
    """The most central members of each region: first of each batch's share of it, then of those."""
    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sketch = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(batch), -1)
                yield batch.take(pa.array(central(batch.column(0).to_numpy(), sketch)))

    kinds = "region long, doc_id long, sketch binary"
    some = members.select("region", "doc_id", "sketch").mapInArrow(choose, kinds)
    return some.repartition("region").sortWithinPartitions("region", "doc_id").mapInArrow(choose, kinds)


def _central_pairs(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of a region's members and centres that lie in different components."""
    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(len(batch), -1) for i in (2, 3))
                yield batch.select([0, 1]).filter(pa.array(agreement(left, right) >= AGREE))

    others = centres.select("region", *(F.col(c).alias(f"centre_{c}") for c in ("doc_id", "component", "sketch")))
    both = members.join(others, "region").where("component != centre_component")
    return both.select(F.least("doc_id", "centre_doc_id").alias("a"), F.greatest("doc_id", "centre_doc_id").alias("b"), "sketch", "centre_sketch") \
        .mapInArrow(alike, "a long, b long").distinct()


def _sets(docs: DataFrame) -> DataFrame:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            values, counts = shingle_sets(texts)
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, values.view(np.int64))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def _own_profiles(docs: DataFrame, crowds: DataFrame) -> DataFrame:
    """(doc_id, signature, sketch) of each member of ``crowds``, from the shingles that its largest crowd's centres lack."""
    sizes = crowds.groupBy("region").agg(F.count("*").alias("n"))
    largest = cut_lineage(crowds.join(sizes, "region").groupBy("doc_id").agg(F.max_by(F.struct("region", "sketch"), F.struct("n", "region")).alias("x")).select("doc_id", "x.*"), "largest-crowds")
    sets = cut_lineage(_sets(rows_by_id(docs, largest.select("doc_id"))), "crowd-sets")
    usual = _centres(largest).select("region", "doc_id").join(sets, "doc_id").groupBy("region").agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("usual"))
    own = largest.join(sets, "doc_id").join(usual, "region").select("doc_id", "sketch", F.array_except("shingles", "usual").alias("own")).where(F.size("own") > 0)

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                counts = batch.column(2).value_lengths().to_numpy().astype(np.int64)
                hashes = signatures(batch.column(2).flatten().to_numpy().view(np.uint64), counts, OWN).astype(">u4")
                # Each min-hash stands twice, as two equal values make neighbours; the next ones order large groups.
                rows = np.stack([hashes, *(np.roll(hashes, -k, 1) for k in range(DEPTH - 1))], 2)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1)], ["doc_id", "signature", "sketch"])

    return own.select("doc_id", "sketch", "own").mapInArrow(profile, "doc_id long, signature binary, sketch binary")


def _confirmed(docs: DataFrame, pairs: DataFrame, similar: int) -> DataFrame:
    """Those of ``pairs`` whose full shingle sets share ``similar`` percent of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = cut_lineage(_sets(rows_by_id(docs, wanted)), "shingle-sets")
    left = pairs.join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "left"}), "a")
    both = left.join(sets.withColumnsRenamed({"doc_id": "b", "shingles": "right"}), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= similar * (F.size("left") + F.size("right") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similar: int = SIMILAR) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles share at least ``similar`` percent
    of their union; ``component_id`` is the smallest doc_id that links lead to, and that document is
    kept. Texts that are null or without words are linked with nothing. Rows with one doc_id count
    as linked; rows without one stay alone and are kept.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profiles = cut_lineage(_profiles(docs), "signatures")
    usable = profiles.where("doc_id is not null and signature is not null")
    same = usable.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    firsts = cut_lineage(same.select("first", "print", "n_shingles", "n"), "distinct-sets")
    single = usable.join(firsts.select(F.col("first").alias("doc_id"), "print", "n_shingles"), ["doc_id", "print", "n_shingles"], "left_semi")
    links = cut_lineage(_confirmed(docs, cut_lineage(_candidates(single), "candidates"), similar), "near-links")
    copies = usable.join(firsts.where("n > 1"), ["print", "n_shingles"]).where("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    links = links.unionAll(copies)
    components = connected_components(links)
    crowds = cut_lineage(_crowds(single, components), "crowds")
    served = None
    while not crowds.isEmpty():
        members = cut_lineage(_labelled(crowds, components), "crowd-members")
        # Members that are joined with an earlier centre of their region need no other.
        apart = members if served is None else members.join(_labelled(served, components).select("region", "component").distinct(), ["region", "component"], "left_anti")
        centres = cut_lineage(_labelled(_centres(apart), components), "centres")
        pairs = cut_lineage(_central_pairs(members, centres), "central-pairs")
        if pairs.isEmpty():
            break
        added = cut_lineage(_confirmed(docs, pairs, similar), "central-links")
        if added.isEmpty():
            break
        links = links.unionAll(added)
        components = connected_components(links)
        centres = centres.select("region", "doc_id")
        served = centres if served is None else served.unionAll(centres)
    crowds = cut_lineage(_crowds(single, components), "crowds") if served is not None else crowds
    if not crowds.isEmpty():
        alike = _labelled(_candidates(_own_profiles(docs, crowds), OWN).withColumnRenamed("a", "doc_id"), components).withColumnsRenamed({"doc_id": "a", "component": "left"})
        alike = _labelled(alike.withColumnRenamed("b", "doc_id"), components).where(F.col("left") != F.col("component")).select("a", F.col("doc_id").alias("b"))
        added = cut_lineage(_confirmed(docs, cut_lineage(alike, "own-pairs"), similar), "own-links")
        if not added.isEmpty():
            # Only the groups that the new links join are gone through again, not all links.
            ends = _labelled(added.withColumnRenamed("a", "doc_id"), components).select("b", F.col("component").alias("left"))
            ends = _labelled(ends.withColumnRenamed("b", "doc_id"), components).select(F.col("left").alias("a"), F.col("component").alias("b")).distinct()
            joined = connected_components(ends).select(F.col("node").alias("component"), F.col("component").alias("joined"))
            every = _labelled(usable.select("doc_id").distinct(), components).join(joined, "component", "left")
            components = every.select(F.col("doc_id").alias("node"), F.coalesce("joined", "component").alias("component"))
    result = profiles.join(components, profiles["doc_id"] == components["node"], "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that have a near-duplicate with a smaller doc_id.

    Of rows that share a doc_id one stays; rows without doc_id stay.
    """
    found = near_duplicates(docs)
    gone = cut_lineage(found.where("not kept").select("doc_id").distinct(), "duplicates")
    repeated = cut_lineage(found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    left = rows_by_id(docs, gone, present=False)
    if not repeated.isEmpty():
        once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        left = left.join(repeated, "doc_id", "left_anti").unionByName(once)
    return left.select(docs.columns)
