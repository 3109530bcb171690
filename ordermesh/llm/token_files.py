"""Token files with random access: directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every id, level 1
the next chunk of those ids that have one, and so on. A bitmap per level says which ids
continue, and a rank directory counts the set bits before every block of 512, so the place of
an id's next chunk is one look-up and a few bytes of bit counting away. Any token is read
without decoding its neighbours, and frequent (small) ids take one byte.

A file holds whole documents in ascending id order and is written by one task:

    magic "DAC1" | shard u32 | file u32 | documents u32 | tokens u64   (big-endian)
    document ids i64, flags u8 (1: the id is null), end of each document u64
    per level, until no id continues: count u64, chunks, bitmap, rank directory u64
                                                                       (little-endian)
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices
from ordermesh.llm.blobs import read_blobs, write_blobs
from ordermesh.llm.byte_bpe import binary_rows, word_encoder
from ordermesh.sources.storage import cut_lineage

MAGIC = b"DAC1"
HEADER = struct.Struct(">4sIIIQ")
RANK_BLOCK = 512
#: A file is closed once it has this many tokens; a document is never cut.
FILE_TOKENS = 1 << 21


def pack(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray, shard: int = 0, number: int = 0) -> bytes:
    """One file's bytes."""
    parts = [HEADER.pack(MAGIC, shard, number, len(doc_ids), len(ids)),
             np.array([i or 0 for i in doc_ids], "<i8"), np.array([i is None for i in doc_ids], "u1"),
             np.cumsum(counts).astype("<u8")]
    left = np.asarray(ids, np.uint32)
    while len(left):
        goes_on = left > 0xFF
        bits = np.packbits(goes_on, bitorder="little")
        ranks = np.concatenate(([0], np.cumsum(np.add.reduceat(goes_on, np.arange(0, len(left), RANK_BLOCK), dtype=np.int64))))
        parts += [np.uint64(len(left)), left.astype("u1"), bits, ranks[:-1].astype("<u8")]
        left = left[goes_on] >> 8
    return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)


class TokenFile:
    """Reads a file's documents and single tokens from its bytes."""

    def __init__(self, data: bytes):
        magic, self.shard, self.number, n, self.tokens = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.data, self.at = data, HEADER.size
        ids, null, self.ends = self._take("<i8", n), self._take("u1", n), self._take("<u8", n).astype(np.int64)
        self.doc_ids = [None if gone else int(i) for i, gone in zip(ids, null, strict=True)]
        self.levels, held = [], self.tokens
        while held:
            if int(self._take("<u8", 1)[0]) != held:
                raise ValueError("a level's length does not fit the level before")
            level = self._take("u1", held), self._take("u1", -(-held // 8)), self._take("<u8", -(-held // RANK_BLOCK))
            self.levels.append(level)
            held = int(level[2][-1]) + self._ones(level[1], (held - 1) // RANK_BLOCK * RANK_BLOCK, held)

    def _take(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, count, self.at)
        self.at += found.nbytes
        return found

    @staticmethod
    def _ones(bits: np.ndarray, start: int, end: int) -> int:
        return int(np.unpackbits(bits[start // 8:-(-end // 8)], count=end - start, bitorder="little").sum()) if end > start else 0

    def token(self, position: int) -> int:
        """The token at a position of the file, from one chunk per level."""
        if not 0 <= position < self.tokens:
            raise IndexError(position)
        value = 0
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[position]) << 8 * depth
            if not bits[position // 8] >> position % 8 & 1:
                break
            block = position // RANK_BLOCK
            position = int(ranks[block]) + self._ones(bits, block * RANK_BLOCK, position)
        return value

    def all_tokens(self) -> np.ndarray:
        """Every token of the file."""
        ids, place = np.zeros(self.tokens, np.uint32), None
        for depth, (chunks, bits, _) in enumerate(self.levels):
            value = chunks.astype(np.uint32) << np.uint32(8 * depth)
            if place is None:
                ids, place = value, np.arange(len(value))
            else:
                ids[place] |= value
            place = place[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)]
        return ids


def write_token_files(docs: DataFrame, source: str, path: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", file_tokens: int = FILE_TOKENS) -> None:
    """Encode every text, append ``end_id``, and write token files below ``path`` in id order.

    Documents with a null id come first; rows that share an id keep together, in the order of
    their texts. A null or empty text leaves the end id alone. ``doc_id`` must be an integer column.
    """
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = word_encoder(source), TaskContext.get().partitionId()
        number, held, waiting = 0, 0, []

        def close() -> pa.RecordBatch:
            names, counts, ids = zip(*waiting, strict=True)
            blob = pack([i for n in names for i in n], np.concatenate(counts), np.concatenate(ids), shard, number)
            return pa.RecordBatch.from_arrays([pa.array([blob], pa.binary())], ["blob"])

        for part, texts in text_slices(batches):
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            waiting.append((part.column(0).to_pylist(), counts + 1, ids))
            held += len(ids)
            if held >= file_tokens:
                yield close()
                number, held, waiting = number + 1, 0, []
        if waiting:
            yield close()

    write_blobs(ordered.mapInArrow(files, "blob binary"), "blob", path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: shard, file, place in the file, doc_id, first token's place in the file, and ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers, the end id included.
    """
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column(0):
                file = TokenFile(blob.as_py())
                n, counts = len(file.doc_ids), np.diff(file.ends, prepend=0)
                rows = pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, file.shard)), pa.array(np.full(n, file.number)), pa.array(np.arange(n)),
                    pa.array(file.doc_ids, pa.int64()), pa.array(file.ends - counts), binary_rows(file.all_tokens(), counts),
                ], ["shard", "file", "place", "doc_id", "first", "ids"])
                yield from (rows.slice(at, 1000) for at in range(0, n, 1000))

    return read_blobs(spark, path).select("content").mapInArrow(
        documents, "shard long, file long, place long, doc_id long, first long, ids binary")


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """Per file: how many tokens all files before it hold. One row a file, written so that Spark knows its size."""
    number = lambda at, size: F.conv(F.hex(F.substring("content", at, size)), 16, 10).cast("long")
    files = read_blobs(spark, path).select(number(5, 4).alias("shard"), number(9, 4).alias("file"), number(17, 8).alias("tokens"))
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = files.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("_shard_start"))
    within = files.select("shard", "file", before(Window.partitionBy("shard").orderBy("file")).alias("_start"))
    starts = within.join(shards, "shard").select("shard", "file", (F.col("_start") + F.col("_shard_start")).alias("start"))
    return cut_lineage(starts, "token-file-starts")
