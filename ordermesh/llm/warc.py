"""Web archives (WARC) in Zstandard form, written and read by executors.

A ``.warc.zst`` file begins with a skippable frame that holds a compression dictionary; each
record is a frame of its own, so a reader can start at any record. Files are written through
Spark's own sink and can lie on any storage that Spark reaches. Each file's dictionary is
trained on the file's own first records.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm.blobs import read_blobs, write_blobs

#: Magic number of the frame that holds the dictionary, and of Zstandard's own frames.
DICTIONARY_FRAME, FRAME = 0x184D2A5D, 0xFD2FB528
#: Spark's sink ends each file with a separator: an empty skippable frame, which readers pass over.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
#: Payloads from this size on are stored once; later copies become revisit records.
REVISIT_BYTES = 100
#: Records that a file's dictionary is trained on, its size, and the uncompressed size of a file.
TRAINING_RECORDS, DICTIONARY_BYTES, FILE_BYTES = 200, 16_384, 16 << 20
#: Bytes that are decoded at a time; what follows a record's end is read again.
PIECE = 16_384
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that has the headers of the response only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join(c for c in url or "" if c not in "\r\n")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """A whole archive file: the dictionary's frame, then a frame for each record."""
    sample = records[:TRAINING_RECORDS]
    try:
        data = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too few or too similar records: their beginnings serve as they are
        data = b"".join(r[:1024] for r in sample)[-DICTIONARY_BYTES:]
    dictionary = zstandard.ZstdCompressionDict(data)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(data)), data, *map(packer.compress, records)])


def frames(data: bytes) -> Iterator[bytes]:
    """Each record of an archive, its frame decoded with the dictionary of the leading frame."""
    unpacker, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError(f"the archive is cut off at byte {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if len(data) < at + 8 + size:
                raise ValueError(f"the archive is cut off at byte {at}")
            if magic == DICTIONARY_FRAME and at == 0:
                content = data[8:8 + size]
                if content[:4] == struct.pack("<I", FRAME):  # the dictionary may be compressed itself
                    content = unpacker.decompress(content)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        if magic != FRAME:
            raise ValueError(f"no frame at byte {at}")
        reader, parts, end = unpacker.decompressobj(), [], at
        while not reader.eof:
            if end >= len(data):
                raise ValueError(f"the archive is cut off in the record at byte {at}")
            parts.append(reader.decompress(data[end:end + PIECE]))
            end += PIECE
        at = min(end, len(data)) - len(reader.unused_data)
        yield b"".join(parts)


def fields_of(head: bytes, first: bytes) -> dict[str, str]:
    """The header fields below a first line that must begin with ``first``; names in lower case."""
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith(first.decode()):
        raise ValueError(f"unexpected first line {lines[0][:40]!r}")
    pairs = [line.partition(":") for line in lines[1:]]
    if not all(colon for _, colon, _ in pairs):
        raise ValueError("a header line has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(data: bytes) -> dict:
    """A record's fields and payload; raises ValueError where headers or lengths don't fit."""
    head, gap, block = data.partition(b"\r\n\r\n")
    fields = fields_of(head, b"WARC/1.")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields):
        raise ValueError(f"mandatory fields are missing: {sorted(missing)}")
    datetime.fromisoformat(fields["warc-date"])
    size = int(fields["content-length"])
    if not gap or len(block) != size + 4 or block[size:] != b"\r\n\r\n":
        raise ValueError(f"a block of {len(block) - 4} bytes is announced with {size}")
    http, gap, payload = block[:size].partition(b"\r\n\r\n")
    length = int(fields_of(http, b"HTTP/1.")["content-length"])
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError("a payload does not fit its length or digest")
    page = lambda name: int(found) if (found := fields.get(name, "")[10:-1]) else None
    return {"page_id": page("warc-record-id"), "url": fields["warc-target-uri"], "record_type": kind,
            "refers_to": page("warc-refers-to"), "payload_bytes": length, "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of (page_id, url, html) as archives below ``path``, a new folder.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest page_id becomes
    a response record and the others refer to it. A null html is an empty payload, a null url an
    empty one. Rows with a null page_id are responses and never referred to; of repeated rows
    with one page_id, each is written as that page's record. All carry the time of this call as their date.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = (rows.where((F.length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first"))
    rows = rows.join(firsts, "digest", "left").withColumn("refers_to", F.expr("if(page_id > first, first, null)"))

    def archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        close = lambda: pa.RecordBatch.from_arrays([pa.array([archive(held)], pa.binary())], ["blob"])
        for batch in batches:
            for row in zip(*(batch.column(n) for n in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                held.append(record(*(v.as_py() for v in row), date))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    write_blobs(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(archives, "blob binary"),
                "blob", path, EMPTY_FRAME)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    A revisit record has no payload of its own. A file that is cut off, or a record whose headers,
    lengths or digest don't fit, stops the read with an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column(0):
                held, size = [], 0
                for data in frames(blob.as_py()):
                    held.append(parse(data))
                    size += len(data)
                    if size >= 1 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return read_blobs(spark, path).select("content").mapInArrow(
        records, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
