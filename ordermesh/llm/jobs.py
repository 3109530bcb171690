"""Each operator applied to the tables of a delivery folder, with production parameters."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm import (byte_bpe, chat, decontamination, licenses, near_duplicates, passages, personal_data, quality,
                           ranked_search, secret_ledger, token_files, warc, whitening)
from ordermesh.sources.storage import scratch_path
from ordermesh.sources.store import TableStore


def vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file of ``folder`` (default: $TOKENIZER_DIR), ready for tasks."""
    return byte_bpe.library_json(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list where each document's tokens lie."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                  vocabulary("byte_bpe_50k.json"), path, end_id=0)
    found = token_files.read_token_files(spark, path).select(
        "shard", "file", "doc_id", "first", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return found.join(token_files.file_starts(spark, path), ["shard", "file"]).select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with the rank vocabulary, decode the ids, and give digests of both."""
    source = vocabulary("byte_bpe_50k.tiktoken")
    ids = byte_bpe.encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), source)
    ids = ids.select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    return byte_bpe.decode_ids(ids, source, ["doc_id", "n_tokens", "ids_sha256"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics of all documents and whether the quality rules keep them."""
    return quality.quality_outliers(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), *quality.COUNTS[:5], "base_failed", "kept", "distance")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that all documents name or quote, with the place of the first and last phrase."""
    found = licenses.scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        joined("phrases.label").alias("base_labels"),
        joined(F.concat("phrases.label", "templates.label")).alias("labels"), F.col("coverage").alias("score"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as web archives, read the archives back, and list their records."""
    path = scratch_path(spark, "warc")
    warc.write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as tokens, read the tokens back, and give each conversation's digests.

    A conversation's turns pass one at a time through a running digest.
    """
    source = vocabulary("byte_bpe_50k.json")
    first_control = 1 + max(json.loads(source)["model"]["vocab"].values())
    read = chat.read_chats(chat.format_chats(turns, source, first_control), source, first_control)
    kind = read.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current = None
        result = lambda: {"conv_id": current, "n_turns": n, "turns_sha256": whole.hexdigest(), "loss_chars": chars,
                          "loss_sha256": loss.hexdigest(), "formatted_chars": formatted}
        n = chars = formatted = 0
        for batch in batches:
            done = []
            for conv, _, role, text, learned, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if n and conv != current:
                    done.append(result())
                    n = 0
                if not n:
                    current, chars, formatted, whole, loss = conv, 0, 0, hashlib.sha256(), hashlib.sha256()
                whole.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                n, chars, formatted = n + 1, chars + len(learned), formatted + size
            if done:
                yield pa.RecordBatch.from_pylist(done, pa.schema([(c, batch.schema.field("conv_id").type if c == "conv_id" else kinds[c]) for c in names]))
            last = batch.schema.field("conv_id").type
        if n:
            yield pa.RecordBatch.from_pylist([result()], pa.schema([(c, last if c == "conv_id" else kinds[c]) for c in names]))

    kinds = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    return read.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that documents hold, a row for each document and item."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = decontamination.find_leaks(docs, items)
    return found.select(F.col("row.doc_id").alias("doc_id"), F.inline("leaks"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the document of each group that stays."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words and more that occur in several documents."""
    return passages.repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts by pattern, a digest of their places, and all places."""
    found = personal_data.personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    order = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("at"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("row.doc_id").alias("doc_id"), *map(count, personal_data.PATTERN_KINDS),
                        F.sha2(listed(F.col("patterns")), 256).alias("base_sha256"), listed(F.concat("patterns", "added")).alias("spans"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings, centred and whitened, a row for each of the first components."""
    found = whitening.whitened_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.select("row.vec_id", "component", "n", F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", "explained", "identity_error")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents, scanned with a new ledger: counts by kind, a digest of the base rules' places, and all places."""
    found = secret_ledger.scan_versions(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), TableStore(spark, scratch_path(spark, "secrets")))
    base = [r.kind for r in secret_ledger.BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(count, base), F.sha2(listed(F.filter("findings", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
