"""From raw documents to training tokens, one stage after the other.

Each stage takes all that the one before has kept and writes its result as Parquet below the
session's shared folder. Only the last changes the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality
from ordermesh.llm.jobs import vocabulary
from ordermesh.sources.storage import scratch_path, temporary_copies


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.quality_outliers(docs).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.find_leaks(docs, items).where(F.size("leaks") == 0).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; n_chars follows the text."""
    found = personal_data.personal_data(docs).select("row.*", F.col("redacted").alias("_redacted"))
    text = F.coalesce("_redacted", "text")
    chars = F.when(F.col("_redacted").isNull(), F.col("n_chars")).otherwise(F.length("_redacted")).cast(docs.schema["n_chars"].dataType)
    return found.withColumns({"n_chars": chars, "text": text}).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers."""
    ids = byte_bpe.encode_texts(docs, vocabulary("byte_bpe_50k.tiktoken"), keep=["doc_id", "lang", "source"])
    return ids.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a delivery folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        with temporary_copies(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
