"""Shared storage for written tables and lineage cuts.

On a cluster every intermediate that must outlive a stage is written to the shared folder
the session names in ``spark.checkpoint.dir`` (falling back to the SQL warehouse folder),
never to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and written intermediates."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder."""
    return f"{shared_dir(spark)}/ordermesh-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later plans start from files.

    Used where a plan both reads and replaces the same table, and where a result feeds
    several writes. Unlike ``localCheckpoint`` the copy survives the loss of an executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    copies = _copies.get()
    if copies is not None:
        copies.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the copies that ``cut_lineage`` writes inside the block when it ends.

    For runs that store all their results before they return.
    """
    token = _copies.set([])
    try:
        yield
    finally:
        for path in _copies.get():
            fs, place = file_system(spark, path)
            fs.delete(place, True)
        _copies.reset(token)
