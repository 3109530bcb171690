"""Raw binary files on any storage that Spark writes to.

Spark has no sink for plain binary files, but its text sink writes a string's bytes as they
are. One blob goes into each file, followed by a separator chosen by the file format, so
executors never touch the storage themselves and lost tasks are simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blobs(df: DataFrame, column: str, path: str, separator: str = "\n") -> None:
    """Write each value of a binary column as a file of its own below ``path``, a new folder."""
    (df.select(F.col(column).cast("string").alias("value")).write
     .option("lineSep", separator).option("maxRecordsPerFile", 1).text(path))


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of each file that is not empty."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
