"""A folder of Parquet tables with append, replace and partition-overwrite writes.

A table that is replaced as a whole has two places, ``<name>-a`` and ``<name>-b``. A new version
goes to the place that does not hold the current one and counts once it is complete, so a write
that fails leaves the stored table as it was. Other tables lie in ``<name>``.

Writes that read the table they replace first copy their result to the session's shared
folder (``cut_lineage``), because Spark cannot overwrite a path it is reading. Partitioned
overwrites use dynamic partition overwrite, so only the partitions present in the new data
are rewritten; rerunning the same write leaves the same files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.sources.storage import cut_lineage, file_system


def _gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` with each partition's rows in one task, or in a few where they are many, so that not every task writes a file to each."""
    return df.hint("rebalance", *map(F.col, partition_by))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        """The places of a replaced table, that of the newest complete version first."""
        written = {}
        for path in (f"{self.path(name)}-a", f"{self.path(name)}-b"):
            fs, mark = file_system(self.spark, f"{path}/_SUCCESS")
            written[path] = fs.getFileStatus(mark).getModificationTime() if fs.exists(mark) else -1
        return sorted(written, key=written.get, reverse=True) if max(written.values()) >= 0 else []

    def read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(*self._versions(name)[:1] or [self.path(name)])
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
                return None
            raise

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        if partition_by:
            _gathered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(self.path(name))
        else:
            df.write.mode("append").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, staged: bool = False) -> bool:
        """Replace the table with ``df``; an empty result leaves the stored table in place.

        ``staged=True`` says ``df`` already reads only from a written copy (not from this
        table), so it is not copied again before the overwrite.
        """
        staged = df if staged else cut_lineage(df, name)
        if staged.isEmpty():
            return False
        older = self._versions(name)[1:] or [f"{self.path(name)}-a"]
        staged.write.mode("overwrite").parquet(older[0])
        return True

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str],
                             touched: DataFrame | None = None, staged: bool = False) -> None:
        """Rewrite only the partitions present in ``df`` (an idempotent upsert of those partitions).

        ``touched`` lists values of a single integer partition column, one row per partition; a
        stored partition among them that gets no rows becomes empty. ``staged`` is that of ``replace``.
        """
        staged = df if staged else cut_lineage(df, name)
        stored = self.read(name) if touched is not None else None
        if stored is not None:
            column, = partition_by
            emptied = touched.join(staged.select(column).distinct(), column, "left_anti").join(stored.select(column).distinct(), column, "left_semi")
            for row in emptied.collect():
                staged.limit(0).drop(column).write.mode("overwrite").parquet(f"{self.path(name)}/{column}={row[0]}")
        _gathered(staged, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*partition_by).parquet(self.path(name))

    def count(self, name: str) -> int:
        stored = self.read(name)
        return 0 if stored is None else stored.count()
