"""Gap-free row numbers within a file, without putting a whole file in one task.

A window over ``partitionBy(file)`` would sort every row of a file in one task, and one
file may hold a large share of all rows. Instead the line numbers are cut into fixed-size
blocks: rows are numbered within ``(file, block)`` (at most ``block_size`` rows per window
partition), and each block's offset is the sum of the row counts of the file's earlier
blocks, a prefix sum over a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_row_id(df: DataFrame, file_col: str, line_col: str, out_col: str = "row_id",
                 block_size: int = 1 << 16) -> DataFrame:
    """Number rows 0, 1, 2, ... within each ``file_col`` in ``line_col`` order.

    ``(file_col, line_col)`` must be unique, as it is for deduplicated export lines.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(line_col) / F.lit(block_size)))
    counts = blocked.groupBy(file_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(file_col, "_blk").orderBy(line_col)
    numbered = blocked.withColumn("_loc", F.row_number().over(within) - 1)
    return (
        numbered.join(offsets, [file_col, "_blk"])
        .withColumn(out_col, (F.col("_off") + F.col("_loc")).cast("long"))
        .drop("_blk", "_off", "_loc")
    )
