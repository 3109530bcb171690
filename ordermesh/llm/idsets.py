"""Rows of a wide table by a set of integer ids, without moving the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.sources.storage import cut_lineage

#: Bitmaps of 4 KB, each for 32,768 ids, that may be sent to every task: 32 MB, or up to 268 million ids.
SENT_BITMAPS = 8_192


def rows_by_id(docs: DataFrame, ids: DataFrame, present: bool = True) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, or with ``present=False`` the others.

    Ids that lie close together fit in few bitmaps, which are sent to the rows. If they take more
    than ``SENT_BITMAPS``, an ordinary join brings rows and ids together. A null id is in no set.
    """
    bitmaps = cut_lineage(ids.where("doc_id is not null").groupBy(F.bitmap_bucket_number("doc_id").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("_bits")), "id-bitmaps")
    if bitmaps.count() > SENT_BITMAPS:
        return docs.join(ids, "doc_id", "left_semi" if present else "left_anti").select(docs.columns)
    place = "bitmap_bit_position(doc_id)"
    bit = F.expr(f"shiftright(cast(conv(hex(substring(_bits, cast({place} div 8 as int) + 1, 1)), 16, 10) as int), cast({place} % 8 as int)) & 1 = 1")
    marked = docs.withColumn("_bucket", F.bitmap_bucket_number("doc_id")).join(F.broadcast(bitmaps), "_bucket", "left")
    found = F.coalesce(bit, F.lit(False))
    return marked.where(found if present else ~found).select(docs.columns)
