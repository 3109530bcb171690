"""Relational-database export of the warehouse tables through Spark's JDBC writer.

Facts are appended, dimensions and aggregates replaced; an empty result leaves the stored
table. Each executor writes its partitions over its own connection, in ``batchsize``
statements; ``num_partitions`` caps the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACTS = ("fact_orders", "fact_order_items", "fact_order_geo", "fact_funnel", "fact_funnel_wa", "fact_campaigns")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict | None = None,
               batchsize: int = 10_000, num_partitions: int | None = None) -> None:
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if mode == "overwrite":
        # Keep the table definition (and grants) and only replace its rows.
        writer = writer.option("truncate", "true")
    writer.mode(mode).save()


def export_warehouse(spark: SparkSession, warehouse_root: str, url: str, properties: dict | None = None,
                     tables=None) -> None:
    """Write the stored warehouse tables to a database: append facts, replace the rest."""
    from ordermesh.plans.warehouse import TABLES, stored_table

    for name in tables or TABLES:
        df = stored_table(spark, warehouse_root, name)
        if name in FACTS:
            write_jdbc(df, url, name, "append", properties)
        elif not df.isEmpty():
            write_jdbc(df, url, name, "overwrite", properties)
