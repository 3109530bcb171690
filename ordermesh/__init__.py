"""ordermesh: a Spark-native warehouse for food-delivery order, funnel and campaign exports.

The package turns raw order, click-stream and campaign exports into a star schema of
dimensions, facts and aggregates, and answers analytical questions over them. Every
job is a lazy DataFrame plan, so Catalyst and adaptive execution choose the physical
strategy and the same code runs on a laptop or a large cluster.

Layout:

* ``functions``  Column -> Column cleaning rules (phones, numbers, times, names).
* ``operators``  generic DataFrame -> DataFrame building blocks (ordered dedup,
  priority union, gap-free row ids, bucketed as-of matching, measures).
* ``sources``    feed readers, CSV and workbook deliveries, table stores and sinks.
* ``plans``      the table builders and analytical queries of the warehouse.
* ``streaming``  Structured Streaming ingestion that keeps the stored tables current.
"""

__version__ = "0.1.0"
