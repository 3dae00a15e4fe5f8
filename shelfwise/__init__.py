"""shelfwise: multi-market retail catalogue analytics on Apache Spark.

The library ingests one CSV feed per market (or the same deliveries landed as
tables), cleans and deduplicates the rows, parses messy local prices, derives
promotion and US-dollar price columns, publishes the processed catalogue and
answers pricing, promotion, assortment, history and feed-quality questions on
it.  Every step is a plain function from DataFrame to DataFrame built from
native Spark expressions, so Catalyst can push filters into the scans, prune
columns and plan the shuffles.

Packages:

* ``functions``  column-level helpers (price parsing, exact rounding, flags)
* ``sources``    CSV drop folders, landed feed tables, Parquet stages, JDBC
* ``operators``  reusable DataFrame building blocks (cleaning, enrichment,
                 price points, ranking, graph and regression iterations)
* ``plans``      the reports and the staged pipeline
* ``streaming``  Structured Streaming versions of ingest and monitoring jobs
* ``jobs``       one function per report taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
