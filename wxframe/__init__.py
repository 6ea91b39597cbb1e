"""wxframe: batch and streaming analytics for keyed station observations on Spark.

The library reads delivered station reports (weather readings), the station
registry, the yearly report inventory, free-text station notes and users'
statistic requests, and computes per-station statistics, data-quality audits,
text statistics and regression features with Spark's DataFrame API.

Layout:

* ``functions``  column expressions (missing markers, dates, text tokens, geometry)
* ``sources``    readers for parquet tables, headered CSV and plain text
* ``operators``  DataFrame -> DataFrame building blocks
* ``sinks``      append-only tables, text reports, replaced tables and partitions,
                 and keyed tables
* ``plans``      end-to-end jobs that take ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
