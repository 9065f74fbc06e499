"""pulpline: a juice retailer's lakehouse, built on the public Apache Spark API.

Raw point-of-sale orders, stores, a product change feed, weather API responses, loyalty
members and an orange-quality survey go through bronze, silver and gold tables to reports
and predictions.  Every job is a DataFrame plan that Catalyst optimises; Structured
Streaming carries the incremental paths and MLlib the models.

Sub-packages:

* ``functions``  column-level helpers: time parsing, store countries, JSON paths, SQL UDFs
* ``operators``  DataFrame -> DataFrame operators: silver cleaning, CDC, marts, tables with
  history, quality rules, governance, lineage, features and models
* ``sources``    scans and sinks: CSV dialects, nested JSON folders, load-once copies,
  payload parsing, exports
* ``streaming``  file-stream ingestion with stored schemas and rescue columns, and
  replay-safe incremental upkeep of derived tables
* ``plans``      jobs that read the raw tables from a folder and write their results
"""

__version__ = "0.1.0"
