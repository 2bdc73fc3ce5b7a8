"""hirelake: a Spark-native hiring data warehouse.

The library loads raw CSV batches into staging, sets aside malformed and incomplete
rows, deduplicates and upserts staged loads into final department, job and hire
tables, generates a date dimension, answers the hiring reports, and backs tables up
to Avro and restores them. Every step is a DataFrame transformation, so the same
code runs on a laptop or on a cluster.

Layout:

- ``functions``: column expressions (missing-value tests, record text, hire dates,
  calendar attributes, case-insensitive name keys).
- ``sources``: table readers, CSV line parsing and Avro I/O.
- ``operators``: reusable table operators (calendar, dimension joins, row numbering,
  validation, upsert).
- ``plans``: the warehouse jobs and reports built from the operators.
- ``streaming``: Structured Streaming versions of the loads and counts.
- ``jobs``: ready-to-run entry points taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
