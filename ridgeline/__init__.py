"""ridgeline: composable PySpark DataFrame jobs for batch and streaming analytics.

The library is organised by what a module touches:

* ``ridgeline.sources``   – readers and writers: text, delimited and nested text,
  catalog tables, views, keyed upserts and JDBC transfers.
* ``ridgeline.functions`` – Column expressions: tokenizers, strict number and date
  parsing, JSON field access, string features, primality.
* ``ridgeline.operators`` – DataFrame -> DataFrame operators: relational helpers,
  text analytics, graphs, sparse matrices and machine learning.
* ``ridgeline.streaming`` – Structured Streaming jobs over landed files and feeds.
* ``ridgeline.plans``     – ready-made jobs over named tables; each takes
  ``(spark, root)`` where ``root`` is a folder of ``<table>.parquet`` files.

Every operator builds a lazy plan; nothing is collected to the driver except
one-row scalars (a maximum, a total) that parameterise a later step.
"""

__version__ = "0.1.0"
