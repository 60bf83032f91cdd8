"""sieve: Spark-native cleaning, quality checks and reporting for raw tables and JSON streams.

The package is organised by what a piece of code works on:

* ``sieve.functions``  Column expressions (dates, text, numbers, scores).
* ``sieve.operators``  DataFrame -> DataFrame operators (filters, imputation,
  quality rules, joins and upserts, aggregates, rankings, statistics).
* ``sieve.sources``    Readers and writers (tables, CSV, JSON, staged files,
  documents, warehouse tables).
* ``sieve.streaming``  Structured Streaming jobs (message decoding, flattening,
  idempotent micro-batch sinks, latest-value upserts, file ingestion).
* ``sieve.plans``      The jobs themselves, one module per data domain. Each
  job takes ``(spark, root)`` where ``root`` is a folder holding one Parquet
  table per name, and returns a lazy DataFrame.
"""

__version__ = "0.1.0"
