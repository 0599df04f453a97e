"""Predefined jobs, grouped by subject. Each takes a SparkSession and a source directory and returns a DataFrame.

The source directory holds the raw tables as ``<table>.parquet``. Jobs that need only curated tables also
accept the output of ``publish_layers`` as ``PublishedSource(target)``, which skips JSON parsing entirely.

Jobs that write tables take a ``target``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``.

The ``.sql`` file next to each job is its DuckDB reference implementation; see ``crosscheck``.
"""
