"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``output_dir`` and return that output, read back from storage. Without
``output_dir`` they write to a new directory under ``spark.checkpoint.dir``.

Each module lists its jobs in ``__all__``. The matching ``*_sql`` module defines equivalent DuckDB
queries, which the tests use as an independent reference.
"""
