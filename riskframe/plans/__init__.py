"""Batch jobs that compose operators over the lender's tables.

Every job takes a SparkSession and ``source``, the raw table directory, and returns a DataFrame.
Jobs that write output also take ``destination``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB queries for the tests.
"""
