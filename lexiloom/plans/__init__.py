"""Built-in analysis jobs. Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write tables also take ``output_dir``. Each job module has a companion ``*_sql`` module with
equivalent DuckDB queries, which the tests use as reference implementations.
"""
