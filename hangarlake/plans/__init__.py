"""Prebuilt jobs and reports that run against a data lake directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take
``out_dir``: reuse a directory to resume or overwrite the previous output, or omit it to use a
temporary directory that lasts for the lifetime of the application.

Constants ending in ``_SQL`` hold the DuckDB reference SQL for each query with its default parameters.
The library never runs these statements; the tests use them to compute expected results.
"""
