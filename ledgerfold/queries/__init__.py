"""Predefined queries that run each job on a data directory. Every query is a function of ``(spark, data_dir)``.

Queries that write files or tables return the stored data. They write to ``folder`` and resume from it on reruns,
or use a scratch directory if it is omitted. Queries with exact results have a matching ``<NAME>_SQL`` constant:
a simple, unoptimized DuckDB reference query that the tests compare the function's output against.
"""
