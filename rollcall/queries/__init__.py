"""Predefined queries: functions of ``(spark, data_dir)`` that run a job or analysis on a directory.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Where the result can
be expressed in SQL, an adjacent ``<QUERY>_SQL`` constant holds an unoptimized DuckDB reference
implementation; the tests compare the two.
"""
