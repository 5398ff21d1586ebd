"""Predefined queries: functions that take ``(spark, data_dir)`` and read Parquet tables.

Each query that can be expressed in SQL has a matching ``*_SQL`` constant in DuckDB's dialect,
and the tests compare the two results. Queries that write output use the folder ``out``, or a
new scratch folder if none is given.
"""
