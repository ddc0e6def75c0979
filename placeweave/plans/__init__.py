"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, tables)`` and returns a DataFrame. Queries that also write files take an
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
holds DuckDB SQL reference implementations of its sibling module, which the tests compare against.
"""
