"""Predefined queries over a directory of Parquet tables, all using default settings.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame, where ``sf_dir`` contains the tables
defined in ``sources.schemas`` as ``<name>.parquet``. Anything a query writes goes to a temporary
directory on shared storage; use the jobs for persistent output.

Each ``*_sql`` module provides reference DuckDB SQL for the corresponding query module, and the
tests compare their results.
"""
