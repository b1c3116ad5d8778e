"""Predefined queries over a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish tables write to a
scratch directory; call the job directly to choose the output path. The constants ending in ``_SQL``
are independent reference implementations in DuckDB SQL, which the tests compare results against.
"""
