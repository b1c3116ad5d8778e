"""Helpers for building small DataFrames and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from edgeframe.plans.settings import (
    BLOCK_ROWS,
    BROADCAST_ROWS,
    BUCKET_ROWS,
    HOT_KEY_ROWS,
    PIECE_ROWS,
)
from edgeframe.sources.tables import edges_from_pairs

TINY_LIMITS = {
    BLOCK_ROWS: 64,
    PIECE_ROWS: 40,
    HOT_KEY_ROWS: 20,
    BROADCAST_ROWS: 20,
    BUCKET_ROWS: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_edge_df(spark, pairs):
    """Create an edge DataFrame with long ids, or string ids if any endpoint is a string."""
    has_string_ids = any(
        isinstance(endpoint, str) for pair in pairs for endpoint in pair
    )
    return edges_from_pairs(spark, pairs, "string" if has_string_ids else "long")


def bag(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset, rounding floats to nine decimals."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(normalize_value(value) for value in row) for row in rows)


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert bag(df) == bag(expected_rows)


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_max_partition_rows(df) -> int:
    """Return the row count of the DataFrame's largest partition."""
    return max(bag(df.select(F.spark_partition_id())).values())
