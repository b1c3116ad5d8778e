"""Helpers for loading tables and creating small DataFrames from in-memory values."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def register_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a Parquet table as a uniquely named temporary view, and return the view name."""
    view_name = f"{name}_{uuid.uuid4().hex}"
    load_table(spark, data_dir, name).createTempView(view_name)
    return view_name


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so that reading it needs no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def edges_from_pairs(
    spark: SparkSession, pairs: Iterable[Sequence], id_type: str = "long"
) -> DataFrame:
    """Create an edge DataFrame from literal ``(src, dst)`` pairs."""
    return literal_table(spark, pairs, f"src {id_type}, dst {id_type}")


def quote_table_name(table: str) -> str:
    """Quote each part of a dot-separated table name for use in SQL."""
    return ".".join(
        "`" + part.strip("`").replace("`", "``") + "`" for part in table.split(".")
    )


def quote_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
