"""Row keys for documents, and helpers that join results from narrow tables back to the full rows.

Operators compute their results from keys and numbers to avoid shuffling text. During the join back,
the caller's columns are packed into one struct so their names cannot collide with internal columns.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNHASHABLE_TYPE = re.compile(r"\b(map<|variant\b)")


def row_key(docs: DataFrame) -> Column:
    """Build a ``key`` struct of ``doc_id`` and a row hash, usable as a join key even for null ids.

    Only duplicate rows share a key. Map and variant columns are excluded from the hash.
    """
    hashable_cols = [
        "`" + name.replace("`", "``") + "`"
        for name, dtype in docs.dtypes
        if not _UNHASHABLE_TYPE.search(dtype)
    ]
    # Match the type of a stored key exactly, since a cast in the join would add a second shuffle.
    key_type = (
        f"struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, digest: long>"
    )
    return F.struct("doc_id", F.xxhash64(*hashable_cols)).cast(key_type).alias("key")


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`row_key` is in ``keys``, including duplicates."""
    return _with_row_key(docs).join(keys, "key", "left_semi").select("row.*")


def replicate_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each distinct row according to ``(key, n_copies)``, dropping unmatched rows."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
    return (
        join_source_rows(copy_counts, docs)
        .select("row", exploded_copies)
        .select("row.*")
    )


def join_source_rows(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace ``key`` in ``results`` with the matching row of ``docs``, as a ``row`` struct."""
    joined = _with_row_key(docs).dropDuplicates(["key"]).join(results, "key")
    return joined.select(*results.drop("key").columns, "row")


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(docs), F.struct("*").alias("row"))
