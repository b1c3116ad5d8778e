"""Joins that stay balanced when a hub or a giant component holds much of the rows.

Adaptive execution splits a skewed join only in some plan shapes, and never when an aggregate
feeds it. So hot keys are found in a sample and salted explicitly. The sample only steers where
rows go; it never changes a result.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from edgeframe.functions.ends import explode_endpoints
from edgeframe.plans.settings import BROADCAST_ROWS, HOT_KEY_ROWS, limit, max_tasks

_SALT = "_salt"
# The cap on salted keys is the task count or this value, whichever is larger. No key beyond the
# cap can then hold more than one task's share of the rows.
_MIN_HOT_KEY_LIMIT = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that have too many rows for one task. Falsy when empty."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contains(self, *key: str | Column) -> Column:
        return F.xxhash64(*key).isin(*self.hashes) if self else F.lit(False)


def find_hot_keys(rows: DataFrame, *key: str, n_rows: int | None = None) -> HotKeys:
    """Find the hot values of ``key``. Pass ``n_rows`` to skip sampling on small tables."""
    if _too_small_to_skew(rows, n_rows):
        return HotKeys()
    return _find_hot_keys_in_sample(_sample(rows), *key)


def find_hubs(edges: DataFrame, n_rows: int | None = None) -> HotKeys:
    """Find the vertices that are hot keys, counting both edge endpoints."""
    if _too_small_to_skew(edges, n_rows):
        return HotKeys()
    return _find_hot_keys_in_sample(_sample(edges).select(explode_endpoints()), "node")


def find_hot_values(
    rows: DataFrame, table: DataFrame, on: str, value_col: str
) -> HotKeys:
    """Find the values of ``table[value_col]`` that are hot after joining ``rows`` to ``table``."""
    return _find_hot_keys_in_sample(_sample(rows).join(table, on), value_col)


def estimate_size_and_hot_keys(rows: DataFrame, *key: str) -> tuple[int, HotKeys]:
    """Estimate the row count (zero if too small to skew) and find the hot keys in one pass."""
    counts = _sample(rows).select(F.xxhash64(*key).alias("hash")).rollup("hash").count()
    top_counts = dict(_take_top_counts(counts))
    n_sampled = top_counts.pop(None, 0)
    return round(n_sampled / _get_sample_fraction(rows)), HotKeys(tuple(top_counts))


def _get_sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / limit(rows.sparkSession, HOT_KEY_ROWS))


def _sample(rows: DataFrame) -> DataFrame:
    """Sample just enough rows to detect every hot key reliably."""
    return rows.sample(_get_sample_fraction(rows), seed=0)


def _too_small_to_skew(rows: DataFrame, n_rows: int | None) -> bool:
    return n_rows is not None and n_rows <= limit(rows.sparkSession, HOT_KEY_ROWS)


def _find_hot_keys_in_sample(sample: DataFrame, *key: str) -> HotKeys:
    counts = sample.groupBy(F.xxhash64(*key).alias("hash")).count()
    return HotKeys(tuple(row.hash for row in _take_top_counts(counts)))


def _take_top_counts(counts: DataFrame) -> list[Row]:
    threshold = min(_SAMPLED_ROWS_PER_HOT_KEY, limit(counts.sparkSession, HOT_KEY_ROWS))
    return (
        counts.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"), "hash")
        .take(max(_MIN_HOT_KEY_LIMIT, max_tasks(counts.sparkSession)))
    )


def fits_broadcast(table: DataFrame, n_rows: int) -> bool:
    """Return whether a table is safe to broadcast: few rows and only fixed-width columns."""
    is_narrow = all(
        isinstance(field.dataType, NumericType | BooleanType) for field in table.schema
    )
    return is_narrow and n_rows <= limit(table.sparkSession, BROADCAST_ROWS)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with at most one row per join key.

    Rows with a hot key are salted with their input partition ID, which also spreads exact
    duplicates and is stable across task retries. Only the lookup table's hot rows are
    replicated. If ``hot`` is omitted, hot keys are first detected in ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    key = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = find_hot_keys(rows, *key)
    return _join_salted(_add_salt(rows, key, hot), table, key, how, hot)


def lookup_with_size_hint(
    rows: DataFrame,
    table: DataFrame,
    n_table_rows: int,
    on: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast a small ``table`` to avoid shuffling ``rows``; otherwise use :func:`lookup`.

    ``n_table_rows`` is an upper bound on the table's row count.
    """
    if fits_broadcast(table, n_table_rows):
        return rows.join(F.broadcast(table), on, how)
    return lookup(rows, table, on, how)


def lookup_ends(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    hubs: HotKeys | None = None,
) -> DataFrame:
    """Join both endpoints to a table keyed by ``node``; its column x becomes src_x and dst_x."""
    if hubs is None:
        hubs = find_hubs(edges)
    for endpoint in ("src", "dst"):
        names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in vertices.columns
        ]
        edges = lookup(edges, vertices.toDF(*names), endpoint, how, hubs)
    return edges


class RepeatedLookup(AbstractContextManager):
    """Context manager for joining one DataFrame to successive lookup tables on the same key.

    Small tables are broadcast, so the rows are not shuffled. At the first large table, the rows
    are repartitioned by key and persisted, so they are shuffled once instead of once per
    iteration. The persisted copy is only a cache: lost partitions are recomputed.
    """

    def __init__(self, rows: DataFrame, on: str, hot: HotKeys):
        self._rows, self._key, self._hot = rows, [on], hot
        self._partitioned: DataFrame | None = None

    def join(
        self,
        table: DataFrame,
        n_table_rows: int,
        how: str = "inner",
        only: str = "true",
    ) -> DataFrame:
        """Join the rows to ``table``, optionally filtering them by the SQL predicate ``only``."""
        spark = self._rows.sparkSession
        if fits_broadcast(table, n_table_rows):
            return self._rows.filter(only).join(F.broadcast(table), self._key, how)
        if self._partitioned is None and n_table_rows > limit(spark, BROADCAST_ROWS):
            salted = _add_salt(self._rows, self._key, self._hot)
            partition_cols = [*self._key, _SALT] if self._hot else self._key
            self._partitioned = salted.repartition(
                max_tasks(spark), *partition_cols
            ).persist()
        return self.last_join(table, how, only)

    def last_join(
        self, table: DataFrame, how: str = "inner", only: str = "true"
    ) -> DataFrame:
        """Join using the partitioned cache if it exists, without building it for a single use."""
        if self._partitioned is None:
            return lookup(self._rows.filter(only), table, self._key, how, self._hot)
        return _join_salted(
            self._partitioned.filter(only), table, self._key, how, self._hot
        )

    def __exit__(self, *exc_info) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()


def _get_salt_count(rows: DataFrame) -> int:
    return _SALTS_PER_TASK * max_tasks(rows.sparkSession)


def _add_salt(rows: DataFrame, key: list[str], hot: HotKeys) -> DataFrame:
    if not hot:
        return rows
    salt = F.when(
        hot.contains(*key), F.spark_partition_id() % _get_salt_count(rows)
    ).otherwise(0)
    return rows.withColumn(_SALT, salt)


def _join_salted(
    rows: DataFrame, table: DataFrame, key: list[str], how: str, hot: HotKeys
) -> DataFrame:
    if not hot:
        return rows.join(table, key, how)
    # Match the key types first: equal numbers of different widths hash differently.
    table_key = [
        F.col(name).try_cast(rows.schema[name].dataType.simpleString()) for name in key
    ]
    max_salt = F.when(hot.contains(*table_key), _get_salt_count(rows) - 1).otherwise(0)
    replicated = table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
    return rows.join(replicated, [*key, _SALT], how).drop(_SALT)
