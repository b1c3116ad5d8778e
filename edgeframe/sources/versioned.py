"""Versioned tables with atomic commits, stored in plain folders.

Every write goes to a new subfolder and becomes visible only once its commit marker exists. A job
that fails mid-write therefore leaves the previous state readable, and nothing is ever overwritten.
A table supports only one writer at a time.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeframe.plans.checkpoints import write_with_metrics
from edgeframe.plans.settings import BUCKET_ROWS, limit
from edgeframe.plans.sieve import lookup_with_bloom_filter
from edgeframe.plans.skew import HotKeys
from edgeframe.sources import filesystem
from edgeframe.sources.tables import literal_table

DELETED_COLUMN = "_deleted"

_COMMIT_MARKER = "_COMMITTED"
_NOTES_FILE = "_notes.json"
# Commits with the same version sort alphabetically by kind, which must match this order.
_CHANGES = "changes"
_ROLLUP = "rollup"
_SNAPSHOT = "snapshot"
_BUCKET_COLUMN = "_bucket"
_MAX_BUCKETS = 1 << 16
# Compaction rewrites a layer only when newer rows amount to at least this fraction of its size.
_REWRITE_FRACTION = 0.25


@dataclass(frozen=True, order=True)
class Commit:
    """A single committed write."""

    version: int
    kind: str
    folder: str
    spark: SparkSession = field(compare=False, repr=False)

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    @cached_property
    def notes(self) -> dict[str, Any]:
        return json.loads(
            filesystem.read_file(self.spark, f"{self.folder}/{_NOTES_FILE}")
        )

    @property
    def metrics(self) -> dict[str, Any]:
        return self.notes["metrics"]

    @cached_property
    def frame(self) -> DataFrame:
        schema = StructType.fromJson(self.notes["schema"])
        return self.spark.read.schema(schema).parquet(self.folder)


class CommitLog:
    """A log of versioned commits, each stored in its own subfolder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._seen: dict[str, Commit] = {}

    def commits(self, before: int | None = None) -> list[Commit]:
        """List completed commits in order, optionally limited to versions below ``before``."""
        # Commits are immutable, so reuse existing instances to keep their cached metadata.
        names = filesystem.list_subfolders_with_file(
            self.spark, self.folder, _COMMIT_MARKER
        )
        self._seen = {
            name: self._seen.get(name) or self._commit(name) for name in names
        }
        return sorted(
            commit
            for commit in self._seen.values()
            if before is None or commit.version < before
        )

    def current(self) -> Commit:
        if commits := self.commits():
            return commits[-1]
        raise FileNotFoundError(f"nothing has been published in {self.folder}")

    def next_version(self) -> int:
        return max((commit.version for commit in self.commits()), default=-1) + 1

    @contextmanager
    def committing(
        self, kind: str = _SNAPSHOT, version: int | None = None
    ) -> Iterator[tuple[Commit, dict[str, Any]]]:
        """Yield a pending commit and a metadata dict to populate; commit if the block succeeds."""
        version = self.next_version() if version is None else version
        commit = self._commit(f"{version:08d}-{kind}-{uuid.uuid4().hex}")
        metadata = {}
        yield commit, metadata
        filesystem.create_file(
            self.spark, f"{commit.folder}/{_NOTES_FILE}", json.dumps(metadata)
        )
        filesystem.create_file(self.spark, f"{commit.folder}/{_COMMIT_MARKER}")

    def write(
        self,
        df: DataFrame,
        kind: str = _SNAPSHOT,
        version: int | None = None,
        *,
        partition_by: Sequence[str] = (),
        metrics: dict[str, Column] | None = None,
        **extra_metadata: Any,
    ) -> Commit:
        """Commit a DataFrame as Parquet, recording its schema, row count and extra ``metrics``.

        If a commit with this kind and version already exists, return it without writing.
        """
        for commit in self.commits():
            if (commit.version, commit.kind) == (version, kind):
                return commit
        with self.committing(kind, version) as (commit, metadata):
            observed_metrics = write_with_metrics(
                df, commit.folder, metrics or {}, partition_by
            )
            metadata.update(
                extra_metadata, schema=df.schema.jsonValue(), metrics=observed_metrics
            )
        return commit

    def _commit(self, name: str) -> Commit:
        version, kind, _ = name.split("-")
        return Commit(int(version), kind, f"{self.folder}/{name}", self.spark)


class KeyedTable:
    """A merge-on-read table with one row per key that supports inserts, updates and deletes.

    A merge writes only the changed rows, as a delta layer. Deltas are compacted after
    ``compact_after`` layers, or once they hold many rows. Compaction includes older layers only if
    they are not much larger, so each row is rewritten a logarithmic number of times. Large layers
    are hash-partitioned into buckets. A lookup scans only the buckets for its keys, which is all
    of them for a large key set. Lookups and reads avoid shuffling the bulk of the rows: those that
    match no requested key or newer layer.

    A caller that supplies version numbers, such as a streaming job, gets exactly-once results:
    a version that is already committed is not written again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        *,
        partition_by: Sequence[str] = (),
        compact_after: int = 8,
    ):
        self._log = CommitLog(spark, folder)
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self._key = list(key)
        self._values = [name for name in self._fields.names if name not in key]
        self._partition_by = partition_by
        self._compact_after = compact_after
        self._own_commits: set[Commit] = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the state prior to version ``before``. A new table is empty."""
        layers = self._live_commits(before)
        snapshot = self._latest(layers[:1])
        if len(layers) <= 1:
            return snapshot
        changed_keys = self._history(layers[1:]).select(self._key)
        n_changed = sum(commit.metrics["rows"] for commit in layers[1:])
        unchanged = lookup_with_bloom_filter(
            snapshot, changed_keys, n_changed, "left_anti", HotKeys()
        )
        return self._latest(layers[1:]).unionByName(unchanged)

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the rows for ``keys``, which must be distinct."""
        layers = self._live_commits(before)
        keys = keys.to(StructType([self._fields[name] for name in self._key]))
        n_buckets = max(
            (commit.notes.get("n_buckets", 1) for commit in layers), default=1
        )
        if n_buckets == 1:
            return self._latest(layers, keys)
        buckets, n_keys = keys.agg(
            F.collect_set(self._bucket(n_buckets)), F.count("*")
        ).first()
        return self._latest(layers, keys, buckets, n_keys)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's entire contents with ``df``."""
        version = self._log.next_version()
        n_rows = self._write(self._conform(df), _SNAPSHOT, version)
        if self._bucket_count(n_rows) > 1:
            self._write(self.read(), _SNAPSHOT, version + 1, n_rows)

    def merge(self, changes: DataFrame, version: int | None = None) -> int:
        """Upsert rows with distinct keys, and return the number written.

        A row whose optional ``DELETED_COLUMN`` is true is a tombstone that deletes its key.
        """
        next_version = self._log.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return 0
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else F.lit(False)
        )
        n_written = self._write(
            self._conform(changes, is_deleted.alias(DELETED_COLUMN)), _CHANGES, version
        )
        self._compact()
        return n_written

    def obsolete_folders(self) -> list[str]:
        """List the folders not needed for the current state or a replay of the last version.

        An instance deletes only those it wrote. The owner must clean up those from earlier runs.
        """
        return [commit.folder for commit in self._obsolete_commits()]

    def revise(
        self, old_rows: DataFrame, new_rows: DataFrame, version: int | None = None
    ) -> int:
        """Replace the stored ``old_rows`` with ``new_rows``, writing only the differences."""
        old = self._conform(old_rows).select(
            *self._key, F.struct(*self._values).alias("old")
        )
        new = self._conform(new_rows).select(
            *self._key, F.struct(*self._values).alias("new")
        )
        diff = old.join(new, self._key, "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        changes = diff.select(
            *self._key, "new.*", F.isnull("new").alias(DELETED_COLUMN)
        )
        return self.merge(changes, version)

    def combined_with(
        self,
        partials: DataFrame,
        before: int | None,
        **aggregates: Callable[[str], Column],
    ) -> DataFrame:
        """Return materialized partial aggregates combined with the table's rows for their keys."""
        unioned = self._conform(partials).unionByName(self.rows_for(partials, before))
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        ]
        return unioned.groupBy(*self._key).agg(*agg_exprs)

    def _live_commits(self, before: int | None = None) -> list[Commit]:
        """Return the active layers, oldest first. A rollup covers a range of versions."""
        layers, min_covered_version = [], math.inf
        for commit in reversed(self._log.commits(before)):
            if commit.version < min_covered_version:
                layers.insert(0, commit)
                min_covered_version = (
                    0 if commit.kind == _SNAPSHOT else _get_first_version(commit)
                )
        return layers

    def _obsolete_commits(self) -> list[Commit]:
        retained = {
            *self._live_commits(),
            *self._live_commits(self._log.next_version() - 1),
        }
        return [commit for commit in self._log.commits() if commit not in retained]

    def _compact(self) -> None:
        layers = self._live_commits()
        row_counts = [commit.metrics["rows"] for commit in layers]
        start = sum(commit.kind != _CHANGES for commit in layers)
        if (
            len(layers) - start < self._compact_after
            and self._bucket_count(sum(row_counts[start:])) == 1
        ):
            return
        # Commits superseded by the previous compaction no longer have active readers.
        for commit in self._own_commits.intersection(self._obsolete_commits()):
            filesystem.remove(self._log.spark, commit.folder)
            self._own_commits.remove(commit)

        while (
            start
            and sum(row_counts[start:]) >= _REWRITE_FRACTION * row_counts[start - 1]
        ):
            start -= 1
        version = layers[-1].version
        n_rows = sum(row_counts[start:])
        if start:
            compacted = self._last_entries(layers[start:])
            self._write(
                compacted,
                _ROLLUP,
                version,
                n_rows,
                since=_get_first_version(layers[start]),
            )
        else:
            self._write(self.read(), _SNAPSHOT, version, n_rows)

    def _history(
        self, commits: Sequence[Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        """Read all entries in the commits, pruning bucketed commits to ``buckets`` if given."""
        reader = self._log.spark.read.schema(
            f"{self._schema}, {DELETED_COLUMN} boolean"
        )
        dfs = []
        for commit in commits:
            folders = [commit.folder]
            if buckets is not None and (n_buckets := commit.notes.get("n_buckets")):
                buckets_to_read = {bucket % n_buckets for bucket in buckets} & {
                    *commit.metrics["buckets"]
                }
                folders = [
                    f"{commit.folder}/{_BUCKET_COLUMN}={bucket}"
                    for bucket in sorted(buckets_to_read)
                ]
            version = F.lit(commit.version).alias("_version")
            dfs.append(
                reader.parquet(*folders).select(
                    *self._fields.names, DELETED_COLUMN, version
                )
            )
        return reduce(DataFrame.union, dfs)

    def _last_entries(
        self,
        commits: Sequence[Commit],
        keys: DataFrame | None = None,
        buckets: list[int] | None = None,
        n_keys: int | None = None,
    ) -> DataFrame:
        """Return the latest row or tombstone for each key in the commits."""
        entries = self._history(commits, buckets)
        if n_keys is not None:
            entries = lookup_with_bloom_filter(entries, keys, n_keys, hot=HotKeys())
        elif keys is not None:
            entries = entries.join(keys, self._key)
        if len(commits) == 1:
            return entries.drop("_version")
        latest_values = [
            F.max_by(name, "_version").alias(name)
            for name in [*self._values, DELETED_COLUMN]
        ]
        return entries.groupBy(self._key).agg(*latest_values)

    def _latest(self, commits: Sequence[Commit], *lookup_args) -> DataFrame:
        """Return the result of :meth:`_last_entries` with tombstones filtered out."""
        if not commits:
            return literal_table(self._log.spark, [], self._schema)
        entries = self._last_entries(commits, *lookup_args)
        return entries.filter(~F.col(DELETED_COLUMN).eqNullSafe(True)).select(
            self._fields.names
        )

    def _conform(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        return df.select(
            *[F.col(f.name).cast(f.dataType) for f in self._fields], *extra_columns
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(n_buckets))

    def _bucket_count(self, n_rows: int) -> int:
        """Return the number of buckets for a layer with ``n_rows`` rows.

        This is a power of two, so a key's bucket for any smaller count can be derived by modulo.
        """
        n_extra_buckets = max(n_rows - 1, 0) // limit(self._log.spark, BUCKET_ROWS)
        return (
            1
            if self._partition_by
            else min(_MAX_BUCKETS, 1 << n_extra_buckets.bit_length())
        )

    def _write(
        self, df: DataFrame, kind: str, version: int, n_rows: int = 0, **metadata
    ) -> int:
        """Commit a layer, bucketing it if the estimated row count ``n_rows`` is large."""
        write_options = {"partition_by": self._partition_by}
        if (n_buckets := self._bucket_count(n_rows)) > 1:
            df = df.withColumn(_BUCKET_COLUMN, self._bucket(n_buckets)).repartition(
                _BUCKET_COLUMN
            )
            metrics = {"buckets": F.collect_set(_BUCKET_COLUMN)}
            write_options = {
                "partition_by": [_BUCKET_COLUMN],
                "metrics": metrics,
                "n_buckets": n_buckets,
            }
        commit = self._log.write(df, kind, version, **write_options, **metadata)
        self._own_commits.add(commit)
        return commit.metrics["rows"]


def _get_first_version(commit: Commit) -> int:
    return commit.notes.get("since", commit.version)
