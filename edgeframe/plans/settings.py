"""Size limits and Spark settings. Session values, such as those from ``--conf``, take precedence."""

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BLOCK_ROWS = "spark.edgeframe.blockRows"
BLOCK_BYTES = "spark.edgeframe.blockBytes"
PIECE_ROWS = "spark.edgeframe.pieceRows"
HOT_KEY_ROWS = "spark.edgeframe.hotKeyRows"
BROADCAST_ROWS = "spark.edgeframe.broadcastRows"
BUCKET_ROWS = "spark.edgeframe.bucketRows"

DEFAULTS = {
    # Maximum number of rows that a task merges in memory at once.
    BLOCK_ROWS: 2_000_000,
    # Maximum size of those rows in bytes. Merging needs about ten times as much memory.
    BLOCK_BYTES: 16 * 1024 * 1024,
    # Maximum number of edges in a residual subgraph processed by a single task.
    PIECE_ROWS: 200_000,
    # Keys with more rows than this are distributed across several tasks.
    HOT_KEY_ROWS: 100_000,
    # Maximum row count at which a table of known size is broadcast rather than shuffled.
    BROADCAST_ROWS: 750_000,
    # Rows per bucket in a keyed table. A lookup reads at least one full bucket.
    BUCKET_ROWS: 1_000_000,
}

# Number of active contexts using each (session, setting) default applied by the library.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a size limit, falling back to ``DEFAULTS``."""
    value = int(spark.conf.get(name, str(DEFAULTS[name])))
    if value < 1:
        raise ValueError(f"{name} must be positive, not {value}")
    return value


def max_tasks(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_task_count(
    spark: SparkSession, n_rows: int, *, at_least: int, at_most: int
) -> int:
    """Return the number of tasks to use for ``n_rows`` rows.

    All cores are used as long as each gets ``at_least`` rows. Beyond that, tasks are added to keep
    each near ``at_most`` rows, up to :func:`max_tasks`.
    """
    tasks_by_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / at_least)
    )
    tasks_by_size = min(max_tasks(spark), math.ceil(n_rows / at_most))
    return max(1, tasks_by_cores, tasks_by_size)


@contextmanager
def default_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Concurrent jobs may share a session, so each setting is reference-counted and unset only when
    the last job using it exits.
    """
    with _conf_ref_counts_lock:
        unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset_keys:
            spark.conf.set(name, str(settings[name]))
        acquired_keys = [
            name
            for name in settings
            if name in unset_keys or _conf_ref_counts[spark, name]
        ]
        _conf_ref_counts.update((spark, name) for name in acquired_keys)
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for name in acquired_keys:
                _conf_ref_counts[spark, name] -= 1
                if not _conf_ref_counts[spark, name]:
                    del _conf_ref_counts[spark, name]
                    spark.conf.unset(name)


def prefer_shuffled_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE avoid sorts by using a shuffled hash join when one side's partitions are all small."""
    names = ["advisoryPartitionSizeInBytes", "maxShuffledHashJoinLocalMapThreshold"]
    return default_settings(
        spark, {f"spark.sql.adaptive.{name}": "24m" for name in names}
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action. Intended for jobs that checkpoint every step."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {name: "true"})


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Split even small files across cores, since at 4 bytes per edge they still hold many rows."""
    return default_settings(spark, {"spark.sql.files.openCostInBytes": "1m"})


def high_compression_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Compress sorted tables with zstd and use smaller input splits to compensate."""
    return default_settings(
        spark,
        {
            "spark.sql.parquet.compression.codec": "zstd",
            "spark.sql.files.maxPartitionBytes": "32m",
        },
    )


def sorted_shuffle_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Preserve sorts that only improve shuffle compression, and keep their input splits small."""
    return default_settings(
        spark,
        {
            "spark.sql.optimizer.excludedRules": (
                "org.apache.spark.sql.catalyst.optimizer.EliminateSorts"
            ),
            "spark.sql.files.maxPartitionBytes": "12m",
        },
    )


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce the number of tasks used to list and read thousands of small files."""
    return default_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": max_tasks(
                spark
            ),
        },
    )
