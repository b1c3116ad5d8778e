"""Shared sources and exactly-once micro-batch handling for the streaming jobs.

A job has two stages. The first is a streaming plan that keeps its aggregation and deduplication
state in Spark's RocksDB state store, where each batch looks up only its own keys. It has no
watermark, since arbitrarily late links can affect the result. The second writes the changed rows
to tables on shared storage, versioned by batch id. This makes writes idempotent: replaying a batch
after a restart completes any missing writes and skips those already committed.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from edgeframe.plans.checkpoints import Checkpoint, checkpoint, temporary_checkpoints
from edgeframe.plans.settings import default_settings
from edgeframe.sources.versioned import KeyedTable

EDGE_SCHEMA = "src long, dst long"
EVENT_SCHEMA = "event_id long, src long, dst long, kind string, event_time timestamp, logged_at timestamp"

# Keep state on the executors' local disks and upload only the changelog for each batch.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def event_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream link events from the Parquet files in a folder, up to ``max_files`` per batch."""
    return _create_stream_reader(spark, max_files).schema(EVENT_SCHEMA).parquet(folder)


def edge_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream edges from the Parquet files in a folder, up to ``max_files`` per batch."""
    return _create_stream_reader(spark, max_files).schema(EDGE_SCHEMA).parquet(folder)


def line_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from the text files in a folder, up to ``max_files`` per batch."""
    return _create_stream_reader(spark, max_files).text(folder)


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    # By default Spark silently skips files over a week older than the newest, such as backfills.
    reader = spark.readStream.option("maxFileAge", "3650000d")
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


class StreamJob(ABC):
    """Base class for restartable jobs that store their offsets, state and result in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[KeyedTable] = []

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan, which runs in update output mode."""

    @abstractmethod
    def apply_batch(self, batch: Checkpoint, batch_id: int) -> None:
        """Merge one micro-batch from :meth:`updates` into the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all batches processed so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/position")
        with default_settings(self.spark, _STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded state, which the job's owner can safely delete."""
        return [folder for table in self._tables for folder in table.obsolete_folders()]

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints():
            # Evaluating the batch updates the state store, so materialize it once and in full.
            self.apply_batch(checkpoint(batch), batch_id)

    def _table(
        self, name: str, schema: str, key: Sequence[str], **options
    ) -> KeyedTable:
        self._tables.append(
            KeyedTable(self.spark, f"{self.folder}/{name}", schema, key, **options)
        )
        return self._tables[-1]
