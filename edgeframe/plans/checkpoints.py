"""Truncate lineage by writing Parquet tables to the cluster's shared checkpoint directory.

A written table survives executor loss and gives the optimiser accurate size statistics. Row counts
are collected during the write, so a loop needs only one action per iteration.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeframe.errors import EdgeframeError
from edgeframe.plans.settings import prefer_shuffled_hash_joins
from edgeframe.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RUN_FOLDER = f"edgeframe-{uuid.uuid4().hex}"
_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
# Vertex ids are too high-cardinality for dictionary encoding, and nothing needs a _SUCCESS marker.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class Checkpoint:
    """A materialized intermediate result and the metrics observed while writing it."""

    frame: DataFrame
    metrics: dict[str, Any]
    folder: str

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    def drop(self) -> None:
        """Delete the checkpoint files. DataFrames that still read them will fail."""
        filesystem.remove(self.frame.sparkSession, self.folder)


_temporary_checkpoints: ContextVar[list[Checkpoint] | None] = ContextVar(
    "temporary checkpoints", default=None
)


def checkpoint(frame: DataFrame, **metrics: Column) -> Checkpoint:
    """Write ``frame`` to a checkpoint, computing the aggregate ``metrics`` in the same pass."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "checkpoint")
    observed = write_with_metrics(frame, path, metrics, options=_WRITE_OPTIONS)
    return _track(
        Checkpoint(spark.read.schema(frame.schema).parquet(path), observed, path)
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Return a checkpointed copy of ``frame``, for results that are read more than once."""
    return checkpoint(frame).frame


@contextmanager
def temporary_checkpoints() -> Iterator[list[Checkpoint]]:
    """Drop the block's checkpoints on exit so that long-running jobs do not accumulate files."""
    created: list[Checkpoint] = []
    token = _temporary_checkpoints.set(created)
    try:
        yield created
    finally:
        _temporary_checkpoints.reset(token)
        for ckpt in created:
            ckpt.drop()


def keeps_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to checkpoint its result and drop its intermediate checkpoints."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with temporary_checkpoints() as created:
            result = checkpoint(operator(*args, **kwargs))
            created.remove(result)
        return _track(result).frame

    return wrapper


def read_checkpoints(checkpoints: Sequence[Checkpoint]) -> DataFrame:
    """Read same-schema checkpoints in one scan, as a join on a union may be planned per branch."""
    first_df = checkpoints[0].frame
    paths = [ckpt.folder for ckpt in checkpoints]
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)


def write_with_metrics(
    frame: DataFrame,
    path: str,
    metrics: dict[str, Column],
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> dict[str, Any]:
    """Write Parquet to a new directory and return ``metrics`` plus the row count as ``rows``."""
    observation = Observation()
    metric_exprs = [column.alias(name) for name, column in metrics.items()]
    writer = frame.observe(observation, F.count("*").alias("rows"), *metric_exprs).write
    with prefer_shuffled_hash_joins(frame.sparkSession):
        writer.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return observation.get


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors.

    The path is inside a per-process directory that is deleted when the process exits.
    """
    run_dir = f"{_get_checkpoint_root(spark).rstrip('/')}/{_RUN_FOLDER}"
    filesystem.create_temp_folder(spark, run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def _track(ckpt: Checkpoint) -> Checkpoint:
    if (tracked := _temporary_checkpoints.get()) is not None:
        tracked.append(ckpt)
    return ckpt


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not _LOCAL_MASTER.fullmatch(sc.master):
        raise EdgeframeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="edgeframe-"))
    return sc.getCheckpointDir()
