"""A component run that survives the loss of the whole application."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.errors import CheckpointMismatchError
from edgeframe.operators.components import drop_roots
from edgeframe.operators.contraction import contract, get_vertex_labels
from edgeframe.operators.edges import drop_incomplete_edges
from edgeframe.sources.published import publish
from edgeframe.sources.versioned import Commit, CommitLog


class _LevelLimitReached(Exception):
    """Ends a run that has done its share of levels."""


def resumable_components(
    edges: DataFrame, progress: str, output: str, stop_after: int | None = None
) -> DataFrame | None:
    """Publish the mapping without its roots, saving every finished level in ``progress``.

    Started again with the same folders, the run goes on from the last level that was completely
    written. Progress of another input is refused. With ``stop_after`` the run ends once it has
    saved that many levels, publishes nothing and returns None, so that work can be spread over
    several time slots.
    """
    edges = drop_incomplete_edges(edges).select("src", "dst")
    log = CommitLog(edges.sparkSession, progress)
    fingerprint = _fingerprint(edges)
    finished = log.commits()
    if any(level.notes.get("input") != fingerprint for level in finished):
        raise CheckpointMismatchError(f"{progress} holds the progress of another input")

    def save(level: DataFrame, **metrics: Column) -> Commit:
        commit = log.write(level, "level", metrics=metrics, input=fingerprint)
        if stop_after is not None and commit.version + 1 - len(finished) >= stop_after:
            raise _LevelLimitReached
        return commit

    try:
        levels = contract(edges, store=save, finished=finished)
    except _LevelLimitReached:
        return None
    return publish(drop_roots(get_vertex_labels(levels)), output)


def _fingerprint(edges: DataFrame) -> str:
    """Identifies the bag of edges, whatever their order and partitioning."""
    hashes = F.xxhash64("src", "dst").cast("decimal(20, 0)")
    n_edges, checksum = edges.agg(F.count("*"), F.sum(hashes)).first()
    return f"{edges.schema.simpleString()}:{n_edges}:{checksum}"
