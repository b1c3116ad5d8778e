"""A persistent registry of stable component ids that other tables can reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.operators.components import label_vertices
from edgeframe.operators.edges import as_edges
from edgeframe.operators.succession import assign_stable_ids
from edgeframe.plans.checkpoints import (
    checkpoint,
    keeps_only_result,
    temporary_checkpoints,
)
from edgeframe.plans.skew import lookup, lookup_with_size_hint
from edgeframe.sources.tables import literal_table
from edgeframe.sources.versioned import Commit, CommitLog

_VERTICES_SCHEMA = "node long, previous_id long, stable_id long"
_RETIRED_SCHEMA = "stable_id long, successor_id long, version long"


class ComponentRegistry:
    """Tracks stable ids for components of two or more vertices across growth, merges and splits.

    Each update atomically commits the vertices, the retired ids and the id counter.
    The counter increases monotonically, so retired ids are never reused.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log = CommitLog(spark, folder)

    def update(self, edges: DataFrame) -> DataFrame:
        """Register the current graph snapshot and return ``(node, previous_id, stable_id)``.

        Components in the first snapshot are numbered from 1, in ascending order of minimum vertex.
        Nothing is written if no vertex's stable id changes, so updates are safe to retry.
        """
        commits = self._log.commits()
        last_id = commits[-1].notes["last_id"] if commits else 0
        endpoints = [F.col(name).cast("long") for name in ("src", "dst")]
        is_changed = ~F.col("previous_id").eqNullSafe(F.col("stable_id"))
        with temporary_checkpoints():
            labels = label_vertices(edges.select(endpoints).filter(is_non_loop_edge()))
            assignment = assign_stable_ids(self.ids(), labels, last_id)
            vertices = checkpoint(assignment.vertices, changed=F.count_if(is_changed))
            if not vertices.metrics["changed"]:
                return self.ids().select(
                    "node", F.expr("stable_id AS previous_id"), "stable_id"
                )
            with self._log.committing() as (commit, metadata):
                version = F.lit(commit.version).cast("long").alias("version")
                vertices.frame.write.parquet(f"{commit.folder}/vertices")
                assignment.retired.select("*", version).write.parquet(
                    f"{commit.folder}/retired"
                )
                metadata["last_id"] = assignment.last_id
        return self._read([commit], "vertices", _VERTICES_SCHEMA)

    def ids(self, before: int | None = None) -> DataFrame:
        """Return the latest ``(node, stable_id)`` rows, optionally before a zero-based version."""
        latest = self._read(
            self._log.commits(before)[-1:], "vertices", _VERTICES_SCHEMA
        )
        return latest.select("node", "stable_id").dropna()

    def retired(self) -> DataFrame:
        """Return the history of retired ids as ``(stable_id, successor_id, version)``."""
        return self._read(self._log.commits(), "retired", _RETIRED_SCHEMA)

    @keeps_only_result
    def forwarding(self) -> DataFrame:
        """Return ``(stable_id, current_id)``, mapping each retired id to its current replacement.

        Successors are resolved transitively across updates. ``current_id`` is null if the last
        successor no longer exists.
        """
        retired = self.retired()
        lineages = label_vertices(as_edges(retired, "stable_id", "successor_id"))
        lineages = lineages.toDF("stable_id", "line")
        active = lineages.join(retired, "stable_id", "left_anti").toDF(
            "current_id", "line"
        )
        retired_lineages = retired.join(lineages, "stable_id", "left")
        return lookup(retired_lineages, active, "line", "left").select(
            "stable_id", "current_id"
        )

    def forwarded(self, df: DataFrame, column: str = "stable_id") -> DataFrame:
        """Return ``df`` with the retired ids in ``column`` remapped using :meth:`forwarding`.

        The column is cast to long. Active, unknown and null ids are preserved, as are all rows and
        other columns. ``df`` is shuffled only if the id mapping is too large to broadcast.
        """
        id_mapping = checkpoint(self.forwarding().withColumn("is_retired", F.lit(True)))
        join_key = F.col(column).cast("long").alias("stable_id")
        keyed = df.select(join_key, F.struct("*").alias("row"))
        joined = lookup_with_size_hint(
            keyed, id_mapping.frame, id_mapping.rows, "stable_id", "left"
        )
        new_id = F.when(F.col("is_retired"), F.col("current_id")).otherwise(
            F.col("stable_id")
        )
        return joined.select(
            F.col("row").withField(column, new_id).alias("row")
        ).select("row.*")

    def _read(self, commits: list[Commit], table: str, schema: str) -> DataFrame:
        if not commits:
            return literal_table(self._spark, [], schema)
        folders = [f"{commit.folder}/{table}" for commit in commits]
        return self._spark.read.schema(schema).parquet(*folders)
