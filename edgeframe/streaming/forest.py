"""Connected components stored as a two-level union-find forest, so merges rewrite no vertex rows.

A vertex is assigned to a *group* when it first appears, and its row is never updated. A group is
created for each component made up entirely of new vertices, and takes the id of one of them. Every
group points to its component's root, or *head*: the group with the smallest hash. Only the head
stores the component's minimum vertex id and size. Choosing heads by hash means that a group's head
changes a logarithmic number of times.

A batch's writes depend on the results of earlier batches, which a streaming state store cannot feed
back. Each batch therefore scans the vertex table once and the much smaller group table twice, so
part of its cost grows with the graph. On a large graph, prefer a few large batches to many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions.ends import explode_endpoints
from edgeframe.operators.components import label_vertices
from edgeframe.operators.contraction import get_merge_task_count
from edgeframe.plans.checkpoints import Checkpoint, checkpoint, materialize
from edgeframe.plans.skew import fits_broadcast, lookup, lookup_with_size_hint
from edgeframe.sources.versioned import DELETED_COLUMN, KeyedTable

_COMPONENT_STATS_COLUMNS = ["component", "n_nodes", "n_edges"]
# Sorts every vertex after every head when computing a batch's connected components.
_VERTEX_RANK = 2**62


class ComponentStore:
    """Incremental connected components of a graph, or of one per value of the long columns ``by``."""

    def __init__(self, spark: SparkSession, folder: str, by: Sequence[str] = ()):
        def create_table(name: str, key_column: str, *value_columns: str) -> KeyedTable:
            schema = ", ".join(
                f"{column} long" for column in [*by, key_column, *value_columns]
            )
            return KeyedTable(spark, f"{folder}/{name}", schema, [*by, key_column])

        self._by = list(by)
        self.vertices = create_table("vertices", "node", "group")
        self.groups = create_table("groups", "group", "head", *_COMPONENT_STATS_COLUMNS)

    def labels(self) -> DataFrame:
        """Return ``(node, component)`` per vertex. A component's id is its minimum vertex id."""
        by = self._by
        groups = checkpoint(self.groups.read())
        heads = groups.frame.select(*by, "head", "component").dropna()
        labelled_groups = lookup_with_size_hint(
            groups.frame.drop(*_COMPONENT_STATS_COLUMNS),
            heads,
            groups.rows,
            [*by, "head"],
        )
        labelled_vertices = lookup_with_size_hint(
            self.vertices.read(), labelled_groups, groups.rows, [*by, "group"]
        )
        return labelled_vertices.select(*by, "node", "component")

    def add_edges(self, edges: Checkpoint, version: int) -> DataFrame:
        """Add edges with non-null endpoints, once per ``version``, and return changed components.

        The result has ``(component, n_nodes, n_edges)`` rows, with ``DELETED_COLUMN`` set for
        components that were merged into another.
        """
        by, new_head = self._by, F.col("new_head")
        existing_vertices = checkpoint(
            self._known_ends(edges, version).select(*by, "node", "head")
        )
        endpoints, head_mapping = self._with_new_heads(edges, existing_vertices)
        new_vertices = endpoints.join(
            existing_vertices.frame, [*by, "node"], "left_anti"
        )
        self.vertices.merge(new_vertices.withColumn("group", new_head), version)

        mapped_groups = lookup_with_size_hint(
            self.groups.read(version),
            head_mapping,
            existing_vertices.rows,
            [*by, "head"],
        )
        was_head = F.col("group") == F.col("head")
        head_changed = F.col("head") != new_head
        affected_groups = materialize(mapped_groups.filter(was_head | head_changed))
        previous_stats = affected_groups.filter(was_head).select(
            *by, new_head, *_COMPONENT_STATS_COLUMNS
        )
        out_degrees = edges.frame.groupBy(*by, F.col("src").alias("node")).count()
        edge_counts = endpoints.join(out_degrees, [*by, "node"])
        updated_stats = (
            previous_stats.union(
                new_vertices.select(*by, new_head, "node", F.lit(1), F.lit(0))
            )
            .union(edge_counts.select(*by, new_head, "node", F.lit(0), "count"))
            .groupBy(*by, new_head)
            .agg(F.min("component"), F.sum("n_nodes"), F.sum("n_edges"))
            .toDF(*previous_stats.columns)
        )
        reparented_groups = affected_groups.filter(head_changed).select(
            *by, "group", new_head
        )
        group_updates = updated_stats.withColumn("group", new_head).unionByName(
            reparented_groups, allowMissingColumns=True
        )
        self.groups.merge(group_updates.withColumn("head", new_head), version)

        tombstones = previous_stats.join(
            updated_stats, [*by, "component"], "left_anti"
        ).withColumn(DELETED_COLUMN, F.lit(True))
        return (
            updated_stats.withColumn(DELETED_COLUMN, F.lit(False))
            .unionByName(tombstones)
            .drop("new_head")
        )

    def _known_ends(self, edges: Checkpoint, version: int) -> DataFrame:
        """Look up stored endpoints and their heads. Small batches avoid shuffling the vertex table."""
        endpoints = edges.frame.select(*self._by, explode_endpoints()).distinct()
        join_keys = [*self._by, "group"]
        groups = self.groups.read(version)
        if not fits_broadcast(endpoints, 2 * edges.rows):
            return lookup(
                materialize(self.vertices.rows_for(endpoints, version)),
                groups,
                join_keys,
            )
        return groups.join(
            F.broadcast(self.vertices.rows_for(F.broadcast(endpoints), version)),
            join_keys,
        )

    def _with_new_heads(
        self, edges: Checkpoint, existing_vertices: Checkpoint
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``(node, new_head)`` for all endpoints and ``(head, new_head)`` for their heads."""

        def make_ranked_vertex(column_name: str) -> Column:
            return F.struct(
                F.lit(_VERTEX_RANK).alias("rank"), F.col(column_name).alias("id")
            )

        by = self._by
        head_rank = F.pmod(F.xxhash64("head"), F.lit(_VERTEX_RANK))
        batch_edges = edges.frame.select(
            *by,
            make_ranked_vertex("src").alias("src"),
            make_ranked_vertex("dst").alias("dst"),
        )
        head_edges = existing_vertices.frame.select(
            *by,
            make_ranked_vertex("node"),
            make_ranked_vertex("head").withField("rank", head_rank),
        )
        n_tasks = get_merge_task_count(
            batch_edges.sparkSession, edges.rows + existing_vertices.rows
        )
        component_labels = label_vertices(
            batch_edges.union(head_edges).coalesce(n_tasks), by=by
        )
        is_vertex = F.col("node.rank") == _VERTEX_RANK
        new_head = F.expr("component.id AS new_head")
        return (
            component_labels.filter(is_vertex).select(
                *by, F.expr("node.id AS node"), new_head
            ),
            component_labels.filter(~is_vertex).select(
                *by, F.expr("node.id AS head"), new_head
            ),
        )
