"""Queries that apply component labels to vertex tables, edge tables and connectivity requests."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.jobs import exports
from edgeframe.operators import labeling
from edgeframe.plans.checkpoints import new_scratch_path
from edgeframe.queries.components import components_with_roots
from edgeframe.queries.shared_sql import LINK_LABELS, LINKS
from edgeframe.sources.tables import load_table


def label_vertex_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the component ID and size to every page in ``web_nodes``, including isolated pages."""
    pages = load_table(spark, data_dir, "web_nodes").select("node_id", "url")
    return labeling.label_vertex_table(
        pages, components_with_roots(spark, data_dir), "node_id"
    )


LABEL_VERTEX_TABLE_SQL = f"""
SELECT node_id, url, coalesce(component, node_id) AS component, coalesce(n_nodes, 1) AS n_nodes
FROM web_nodes LEFT JOIN ({LINK_LABELS}) ON node = node_id"""


def dense_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense IDs to the web graph's pages so that each component is a contiguous range."""
    return labeling.dense_vertex_ids(components_with_roots(spark, data_dir))


DENSE_VERTEX_IDS_SQL = f"""
SELECT node, component, dense_rank() OVER (ORDER BY component) - 1 AS component_no,
       row_number() OVER (ORDER BY component, node) - 1 AS dense_id
FROM ({LINK_LABELS})"""


def same_component_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check in bulk whether the requested pairs of pages are connected."""
    requests = load_table(spark, data_dir, "pair_requests").select(
        "request_id", "src", "dst"
    )
    results = labeling.check_pair_connectivity(
        requests, components_with_roots(spark, data_dir)
    )
    return results.drop("src", "dst")


SAME_COMPONENT_REQUESTS_SQL = f"""
WITH labels AS ({LINK_LABELS})
SELECT request_id, coalesce(s.component, src) AS src_component,
       coalesce(d.component, dst) AS dst_component, src_component = dst_component AS connected
FROM pair_requests LEFT JOIN labels s ON s.node = src LEFT JOIN labels d ON d.node = dst"""


def giant_component_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the web graph's largest component as a separate edge table."""
    links = load_table(spark, data_dir, "web_links")
    return exports.export_giant_component(links, new_scratch_path(spark, "giant"))


GIANT_COMPONENT_EDGES_SQL = f"""
WITH labels AS ({LINK_LABELS})
SELECT DISTINCT src, dst FROM ({LINKS}) JOIN labels ON node = src
WHERE component = (SELECT component FROM labels WHERE n_nodes > 1
                   ORDER BY n_nodes DESC, component LIMIT 1)"""


def label_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every link in the web graph with its component ID and component size."""
    links = load_table(spark, data_dir, "web_links")
    return exports.export_labelled_edges(links, new_scratch_path(spark, "labelled"))


LABEL_EDGES_SQL = f"""
SELECT src, dst, component, n_nodes FROM ({LINKS}) JOIN ({LINK_LABELS}) ON node = dst"""


def shard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the road graph as 16 balanced shards with no cross-shard edges."""
    segments = load_table(spark, data_dir, "road_segments")
    assignment = exports.export_shards(
        segments, new_scratch_path(spark, "shards"), n_shards=16
    )
    return assignment.withColumnRenamed("n_edges", "n_segments")
