"""Queries that transform and profile edge tables."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators import diagnosis, edges
from edgeframe.queries.shared_sql import (
    LINKS,
    DIRECTEDNESS_CASE,
    adjacency_entries_sql,
    undirected_sql,
)
from edgeframe.sources.tables import load_table


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the web graph's links with non-null endpoints, including duplicates."""
    return edges.edge_count(load_table(spark, data_dir, "web_links"))


EDGE_COUNT_SQL = f"SELECT count(*) AS n_edges FROM ({LINKS})"


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse every link in the web graph."""
    return edges.reverse_edges(load_table(spark, data_dir, "web_links"))


REVERSE_EDGES_SQL = f"SELECT dst AS src, src AS dst FROM ({LINKS})"


def orient_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orient every link from the smaller ID to the larger, keeping duplicates."""
    return edges.orient_edges(load_table(spark, data_dir, "web_links"))


ORIENT_EDGES_SQL = (
    f"SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM ({LINKS})"
)


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit every link in both directions."""
    return edges.symmetrize_edges(load_table(spark, data_dir, "web_links"))


SYMMETRIZE_EDGES_SQL = adjacency_entries_sql(LINKS)


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the web graph's links."""
    return edges.distinct_edges(load_table(spark, data_dir, "web_links"))


DISTINCT_EDGES_SQL = f"SELECT DISTINCT src, dst FROM ({LINKS})"


def missing_reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reverse edges needed to make the web graph symmetric."""
    return edges.missing_reverse_edges(load_table(spark, data_dir, "web_links"))


MISSING_REVERSE_EDGES_SQL = f"""
SELECT * FROM ({REVERSE_EDGES_SQL}) ANTI JOIN web_links USING (src, dst)"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the web graph's incomplete rows, self-loops, duplicates, vertices and mutual links."""
    return diagnosis.graph_profile(load_table(spark, data_dir, "web_links"))


GRAPH_PROFILE_SQL = f"""
WITH once AS ({DISTINCT_EDGES_SQL})
SELECT count(*) AS n_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS n_incomplete,
       count(*) FILTER (src = dst) AS n_self_loops,
       n_rows - n_incomplete - (SELECT count(*) FROM once) AS n_repeats,
       (SELECT count(DISTINCT node) FROM ({adjacency_entries_sql(LINKS)})) AS n_nodes,
       (SELECT count(*) FROM ({undirected_sql(LINKS)})) AS n_undirected,
       (SELECT count(*) FROM once a JOIN once b ON a.src = b.dst AND a.dst = b.src
        WHERE a.src < a.dst) AS n_mutual
FROM web_links"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's out-degree, in-degree and undirected degree."""
    return diagnosis.vertex_degrees(load_table(spark, data_dir, "web_links"))


VERTEX_DEGREES_SQL = f"""
SELECT node, count(DISTINCT nbr) FILTER (nbr <> node AND outgoing) AS out_degree,
       count(DISTINCT nbr) FILTER (nbr <> node AND NOT outgoing) AS in_degree,
       count(DISTINCT nbr) FILTER (nbr <> node) AS degree
FROM (SELECT unnest([src, dst]) AS node, unnest([dst, src]) AS nbr,
             unnest([true, false]) AS outgoing FROM ({LINKS}))
GROUP BY node"""


def tenant_graph_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tenant's graph as directed, or undirected with edges stored once or twice."""
    return diagnosis.graph_nature(
        load_table(spark, data_dir, "tenant_edges"), by=["tenant_id"]
    )


TENANT_GRAPH_NATURE_SQL = f"""
SELECT e.tenant_id, count(*) FILTER (e.src IS NOT NULL AND e.dst IS NOT NULL) AS n_edges,
       n_edges - count(r.src) AS n_missing_reverse, {DIRECTEDNESS_CASE}
FROM tenant_edges e LEFT JOIN (SELECT DISTINCT * FROM tenant_edges) r
  ON r.tenant_id = e.tenant_id AND r.src = e.dst AND r.dst = e.src
GROUP BY e.tenant_id"""
