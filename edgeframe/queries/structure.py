"""Component structure queries: paths, spanning trees, k-cores, cuts and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.jobs.roads import simplify_network
from edgeframe.operators import (
    bow_tie,
    cores,
    cuts,
    layers,
    lightest,
    paths,
    strong,
    traversal,
)
from edgeframe.operators.communities import communities
from edgeframe.operators.components import label_vertices
from edgeframe.operators.labeling import giant_component_edges
from edgeframe.plans.checkpoints import new_scratch_path
from edgeframe.queries.groupings import ACCEPTED_SCORE, load_record_pairs
from edgeframe.queries.shared_sql import (
    FRIENDS,
    LINKS,
    edges_sql,
    adjacency_entries_sql,
    labels_sql,
    mapping_sql,
)
from edgeframe.sources.tables import load_table


def _search_sql(edges_query: str, sources_query: str) -> str:
    """Build SQL for a multi-source BFS returning ``(node, hops, origin, parent)`` rows."""
    return f"""
WITH RECURSIVE steps AS ({adjacency_entries_sql(edges_query)}),
reached(node, hops, origin, parent) USING KEY (node) AS (
  SELECT DISTINCT node, 0::BIGINT, node, NULL::BIGINT FROM ({sources_query})
  UNION ALL
  SELECT nbr, min(hops) + 1, min(origin), min(r.node)
  FROM reached r JOIN steps USING (node) ANTI JOIN recurring.reached seen ON seen.node = nbr
  GROUP BY nbr)
SELECT * FROM reached"""


def hops_from_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest watchlist page and its hop distance for every page connected to one."""
    watchlist = load_table(spark, data_dir, "watchlist").select(
        F.col("node_id").alias("node")
    )
    reachable = traversal.hops_from(load_table(spark, data_dir, "web_links"), watchlist)
    return reachable.select("node", "hops", F.col("origin").alias("nearest_watched"))


HOPS_FROM_WATCHLIST_SQL = f"""
SELECT node, hops, origin AS nearest_watched
FROM ({_search_sql(LINKS, "SELECT node_id AS node FROM watchlist")})"""


def spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spanning forest of the social graph from shortest paths to each component's root."""
    return traversal.spanning_forest(load_table(spark, data_dir, "friendships"))


SPANNING_FOREST_SQL = f"""
SELECT node, origin AS component, hops, parent
FROM ({_search_sql(FRIENDS, f"SELECT component AS node FROM ({mapping_sql(FRIENDS)})")})"""


def connecting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path between each requested pair of pages."""
    links, requests = (
        load_table(spark, data_dir, name) for name in ("web_links", "pair_requests")
    )
    return paths.shortest_paths(links, requests)


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the web graph."""
    return strong.strong_components(load_table(spark, data_dir, "web_links"))


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page a bow-tie region relative to the web graph's strongly connected core."""
    return bow_tie.bow_tie_regions(load_table(spark, data_dir, "web_links"))


def dependency_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each tenant's directed graph into topological layers, treating a cycle as one step."""
    return layers.dependency_layers(
        load_table(spark, data_dir, "tenant_edges"), by=["tenant_id"]
    )


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum spanning forest of the road network, weighted by segment length."""
    segments = load_table(spark, data_dir, "road_segments")
    return lightest.minimum_spanning_forest(
        segments, weight="length_m", edge_id="segment_id"
    )


def simplify_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the road network to its junctions by contracting each unbranched path to one edge."""
    output_folders = new_scratch_path(spark, "stretches"), new_scratch_path(
        spark, "segments"
    )
    return simplify_network(
        load_table(spark, data_dir, "road_segments"), *output_folders
    )


_JOINTS = (
    "SELECT src, dst FROM joints UNION ALL SELECT segment_id, segment_id FROM segments"
)
SIMPLIFY_ROAD_NETWORK_SQL = f"""
WITH segments AS ({edges_sql("road_segments")}),
ends AS (SELECT segment_id, length_m, unnest([src, dst]) AS point FROM segments),
joints AS (SELECT point, min(segment_id) AS src, max(segment_id) AS dst
           FROM ends GROUP BY point HAVING count(*) = 2)
SELECT component AS stretch_id,
       coalesce(min(point) FILTER (j.src IS NULL), min(point)) AS src,
       coalesce(max(point) FILTER (j.src IS NULL), min(point)) AS dst,
       count(*) // 2 AS n_segments,
       CASE WHEN count(e.length_m) = count(*) THEN sum(e.length_m)::BIGINT // 2 END AS length_m
FROM ends e LEFT JOIN joints j USING (point) JOIN ({labels_sql(_JOINTS)}) ON node = segment_id
GROUP BY component"""


def k_core_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the components of the social graph's 3-core."""
    return cores.k_core_components(load_table(spark, data_dir, "friendships"), k=3)


def bridge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bridges among accepted matches, the likeliest causes of incorrect cluster merges."""
    accepted_pairs = load_record_pairs(spark, data_dir).filter(
        F.col("score") >= ACCEPTED_SCORE
    )
    return cuts.bridge_edges(accepted_pairs).toDF(
        "low_key", "high_key", "low_side", "high_side"
    )


def cut_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the social graph's articulation points, whose removal disconnects their component."""
    return cuts.cut_vertices(load_table(spark, data_dir, "friendships"))


def giant_component_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the social graph's giant component into dense, connected communities."""
    friendships = load_table(spark, data_dir, "friendships")
    return communities(giant_component_edges(friendships, label_vertices(friendships)))
