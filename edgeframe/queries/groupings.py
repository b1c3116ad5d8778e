"""Connected components of site, tenant, record match and order-part graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.jobs.entities import resolve_entities
from edgeframe.operators import derived, records
from edgeframe.operators.components import connected_components
from edgeframe.operators.edges import as_edges
from edgeframe.plans.checkpoints import new_scratch_path
from edgeframe.queries.shared_sql import (
    edges_sql,
    adjacency_entries_sql,
    labels_sql,
    mapping_sql,
)
from edgeframe.sources.tables import load_table

ACCEPTED_SCORE = 70
THRESHOLDS = (50, 60, 70, 80, 90)

_RECORD_PAIRS = (
    "SELECT left_key AS src, right_key AS dst FROM record_matches WHERE src <> dst"
)
_SITE_LINKS = """
SELECT src, dst, s.site_id AS src_site, d.site_id AS dst_site
FROM web_links JOIN web_nodes s ON s.node_id = src JOIN web_nodes d ON d.node_id = dst
UNION ALL SELECT node_id, node_id, site_id, site_id FROM web_nodes"""


def load_record_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidate matches, renaming their keys to ``src`` and ``dst``."""
    matches = load_table(spark, data_dir, "record_matches")
    return matches.withColumnsRenamed({"left_key": "src", "right_key": "dst"})


def _load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = load_table(spark, data_dir, "web_nodes")
    return pages.select(F.col("node_id").alias("node"), F.col("site_id").alias("group"))


def mutual_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the web graph's connected components using only mutual links."""
    return derived.mutual_link_components(load_table(spark, data_dir, "web_links"))


MUTUAL_LINK_COMPONENTS_SQL = labels_sql(
    "SELECT src, dst FROM web_links WHERE src <> dst INTERSECT SELECT dst, src FROM web_links"
)


def site_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract pages to their sites and find the site graph's connected components."""
    links = load_table(spark, data_dir, "web_links")
    sites = _load_sites(spark, data_dir)
    return derived.group_components(links, sites).toDF(
        "site_id", "component", "n_sites"
    )


_SITE_GRAPH = edges_sql(
    f"(SELECT src_site AS src, dst_site AS dst FROM ({_SITE_LINKS}))"
)
SITE_GRAPH_COMPONENTS_SQL = f"""
SELECT node AS site_id, component, n_nodes AS n_sites FROM ({labels_sql(_SITE_GRAPH)})"""


def site_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each site is connected by its own internal links."""
    links = load_table(spark, data_dir, "web_links")
    sites = _load_sites(spark, data_dir)
    fragmentation = derived.group_fragmentation(links, sites)
    return fragmentation.withColumnsRenamed({"group": "site_id", "n_nodes": "n_pages"})


SITE_FRAGMENTATION_SQL = f"""
SELECT site_id, count(*) AS n_pages, count(DISTINCT component) AS n_pieces,
       max(n_nodes) AS largest_piece
FROM ({labels_sql(f"SELECT * FROM ({_SITE_LINKS}) WHERE src_site = dst_site")})
JOIN web_nodes ON node_id = node GROUP BY site_id"""


def tenant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the components of every tenant's graph in one run."""
    return connected_components(
        load_table(spark, data_dir, "tenant_edges"), by=["tenant_id"]
    )


_TENANT_EDGES = f"""
SELECT [tenant_id, src] AS src, [tenant_id, dst] AS dst FROM ({edges_sql("tenant_edges")})"""
TENANT_COMPONENTS_SQL = f"""
SELECT node[1] AS tenant_id, node[2] AS node, component[2] AS component
FROM ({mapping_sql(_TENANT_EDGES)})"""


def bipartite_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of each tenant's components are bipartite."""
    edges = load_table(spark, data_dir, "tenant_edges")
    return derived.bipartite_components(edges, by=["tenant_id"])


def order_part_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the components of the order-part graph, using line items of at most three units."""
    purchases = load_table(spark, data_dir, "lineitem").filter(F.col("l_quantity") <= 3)
    components = derived.two_mode_components(
        as_edges(purchases, "l_orderkey", "l_partkey")
    )
    return components.toDF("min_orderkey", "n_orders", "n_parts")


_PURCHASES = """
SELECT [0, l_orderkey] AS src, [1, l_partkey] AS dst FROM lineitem
WHERE l_quantity <= 3 AND l_partkey IS NOT NULL"""
ORDER_PART_COMPONENTS_SQL = f"""
SELECT component[2] AS min_orderkey, count(*) FILTER (node[1] = 0) AS n_orders,
       count(*) FILTER (node[1] = 1) AS n_parts
FROM ({labels_sql(_PURCHASES)}) GROUP BY component"""


def record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records into entities using matches that score at least ``ACCEPTED_SCORE``."""
    pairs = load_record_pairs(spark, data_dir)
    return records.record_clusters(pairs, accepted=F.col("score") >= ACCEPTED_SCORE)


_ACCEPTED_PAIRS_AND_KEYS = f"""
{_RECORD_PAIRS} AND score >= {ACCEPTED_SCORE}
UNION ALL SELECT key, key FROM (SELECT unnest([left_key, right_key]) AS key FROM record_matches)
WHERE key IS NOT NULL"""
RECORD_CLUSTERS_SQL = f"""
SELECT node AS record_key, component AS cluster_key, n_nodes AS n_records
FROM ({labels_sql(_ACCEPTED_PAIRS_AND_KEYS)})"""


def clusters_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records after isolating hub keys, which match more than eight other keys."""
    return records.clusters_without_hubs(
        load_record_pairs(spark, data_dir), max_neighbors=8
    )


_PAIRS_WITHOUT_HUBS = (
    f"{_RECORD_PAIRS} AND src NOT IN (FROM hubs) AND dst NOT IN (FROM hubs)"
)
CLUSTERS_WITHOUT_HUBS_SQL = f"""
WITH keys AS (SELECT node, count(DISTINCT nbr) > 8 AS is_hub
              FROM ({adjacency_entries_sql(_RECORD_PAIRS)}) GROUP BY node),
hubs AS (SELECT node FROM keys WHERE is_hub)
SELECT node AS record_key, is_hub, coalesce(component, node) AS cluster_key
FROM keys LEFT JOIN ({labels_sql(_PAIRS_WITHOUT_HUBS)}) USING (node)"""


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster statistics at five score thresholds to help choose one."""
    return records.threshold_sweep(load_record_pairs(spark, data_dir), THRESHOLDS)


MATCH_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"""
SELECT {threshold} AS threshold, count(*) AS n_records, count(DISTINCT component) AS n_clusters,
       coalesce(max(n_nodes), 0) AS largest_size
FROM ({labels_sql(f"{_RECORD_PAIRS} AND score >= {threshold}")})"""
    for threshold in THRESHOLDS
)


def split_oversized_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clusters by dropping their lowest-scoring matches until none exceeds 20 records."""
    return records.split_oversized(
        load_record_pairs(spark, data_dir), THRESHOLDS[0], 20
    )


def enforce_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records, treating confirmed pairs as must-link and rejected pairs as cannot-link."""
    output_dirs = new_scratch_path(spark, "entities"), new_scratch_path(
        spark, "overruled"
    )
    return resolve_entities(
        load_record_pairs(spark, data_dir), ACCEPTED_SCORE, *output_dirs
    )
