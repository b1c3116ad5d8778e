"""Connected components and component reports for the web, social and road graphs."""

from collections.abc import Iterable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from edgeframe.jobs.resume import resumable_components
from edgeframe.operators import components, reports
from edgeframe.operators.components import connected_components, label_vertices
from edgeframe.plans.checkpoints import new_scratch_path
from edgeframe.queries.shared_sql import (
    FRIEND_LABELS,
    FRIENDS,
    LINK_LABELS,
    LINKS,
    edges_sql,
    adjacency_entries_sql,
    mapping_sql,
    undirected_sql,
)
from edgeframe.sources.tables import edges_from_pairs, load_table


def components_with_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every page in the web graph, including roots, so joins to the mapping drop no rows."""
    return connected_components(
        load_table(spark, data_dir, "web_links"), include_roots=True
    )


COMPONENTS_WITH_ROOTS_SQL = f"SELECT node, component FROM ({LINK_LABELS})"


def components_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the web graph in two runs: stop after the first checkpointed level, then resume."""
    links = load_table(spark, data_dir, "web_links")
    state_dir = new_scratch_path(spark, "progress")
    output_dir = new_scratch_path(spark, "mapping")
    resumable_components(links, state_dir, output_dir, stop_after=1)
    return resumable_components(links, state_dir, output_dir)


COMPONENTS_RESUME_SQL = mapping_sql(LINKS)


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components of the road graph, which has a very large diameter."""
    return connected_components(load_table(spark, data_dir, "road_segments"))


ROAD_COMPONENTS_SQL = mapping_sql(edges_sql("road_segments"))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages in each component of the web graph."""
    return components.component_sizes(load_table(spark, data_dir, "web_links"))


COMPONENT_SIZES_SQL = (
    f"SELECT DISTINCT component, n_nodes FROM ({LINK_LABELS}) WHERE n_nodes > 1"
)


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the components of the web graph."""
    return reports.component_count(component_sizes(spark, data_dir))


COMPONENT_COUNT_SQL = f"SELECT count(*) AS n_components FROM ({COMPONENT_SIZES_SQL})"


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of component sizes in the web graph."""
    return reports.size_histogram(component_sizes(spark, data_dir))


COMPONENT_SIZE_HISTOGRAM_SQL = f"""
SELECT n_nodes, count(*) AS n_components, sum(n_nodes) / sum(sum(n_nodes)) OVER () AS node_share
FROM ({COMPONENT_SIZES_SQL}) GROUP BY n_nodes"""


def component_members(
    spark: SparkSession, source: str | Iterable[tuple[int, int]]
) -> DataFrame:
    """List each component's members, for a data directory's social graph or literal ID pairs."""
    if isinstance(source, str | PathLike):
        edges = load_table(spark, source, "friendships")
    else:
        edges = edges_from_pairs(spark, source)
    return reports.component_members(label_vertices(edges))


COMPONENT_MEMBERS_SQL = f"""
SELECT component, list_sort(list(node)) AS members
FROM ({mapping_sql(FRIENDS)}) GROUP BY component"""


def component_member_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of the web graph's components in chunks of 1,000."""
    return reports.member_chunks(
        components_with_roots(spark, data_dir), chunk_size=1_000
    )


COMPONENT_MEMBER_CHUNKS_SQL = f"""
SELECT component, (place - 1) // 1000 + 1 AS chunk_no, list_sort(list(node)) AS members
FROM (SELECT *, row_number() OVER (PARTITION BY component ORDER BY node) AS place
      FROM ({mapping_sql(LINKS)}))
GROUP BY component, chunk_no"""


def largest_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the web graph's 20 largest components, each with its highest-degree page."""
    links = load_table(spark, data_dir, "web_links")
    return reports.largest_components(links, label_vertices(links), top=20)


LARGEST_COMPONENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY n_nodes DESC, component) AS size_rank, component, n_nodes,
       first(node ORDER BY degree DESC, node) AS top_node, max(degree) AS top_degree
FROM ({LINK_LABELS})
JOIN (SELECT node, count(DISTINCT nbr) AS degree FROM ({adjacency_entries_sql(LINKS)})
      WHERE node <> nbr GROUP BY node) USING (node)
GROUP BY component, n_nodes QUALIFY size_rank <= 20"""


def component_edge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge count, independent cycle count and density per social graph component."""
    friendships = load_table(spark, data_dir, "friendships")
    return reports.component_edge_stats(friendships, label_vertices(friendships))


COMPONENT_EDGE_STATS_SQL = f"""
SELECT component, n_nodes, count(*) AS n_edges, n_edges - n_nodes + 1 AS n_cycles,
       2 * n_edges / (n_nodes * (n_nodes - 1)) AS density
FROM ({undirected_sql(FRIENDS)}) JOIN ({FRIEND_LABELS}) ON node = src
WHERE src <> dst GROUP BY component, n_nodes"""


def component_attribute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sites and spam labels per web graph component, to find isolated spam clusters."""
    pages = load_table(spark, data_dir, "web_nodes")
    return reports.page_rollup(components_with_roots(spark, data_dir), pages)


COMPONENT_ATTRIBUTE_ROLLUP_SQL = f"""
SELECT component, n_nodes, count(node_id) AS n_listed, count(DISTINCT site_id) AS n_sites,
       count(is_spam) AS n_reviewed, avg(is_spam::INT) AS spam_share
FROM ({LINK_LABELS}) LEFT JOIN web_nodes ON node_id = node
WHERE n_nodes > 1 GROUP BY component, n_nodes"""
