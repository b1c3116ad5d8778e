"""Adjacency queries over the web graph."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators import adjacency
from edgeframe.queries.shared_sql import LINKS, adjacency_entries_sql
from edgeframe.sources.tables import load_table

_ADJACENCY_ENTRIES = adjacency_entries_sql(LINKS)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's neighbors in arbitrary order, keeping duplicates."""
    return adjacency.adjacency_lists(load_table(spark, data_dir, "web_links"))


def sorted_neighbor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's distinct neighbors in ascending order."""
    return adjacency.sorted_neighbor_sets(load_table(spark, data_dir, "web_links"))


SORTED_NEIGHBOR_SETS_SQL = f"""
SELECT node, list_sort(list(DISTINCT nbr)) AS neighbors FROM ({_ADJACENCY_ENTRIES}) GROUP BY node"""


def sorted_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's neighbors in ascending order, keeping duplicates."""
    return adjacency.sorted_neighbor_lists(load_table(spark, data_dir, "web_links"))


SORTED_NEIGHBOR_LISTS_SQL = f"""
SELECT node, list_sort(list(nbr)) AS neighbors FROM ({_ADJACENCY_ENTRIES}) GROUP BY node"""


def ranked_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each page's neighbors in ascending order, one per row."""
    return adjacency.ranked_neighbors(load_table(spark, data_dir, "web_links"))


RANKED_NEIGHBORS_SQL = f"""
SELECT node, nbr, row_number() OVER (PARTITION BY node ORDER BY nbr) AS position
FROM ({_ADJACENCY_ENTRIES})"""


def neighbor_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each page's sorted neighbors in chunks of 1,000, so hubs of any size can be exported."""
    return adjacency.neighbor_chunks(
        load_table(spark, data_dir, "web_links"), chunk_size=1_000
    )


NEIGHBOR_CHUNKS_SQL = f"""
SELECT node, (position - 1) // 1000 + 1 AS chunk_no, list_sort(list(nbr)) AS neighbors
FROM ({RANKED_NEIGHBORS_SQL}) GROUP BY node, chunk_no"""


def min_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's minimum neighbor ID."""
    return adjacency.min_neighbor(load_table(spark, data_dir, "web_links"))


MIN_NEIGHBOR_SQL = (
    f"SELECT node, min(nbr) AS min_nbr FROM ({_ADJACENCY_ENTRIES}) GROUP BY node"
)


def active_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that have a neighbor with a smaller ID and therefore propagate a label."""
    return adjacency.active_vertices(load_table(spark, data_dir, "web_links"))


ACTIVE_VERTICES_SQL = f"SELECT * FROM ({MIN_NEIGHBOR_SQL}) WHERE min_nbr < node"
