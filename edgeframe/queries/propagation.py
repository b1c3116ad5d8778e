"""Min-label propagation queries: single iterations, full runs and convergence histories."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.jobs.strategies import compare_strategies
from edgeframe.operators import propagation
from edgeframe.operators.edges import to_undirected
from edgeframe.plans.checkpoints import materialize
from edgeframe.queries.shared_sql import (
    FRIEND_LABELS,
    FRIENDS,
    LINE_EDGES,
    LINKS,
    adjacency_entries_sql,
    mapping_sql,
    undirected_sql,
)
from edgeframe.sources.edge_lines import parse_lines
from edgeframe.sources.tables import load_table


def _step_sql(adjacency_query: str, strategy: str, extra_columns: str = "") -> str:
    """Build SQL for one propagation iteration over ``(node, nbr)`` rows."""
    set_quantifier = "DISTINCT" if strategy == "sorted" else "ALL"
    return f"""
SELECT {extra_columns} if(nbr = low, node, nbr) AS src, low AS dst,
       count(*) FILTER (nbr <> low) AS new_pairs
FROM (SELECT *, min(nbr) OVER (PARTITION BY node) AS low FROM (SELECT {set_quantifier} * FROM ({adjacency_query})))
WHERE low < node GROUP BY ALL"""


def _pairs_sql(edges_query: str, strategy: str) -> str:
    """Build SQL for the ``(iteration, src, dst, new_pairs)`` rows of a full run.

    A placeholder row ensures that iteration 1 is always present.
    """
    adjacency_query = """
SELECT iteration, unnest([src, dst]) AS node, unnest([dst, src]) AS nbr
FROM (SELECT * FROM pairs QUALIFY sum(new_pairs) OVER () > 0)"""
    return f"""
WITH RECURSIVE pairs(iteration, src, dst, new_pairs) AS (
  SELECT 0::BIGINT, src, dst, 1::BIGINT FROM ({edges_query})
  UNION ALL {_step_sql(adjacency_query, strategy, "iteration + 1,")})
SELECT * FROM pairs WHERE iteration > 0 UNION ALL SELECT 1, NULL, NULL, 0"""


def _history_sql(edges_query: str, strategy: str) -> str:
    return f"""
SELECT iteration, sum(new_pairs)::BIGINT AS new_pairs
FROM ({_pairs_sql(edges_query, strategy)}) GROUP BY iteration"""


def _summary_sql(edges_query: str) -> str:
    return " UNION ALL ".join(f"""
SELECT '{strategy}' AS strategy, count(*) AS n_iterations,
       list(new_pairs ORDER BY iteration) AS new_pairs,
       (SELECT count(DISTINCT component) FROM ({mapping_sql(edges_query)})) AS n_components
FROM ({_history_sql(edges_query, strategy)})""" for strategy in propagation.STRATEGIES)


def propagate_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration on the web graph without deduplicating neighbours."""
    return propagation.propagate_once(load_table(spark, data_dir, "web_links"), "naive")


PROPAGATE_NAIVE_SQL = _step_sql(adjacency_entries_sql(LINKS), "naive")


def propagate_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration on the web graph with deduplicated neighbours."""
    return propagation.propagate_once(
        load_table(spark, data_dir, "web_links"), "sorted"
    )


PROPAGATE_SORTED_SQL = _step_sql(adjacency_entries_sql(LINKS), "sorted")


def new_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the web graph for convergence by counting the new pairs each strategy would emit."""
    return propagation.new_pair_counts(load_table(spark, data_dir, "web_links"))


NEW_PAIR_COUNT_SQL = f"""
SELECT 'naive' AS strategy, coalesce(sum(new_pairs), 0)::BIGINT AS new_pairs
FROM ({PROPAGATE_NAIVE_SQL})
UNION ALL SELECT 'sorted', coalesce(sum(new_pairs), 0)::BIGINT FROM ({PROPAGATE_SORTED_SQL})"""


def components_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the web graph's components by running the naive strategy to convergence."""
    return propagation.propagated_components(
        load_table(spark, data_dir, "web_links"), "naive"
    )


def components_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the web graph's components by running the sorted strategy to convergence."""
    return propagation.propagated_components(
        load_table(spark, data_dir, "web_links"), "sorted"
    )


COMPONENTS_NAIVE_SQL = COMPONENTS_SORTED_SQL = mapping_sql(LINKS)


def convergence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new pairs per iteration of a naive run on the web graph."""
    return propagation.propagate_labels(
        load_table(spark, data_dir, "web_links"), "naive"
    ).history()


CONVERGENCE_HISTORY_SQL = _history_sql(LINKS, "naive")


def settled_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the social graph's vertices that have their final label after each iteration."""
    return propagation.settled_vertices(load_table(spark, data_dir, "friendships"))


SETTLED_VERTICES_SQL = f"""
SELECT iteration, count(src) AS n_pairs,
       count(*) FILTER (n_labels = 1 AND dst = component) AS n_settled
FROM (SELECT *, count(*) OVER (PARTITION BY iteration, src) AS n_labels
      FROM ({_pairs_sql(FRIENDS, "naive")}))
LEFT JOIN ({FRIEND_LABELS}) ON node = src GROUP BY iteration"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both strategies on the social graph, which stores each edge in both directions."""
    return compare_strategies(load_table(spark, data_dir, "friendships")).summary()


RUN_SUMMARY_SQL = _summary_sql(FRIENDS)


def run_summary_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both strategies on the canonical undirected graph parsed from the raw lines."""
    edges = to_undirected(parse_lines(load_table(spark, data_dir, "link_lines")))
    return compare_strategies(materialize(edges)).summary()


RUN_SUMMARY_UNDIRECTED_SQL = _summary_sql(undirected_sql(LINE_EDGES))


def run_summary_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both strategies on the raw edges, where duplicates make iteration 1 differ."""
    edges = parse_lines(load_table(spark, data_dir, "link_lines"))
    return compare_strategies(materialize(edges)).summary()


RUN_SUMMARY_DIRECTED_SQL = _summary_sql(LINE_EDGES)
