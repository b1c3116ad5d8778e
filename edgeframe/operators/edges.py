"""Edge table transformations.

An edge table has ``src`` and ``dst`` columns of the same orderable type. It may contain duplicates,
reverse edges and self-loops. Every operator skips rows with a null endpoint; use
:func:`require_complete` to raise an error instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import (
    explode_both_directions,
    explode_endpoints,
    has_both_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
    reversed_endpoints,
)
from edgeframe.plans.grouping import aggregate_by_key
from edgeframe.plans.ranking import repeat_rows


def as_edges(df: DataFrame, src_col: str, dst_col: str, *extra_cols: str) -> DataFrame:
    """Select two columns as ``src`` and ``dst``, along with any ``extra_cols``."""
    return df.select(
        F.col(src_col).alias("src"), F.col(dst_col).alias("dst"), *extra_cols
    )


def drop_incomplete_edges(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint."""
    return edges.filter(has_both_endpoints())


def require_complete(edges: DataFrame) -> DataFrame:
    """Return the same rows with a lazy assertion that fails on the first null endpoint."""
    return edges.filter(
        F.assert_true(has_both_endpoints(), "an edge has a null end").isNull()
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a ``node`` column."""
    return drop_incomplete_edges(edges).select(explode_endpoints()).distinct()


def edge_count(edges: DataFrame) -> DataFrame:
    """Return a single row with ``n_edges``, including duplicates."""
    return drop_incomplete_edges(edges).agg(F.count("*").alias("n_edges"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Return the transposed graph, preserving duplicates."""
    return drop_incomplete_edges(edges).select(reversed_endpoints())


def orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge so that ``src <= dst``, preserving duplicates and self-loops."""
    return drop_incomplete_edges(edges).select(canonical_endpoints())


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return exactly two ``(node, nbr)`` rows per edge, one for each direction."""
    return drop_incomplete_edges(edges).select(explode_both_directions())


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate directed edges."""
    return aggregate_by_key(
        drop_incomplete_edges(edges).select("src", "dst"), ["src", "dst"]
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges in canonical form (``src <= dst``), including self-loops."""
    return orient_edges(edges).distinct()


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges in canonical form, excluding self-loops."""
    return to_undirected(edges.filter(is_non_loop_edge()))


def direction_counts(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows in each direction for every unordered pair (``src <= dst``).

    ``n_forward`` counts rows from src to dst, including self-loops, and ``n_backward`` counts rows
    from dst to src. An edge and its reverse share a grouping key, so symmetry checks do not need
    a self-join.
    """
    is_forward = F.col("src") <= F.col("dst")
    return aggregate_by_key(
        drop_incomplete_edges(edges).select(
            *by, *canonical_endpoints(), is_forward.alias("forward")
        ),
        [*by, "src", "dst"],
        F.count_if("forward").alias("n_forward"),
        F.count_if(~F.col("forward")).alias("n_backward"),
    )


def one_way_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges that have no reverse edge, with their row count in ``n_copies``."""
    is_forward = F.col("n_forward") > 0
    return (
        direction_counts(edges.filter(is_non_loop_edge()))
        .filter(F.least("n_forward", "n_backward") == 0)
        .select(
            F.when(is_forward, F.col("src")).otherwise(F.col("dst")).alias("src"),
            F.when(is_forward, F.col("dst")).otherwise(F.col("src")).alias("dst"),
            F.greatest("n_forward", "n_backward").alias("n_copies"),
        )
    )


def mutual_edges(edges: DataFrame) -> DataFrame:
    """Return the vertex pairs that have an edge in both directions, with ``src < dst``."""
    counts = direction_counts(edges)
    return counts.filter(F.least("n_forward", "n_backward") > 0).select("src", "dst")


def missing_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return the reverse of each edge whose reverse is missing, preserving duplicates."""
    return repeat_rows(one_way_edges(edges), "n_copies").select(reversed_endpoints())
