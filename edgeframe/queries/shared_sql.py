"""Shared fragments for the SQL equivalents of the DataFrame queries."""


def edges_sql(table: str) -> str:
    """Build SQL that selects the edges whose endpoints are both non-null."""
    return f"SELECT * FROM {table} WHERE src IS NOT NULL AND dst IS NOT NULL"


def adjacency_entries_sql(edges_query: str) -> str:
    """Build SQL that expands each edge into two ``(node, nbr)`` rows, one per direction."""
    return f"SELECT unnest([src, dst]) AS node, unnest([dst, src]) AS nbr FROM ({edges_query})"


def undirected_sql(edges_query: str) -> str:
    """Build SQL for the distinct undirected edges, with the smaller id first."""
    return f"SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM ({edges_query})"


def labels_sql(edges_query: str) -> str:
    """Build SQL for ``(node, component, n_nodes)``, including roots.

    Labels are computed by propagating the minimum id one hop per iteration.
    """
    return f"""
WITH RECURSIVE entries AS (SELECT DISTINCT * FROM ({adjacency_entries_sql(edges_query)})),
flood(node, component) USING KEY (node) AS (
  SELECT DISTINCT node, node FROM entries
  UNION ALL
  SELECT e.nbr, min(f.component)
  FROM flood f JOIN entries e USING (node) JOIN recurring.flood known ON known.node = e.nbr
  WHERE f.component < known.component GROUP BY e.nbr)
SELECT node, component, count(*) OVER (PARTITION BY component) AS n_nodes FROM flood"""


def mapping_sql(edges_query: str) -> str:
    """Build SQL for the ``(node, component)`` mapping, excluding roots."""
    return f"SELECT node, component FROM ({labels_sql(edges_query)}) WHERE node <> component"


def fields_sql(lines_table: str) -> str:
    """Build SQL that extracts the first two fields of each line as text and as integers.

    The text columns are empty if the line does not start with two integer fields.
    """
    integer_pattern = r"[ \n\v\f\r]*([+-]?[0-9]+)[ \n\v\f\r]*"
    line_pattern = rf"^{integer_pattern}\t{integer_pattern}(\t|$)"
    return f"""
SELECT *, regexp_extract(value, '{line_pattern}', 1) AS src_text,
          regexp_extract(value, '{line_pattern}', 2) AS dst_text,
          try_cast(src_text AS BIGINT) AS src, try_cast(dst_text AS BIGINT) AS dst
FROM {lines_table}"""


def parsed_sql(lines_table: str) -> str:
    """Build SQL that parses the valid lines into ``(src, dst)`` edges."""
    return f"SELECT src, dst FROM ({edges_sql(f'({fields_sql(lines_table)})')})"


DIRECTEDNESS_CASE = """CASE WHEN n_missing_reverse = n_edges THEN 'undirected_once'
     WHEN n_missing_reverse = 0 THEN 'undirected_both' ELSE 'directed' END AS nature"""


def directedness_sql(edges_query: str) -> str:
    """Build SQL for a one-row summary that classifies the graph as directed or undirected."""
    return f"""
WITH e AS ({edges_query})
SELECT count(*) AS n_edges, count(*) - count(r.src) AS n_missing_reverse, {DIRECTEDNESS_CASE}
FROM e LEFT JOIN (SELECT DISTINCT src, dst FROM e) r ON r.src = e.dst AND r.dst = e.src"""


LINKS = edges_sql("web_links")
FRIENDS = edges_sql("friendships")
LINE_EDGES = parsed_sql("link_lines")
ADDED_LINKS = f"{edges_sql('link_events')} AND kind = 'add'"
LINK_LABELS = labels_sql(LINKS)
FRIEND_LABELS = labels_sql(FRIENDS)
