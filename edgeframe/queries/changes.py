"""Incremental updates to edge and mapping tables, and component lineage for the web graph."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.jobs.edge_tables import LinkTable, SymmetricEdgeTable
from edgeframe.jobs.mapping_table import MappingTable
from edgeframe.jobs.registry import ComponentRegistry
from edgeframe.operators import changes
from edgeframe.operators.components import drop_roots
from edgeframe.operators.connections import connection_times
from edgeframe.operators.growth import daily_growth
from edgeframe.plans.checkpoints import materialize, new_scratch_path
from edgeframe.queries.components import components_with_roots
from edgeframe.queries.shared_sql import (
    ADDED_LINKS,
    FRIENDS,
    LINK_LABELS,
    LINKS,
    edges_sql,
    labels_sql,
    mapping_sql,
)
from edgeframe.sources.tables import load_table

_FORWARDING_PERIODS = 3


def _load_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.added_links(load_table(spark, data_dir, "link_events"))


def repair_symmetric_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the social graph and merge in its missing reverse edges."""
    table = SymmetricEdgeTable(spark, new_scratch_path(spark, "friendships"))
    table.load(load_table(spark, data_dir, "friendships"))
    table.repair()
    return table.edges()


REPAIR_SYMMETRIC_EDGES_SQL = f"""
SELECT src, dst, bool_and(is_reverse) AS is_added
FROM (SELECT src, dst, false AS is_reverse FROM ({FRIENDS})
      UNION ALL SELECT dst, src, true FROM ({FRIENDS}))
GROUP BY src, dst"""


def merge_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the web graph and merge in the log of link additions and removals in three batches."""
    table = LinkTable(spark, new_scratch_path(spark, "links"))
    table.load(load_table(spark, data_dir, "web_links"))
    table.merge_log(load_table(spark, data_dir, "link_events"), n_batches=3)
    return table.links()


def _changed_links_sql(events: str) -> str:
    return f"""
SELECT src, dst, event_id AS last_event_id
FROM (SELECT src, dst, kind, event_time, event_id FROM ({edges_sql(events)})
      WHERE kind IN ('add', 'remove')
      UNION ALL SELECT src, dst, 'add', NULL, NULL FROM ({LINKS}))
QUALIFY kind = 'add' AND 1 = row_number() OVER (
  PARTITION BY src, dst ORDER BY event_time DESC NULLS LAST, event_id DESC NULLS LAST)"""


MERGE_LINK_CHANGES_SQL = _changed_links_sql("link_events")


def component_bridging_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of web graph components that added links would connect."""
    labels = components_with_roots(spark, data_dir)
    return changes.bridging_links(labels, _load_additions(spark, data_dir))


COMPONENT_BRIDGING_LINKS_SQL = f"""
WITH labels AS ({LINK_LABELS})
SELECT least(a, b) AS low_component, greatest(a, b) AS high_component,
       count(DISTINCT list_sort([src, dst])) AS n_links, min(event_id) AS first_event_id
FROM (SELECT src, dst, event_id, coalesce(s.component, src) AS a, coalesce(d.component, dst) AS b
      FROM ({ADDED_LINKS}) LEFT JOIN labels s ON s.node = src LEFT JOIN labels d ON d.node = dst)
WHERE a <> b GROUP BY ALL"""


def incremental_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the web graph's mapping, upsert from the added links only, and return the changes."""
    mapping = MappingTable(spark, new_scratch_path(spark, "mapping"))
    mapping.load(load_table(spark, data_dir, "web_links"))
    return mapping.add_edges(_load_additions(spark, data_dir))


INCREMENTAL_COMPONENTS_SQL = f"""
SELECT node, was.component AS old_component, now.component
FROM ({labels_sql(f"{LINKS} UNION ALL SELECT src, dst FROM ({ADDED_LINKS})")}) now
LEFT JOIN ({LINK_LABELS}) was USING (node) WHERE was.component IS DISTINCT FROM now.component"""


def components_after_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the web graph's mapping and refresh it after link additions and removals."""
    links = load_table(spark, data_dir, "web_links")
    mapping = MappingTable(spark, new_scratch_path(spark, "mapping"))
    mapping.load(links)
    link_changes = materialize(
        changes.latest_changes(load_table(spark, data_dir, "link_events"))
    )
    mapping.refresh(changes.apply_changes(links, link_changes), link_changes)
    return drop_roots(mapping.labels())


COMPONENTS_AFTER_REMOVALS_SQL = mapping_sql(MERGE_LINK_CHANGES_SQL)


def component_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which web graph components were merged, split, created or removed."""
    links = load_table(spark, data_dir, "web_links")
    link_changes = materialize(
        changes.latest_changes(load_table(spark, data_dir, "link_events"))
    )
    return changes.component_lineage(links, changes.apply_changes(links, link_changes))


COMPONENT_LINEAGE_SQL = f"""
SELECT was.component AS old_component, now.component AS new_component, count(*) AS n_nodes,
       was.component IS NOT NULL
         AND count(now.component) OVER (PARTITION BY was.component) > 1 AS is_split,
       now.component IS NOT NULL
         AND count(was.component) OVER (PARTITION BY now.component) > 1 AS is_merge
FROM (SELECT * FROM ({LINK_LABELS}) WHERE n_nodes > 1) was
FULL JOIN (SELECT * FROM ({labels_sql(MERGE_LINK_CHANGES_SQL)}) WHERE n_nodes > 1) now USING (node)
GROUP BY was.component, now.component"""


def stable_component_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable IDs to the web graph's components and carry them over to the updated graph."""
    links = load_table(spark, data_dir, "web_links")
    registry = ComponentRegistry(spark, new_scratch_path(spark, "registry"))
    registry.update(links)
    link_changes = materialize(
        changes.latest_changes(load_table(spark, data_dir, "link_events"))
    )
    return registry.update(changes.apply_changes(links, link_changes))


STABLE_COMPONENT_IDS_SQL = f"""
WITH was AS (SELECT node, dense_rank() OVER (ORDER BY component) AS previous_id
             FROM ({LINK_LABELS}) WHERE n_nodes > 1),
now AS (SELECT node, component FROM ({labels_sql(MERGE_LINK_CHANGES_SQL)}) WHERE n_nodes > 1),
offers AS (
  SELECT previous_id, component, count(*) AS n_shared FROM was JOIN now USING (node) GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY previous_id ORDER BY n_shared DESC, component) = 1),
heirs AS (
  SELECT component, first(previous_id ORDER BY n_shared DESC, previous_id) AS inherited
  FROM (SELECT DISTINCT component FROM now) LEFT JOIN offers USING (component) GROUP BY component),
numbers AS (
  SELECT component, coalesce(inherited, (SELECT count(DISTINCT previous_id) FROM was)
           + row_number() OVER (PARTITION BY inherited ORDER BY component)) AS stable_id
  FROM heirs)
SELECT node, previous_id, stable_id
FROM was FULL JOIN now USING (node) LEFT JOIN numbers USING (component)"""


def component_id_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the web graph and three later snapshots, and map each retired ID to its current ID.

    ``current_id`` is the ID that should replace ``stable_id`` in downstream tables, resolved
    through any chain of merges. It is null if the component no longer exists.
    """
    links, events = (
        load_table(spark, data_dir, name) for name in ("web_links", "link_events")
    )
    registry = ComponentRegistry(spark, new_scratch_path(spark, "registry"))
    registry.update(links)
    for snapshot in changes.iter_snapshots(links, events, _FORWARDING_PERIODS):
        registry.update(snapshot)
    return registry.forwarding()


def _registry_update_sql(n: int) -> str:
    """Build the CTEs for the nth update. ``held`` maps every ID issued so far to its current ID."""
    events = f"""(
  SELECT * FROM link_events WHERE coalesce(epoch_us(event_time) <= (
    SELECT min(t) + (max(t) - min(t)) * {n} // {_FORWARDING_PERIODS}
    FROM (SELECT epoch_us(event_time) AS t FROM link_events)), true))"""
    return f"""
now{n} AS MATERIALIZED (
  SELECT node, component FROM ({labels_sql(_changed_links_sql(events))}) WHERE n_nodes > 1),
offers{n} AS MATERIALIZED (
  SELECT stable_id AS offered, root, component, count(*) AS n_shared
  FROM ids{n - 1} JOIN now{n} USING (node) GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY offered ORDER BY n_shared DESC, component) = 1),
heirs{n} AS MATERIALIZED (
  SELECT component, first(offered ORDER BY n_shared DESC, root) AS inherited
  FROM (SELECT DISTINCT component FROM now{n}) LEFT JOIN offers{n} USING (component) GROUP BY 1),
ids{n} AS MATERIALIZED (
  SELECT node, component AS root, coalesce(inherited, (SELECT count(*) FROM held{n - 1})
           + dense_rank() OVER (PARTITION BY inherited ORDER BY component)) AS stable_id
  FROM now{n} JOIN heirs{n} USING (component)),
held{n} AS MATERIALIZED (
  SELECT stable_id, inherited AS current_id
  FROM held{n - 1} LEFT JOIN offers{n} ON offered = current_id LEFT JOIN heirs{n} USING (component)
  UNION SELECT stable_id, stable_id FROM ids{n})"""


COMPONENT_ID_FORWARDING_SQL = f"""
WITH ids0 AS MATERIALIZED (
  SELECT node, component AS root, dense_rank() OVER (ORDER BY component) AS stable_id
  FROM ({LINK_LABELS}) WHERE n_nodes > 1),
held0 AS (SELECT DISTINCT stable_id, stable_id AS current_id FROM ids0),
{",".join(map(_registry_update_sql, range(1, _FORWARDING_PERIODS + 1)))}
SELECT * FROM held{_FORWARDING_PERIODS} WHERE current_id IS DISTINCT FROM stable_id"""


def daily_component_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the web graph's daily growth and component merges as links are added."""
    return daily_growth(
        components_with_roots(spark, data_dir), _load_additions(spark, data_dir)
    )


def pair_connection_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the added link, if any, that first connected each requested pair of pages."""
    labels = components_with_roots(spark, data_dir)
    additions = _load_additions(spark, data_dir)
    return connection_times(
        labels, additions, load_table(spark, data_dir, "pair_requests")
    )
