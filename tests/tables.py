"""Small test versions of the input tables for the built-in queries."""

import random

from edgeframe.sources.tables import literal_table
from edgeframe.streaming.base import EDGE_SCHEMA, EVENT_SCHEMA
from tests import brute_force
from tests.graphs import to_string_ids, make_dirty_graph, link_events
from tests.helpers import session_settings


def make_edge_case_tables():
    """Build synthetic tables with nulls, duplicates, extreme IDs and skewed keys."""
    rng, pairs = random.Random(0), make_dirty_graph()
    nodes = sorted(brute_force.build_adjacency_lists(pairs))
    indexed_pairs = list(enumerate(pairs))

    def choose_or_null(*values):
        return rng.choice([None, *values])

    return {
        "web_links": (EDGE_SCHEMA, pairs),
        "friendships": (EDGE_SCHEMA, pairs + [pair[::-1] for pair in pairs[20:]]),
        "link_lines": (
            "value string",
            [(f"{a}\t{b}",) for a, b in pairs] + [(None,), ("# x",)],
        ),
        "edge_files": (
            "file_id long, file_text string",
            [(-1, None), (0, ""), (1, "\ufeff# a\r\n"), (2**40, "\ufeff1\t2\r2\t3")]
            + [
                (n, "\n".join(f"{a}\t{b}" for a, b in pairs[n % 3 :: 3]))
                for n in range(2, 7)
            ],
        ),
        "web_nodes": (
            "node_id long, site_id long, url string, is_spam boolean",
            [
                (
                    node,
                    choose_or_null(1, 1, 1, node % 9),
                    choose_or_null("page"),
                    choose_or_null(True, False),
                )
                for node in [*nodes[5:], 60_000, 60_001]
            ],
        ),
        "link_events": (
            EVENT_SCHEMA,
            link_events(nodes=[700, 701, 60_000, *nodes[::4]]),
        ),
        "pair_requests": (
            f"request_id long, {EDGE_SCHEMA}",
            [
                (
                    n,
                    choose_or_null(50_000, 7, rng.choice(nodes)),
                    choose_or_null(7, 700),
                )
                for n in range(90)
            ],
        ),
        "watchlist": (
            "node_id long",
            [(node,) for node in [*nodes[::40], nodes[0], 60_000]],
        ),
        "road_segments": (
            f"segment_id long, {EDGE_SCHEMA}, length_m int",
            [(n, *pair, choose_or_null(0, 5, 5)) for n, pair in indexed_pairs],
        ),
        "tenant_edges": (
            f"tenant_id long, {EDGE_SCHEMA}",
            [(min(n % 5, 2), *pair) for n, pair in indexed_pairs]
            + [(8, 1, 1), (9, None, 1)],
        ),
        "record_matches": (
            """match_id long, left_key string, right_key string, score int,
            evidence struct<name_sim: double, address_sim: double, same_phone: boolean>,
            verdict boolean""",
            [
                (n, *pair, choose_or_null(49, 50, 69, 70, 85, 90), None, None)
                for n, pair in enumerate([*to_string_ids(pairs), ("", "A2"), ("", " ")])
            ],
        ),
        "lineitem": (
            "l_orderkey long, l_partkey long, l_quantity double",
            [
                (a or 0, b, choose_or_null(1.0, 3.0, 3.0, 4.0, float("nan")))
                for a, b in pairs
            ],
        ),
    }


def make_empty_tables():
    return {name: (schema, []) for name, (schema, _) in make_edge_case_tables().items()}


def write_tables(spark, output_dir, tables):
    # Spark's default Parquet timestamp type does not mark values as instants for other readers.
    with session_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        for name, (schema, rows) in tables.items():
            literal_table(spark, rows, schema).coalesce(2).write.parquet(
                f"{output_dir}/{name}.parquet"
            )
    return str(output_dir)
