import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from edgeframe.plans.checkpoints import checkpoint
from edgeframe.sources.tables import literal_table
from edgeframe.sources.versioned import CommitLog, KeyedTable
from edgeframe.streaming.base import (
    EDGE_SCHEMA,
    EVENT_SCHEMA,
    edge_stream,
    event_stream,
    line_stream,
)
from edgeframe.streaming.components import DailyComponents, IncrementalComponents
from edgeframe.streaming.edges import UndirectedEdges, VertexNeighbors
from edgeframe.streaming.forest import ComponentStore
from edgeframe.streaming.monitors import (
    NewEdgesPerHour,
    SymmetryMonitor,
    UnreciprocatedLinks,
)
from tests import brute_force
from tests.graphs import make_dirty_graph, link_events, path, random_edges
from tests.helpers import bag, create_edge_df, session_settings

MONTH_AGO_TIMESTAMP = (datetime.now() - timedelta(days=30)).timestamp()
EVENTS = link_events()
STORED_EDGES = [(src, dst) for src in range(2, 40) for dst in range(0, src, 5)] + [
    (3, None)
]


def running_components(events):
    return brute_force.labels(brute_force.get_added_edges(events)).items()


def daily_components(events):
    edges_by_day = defaultdict(list)
    for _, src, dst, time in brute_force.get_add_events(events):
        if time and src != dst:
            edges_by_day[time.date()].append((src, dst))
    for day, edges in edges_by_day.items():
        labels = brute_force.labels(edges)
        n_events = Counter(labels[src] for src, _ in edges)
        for root, size in brute_force.sizes(edges).items():
            yield day, root, size, n_events[root]


def vertex_neighbors(events):
    for node, neighbors in brute_force.build_adjacency_lists(
        brute_force.get_added_edges(events)
    ).items():
        times = [
            time
            for _, *endpoints, time in brute_force.get_add_events(events)
            if time and node in endpoints
        ]
        yield node, len(set(neighbors)), min(neighbors), max(times, default=None)


def new_edges_per_hour(events):
    times_by_edge = defaultdict(list)
    for _, src, dst, time in brute_force.get_add_events(events):
        if time and (src, dst) not in STORED_EDGES and (dst, src) not in STORED_EDGES:
            times_by_edge[frozenset((src, dst))].append(time)
    return Counter(
        min(times).replace(minute=0) for times in times_by_edge.values()
    ).items()


def unanswered_links(events):
    valid_events = [
        event
        for event in brute_force.get_add_events(events)
        if event[3] and event[1] != event[2]
    ]
    for event_id, src, dst, time in valid_events:
        reverse_times = [
            other_time
            for _, *endpoints, other_time in valid_events
            if endpoints == [dst, src]
        ]
        if all(
            abs(other_time - time) > timedelta(hours=1) for other_time in reverse_times
        ):
            yield event_id, src, dst, time


def collect_job_result(job):
    """Collect the job's result via Arrow so timestamps do not depend on the local time zone."""
    return bag(row.values() for row in job.result().toArrow().to_pylist())


@pytest.fixture
def replay(spark, tmp_path, failing_commit):
    """Write rows in three batches, restarting the job and checking its result after each.

    The second batch initially fails on its last commit, after its other tables have been written.
    The third is a backfill whose file modification times are a month older than the others.
    """

    def run(make_job, n_commits, open_stream, write_batch, rows, compute_expected):
        input_dir = f"{tmp_path}/inbox"
        job_dir = f"{tmp_path}/job"
        batch_size = len(rows) // 3 + 1
        with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
            for start in range(0, len(rows), batch_size):
                existing_files = set(Path(input_dir).glob("*"))
                write_batch(rows[start : start + batch_size], input_dir)
                if start == 2 * batch_size:
                    for file in set(Path(input_dir).glob("*")) - existing_files:
                        os.utime(file, (MONTH_AGO_TIMESTAMP, MONTH_AGO_TIMESTAMP))
                if start == batch_size:
                    with failing_commit(n_commits), pytest.raises(
                        StreamingQueryException
                    ):
                        make_job(spark, job_dir).catch_up(open_stream(spark, input_dir))
                job = make_job(spark, job_dir)
                job.catch_up(open_stream(spark, input_dir))
                assert collect_job_result(job) == bag(
                    compute_expected(rows[: start + batch_size])
                )

    return run


def make_parquet_writer(spark, schema):
    def write_batch(rows, input_dir):
        literal_table(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )

    return write_batch


def count_against_stored(spark, folder):
    return NewEdgesPerHour(spark, folder, create_edge_df(spark, STORED_EDGES))


@pytest.mark.parametrize(
    ("make_job", "n_commits", "expected"),
    [
        (IncrementalComponents, 2, running_components),
        (DailyComponents, 3, daily_components),
        (VertexNeighbors, 1, vertex_neighbors),
        (count_against_stored, 1, new_edges_per_hour),
        (UnreciprocatedLinks, 2, unanswered_links),
    ],
)
def test_event_streams_recover_after_restart(
    spark, replay, make_job, n_commits, expected
):
    replay(
        make_job,
        n_commits,
        event_stream,
        make_parquet_writer(spark, EVENT_SCHEMA),
        EVENTS,
        expected,
    )


def test_symmetry_monitor_recovers_after_restart(spark, replay):
    def compute_symmetry_summary(edges):
        return [brute_force.nature(edges)]

    write_batch = make_parquet_writer(spark, EDGE_SCHEMA)
    replay(
        SymmetryMonitor,
        1,
        edge_stream,
        write_batch,
        make_dirty_graph(),
        compute_symmetry_summary,
    )


def test_text_file_stream_recovers_after_restart(replay, tmp_path):
    def write_batch(pairs, _):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir(exist_ok=True)
        text = "\ufeff" + "\r\n".join(f"{src}\t{dst}" for src, dst in pairs)
        (input_dir / f"{len(list(input_dir.iterdir()))}.txt").write_bytes(text.encode())

    def count_lines_per_edge(pairs):
        counts = Counter(
            (min(edge), max(edge)) for edge in brute_force.drop_null_edges(pairs)
        )
        return [(*edge, n_lines) for edge, n_lines in counts.items()]

    replay(
        UndirectedEdges,
        1,
        line_stream,
        write_batch,
        make_dirty_graph(),
        count_lines_per_edge,
    )


def test_single_run_processes_out_of_order_batches(spark, tiny_limits, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    for start in range(3):
        make_parquet_writer(spark, EVENT_SCHEMA)(EVENTS[start::3], input_dir)
    job = UnreciprocatedLinks(spark, f"{tmp_path}/job")
    job.catch_up(event_stream(spark, input_dir, max_files=1))
    assert len(list((tmp_path / "job/position/commits").glob("[0-9]*"))) == 3
    assert collect_job_result(job) == bag(unanswered_links(EVENTS))


@pytest.fixture
def table_reads(monkeypatch):
    """Record the table name and total row count of the stored layers for each KeyedTable read."""
    reads, original_history = [], KeyedTable._history

    def history_spy(table, commits, *args):
        reads.append(
            (
                Path(table._log.folder).name,
                sum(commit.metrics["rows"] for commit in commits),
            )
        )
        return original_history(table, commits, *args)

    monkeypatch.setattr(KeyedTable, "_history", history_spy)
    return reads


def write_chain_events(spark, input_dir, ids, as_text=False):
    """Write an add event for edge (id, id + 1) for each ID in the range, all in the same hour."""
    events_df = spark.range(ids.start, ids.stop, ids.step, 1).selectExpr(
        "id AS event_id",
        "id AS src",
        "id + 1 AS dst",
        "'add' AS kind",
        "timestamp_seconds(0) AS event_time",
        "timestamp_seconds(0) AS logged_at",
    )
    if as_text:
        events_df.selectExpr("concat(src, '\\t', dst)").write.mode("append").text(
            input_dir
        )
    else:
        events_df.write.mode("append").parquet(input_dir)


@pytest.mark.parametrize(
    ("make_job", "open_stream"),
    [
        (UndirectedEdges, line_stream),
        (SymmetryMonitor, edge_stream),
        (VertexNeighbors, event_stream),
        (count_against_stored, event_stream),
        (UnreciprocatedLinks, event_stream),
    ],
)
def test_reads_for_sparse_keys_do_not_grow_with_state_size(
    spark, tmp_path, table_reads, make_job, open_stream
):
    input_dir = f"{tmp_path}/inbox"
    job = make_job(spark, f"{tmp_path}/job")

    def run_batch_and_get_state_metrics(ids):
        write_chain_events(spark, input_dir, ids, as_text=open_stream is line_stream)
        query = job.start(open_stream(spark, input_dir), availableNow=True)
        query.awaitTermination()
        state_operators = query.lastProgress.stateOperators
        metrics = sum((Counter(op.customMetrics) for op in state_operators), Counter())
        assert not metrics["rocksdbTotalBytesReadThroughIterator"]
        return (
            sum(op.numRowsTotal for op in state_operators),
            metrics["rocksdbGetCount"],
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        run_batch_and_get_state_metrics(range(3_000))
        small_state_rows, small_state_reads = run_batch_and_get_state_metrics(
            range(0, 3_000, 3)
        )
        run_batch_and_get_state_metrics(range(3_000, 45_000))
        large_state_rows, large_state_reads = run_batch_and_get_state_metrics(
            range(0, 45_000, 45)
        )
    assert large_state_rows > 10 * small_state_rows
    assert 1_000 <= large_state_reads <= small_state_reads <= 15_000
    assert all(name == "hours" and n_rows < 5 for name, n_rows in table_reads)


def test_merging_components_scans_vertices_once_without_rewriting_them(
    spark, tmp_path, table_reads
):
    store = ComponentStore(spark, str(tmp_path))
    log = CommitLog(spark, f"{tmp_path}/vertices")
    path_edges = [
        edge for start in range(0, 400, 100) for edge in path(range(start, start + 100))
    ]
    batches = [path_edges, [(50, 150), (250, 350)], [(60, 260)], [(70, -1)]]
    for version, batch in enumerate(batches):
        changes_df = store.add_edges(checkpoint(create_edge_df(spark, batch)), version)
    assert [commit.metrics["rows"] for commit in log.commits()] == [400, 0, 0, 1]
    assert [n_rows for name, n_rows in table_reads if name == "vertices"] == [400] * 3
    assert max(n_rows for name, n_rows in table_reads if name == "groups") < 12
    assert bag(changes_df) == bag([(-1, 401, 400, False), (0, 400, 399, True)])
    assert bag(store.labels()) == bag((node, -1) for node in range(-1, 400))


def test_component_store_handles_hot_keys_without_broadcasts(
    spark, tiny_limits, tmp_path
):
    store = ComponentStore(spark, str(tmp_path))
    sparse_edges = random_edges(300, 110, seed=2)
    hub_edges = [(src, 1_000) for src, _ in sparse_edges[::2]]
    batches = [sparse_edges, hub_edges, brute_force.drop_null_edges(make_dirty_graph())]
    for version, batch in enumerate(batches):
        store.add_edges(checkpoint(create_edge_df(spark, batch)), version)
    assert bag(store.labels()) == bag(brute_force.labels(sum(batches, [])).items())
