import numpy as np
import pyarrow as pa
import pytest

from edgeframe.llm import nearest
from edgeframe.llm.hnsw import NO_NODE, Graph
from edgeframe.llm.nearest import build_index, search_index
from edgeframe.llm.queries import nearest_neighbors
from edgeframe.llm.vectors import to_list_array, l2_normalize
from edgeframe.plans.settings import max_tasks
from edgeframe.sources.tables import load_table
from tests.llm.corpus import (
    compute_cosine_similarities,
    make_invalid_vectors,
    create_embedding_df,
    with_conflicting_columns,
)


def compute_recall(neighbors_df, vectors: np.ndarray, query_ids, k: int) -> float:
    """Validate neighbor scores and ordering, then return recall@k against brute-force search."""
    hits, rows = 0, sorted(neighbors_df.collect())
    assert [row[:2] for row in rows] == [
        (i, rank + 1) for i in query_ids for rank in range(k)
    ]
    for query_index, query_id in enumerate(query_ids):
        exact_scores, neighbors = (
            compute_cosine_similarities(vectors[[query_id]], vectors)[0],
            rows[query_index * k : (query_index + 1) * k],
        )
        exact_scores[query_id] = -2
        assert all(
            abs(row.score - exact_scores[row.vec_id]) < 1e-12 for row in neighbors
        )
        assert neighbors == sorted(neighbors, key=lambda row: (-row.score, row.vec_id))
        hits += sum(row.score >= np.sort(exact_scores)[-k] - 1e-12 for row in neighbors)
    return hits / len(rows)


def test_hnsw_graph_stores_valid_layers_in_flat_arrays_and_is_navigable():
    unit_vectors = l2_normalize(
        np.random.default_rng(0).standard_normal((1500, 16))
    ).astype(np.float32)
    graph = Graph.build(unit_vectors, degree=8, beam_width=40, seed=0)
    levels = np.diff(graph.offsets) // 8 - 2
    assert levels[0] >= 2 and 100 < np.count_nonzero(levels) < 300
    for node, links in enumerate(np.split(graph.links, graph.offsets[1:-1])):
        for layer, slots in enumerate([links[:16], *links[16:].reshape(-1, 8)]):
            neighbors = slots[slots != NO_NODE]
            assert (
                len({node, *neighbors}) == len(neighbors) + 1
                and (levels[neighbors] >= layer).all()
            )
    assert (
        np.mean(graph.search(unit_vectors, 20)[:, 0] == np.arange(len(unit_vectors)))
        > 0.99
    )


def test_recall_on_sample_table(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = sorted(load_table(spark, data_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            nearest_neighbors(spark, data_dir), vectors, range(0, len(rows), 50), 5
        )
        >= 0.95
    )


def test_recall_across_shards_with_exact_and_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1500, 32))
    near_duplicates = base_vectors[0] + 0.1 * rng.standard_normal((1000, 32))
    vectors = rng.permutation(
        np.vstack([base_vectors, near_duplicates, base_vectors[[1] * 1000]])
    )
    embeddings_df = create_embedding_df(spark, enumerate(vectors))
    build_index(embeddings_df, shard_rows=900).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert index_df.count() == len(vectors)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbors_df = search_index(
        index_df, queries_df, 5, skip_own_id=True, beam_width=32, block_rows=70
    )
    assert compute_recall(neighbors_df, vectors, range(0, len(vectors), 20), 5) >= 0.95


@pytest.mark.parametrize("dims", [64, 256, pytest.param(768, marks=pytest.mark.slow)])
def test_recall_on_full_shard_across_dimensions(spark, dims):
    def to_dataframe(matrix: np.ndarray):
        columns = {"vec_id": range(len(matrix)), "embedding": to_list_array(matrix)}
        return spark.createDataFrame(pa.table(columns))

    # Held-out queries are harder because they have no node in the graph to guide the search.
    vectors, queries = np.split(
        np.random.default_rng(0).standard_normal((10_400, dims)), [10_000]
    )
    neighbors = search_index(
        build_index(to_dataframe(vectors)), to_dataframe(queries), 5
    ).collect()
    ground_truth = np.argsort(-compute_cosine_similarities(queries, vectors))[:, :5]
    assert (
        sum(row.vec_id in ground_truth[row.query_id] for row in neighbors)
        >= 0.92 * ground_truth.size
    )


def test_narrow_beam_is_widened_and_exact_mode_has_full_recall(spark):
    vectors = np.random.default_rng(3).standard_normal((3000, 48))
    embeddings_df = create_embedding_df(spark, enumerate(vectors))
    query_ids = range(0, 3000, 10)
    index_df = build_index(embeddings_df, degree=6)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")

    def measure_recall(**options) -> float:
        neighbors_df = search_index(
            index_df, queries_df, 5, skip_own_id=True, beam_width=6, **options
        )
        return compute_recall(neighbors_df, vectors, query_ids, 5)

    assert measure_recall(min_recall=0) < 0.85 and 0.92 <= measure_recall() < 1
    assert measure_recall(min_recall=0, exact=True) == 1


def test_oversized_vectors_are_sharded_separately_and_not_truncated(spark):
    vectors = np.random.default_rng(4).standard_normal((300, 20_000))
    vectors[2:, 8:], vectors[1], vectors[2, 8:] = 0, vectors[0] + 0.1, 1e-3
    embeddings_df = create_embedding_df(
        spark, [(i, row if i < 3 else row[:8]) for i, row in enumerate(vectors)]
    )
    index_df = build_index(embeddings_df)
    assert sorted(index_df.groupBy("shard").count().select("count").collect()) == [
        (3,),
        (297,),
    ]
    neighbors_df = search_index(
        index_df, embeddings_df.filter("vec_id < 40"), 5, skip_own_id=True
    )
    assert compute_recall(neighbors_df, vectors, range(40), 5) == 1


def test_queries_are_replicated_once_per_task_and_block_size_does_not_affect_results(
    spark,
):
    vectors = np.random.default_rng(2).standard_normal((1200, 8))
    embeddings_df = create_embedding_df(spark, enumerate(vectors))
    index_df = build_index(embeddings_df, shard_rows=10)
    queries_df = embeddings_df.filter("vec_id % 200 = 0")
    assert nearest._build_search_tiles(index_df, queries_df, 1).filter(
        "shard IS NULL"
    ).count() <= 6 * max_tasks(spark)
    for block_rows in (None, 1):
        neighbors_df = search_index(
            index_df, queries_df, 5, skip_own_id=True, block_rows=block_rows
        )
        assert (
            compute_recall(neighbors_df, vectors, range(0, len(vectors), 200), 5) == 1
        )


def test_search_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (7, [1, 0, 0]),
        (-3, [2, 0]),
        (5, [1e200, 0, 0]),
        (5, [1e200, 0, 0]),
        (9, [0, -1, 0]),
    ]
    embeddings_df = create_embedding_df(
        spark, [*rows, (None, [1, 0, 0]), *make_invalid_vectors(10, 3)]
    )
    embeddings_df = with_conflicting_columns(embeddings_df)
    neighbors_df = search_index(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id >= 7"),
        5,
        skip_own_id=True,
    )
    expected_for_query_7 = [(7, 1, -3, 1.0), (7, 2, 5, 1.0), (7, 3, 9, 0.0)]
    assert sorted(neighbors_df.collect()) == [
        *expected_for_query_7,
        (9, 1, -3, 0.0),
        (9, 2, 5, 0.0),
        (9, 3, 7, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = create_embedding_df(spark, rows)
    assert (
        search_index(
            build_index(embeddings_df), embeddings_df, 5, skip_own_id=True
        ).collect()
        == []
    )
