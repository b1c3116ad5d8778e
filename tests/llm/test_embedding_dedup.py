import numpy as np
import pytest

from edgeframe.llm import embedding_dedup
from edgeframe.llm.binary_codes import Quantizer
from edgeframe.llm.embedding_dedup import embedding_duplicates
from edgeframe.llm.vectors import l2_normalize, rowwise_dot
from tests.helpers import bag
from tests.llm.corpus import (
    compute_cosine_similarities,
    make_invalid_vectors,
    create_embedding_df,
    with_conflicting_columns,
)

DIMS = 48


def make_vectors_at_similarity(unit_vectors: np.ndarray, similarity, rng) -> np.ndarray:
    """Return a random vector with exactly the given cosine similarity to each unit vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - rowwise_dot(noise, unit_vectors)[:, None] * unit_vectors
    )
    return similarity * unit_vectors + np.sqrt(1 - similarity**2) * orthogonal


def deduplicate_brute_force(vectors: np.ndarray, threshold: float) -> list[tuple]:
    adjacency = compute_cosine_similarities(vectors, vectors) >= threshold
    labels = np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, labels, len(vectors)).min(1)) < labels
    ).any():
        labels = min_labels
    rows = zip(adjacency.sum(1).tolist(), labels.tolist())
    return [
        (i, n_links - 1, label, i == label) for i, (n_links, label) in enumerate(rows)
    ]


def test_similarity_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize(rng.standard_normal((20_000, DIMS)))
    quantizer = Quantizer(DIMS, seed=0)
    left, left_error = quantizer.decode(quantizer.encode(unit_vectors), 0)
    right, right_error = quantizer.decode(
        quantizer.encode(make_vectors_at_similarity(unit_vectors, 0.9, rng)), 1
    )
    estimates = rowwise_dot(left, right)
    margins = quantizer.margin(0.9, left_error, right_error, risk=0.01)
    assert estimates.mean() == pytest.approx(0.9, abs=0.005)
    assert 0 < np.mean(estimates < 0.9 - margins) < 0.01
    assert margins.mean() < 0.15


@pytest.mark.parametrize(
    "sizes", [{}, {"bucket_rows": 16, "bunch_rows": 24, "bands_per_pass": 9}]
)
def test_matches_brute_force(spark, sizes):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((300, DIMS)))
    chain = [base_vectors[:1]]
    for _ in range(20):
        chain.append(make_vectors_at_similarity(chain[-1], 0.91, rng))
    vector_groups = [
        base_vectors,
        *chain[1:],
        make_vectors_at_similarity(base_vectors[100:200], 0.9 + 1e-9, rng) * 7,
        make_vectors_at_similarity(base_vectors[200:], 0.9 - 1e-9, rng),
        base_vectors[[1] * 60],
        make_vectors_at_similarity(base_vectors[[2] * 300], 0.997, rng),
        make_vectors_at_similarity(
            make_vectors_at_similarity(base_vectors[[2]], 0.905, rng)[[0] * 200],
            0.998,
            rng,
        ),
        make_vectors_at_similarity(
            base_vectors[[2] * 80], rng.uniform(0.85, 0.97, (80, 1)), rng
        ),
    ]
    vectors = rng.permutation(np.vstack(vector_groups))
    result = embedding_duplicates(
        create_embedding_df(spark, enumerate(vectors)), **sizes
    )
    assert bag(result) == bag(deduplicate_brute_force(vectors, 0.9))


@pytest.mark.parametrize("cosine_to_centre", [0.997, 0.96], ids=["tight", "loose"])
def test_near_duplicate_cluster_avoids_quadratic_candidate_pairs(
    spark, monkeypatch, cosine_to_centre
):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((3000, DIMS)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_similarity(base_vectors[[0] * 1500], cosine_to_centre, rng),
        ]
    )
    original_verify = embedding_dedup._verified_links
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(embedding_dedup, "_verified_links", verify_spy)
    embeddings = create_embedding_df(spark, enumerate(vectors))
    result = embedding_duplicates(
        embeddings.withColumn("embedding", embeddings[1].cast("array<float>"))
    )
    assert bag(result) == bag(
        deduplicate_brute_force(vectors.astype(np.float32).astype(float), 0.9)
    )
    assert candidate_counts[0] < 10 * 1500


def test_splits_bands_across_passes_without_changing_results(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((400, DIMS)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_similarity(base_vectors, 0.901, rng)]
    )
    original_compare = embedding_dedup.compare_in_buckets
    entry_counts = []

    def compare_spy(entries, *args):
        entry_counts.append(entries.count())
        return original_compare(entries, *args)

    monkeypatch.setattr(embedding_dedup, "compare_in_buckets", compare_spy)
    embeddings = create_embedding_df(spark, enumerate(vectors))
    assert bag(embedding_duplicates(embeddings, bands_per_pass=6)) == bag(
        deduplicate_brute_force(vectors, 0.9)
    )
    assert entry_counts == [n_bands * len(vectors) for n_bands in (6, 5, 5)]
    with pytest.raises(ValueError, match="at least one band"):
        embedding_duplicates(embeddings, bands_per_pass=0)


def test_handles_edge_case_rows(spark, tiny_limits):
    rows = [
        (-5, [1e200, 1e200, 0]),
        (1, [1e-200, 1e-200, 0]),
        (2, [3.0, 3.0]),
        (2, [3.0, 3.0]),
        (3, [-1.0, -1.0, 0]),
        (3, None),
        (None, [1.0, 1.0, 0]),
    ]
    invalid_rows = make_invalid_vectors(10, 3)
    result = embedding_duplicates(
        with_conflicting_columns(create_embedding_df(spark, rows + invalid_rows))
    )
    expected_valid = [
        (-5, 2, -5, True),
        (1, 2, -5, False),
        (2, 2, -5, False),
        (3, 0, 3, True),
    ]
    assert bag(result) == bag(
        expected_valid + [(i, 0, i, True) for i, _ in invalid_rows]
    )


def test_oversized_vector_is_a_singleton_unless_max_dims_is_raised(spark):
    rows = [
        (0, [1, 0]),
        (1, [1, 0.1]),
        (2, [0, 1]),
        (3, [1] + [0] * 99),
        (4, [1] * 1_000_000),
    ]
    embeddings = create_embedding_df(spark, rows)
    singletons = [(2, 0, 2, True), (4, 0, 4, True)]
    with pytest.warns(UserWarning, match="2 vectors longer than 16"):
        result = embedding_duplicates(embeddings)
    assert bag(result) == bag(
        [(0, 1, 0, True), (1, 1, 0, False), (3, 0, 3, True), *singletons]
    )
    with pytest.warns(UserWarning, match="1 vectors longer than 100"):
        result = embedding_duplicates(embeddings, max_dims=100)
    assert bag(result) == bag(
        [(0, 2, 0, True), (1, 2, 0, False), (3, 2, 0, False), *singletons]
    )


def test_empty_input(spark):
    assert embedding_duplicates(create_embedding_df(spark, [])).collect() == []
