import math
from fractions import Fraction

import numpy as np
import pytest

from edgeframe.llm.bit_planes import compute_moments
from edgeframe.llm.queries import whitened_embeddings
from edgeframe.llm.whitening import (
    compute_exact_moments,
    fit_whitening,
    identity_error,
    squared_deviations,
    to_fixed_point,
)
from edgeframe.sources.tables import load_table
from tests.helpers import bag
from tests.llm.corpus import create_embedding_df, with_conflicting_columns


def compute_expected_moments(rows) -> np.ndarray:
    augmented = np.array([[1, *map(int, row)] for row in rows], object)
    return augmented.T @ augmented


def assert_whitened(actual_df, vectors: dict[int, list[float]], n_components: int):
    """Assert that the result matches an SVD of the vectors, centred using exact fractions."""
    x = np.array(
        [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors.values()], object
    )
    n, sums = len(x), x.sum(0)
    left_vectors, singular_values, _ = np.linalg.svd(
        (x - sums * Fraction(1, n)).astype(float), False
    )
    rows = sorted(actual_df.collect())
    deviations = zip(vectors, ((n * x - sums) ** 2).sum(1))
    expected_rows = [
        (i, c + 1, n, deviation)
        for i, deviation in deviations
        for c in range(n_components)
    ]
    assert [row[:4] for row in rows] == expected_rows

    whitened = np.reshape([row.whitened for row in rows], (n, n_components))
    expected = left_vectors[:, :n_components] * math.sqrt(n)
    assert whitened == pytest.approx(
        expected * np.sign((whitened * expected).sum(0)), abs=1e-8
    )
    variance_ratios = (singular_values**2 / (singular_values**2).sum())[:n_components]
    assert [row.explained for row in rows] == pytest.approx(
        np.tile(variance_ratios, n), rel=1e-9
    )
    (error,) = {row.identity_error for row in rows}
    assert error < 1e-10


@pytest.mark.parametrize("n_rows", [1, 63, 64, 200])
@pytest.mark.parametrize("span", [0, 1, 700, 2**61])
def test_bit_plane_moments_are_exact(n_rows, span):
    rows = np.random.default_rng(0).integers(-span, span + 1, (n_rows, 5)) + [
        0,
        7,
        -9,
        10**15,
        0,
    ]
    assert compute_moments(rows).tolist() == compute_expected_moments(rows).tolist()


@pytest.mark.parametrize("n", [1, 1000, 2**30, 10**15])
@pytest.mark.parametrize("reach", [0, 1024, 2**30 - 1, 2**30, 2**62])
def test_squared_deviations_are_exact_within_and_beyond_int64_range(n, reach):
    samples = np.random.default_rng(0).integers(-reach, reach + 1, (20, 8))
    offsets = np.vstack([samples, [reach] * 8, [-reach] * 8])
    remainders = np.array([n - 1] * 8, object)
    expected = [
        sum((n * offset - (n - 1)) ** 2 for offset in row) for row in offsets.tolist()
    ]
    assert squared_deviations(offsets, n, remainders).tolist() == expected


def test_sample_table_matches_svd(spark, data_root):
    rows = sorted(load_table(spark, f"{data_root}/sf0.01", "embeddings").collect())
    actual_df = whitened_embeddings(spark, f"{data_root}/sf0.01")
    assert_whitened(actual_df, {row.vec_id: row.embedding for row in rows}, 8)


def test_handles_edge_case_vectors_and_rank_deficient_input(spark, tmp_path):
    vectors = dict(
        enumerate(np.random.default_rng(1).standard_normal((30, 4)) * [1, 2, 3, 0])
    )
    vectors |= {30: vectors[0], 31: [0, 0, 0, 0]}
    invalid_vectors = [
        None,
        [None, 1, 1, 1],
        [np.nan] * 4,
        [1, 1, 1, np.inf],
        [1e300] * 4,
        [1] * 100_000,
    ]
    rows = [*vectors.items(), (32, [5]), (33, []), *enumerate(invalid_vectors, 40)]
    with_conflicting_columns(create_embedding_df(spark, rows)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    padded = {32: [5, 0, 0, 0], 33: [0, 0, 0, 0]}
    assert_whitened(whitened_embeddings(spark, str(tmp_path)), vectors | padded, 3)


def test_large_offset_does_not_lose_precision(spark):
    rows = np.random.default_rng(2).integers(-3, 4, (300, 6))
    embeddings_df = create_embedding_df(
        spark, [(i % 2 or None, row.tolist()) for i, row in enumerate(rows)]
    )
    baseline_df, shifted_df = (
        to_fixed_point(embeddings_df, 1, zero_point) for zero_point in (0, -(2**60))
    )
    assert (
        compute_exact_moments(shifted_df).tolist()
        == compute_expected_moments(rows - 2**60).tolist()
    )
    model = fit_whitening(shifted_df.repartition(5))
    assert np.array_equal(model.components, fit_whitening(baseline_df).components)
    assert identity_error(model.apply(shifted_df), 6) < 1e-12
    assert identity_error(model.apply(shifted_df.filter("vec_id = 1")), 6) > 0.01


def test_identity_error_with_many_components(spark):
    rows = np.random.default_rng(3).standard_normal((150, 130)) + 1e6
    whitened_df = (
        create_embedding_df(spark, enumerate(rows))
        .toDF("vec_id", "whitened")
        .repartition(3)
    )
    expected = np.abs(np.cov(rows[:, :128].T, bias=True) - np.eye(128)).max()
    assert identity_error(whitened_df, 128) == pytest.approx(expected, rel=1e-8)
    assert identity_error(whitened_df.filter("vec_id < 0"), 128) == 0


def test_deviation_overflowing_long_is_returned_as_decimal(spark, tmp_path):
    create_embedding_df(spark, [(0, [0]), (1, [2.0**30])]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual_df = whitened_embeddings(spark, str(tmp_path))
    expected = [(-1.0, None, 2**80), (1.0, None, 2**80)]
    assert bag(actual_df.select("whitened", "deviation", "wide_deviation")) == bag(
        expected
    )


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 2])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    create_embedding_df(spark, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
