"""PCA whitening of embeddings, using an exactly computed covariance matrix.

Vectors are fixed-point integers. Tasks compute exact cross-products on bit planes
(:mod:`.bit_planes`), Spark sums them, and centring is done in integer arithmetic. This avoids
catastrophic cancellation and makes the result independent of partitioning. Only the aggregated
matrix, whose size depends on the dimensionality alone, is collected to the driver, where the
covariance is converted to floating point for eigendecomposition.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import iter_blocks
from edgeframe.llm.bit_planes import compute_moments
from edgeframe.llm.vectors import to_list_array

_BLOCK_ROWS = 8192
_MAX_ENTRY = 2**61
# Per-task moments are split into two digits of this many bits so their sums fit Spark decimals.
_DIGIT_BITS = 80
_INTEGER_DECIMAL_TYPE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted by :func:`fit_whitening` on ``n`` vectors with exact per-dimension ``sums``.

    The columns of ``components`` are unit eigenvectors of the covariance, ordered by descending
    ``variances``. ``explained`` holds each component's explained variance ratio.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return ``(vec_id, whitened, deviation)`` for each ``(vec_id, x)`` row, without a shuffle.

        ``whitened`` is the centred vector projected onto each component and divided by that
        component's standard deviation. ``deviation`` is the exact sum of ``(n * x - sums)^2``, or
        null if it exceeds 38 digits.
        """
        inputs = vectors.select("vec_id", "x")
        schema = f"{inputs.drop('x').schema.toDDL()}, whitened array<double>, deviation decimal(38)"
        return inputs.mapInArrow(self._project, schema)

    def _project(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_ROWS // 8):
            floor_mean = (self.sums // self.n).astype(np.int64)
            remainder = self.sums % self.n
            offsets = _to_matrix(block["x"]) - floor_mean
            centred = offsets - (remainder / self.n).astype(float)
            whitened = centred @ self.components / np.sqrt(self.variances)
            squares = squared_deviations(offsets, self.n, remainder)
            deviation = pa.array(
                np.where(squares < 10**_INTEGER_DECIMAL_TYPE.precision, squares, None),
                _INTEGER_DECIMAL_TYPE,
            )
            columns = [
                block["vec_id"].combine_chunks(),
                to_list_array(whitened),
                deviation,
            ]
            yield pa.record_batch(columns, names=["vec_id", "whitened", "deviation"])


def to_fixed_point(
    embeddings: DataFrame, scale: int, zero_point: int = 0, dims: int | None = None
) -> DataFrame:
    """Quantize each element c of ``embedding`` to the long ``floor(scale * c) + zero_point``.

    Returns ``(vec_id, x)``. A vector is dropped if it is null or has an element that is null,
    non-finite or at least 2^61 in magnitude after scaling. ``dims`` defaults to the most common
    length, with ties going to the larger. Shorter vectors, including empty ones, are zero-padded;
    longer ones belong to a different embedding space and are dropped. Rows are not deduplicated or
    filtered by id. Other columns are ignored.
    """

    def apply_scale(element: Column) -> Column:
        return element.cast("double") * scale

    length = F.size("embedding")
    valid_embeddings = embeddings.filter(
        F.forall("embedding", lambda c: F.abs(apply_scale(c)) < _MAX_ENTRY)
    )
    if dims is None:
        length_counts = (
            valid_embeddings.filter(length > 0).groupBy(length.alias("dims")).count()
        )
        dims = (
            length_counts.agg(F.max(F.struct("count", "dims"))["dims"]).first()[0] or 1
        )
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), dims - length))
    x = F.transform(padded, lambda c: F.floor(apply_scale(c)) + zero_point)
    return valid_embeddings.filter(length <= dims).select("vec_id", x.alias("x"))


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None
) -> WhiteningModel:
    """Fit PCA whitening on the vectors ``x`` from :func:`to_fixed_point`.

    Keeps the top ``n_components``, or all by default, of the population covariance (divisor n).
    Zero-variance directions cannot be whitened and are dropped, so fewer than two distinct vectors
    produce no components. Each component's sign makes its largest-magnitude entry positive.
    Components with equal variance form an arbitrary orthogonal basis.
    """
    moments = compute_exact_moments(vectors)
    n, sums = moments[0, 0], moments[0, 1:]
    covariance = ((n * moments[1:, 1:] - np.outer(sums, sums)) / max(n, 1) ** 2).astype(
        float
    )
    variances, components = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:n_components]
    variances = variances[top_indices]
    components = components[:, top_indices]
    signs = np.where(
        components.max(0, initial=0) >= -components.min(0, initial=0), 1, -1
    )
    return WhiteningModel(
        n, sums, components * signs, variances, variances / np.trace(covariance)
    )


def compute_exact_moments(vectors: DataFrame) -> np.ndarray:
    """Aggregate :func:`~.bit_planes.compute_moments` over equal-length integer vectors ``x``."""
    schema = "i long, j long, high decimal(38), low decimal(38)"
    partition_moments = vectors.select("x").mapInArrow(
        _compute_partition_moments, schema
    )
    aggregated = (
        partition_moments.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).toArrow()
    )
    i, j, high, low = (column.to_pylist() for column in aggregated.columns)
    moments = np.zeros((max(j, default=0) + 1,) * 2, object)
    entries = [
        (int(upper) << _DIGIT_BITS) + int(lower) for upper, lower in zip(high, low)
    ]
    moments[i, j] = moments[j, i] = np.array(entries, object)
    return moments


def squared_deviations(
    offsets: np.ndarray, n: int, remainder: np.ndarray
) -> np.ndarray:
    """Return each row's sum of ``(n * offsets - remainder)^2`` as a Python integer.

    Requires ``0 <= remainder < n``. Expanding the square factors n out of the sums over dimensions.
    Those sums use int64 when they cannot overflow, leaving only a few arbitrary-precision
    operations per row.
    """
    max_abs = int(np.abs(offsets).max())
    dtype = np.int64 if offsets.shape[1] * max_abs * max(max_abs, n) < 2**63 else object
    offsets = offsets.astype(dtype, copy=False)
    sum_squares = (offsets * offsets).sum(1)
    cross_term = offsets @ remainder.astype(dtype)
    return (
        n * (n * sum_squares.astype(object) - 2 * cross_term.astype(object))
        + remainder @ remainder
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute error of the leading components' covariance from the identity.

    Returns 0 if there are no rows or components. Scans ``whitened`` twice: once for the mean and
    once for the centred cross-products, with each task emitting one scatter matrix.
    """
    leading = whitened.select(F.slice("whitened", 1, n_components).alias("x"))
    mean_exprs = [F.avg(F.col("x")[i]) for i in range(n_components)]
    n, *mean = leading.agg(F.count("*"), *mean_exprs).first()
    if not (n and mean):
        return 0.0
    compute_scatter = partial(_compute_partition_scatter, mean=np.array(mean))
    partition_scatter = leading.mapInArrow(
        compute_scatter, "i long, j long, product double"
    )
    error = F.abs(
        F.sum("product") / n - (F.col("i") == F.col("j")).cast("double")
    ).alias("error")
    return partition_scatter.groupBy("i", "j").agg(error).agg(F.max("error")).first()[0]


def _compute_partition_scatter(
    batches: Iterable[pa.RecordBatch], mean: np.ndarray
) -> Iterator[pa.RecordBatch]:
    scatter = np.zeros((len(mean),) * 2)
    for block in iter_blocks(batches, _BLOCK_ROWS):
        centred = _to_matrix(block["x"]) - mean
        scatter += centred.T @ centred
    i, j = np.triu_indices(len(scatter))
    yield pa.record_batch({"i": i, "j": j, "product": scatter[i, j]})


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = sum(
        compute_moments(_to_matrix(block["x"]))
        for block in iter_blocks(batches, _BLOCK_ROWS)
    )
    if np.ndim(moments):
        i, j = np.triu_indices(len(moments))
        digits = moments[i, j] >> _DIGIT_BITS, moments[i, j] % (1 << _DIGIT_BITS)
        columns = [i, j, *(pa.array(digit, _INTEGER_DECIMAL_TYPE) for digit in digits)]
        yield pa.record_batch(columns, names=["i", "j", "high", "low"])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
