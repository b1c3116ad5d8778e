"""Vector validation, normalization and Arrow/NumPy conversion for the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.plans.checkpoints import Checkpoint, checkpoint


def filter_valid_vectors(embeddings: DataFrame) -> Checkpoint:
    """Return a checkpoint of the valid ``(vec_id, embedding)`` rows, deduplicated by ID.

    The metrics ``shortest``, ``median`` and ``longest`` summarize the vectors' dimensionality.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component.
    Rows with a null ID are dropped. For duplicate IDs, the lexicographically smallest valid vector
    is kept.
    """
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda component: component != 0)
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_valid)
    grouped_by_id = valid_embeddings.groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    dim_metrics = {
        name: F.coalesce(F.ceil(aggregate(F.size("embedding"))), F.lit(1))
        for name, aggregate in {
            "shortest": F.min,
            "median": F.median,
            "longest": F.max,
        }.items()
    }
    return checkpoint(
        grouped_by_id.agg(F.min("embedding").alias("embedding")), **dim_metrics
    )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert valid vectors to rows of a float64 matrix, zero-padded to ``dims`` columns.

    Each row is scaled by a power of two, which is exact and keeps its squared values within range.
    """
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(list_array), dims))
    matrix[np.arange(dims) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """L2-normalize valid vectors, then truncate or zero-pad them to ``dims`` components.

    The dot product of two rows is the vectors' cosine similarity if at most one was truncated.
    """
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.empty((len(list_array), dims))
    widths = np.maximum(lengths, dims)
    for width in np.unique(widths):
        mask = widths == width
        matrix[mask] = l2_normalize(to_scaled_matrix(list_array.filter(mask), width))[
            :, :dims
        ]
    return matrix


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of each pair of corresponding rows."""
    return np.einsum("ij,ij->i", left, right)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
