"""Vectorised helpers for one bounded block of rows inside a task."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Long text ids end a block before its rows are used up.
_MAX_BLOCK_BYTES = 128 * 1024 * 1024
_SLICE_ROWS = 1 << 16


def iter_blocks(
    batches: Iterable[pa.RecordBatch], rows: int, max_bytes: int = _MAX_BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Regroup a partition's batches into non-empty blocks of at most ``rows`` rows.

    A block also ends with the row that brings it to ``max_bytes``, however large the batches are.
    """
    held, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            fitting = _head_by_bytes(batch[: rows - n_rows], max_bytes - n_bytes)
            batch = batch[len(fitting) :]
            held.append(fitting)
            n_rows = n_rows + len(fitting)
            n_bytes = n_bytes + fitting.nbytes
            if n_rows == rows or n_bytes >= max_bytes:
                yield pa.Table.from_batches(held)
                held, n_rows, n_bytes = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _head_by_bytes(batch: pa.RecordBatch, n_bytes: int) -> pa.RecordBatch:
    """The fewest first rows that hold so many bytes, or all rows if they hold fewer."""
    if batch.nbytes <= n_bytes:
        return batch
    return batch[
        : bisect_left(range(len(batch)), n_bytes, lo=1, key=lambda n: batch[:n].nbytes)
    ]


def encode(*columns: pa.ChunkedArray) -> tuple[list[np.ndarray], pa.Array]:
    """Replace ids of any orderable type by their ranks among the distinct ids.

    Returns one array of codes per column, and the ids in code order.
    """
    values = pa.concat_arrays([chunk for column in columns for chunk in column.chunks])
    if pa.types.is_integer(values.type):
        codes, ids = _dense_rank_integers(values)
    else:
        codes, n_codes = _dense_rank(values)
        example = np.empty(n_codes, np.int64)
        example[codes] = np.arange(len(codes))
        ids = values.take(example)
    ends = np.cumsum([len(column) for column in columns])
    return np.split(codes, ends[:-1]), ids


def _dense_rank_integers(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The codes and the distinct ids, with no other array as long as the values."""
    # Without a hint, the hash table is sized as if no id were repeated.
    codes, ids = pd.factorize(
        values.to_numpy(), size_hint=min(len(values), _SLICE_ROWS)
    )
    order = np.argsort(ids)
    ranks = invert_permutation(order)
    for start in range(0, len(codes), _SLICE_ROWS):
        some = codes[start : start + _SLICE_ROWS]
        some[:] = ranks[some]
    return codes, pa.array(ids[order], values.type)


def _dense_rank(values: pa.Array) -> tuple[np.ndarray, int]:
    if pa.types.is_struct(values.type):
        # The ranks of the fields are the digits of one number, renumbered before it overflows.
        codes = np.zeros(len(values), np.int64)
        n_codes = 1
        for digits, base in map(_dense_rank, values.flatten()):
            if n_codes * base > np.iinfo(np.int64).max:
                codes, n_codes = _dense_rank(pa.array(codes))
            codes = codes * base + digits
            n_codes = n_codes * base
        return _dense_rank(pa.array(codes))
    if pa.types.is_integer(values.type):
        codes, ids = _dense_rank_integers(values)
        return codes, len(ids)
    encoded = values.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return invert_permutation(order)[encoded.indices.to_numpy()], len(order)


def value_sizes(values: pa.Array) -> np.ndarray:
    """About how many bytes each id takes."""
    if pa.types.is_struct(values.type):
        return sum(map(value_sizes, values.flatten()))
    if values.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(values).to_numpy().astype(np.int64) + 8
    return np.full(len(values), 8)


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """The position of every number in a permutation."""
    positions = np.empty(len(permutation), np.int64)
    positions[permutation] = np.arange(len(permutation))
    return positions


def equals_next(values: pa.ChunkedArray) -> np.ndarray:
    """For every value but the last, whether the following one is the same."""
    if pa.types.is_struct(values.type):
        return np.logical_and.reduce([equals_next(field) for field in values.flatten()])
    return pc.equal(values[:-1], values[1:]).to_numpy().astype(bool, copy=False)


class OutEdgeIndex:
    """Finds the arcs that leave given vertices, among arcs whose ``src`` codes are known."""

    def __init__(self, src: np.ndarray, n_codes: int):
        self._order = np.argsort(src, kind="stable")
        self._counts = np.bincount(src, minlength=n_codes)
        self._ends = np.cumsum(self._counts)

    def leaving(self, codes: np.ndarray) -> np.ndarray:
        """The positions of all arcs from the vertices."""
        counts = self._counts[codes]
        shifts = (self._ends[codes] - counts.cumsum()).repeat(counts)
        return self._order[shifts + np.arange(len(shifts))]


def distinct(codes: np.ndarray) -> np.ndarray:
    """The different codes. On the tiny arrays of a long chain, far faster than ``np.unique``."""
    if len(codes) < 2:
        return codes
    codes = np.sort(codes)
    return codes[np.concatenate(([True], codes[1:] != codes[:-1]))]


def min_component_labels(
    left: np.ndarray, right: np.ndarray, n_codes: int
) -> np.ndarray:
    """For every code, the smallest code that the pairs ``(left[i], right[i])`` connect it to."""
    root = np.arange(n_codes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := root[root], root):
            root = above
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return root
