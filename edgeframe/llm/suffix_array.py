"""Suffix array and LCP array construction by two-stage sorting (Itoh and Tanaka, SPIRE 1999).

A suffix is *S-type* if it is smaller than its successor (the suffix starting one byte later) and
*L-type* otherwise. Only S-type suffixes are sorted by comparison. Suffixes with the same first byte
form a *bucket*, in which L-type suffixes come first, in the order of their successors. A
left-to-right scan of the buckets therefore reaches each successor in time to induce the position of
its predecessor.

Comparisons are limited to a given depth, which bounds the cost of long repeats.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_N_BUCKETS = 256
# Most adjacent suffixes differ within this many bytes; only the rest need a full comparison.
_FIRST_LOOK = 16


def sort_suffixes(
    text: np.ndarray, is_selected: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the selected suffixes of a byte array by their first ``depth`` bytes.

    Returns the sorted positions and each suffix's longest common prefix (LCP) length with the
    previous one, capped at ``depth``. The text is treated as zero-padded.
    """
    padded = np.concatenate([text, np.zeros(2 * depth, np.uint8), np.ones(1, np.uint8)])
    is_selected = np.pad(is_selected, (0, len(padded) - len(text)))
    is_s_type = _s_type_mask(padded)
    is_required = _with_successors(is_selected, is_s_type)
    s_suffixes = _sort_directly(padded, np.flatnonzero(is_required & is_s_type), depth)
    order = _induced_sort(padded, s_suffixes, is_required & ~is_s_type)
    order = order[is_selected[order]]
    return order, _compute_lcp_array(padded, order, depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. In a run of equal bytes, the byte after the run determines the type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        (text[run_ends] < text[run_ends + 1]).repeat(np.diff(run_ends, prepend=-1)),
        False,
    )


def _with_successors(is_selected: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Add the successors needed to induce the selected suffixes, up to the next S-type suffix."""
    frontier = np.flatnonzero(is_selected[:-1] & ~is_selected[1:] & ~is_s_type[:-1]) + 1
    is_required = is_selected.copy()
    while len(frontier):
        is_required[frontier] = True
        frontier = frontier[~is_s_type[frontier] & ~is_required[frontier + 1]] + 1
    return is_required


def _sort_directly(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    prefixes = pa.py_buffer(sliding_window_view(text, depth)[starts].ravel())
    keys = pa.Array.from_buffers(pa.binary(depth), len(starts), [None, prefixes])
    return starts[pc.sort_indices(keys).to_numpy()]


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Scan the buckets in order, appending each suffix's L-type predecessor to its own bucket."""
    buckets: list[list[np.ndarray]] = [[] for _ in range(_N_BUCKETS)]
    s_offsets = np.searchsorted(text[s_suffixes], np.arange(_N_BUCKETS + 1))

    def induce_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[is_induced[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        sizes = np.bincount(text[predecessors])
        ends = sizes.cumsum()
        for byte in np.flatnonzero(sizes).tolist():
            buckets[byte].append(predecessors[ends[byte] - sizes[byte] : ends[byte]])

    for bucket, start, end in zip(buckets, s_offsets, s_offsets[1:]):
        # Consecutive equal bytes cause the bucket to grow during iteration.
        for suffixes in bucket:
            induce_predecessors(suffixes)
        if start < end:
            bucket.append(s_suffixes[start:end])
            induce_predecessors(bucket[-1])
    return np.concatenate(
        [s_suffixes[:0], *(suffixes for bucket in buckets for suffixes in bucket)]
    )


def _compute_lcp_array(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP length with the previous suffix in ``order``, capped at ``depth``.

    If both suffixes of a pair start one byte after those of another pair, their LCP is one byte
    shorter. Only the first pair in such a chain is therefore compared, up to ``2 * depth`` bytes,
    which is enough to derive the next ``depth`` pairs.
    """
    prev_suffix = np.full(len(text), -1)
    prev_suffix[order[1:]] = order[:-1]
    positions = np.flatnonzero(prev_suffix >= 0)
    neighbors = prev_suffix[positions]
    is_chain_start = np.ones(len(positions), bool)
    is_chain_start[1:] = (
        (np.diff(positions) != 1)
        | (np.diff(neighbors) != 1)
        | (text[positions] != text[neighbors])[:-1]
    )
    is_chain_start[::depth] = True
    chain_starts = np.flatnonzero(is_chain_start)

    chain_lcp = _common_prefix_lengths(
        text, positions[chain_starts], neighbors[chain_starts], min(_FIRST_LOOK, depth)
    )
    is_long = chain_lcp == min(_FIRST_LOOK, depth)
    chain_lcp[is_long] = _common_prefix_lengths(
        text,
        positions[chain_starts[is_long]],
        neighbors[chain_starts[is_long]],
        2 * depth,
    )
    lengths = np.zeros(len(text), np.int32)
    lengths[positions] = (positions[chain_starts] + chain_lcp).repeat(
        np.diff(chain_starts, append=len(positions))
    ) - positions
    return np.minimum(lengths[order], depth)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    windows = sliding_window_view(text, max_length)
    is_mismatch = windows[left] != windows[right]
    first_mismatch = is_mismatch.argmax(1)
    return np.where(
        is_mismatch[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        max_length,
    )
