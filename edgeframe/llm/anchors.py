"""Split texts into segments such that identical windows fall in segments with the same anchor.

A window's *anchor* (its minimizer) is the minimum hash of its n-grams. It depends only on the
window's content, and adjacent windows usually share it (Schleimer et al., "Winnowing",
SIGMOD 2003). A *segment* is the byte range covered by consecutive windows with the same anchor.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Hash windows in tiles that fit in the CPU cache.
_TILE_WINDOWS = 1 << 15
# Maximum windows per segment. Only periodic text keeps an anchor for more than a window's length.
_MOST_WINDOWS = 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of ``n_windows`` windows from byte ``first``; ``recurs`` flags a repeating anchor."""

    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> Segments:
    """Segment the texts delimited by ``bounds``. Each text window is in exactly one segment."""
    tile_changes = [
        _find_anchor_changes(
            data[offset : offset + _TILE_WINDOWS + window - 1], offset, window, gram
        )
        for offset in range(0, len(data) - window + 1, _TILE_WINDOWS)
    ]
    changes, positions, anchors = map(np.concatenate, zip(*tile_changes))
    is_new_anchor = np.append(True, anchors[1:] != anchors[:-1])
    window_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits = np.unique(np.concatenate([changes[is_new_anchor], bounds, window_limits]))
    oversized = np.flatnonzero(np.diff(splits) > _MOST_WINDOWS)
    extra_splits = [
        np.arange(splits[i], splits[i + 1], _MOST_WINDOWS) for i in oversized
    ]
    splits = np.unique(np.concatenate([splits, *extra_splits]))

    is_within_text = (
        splits[:-1] < window_limits[np.searchsorted(bounds, splits[:-1], "right") - 1]
    )
    start = splits[:-1][is_within_text]
    stop = splits[1:][is_within_text]
    first_idx, last_idx = (
        np.searchsorted(changes, offset, "right") - 1 for offset in (start, stop - 1)
    )
    return Segments(
        start,
        stop - start,
        anchors[first_idx],
        positions[first_idx] != positions[last_idx],
    )


def _find_anchor_changes(
    tile: np.ndarray, offset: int, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the minimizer changes, with its new position and hash."""
    hashes = _mix_hash(
        _sliding_reduce(
            tile.astype(np.uint64), gram, lambda left, right: _mix_hash(left) + right
        )
    )
    # Store the position in the low bits so that ties resolve to the leftmost n-gram.
    position_mask = np.uint64(2 ** (_TILE_WINDOWS + window).bit_length() - 1)
    keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_reduce(keys, window - gram + 1, np.minimum)
    changes = np.flatnonzero(np.append(True, min_keys[1:] != min_keys[:-1]))
    positions = (min_keys[changes] & position_mask).astype(np.int64)
    return changes + offset, positions + offset, hashes[positions].view(np.int64)


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    span = 1
    while step := min(span, width - span):
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(31)) * _MULTIPLIER
