"""Compute exact sums and cross-products of integer vectors using bit-plane popcounts.

Each dimension is shifted to start at zero and split into *bit planes* of one bit per row, packed
into 64-bit words. The dot product of two dimensions is then the popcount of the bitwise AND of each
pair of their planes, weighted by both planes' powers of two and summed over all pairs.
"""

import numpy as np

# Words processed per tile, sized to fit in the CPU cache.
_TILE_WORDS = 1 << 16


def compute_moments(rows: np.ndarray) -> np.ndarray:
    """Return the sum of ``outer(v, v)`` over all rows as Python integers, with ``v = [1, *row]``.

    Entry ``[0, 0]`` is the row count, and the rest of the first row holds the column sums. Input
    values must be between -2^62 and 2^62.
    """
    min_values = rows.min(0)
    planes = _pack_bit_planes(
        np.vstack([np.ones(len(rows), np.int64), (rows - min_values).T])
    )
    shifted_moments = np.zeros((len(min_values) + 1,) * 2, object)
    for power in range(2 * len(planes) - 1):
        counts = np.zeros(shifted_moments.shape, np.int64)
        for low_bit in range(max(0, power - len(planes) + 1), power // 2 + 1):
            popcounts = _count_common_bits(planes[low_bit], planes[power - low_bit])
            counts += popcounts if 2 * low_bit == power else popcounts + popcounts.T
        shifted_moments += counts.astype(object) << power

    shift = np.array([0, *min_values.tolist()], object)
    cross_terms = np.outer(shift, shifted_moments[0])
    return (
        shifted_moments
        + cross_terms
        + cross_terms.T
        + len(rows) * np.outer(shift, shift)
    )


def _pack_bit_planes(dimensions: np.ndarray) -> list[np.ndarray]:
    """Return one matrix per bit position, with a row of packed 64-bit words per dimension."""
    padded = np.pad(
        np.ascontiguousarray(dimensions), ((0, 0), (0, -dimensions.shape[1] % 64))
    )
    bits = range(int(padded.max()).bit_length())
    return [np.packbits(padded & 1 << bit != 0, axis=1).view(np.uint64) for bit in bits]


def _count_common_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the popcount of the bitwise AND of each ``left`` row with each ``right`` row."""
    tiles = np.array_split(
        left, min(len(left), len(left) * right.size // _TILE_WORDS + 1)
    )
    return np.vstack(
        [np.bitwise_count(tile[:, None] & right).sum(2, np.int64) for tile in tiles]
    )
