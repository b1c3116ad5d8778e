"""Elias-Fano encoding of a sorted sequence, using about ``2 + log2(mean gap)`` bits per value.

The low bits of each value are bit-packed. The high bits are unary-coded: value i sets bit
``i + high``. Finding the ith set bit (*select*) therefore retrieves any value without decoding the
others. A rank index of 32-bit cumulative popcounts, one per 512-bit block, locates the block.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_BLOCK_BYTES = 64
# Header fields: value count, first value, low bits per value, number of high-bit blocks.
_HEADER_FORMAT = "<IqBI"
_COUNT_TYPE = np.dtype("<u4")
_SELECT_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class EliasFano:
    """Encoded ascending sequence of fewer than 2**32 int64 values. Duplicates are allowed."""

    count: int
    first: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must be in ascending order")
        count = len(values)
        first = int(values[0]) if len(values) else 0
        # The subtraction may overflow int64, but the result is correct when viewed as uint64.
        offsets = (values - first).view(np.uint64)
        low_bits = max(
            0, (int(offsets.max(initial=0)) // max(count, 1)).bit_length() - 1
        )
        bits = np.unpackbits(offsets.astype("<u8").view(np.uint8), bitorder="little")
        lows = np.packbits(bits.reshape(count, 64)[:, :low_bits], bitorder="little")
        set_bits = (offsets >> low_bits).astype(np.int64) + np.arange(count)
        unary = np.zeros(
            (set_bits.max(initial=0) // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES), bool
        )
        unary.flat[set_bits] = True
        popcounts = unary.sum(1)
        highs = np.packbits(unary, axis=1, bitorder="little")
        return cls(
            count, first, low_bits, lows, highs, np.cumsum(popcounts) - popcounts
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        header = stream.read(struct.calcsize(_HEADER_FORMAT))
        count, first, low_bits, n_blocks = struct.unpack(_HEADER_FORMAT, header)
        lows = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        highs = np.frombuffer(stream.read(n_blocks * _BLOCK_BYTES), np.uint8)
        ones_before = np.frombuffer(
            stream.read(n_blocks * _COUNT_TYPE.itemsize), _COUNT_TYPE
        )
        return cls(
            count, first, low_bits, lows, highs.reshape(n_blocks, -1), ones_before
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.first, self.low_bits, len(self.highs)
        )
        arrays = (self.lows, self.highs, self.ones_before.astype(_COUNT_TYPE))
        return header + b"".join(array.tobytes() for array in arrays)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([index]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are only {self.count} values")
        batches = np.array_split(indices, len(indices) // _SELECT_BATCH_SIZE + 1)
        offsets = np.concatenate(
            [self._high(batch) << self.low_bits | self._low(batch) for batch in batches]
        )
        return offsets.view(np.int64) + self.first

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_positions = indices[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.lows[bit_positions // 8] >> bit_positions % 8 & 1).astype(
            np.uint64
        )
        return (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(1)

    def _high(self, indices: np.ndarray) -> np.ndarray:
        """Decode the high bits by locating each set bit's block, byte and bit position."""
        rows = np.arange(len(indices))
        block = np.searchsorted(self.ones_before, indices, side="right") - 1
        rank = indices - self.ones_before[block]
        popcounts = np.bitwise_count(self.highs[block])
        prefix_sums = popcounts.cumsum(1, np.int16)
        byte = (prefix_sums <= rank[:, None]).sum(1)
        rank -= prefix_sums[rows, byte] - popcounts[rows, byte]
        bits = np.unpackbits(
            self.highs[block, byte][:, None], axis=1, bitorder="little"
        )
        bit = (bits.cumsum(1, np.int16) <= rank[:, None]).sum(1)
        return (8 * (block * _BLOCK_BYTES + byte) + bit - indices).astype(np.uint64)
