"""Elias-Fano encoding of a non-decreasing sequence, with random access.

For ``n`` values below ``u``, the lowest ``log2(u / n)`` bits are stored verbatim. The high part of
the i-th value sets bit ``high + i`` of a bit vector, so it is recovered by selecting the i-th set
bit. This takes about ``2 + log2(u / n)`` bits per value. Select queries use a 32-bit cumulative
popcount stored for each 512-bit block.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

WORD_BITS, BLOCK_WORDS = 64, 8
MAX_LENGTH = 2**32 - 1
# Header fields: sequence length, number of low bits, number of blocks.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of unsigned 64-bit integers. Bit order within a word is LSB first."""

    length: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray  # One row of words per block.
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.ascontiguousarray(values, "<u8")
        length = len(values)
        max_value = int(values.max(initial=0))
        if length > MAX_LENGTH or np.any(values[1:] < values[:-1]):
            raise ValueError("Expected fewer than 2**32 numbers that never decrease")
        low_bits = max((max_value // max(length, 1)).bit_length() - 1, 0)
        unary = np.zeros(length + (max_value >> low_bits), bool)
        unary[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(length)] = (
            True
        )
        num_blocks = len(unary) // (WORD_BITS * BLOCK_WORDS) + 1
        highs = _pack_bits(unary, num_blocks * BLOCK_WORDS).reshape(
            num_blocks, BLOCK_WORDS
        )
        popcounts = np.bitwise_count(highs).sum(axis=1)
        lows = _pack_bits(
            _unpack_bits(values)[:, :low_bits], _count_low_words(length, low_bits)
        )
        return cls(
            length,
            low_bits,
            lows,
            highs,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialise a sequence written by :meth:`to_bytes` from the current stream position."""

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        length, low_bits, num_blocks = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        lows = read_array("<u8", _count_low_words(length, low_bits))
        highs = read_array("<u8", num_blocks * BLOCK_WORDS).reshape(
            num_blocks, BLOCK_WORDS
        )
        return cls(length, low_bits, lows, highs, read_array("<u4", num_blocks))

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.length, self.low_bits, len(self.highs)
        )
        return (
            header
            + self.lows.tobytes()
            + self.highs.tobytes()
            + self.ones_before.tobytes()
        )

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, place: int) -> int:
        return int(self.select(np.array([place]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        if np.any((indices < 0) | (indices >= self.length)):
            raise IndexError(f"The sequence has {self.length} numbers")
        high_parts = (self._set_bit(indices) - indices).astype(np.uint64)
        return high_parts << np.uint64(self.low_bits) | self._low(indices)

    def count_below(self, values: np.ndarray, or_equal: bool = False) -> np.ndarray:
        """Count the elements below each of ``values`` using a vectorised binary search."""
        counts = np.zeros(len(values), np.int64)
        is_below = np.less_equal if or_equal else np.less
        for bit in reversed(range(self.length.bit_length())):
            candidates = np.minimum(counts + (1 << bit), self.length)
            counts = np.where(
                is_below(self.select(candidates - 1), values), candidates, counts
            )
        return counts

    def _set_bit(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bits with the given ranks, searching by block, then word, then bit."""
        rows = np.arange(len(ranks))
        block_idx = np.searchsorted(self.ones_before, ranks.astype("<u4"), "right") - 1
        words = self.highs[block_idx]
        local_rank = ranks - self.ones_before[block_idx]
        popcounts = np.bitwise_count(words)
        word_cumsum = np.cumsum(popcounts, axis=1, dtype=np.int16)
        word_idx = np.argmax(word_cumsum > local_rank[:, None], axis=1)
        local_rank = local_rank - (word_cumsum - popcounts)[rows, word_idx]
        bit_cumsum = np.cumsum(
            _unpack_bits(words[rows, word_idx]), axis=1, dtype=np.int8
        )
        return (block_idx * BLOCK_WORDS + word_idx) * WORD_BITS + np.argmax(
            bit_cumsum > local_rank[:, None], axis=1
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod(
            (indices * self.low_bits).astype(np.uint64), WORD_BITS
        )
        # Shift in two steps because a single shift by 64 bits is undefined.
        next_word_bits = self.lows[word_idx + 1] << 1 << (WORD_BITS - 1 - shift)
        return (self.lows[word_idx] >> shift | next_word_bits) & np.uint64(
            (1 << self.low_bits) - 1
        )


def _count_low_words(length: int, low_bits: int) -> int:
    """Return the word count for the low bits, padded so reading the next word is always in bounds."""
    return length * low_bits // WORD_BITS + 2


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _pack_bits(bits: np.ndarray, num_words: int) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 * num_words - len(packed))).view("<u8")
