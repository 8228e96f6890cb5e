"""Vectorised scatter and gather of byte array segments.

All bytes in a segment move by the same offset. Recording the change in offset at the start of each
segment gives a difference array whose cumulative sum is the offset of every byte.
"""

from collections.abc import Iterator

import numpy as np

# Each offset takes eight bytes, so process the data in chunks of this size to limit memory use.
BYTES_AT_ONCE = 1 << 18


def scatter(
    data: np.ndarray, starts: np.ndarray, scattered_starts: np.ndarray, size: int
) -> np.ndarray:
    """Copy segments of ``data`` from ``starts`` to ``scattered_starts`` in a new ``size``-byte array."""
    scattered = np.zeros(size, np.uint8)
    for chunk, indices in _iter_scatter_indices(starts, scattered_starts, len(data)):
        scattered[indices] = data[chunk]
    return scattered


def gather(
    scattered: np.ndarray, starts: np.ndarray, scattered_starts: np.ndarray, size: int
) -> np.ndarray:
    """Invert :func:`scatter`, recovering the original ``size`` bytes from ``scattered``."""
    data = np.empty(size, np.uint8)
    for chunk, indices in _iter_scatter_indices(starts, scattered_starts, size):
        data[chunk] = scattered[indices]
    return data


def _iter_scatter_indices(
    starts: np.ndarray, scattered_starts: np.ndarray, size: int
) -> Iterator[tuple]:
    """Yield each chunk's source slice and the destination index of every byte in it."""
    offset_deltas = np.diff(scattered_starts - starts, prepend=0)
    for chunk_start in range(0, size, BYTES_AT_ONCE):
        chunk_end = min(chunk_start + BYTES_AT_ONCE, size)
        differences = np.zeros(chunk_end - chunk_start + 1, np.int64)
        # Indices can repeat: empty segments share a start, and earlier ones clip to the chunk start.
        np.add.at(
            differences,
            np.clip(starts, chunk_start, chunk_end) - chunk_start,
            offset_deltas,
        )
        yield slice(chunk_start, chunk_end), np.arange(
            chunk_start, chunk_end
        ) + np.cumsum(differences[:-1])
