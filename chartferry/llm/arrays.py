"""NumPy helpers for ragged arrays, stored as consecutive runs of values with offsets."""

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return the sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def merge_spans_by_group(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Return groups, starts and ends after per-group :func:`merge_spans`. All must fit 31 bits."""
    starts, ends = merge_spans(groups << 32 | starts, groups << 32 | ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
