"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorised across all pending partitions."""

import numpy as np

from chartferry.llm.arrays import sizes_to_offsets, concat_ranges


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows of ``keys``, and the offsets of runs of equal rows.

    ``keys`` is a matrix of unsigned integers. Each partition is split three ways around a pivot in
    one column, and only the rows equal to the pivot advance to the next column. A common prefix is
    therefore compared once, however many rows share it.
    """
    n_rows, n_columns = keys.shape
    flat_keys = keys.ravel()
    rng = np.random.default_rng(0)
    order = np.empty(n_rows, np.int64)
    is_run_start = np.zeros(n_rows + 1, bool)
    # ``rows`` stores the row indices of the pending partitions contiguously. Each partition has a
    # size, an offset in the output and the next column to split on.
    rows = np.arange(n_rows)
    sizes = np.array([n_rows])
    offsets = np.zeros(1, int)
    columns = np.zeros(1, int)
    while len(rows):
        starts = sizes_to_offsets(sizes)[:-1]
        values = flat_keys.take(rows * n_columns + np.repeat(columns, sizes))
        a, b, c = values[starts + (rng.random((3, len(sizes))) * sizes).astype(int)]
        medians = np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))
        pivots = np.repeat(medians, sizes)
        below, above = values < pivots, values > pivots
        split_indices = [
            np.flatnonzero(mask) for mask in (below, ~(below | above), above)
        ]
        rows = rows.take(np.concatenate(split_indices))
        n_below, n_above = (
            np.add.reduceat(mask, starts, dtype=int) for mask in (below, above)
        )
        offsets = np.concatenate(
            [offsets, offsets + n_below, offsets + sizes - n_above]
        )
        columns = np.concatenate([columns, columns + 1, columns])
        sizes = np.concatenate([n_below, sizes - n_below - n_above, n_above])

        is_pending = (sizes > 1) & (columns < n_columns)
        finished = np.flatnonzero(~is_pending & (sizes > 0))
        pending = np.flatnonzero(is_pending)
        is_row_pending = np.repeat(is_pending, sizes)
        order[concat_ranges(offsets[finished], sizes[finished])] = rows.compress(
            ~is_row_pending
        )
        is_run_start[offsets[finished]] = True
        rows = rows.compress(is_row_pending)
        sizes = sizes[pending]
        offsets = offsets[pending]
        columns = columns[pending]
    is_run_start[n_rows] = True
    return order, np.flatnonzero(is_run_start)
