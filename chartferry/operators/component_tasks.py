"""Compute partition-local connected components before the shuffle.

This module is shipped to the executors with each job, so it imports nothing from the package.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MAX_IN_MEMORY_EDGES = 2_000_000


def local_roots(
    seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node with its root (the lowest-ranked locally reachable node) and root's rank."""
    buffered_edges, num_edges = [], 0
    for batch in batches:
        buffered_edges.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= MAX_IN_MEMORY_EDGES:
            yield _find_roots(np.hstack(buffered_edges), seed)
            buffered_edges, num_edges = [], 0
    if num_edges:
        yield _find_roots(np.hstack(buffered_edges), seed)


def _hash_ranks(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return pseudorandom ranks. The SplitMix64 mixer is bijective, so distinct nodes never tie."""
    mixed = nodes.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).astype(np.int64)


def _find_roots(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    endpoints = edges.ravel()
    ranks, first_indices, inverse = np.unique(
        _hash_ranks(endpoints, seed), return_index=True, return_inverse=True
    )
    left, right = inverse.reshape(edges.shape)
    roots = np.arange(len(ranks))
    while (roots[left] != roots[right]).any():
        a, b = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    nodes = endpoints[first_indices]
    return pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})
