"""Convert Arrow list arrays to NumPy matrices and compute cosine similarities."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_by_dimension(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group each batch by vector dimension in ``column``, yielding each group and its matrix."""
    for batch in batches:
        dimensions = batch[column].value_lengths()
        for dimension in pc.unique(dimensions):
            rows = batch.filter(pc.equal(dimensions, dimension))
            yield rows, as_matrix(rows[column])


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in float64. Rows must be finite and non-zero."""
    scaled = _rescale(vectors)
    return scaled / _l2_norms(scaled)[:, None]


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the float64 cosine similarity of every ``left`` row with every ``right`` row."""
    left, right = _rescale(left), _rescale(right)
    return left @ right.T / np.outer(_l2_norms(left), _l2_norms(right))


def paired_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the float64 cosine similarity of corresponding rows in ``left`` and ``right``."""
    left, right = _rescale(left), _rescale(right)
    return np.einsum("ij,ij->i", left, right) / (_l2_norms(left) * _l2_norms(right))


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so squares don't overflow or underflow."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
