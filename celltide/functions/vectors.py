"""Feature vectors: as array columns, and as the matrices that tasks work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(name: str, length: int) -> Column:
    """Whether the array column holds exactly ``length`` finite numbers."""
    return F.expr(
        f"size({name}) = {length} AND forall({name}, x -> abs(x) < double('inf'))"
    )


def l2_norm(name: str) -> Column:
    """The Euclidean length of the array column."""
    return F.expr(f"sqrt(aggregate({name}, 0D, (total, x) -> total + x * x))")


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles, one row each."""
    values = combine_chunks(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1 if len(vectors) else 0)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def flatten_list_column(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and before them the row that each belongs to."""
    lists = combine_chunks(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def top_k_per_row(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """The indices of each row's ``k`` highest scores, by row and best first. Lower ids win ties."""
    order = np.lexsort((ids, -scores, rows))
    ordered = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
