"""Helpers for dense vectors, both as ``array<double>`` columns and as NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def literal_vector(values: Iterable[float]) -> str:
    """Return the SQL array literal for a constant vector."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def normalized_hadamard_product(a: str, b: str) -> Column:
    """Return the L2-normalized element-wise product of two SQL vector expressions. A zero vector stays zero."""
    product_sql = f"zip_with({a}, {b}, (x, y) -> x * y)"
    normalized_sql = (
        f"transform({product_sql}, x -> if(squares = 0, 0D, x / sqrt(squares)))"
    )
    return expr(
        f"aggregate({product_sql}, 0D, (squares, x) -> squares + x * x, squares -> {normalized_sql})"
    )


def dot(a: str, b: str, dimensions: int) -> Column:
    """Return the dot product of two SQL vector expressions, unrolled so that it stays in whole-stage codegen."""
    return expr(" + ".join(f"{a}[{i}] * {b}[{i}]" for i in range(dimensions)))


def euclidean(a: str, b: str, dimensions: int) -> Column:
    """Return the Euclidean distance between two SQL vector expressions, unrolled like ``dot``."""
    return sqrt(
        expr(
            " + ".join(
                f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])"
                for i in range(dimensions)
            )
        )
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow vectors to a writable matrix with one row per vector. ``vectors`` must not be empty."""
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def k_smallest_mask(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the ``k`` smallest values in each row, breaking ties by lowest column index."""
    kth_index = min(k, matrix.shape[1]) - 1
    kth_values = np.partition(matrix, kth_index, axis=1)[:, kth_index, None]
    is_below = matrix < kth_values
    is_tied = matrix == kth_values
    return is_below | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_below.sum(axis=1, keepdims=True)
    )
