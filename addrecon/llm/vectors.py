"""Helpers for validating embeddings and converting embedding columns to matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_vector() -> Column:
    """Return the ``embedding`` column in double precision, or null if the vector is invalid.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component.
    Any dimension is valid; vectors are compared only with others of the same dimension.
    """
    vector = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so the two bounds exclude all non-finite values.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (max_abs > 0) & (max_abs < float("inf")) & ~F.exists(vector, F.isnull)
    return F.when(is_valid, vector)


def most_common_dimension(df: DataFrame) -> int:
    """Return the most common ``vector`` dimension (the smallest on ties), or 0 for no rows."""
    return df.agg(F.mode(F.array_size("vector"), deterministic=True)).first()[0] or 0


def inner_product(a: str, b: str) -> Column:
    """Return the inner product of two array columns, summed in element order."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and the matrix of the vectors of each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, to_matrix(vectors.take(indices))


def l2_normalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit-length rows and their L2 norms. Prescaling avoids underflow and overflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(matrix / max_abs, axis=1, keepdims=True)
    return matrix / max_abs / scaled_norms, (scaled_norms * max_abs)[:, 0]
