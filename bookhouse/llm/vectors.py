"""Shared helpers for embedding operators: validating vectors and converting them to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, isnotnull, lit

from bookhouse.llm.samples import bounded_sample


def is_valid_vector() -> Column:
    """Check that a row has a non-null ``vec_id`` and a finite, non-zero ``embedding``."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return coalesce(is_valid, lit(False))


def normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert valid vectors to L2-normalized float64 rows, zero-padded to ``dimension``."""
    lengths = np.asarray(pc.list_value_length(embeddings))
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = np.asarray(
        pc.list_flatten(embeddings)
    )
    # Scaling by a power of two is exact and avoids overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def sample_normalized_vectors(
    vectors: DataFrame, size: int, dimension: int
) -> np.ndarray:
    """Sample up to ``size`` rows of validated ``vectors`` and apply :func:`normalize_vectors`."""
    sample = bounded_sample(vectors["vec_id", "embedding"], "vec_id", size)
    return normalize_vectors(sample.toArrow()["embedding"], dimension)
