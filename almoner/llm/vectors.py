"""Validate embedding columns and convert them to NumPy matrices on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, isnotnull, lit, size


def is_valid_vector(vector_column: str) -> Column:
    """Return whether a vector is non-null, nonzero and has only finite components. The result is never null."""
    is_finite = forall(vector_column, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector_column, lambda component: component != 0), lit(False)
    )


def is_valid_embedding_row() -> Column:
    """Return whether a row has a non-null ``vec_id`` and a finite, nonzero ``embedding``."""
    return isnotnull("vec_id") & is_valid_vector("embedding")


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding, dimensions)`` for the rows that are valid for cosine similarity."""
    return df.where(is_valid_embedding_row()).select(
        "vec_id", "embedding", size("embedding").alias("dimensions")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to the rows of a float64 matrix, and return it with its row norms.

    Each row is scaled by a power of two, which prevents overflow when squaring and preserves cosine similarity exactly.
    """
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))
