"""Helpers shared by the two vector indexes: validation, matrix conversion and pivot sampling."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import list_lengths


def is_finite(vector_column: str) -> Column:
    """Check that the vector is non-null and all its components are finite. The result is never null."""
    return F.forall(
        vector_column, lambda value: F.abs(value.cast("double")) < float("inf")
    ).eqNullSafe(True)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to a matrix of doubles, zero-padded or truncated to `width` columns."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy(zero_copy_only=False)
    return matrix[:, :width]


def sample_vectors(df: DataFrame, n: int) -> np.ndarray:
    """Sample up to `n` distinct values of the `vector` column by hash, padded to the longest vector in `df`."""
    vector_hash = F.shiftrightunsigned(F.xxhash64("vector"), 1)
    n_distinct, width, min_hash = df.agg(
        F.approx_count_distinct(vector_hash),
        F.max(F.size("vector")),
        F.min(vector_hash),
    ).first()
    candidates = df.select("vector").where(
        (vector_hash / 2.0**63 < 2 * n / max(n_distinct, 1))
        | (vector_hash == F.lit(min_hash))
    )
    return to_padded_matrix(
        candidates.distinct().orderBy(vector_hash).limit(n).toArrow()["vector"],
        width or 1,
    )
