"""Arithmetic on vector columns, in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left_col: str, right_col: str, dim: int) -> Column:
    """Return the dot product of two vectors of length `dim`, unrolled so that Spark generates code for it.

    Whole-stage codegen would put all terms in one method, which the JVM won't JIT-compile beyond 8,000 bytes.
    The leading empty `aggregate` excludes the sum from whole-stage codegen, so Spark splits it into smaller methods.
    """
    terms = (f"double({left_col}[{i}]) * {right_col}[{i}]" for i in range(dim))
    return F.expr(
        " + ".join(["aggregate(array(), 0D, (total, value) -> total)", *terms])
    )


def is_zero(vector_col: str) -> Column:
    """Check whether every element is zero. Returns null for a null vector."""
    return (F.array_min(vector_col) == 0) & (F.array_max(vector_col) == 0)


def is_valid_vector(vector_col: str, dim: int) -> Column:
    """Check whether the vector has exactly `dim` elements, all finite. Never returns null."""
    all_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return ((F.size(vector_col) == dim) & all_finite).eqNullSafe(True)
