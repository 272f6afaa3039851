"""Split a backlog into batches by ranges of an integer key, such as an id or a timestamp."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_batch_bounds(df: DataFrame, batch_key: Column, n_batches: int) -> list[int]:
    """Return the inclusive upper bounds of up to `n_batches` equal-width key ranges that cover all rows."""
    low, high = df.agg(F.min(batch_key), F.max(batch_key)).first()
    return (
        []
        if low is None
        else sorted(
            {low + (high - low) * i // n_batches for i in range(1, n_batches + 1)}
        )
    )


def split_into_batches(
    df: DataFrame, batch_key: Column, upper_bounds: list[int]
) -> list[DataFrame]:
    """Return one DataFrame per key range, in order. With no bounds, return the input as a single batch."""
    if not upper_bounds:
        return [df]
    remaining_batches = (
        df.where((batch_key > lower) & (batch_key <= upper))
        for lower, upper in pairwise(upper_bounds)
    )
    return [df.where(batch_key <= upper_bounds[0]), *remaining_batches]
