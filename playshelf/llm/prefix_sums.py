"""Distributed prefix sums within arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playshelf.llm.corpus import temp_column_name

_BITS_PER_LEVEL = 8


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    order_hash: Column,
    n_levels: int = 2,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of each group, ordered by a 64-bit hash.

    To avoid processing a whole group in one task, each group is split into 256 ** `n_levels` hash-range
    buckets. Each bucket is summed independently and offset by the total of the preceding buckets, which
    is computed recursively. `df` is read twice, so it should be staged. `group_col` must not contain nulls.
    """
    key, bucket, total, offset = (temp_column_name() for _ in range(4))
    hash_prefix = (
        order_hash.bitwiseAND(-1 << 64 - _BITS_PER_LEVEL * n_levels)
        if n_levels
        else F.lit(0)
    )
    df = df.withColumns({key: F.col(group_col), bucket: hash_prefix})
    if n_levels:
        totals = df.groupBy(key, bucket).agg(F.sum(value).alias(total))
        df = df.join(
            with_exclusive_prefix_sum(
                totals, offset, F.col(total), key, F.col(bucket), n_levels - 1
            ),
            [key, bucket],
        )
    else:
        df = df.withColumn(offset, F.lit(0))
    window = (
        Window.partitionBy(key, bucket)
        .orderBy(order_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(
        output_col, F.col(offset) + F.sum(value).over(window) - value
    ).drop(key, bucket, total, offset)
