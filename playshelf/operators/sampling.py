"""Fixed-size sampling that is independent of row order and partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playshelf.defaults import SEED
from playshelf.functions.hashing import hash_exponential


def sample_fixed_size(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are fewer.

    Each row is hashed to a pseudorandom arrival time, and the earliest rows are selected. Duplicates
    need independent times, but there may be too many to enumerate, so their times are generated as order
    statistics: with n copies remaining, the next interarrival time is an exponential variate divided by n.
    """
    columns = df.columns
    candidates_df = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_n_copies"))
        .withColumn(
            "_time",
            hash_exponential(seed, [*columns, F.lit(0).cast("bigint")])
            / F.col("_n_copies"),
        )
        .where(F.col("_time") < _estimate_sampling_threshold(df, size))
        .orderBy("_time", *columns)
        .limit(size)
    )
    interarrival_time = hash_exponential(seed, [*columns, "_copy"]) / (
        F.col("_n_copies") - F.col("_copy")
    )
    return (
        candidates_df.repartition(*columns)
        .withColumn(
            "_copy", F.expr(f"explode(sequence(0L, least(_n_copies, {size}) - 1))")
        )
        .withColumn(
            "_time",
            F.sum(interarrival_time).over(
                Window.partitionBy(*columns).orderBy("_copy")
            ),
        )
        .orderBy("_time", *columns)
        .limit(size)
        .select(*columns)
    )


def sample_by_key(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample like `sample_fixed_size`, but without a shuffle. Requires `key` to be unique."""
    arrival_time = hash_exponential(seed, [key])
    return (
        df.where(arrival_time < _estimate_sampling_threshold(df, size))
        .orderBy(arrival_time, key)
        .limit(size)
    )


def _estimate_sampling_threshold(df: DataFrame, size: int) -> float:
    """Estimate an arrival time cutoff that keeps about twice `size` rows, so the final sort stays small at any scale."""
    n_expected = 2 * size + 200
    return n_expected / max(df.count() - n_expected, 1e-9)
