"""Dense, stable surrogate keys for ids that span too wide a range to be offset into 32 bits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import create_local_df
from playshelf.storage.scratch import stage
from playshelf.storage.tables import Table


def assign_sequential_ids(
    df: DataFrame, key: str, output_col: str, first: int = 0
) -> DataFrame:
    """Assign sequential ids to the distinct values of `key` in ascending order, without a single-partition sort.

    Each range partition is numbered independently, then offset by the row count of the preceding ones.
    The partitions are materialized because Spark resamples the range boundaries on every execution.
    """
    partitioned_df = stage(
        df.select(key)
        .distinct()
        .repartitionByRange(key)
        .sortWithinPartitions(key)
        .select(
            key,
            F.spark_partition_id().alias("range_no"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    offsets = []
    partition_stats = (
        partitioned_df.groupBy("range_no").agg(F.min("row_id"), F.count("*")).collect()
    )
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, first - first_row_id))
        first += n_rows
    joined_df = partitioned_df.join(
        create_local_df(df.sparkSession, offsets, "range_no int, shift bigint"),
        "range_no",
    )
    return joined_df.select(key, (F.col("row_id") + F.col("shift")).alias(output_col))


def build_user_index(index: Table, df: DataFrame) -> None:
    """Overwrite the index with (user_id, user_no, is_new) for the users in `df`, numbered from 0."""
    index.replace(
        assign_sequential_ids(df, "user_id", "user_no").withColumn(
            "is_new", F.lit(False)
        )
    )


def extend_user_index(index: Table, df: DataFrame) -> None:
    """Append the unindexed users in `df` with the next sequential ids. Existing ids don't change."""
    existing_df = index.read()
    new_users_df = (
        df.select("user_id").distinct().join(existing_df, "user_id", "left_anti")
    )
    index.append(
        assign_sequential_ids(
            new_users_df, "user_id", "user_no", existing_df.count()
        ).withColumn("is_new", F.lit(True))
    )
