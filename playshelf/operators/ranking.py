"""Top-N and latest-row selection per group. Each task prunes its rows before the shuffle, so a hot
key shuffles only a few rows per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by the `order_by` columns. Nulls sort first."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`, with their 1-based position in `pos`."""
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", pos).where(F.col("pos") <= n)


def top_n_overall(
    df: DataFrame, ascending_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of the whole DataFrame in ascending order, with their 1-based position in `pos`."""
    entry = F.struct(
        F.struct(*ascending_cols).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_n_df = (
        df.orderBy(*ascending_cols)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_n_df.select(F.posexplode("entries")).selectExpr(
        "pos + 1 AS pos", "col.row.*"
    )


def explode_with_position(
    df: DataFrame, array_col: Column | str, element_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into one row per element, with the `keep` columns and the 1-based position in `pos`."""
    exploded_df = df.select(*keep, F.posexplode(array_col).alias("pos", element_col))
    return exploded_df.withColumn("pos", F.col("pos") + 1)
