"""Game ownership, derived from successfully parsed library responses (fetch_id, user_id, fetched_at, app_ids)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.operators.ranking import latest
from playshelf.operators.timeline import with_previous_value
from playshelf.storage.scratch import stage

FETCH_ORDER = ["fetched_at", "fetch_id"]


def get_latest_libraries(fetches_df: DataFrame) -> DataFrame:
    """Return the latest fetch for each user, breaking ties by highest fetch id."""
    return latest(fetches_df, ["user_id"], FETCH_ORDER)


def explode_owned_games(libraries_df: DataFrame) -> DataFrame:
    return libraries_df.selectExpr("user_id", "explode(app_ids) AS app_id", "fetch_id")


def extract_library_playtime(libraries_df: DataFrame) -> DataFrame:
    """Return the maximum `playtime_forever` per user and game, from libraries parsed with playtime minutes."""
    entries_df = libraries_df.selectExpr(
        "user_id", "inline(entries) AS (app_id, minutes)"
    ).dropna()
    return entries_df.groupBy("user_id", "app_id").agg(
        F.max("minutes").alias("playtime_forever")
    )


def diff_consecutive_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the games 'added' or 'removed' in each fetch, relative to the same user's previous fetch."""
    fetches_df = stage(fetches_df)
    fetch_pairs_df = with_previous_value(
        fetches_df.drop("app_ids"),
        ["user_id"],
        "fetched_at",
        ["fetch_id"],
        "fetch_id",
        "previous_id",
    )
    diff_expr = "stack(2, 'added', array_except(after, before), 'removed', array_except(before, after))"
    return (
        fetch_pairs_df.join(
            fetches_df.selectExpr("fetch_id AS previous_id", "app_ids AS before"),
            "previous_id",
        )
        .join(fetches_df.selectExpr("fetch_id", "app_ids AS after"), "fetch_id")
        .selectExpr(
            "fetch_id", "user_id", "fetched_at", f"{diff_expr} AS (change, app_ids)"
        )
        .selectExpr(
            "fetch_id", "explode(app_ids) AS app_id", "user_id", "fetched_at", "change"
        )
    )
