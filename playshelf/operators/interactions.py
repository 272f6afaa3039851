"""Transform raw playtime rows into the interactions used for model training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import MIN_MINUTES, USER_ID_OFFSET
from playshelf.functions.ids import compact_id, fits_int32

USER_GAME_KEY = ["user_id", "app_id"]
MAX_BROADCAST_USERS = 2_000_000


def filter_played(playtime: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Select the user, game and playtime of rows with at least `min_minutes` played. Duplicates are kept."""
    return playtime.where(F.col("playtime_forever") >= min_minutes).select(
        *USER_GAME_KEY, "playtime_forever"
    )


def interactions(
    playtime: DataFrame, min_minutes: int = MIN_MINUTES, id_offset: int = USER_ID_OFFSET
) -> DataFrame:
    """Return the played rows whose ids are within the model's supported range."""
    return filter_played(playtime, min_minutes).where(ids_fit_model(id_offset))


def out_of_range(
    playtime: DataFrame, min_minutes: int = MIN_MINUTES, id_offset: int = USER_ID_OFFSET
) -> DataFrame:
    """Return the played rows that `interactions` excludes because their ids are out of range."""
    return filter_played(playtime, min_minutes).where(~ids_fit_model(id_offset))


def ids_fit_model(id_offset: int = USER_ID_OFFSET) -> Column:
    """Check that the game id and the compact user id both fit in 32 bits."""
    return fits_int32(F.col("app_id")) & fits_int32(F.col("user_id"), id_offset)


def with_compact_id(df: DataFrame, id_offset: int = USER_ID_OFFSET) -> DataFrame:
    """Add `user_idx` after `user_id`; it is null where it would overflow 32 bits."""
    other_columns = [name for name in df.columns if name != "user_id"]
    return df.select(
        "user_id",
        compact_id(F.col("user_id"), id_offset).alias("user_idx"),
        *other_columns,
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def prefilter_by_users(
    df: DataFrame, users: DataFrame, max_broadcast: int = MAX_BROADCAST_USERS
) -> DataFrame:
    """Semi-join `df` with `users` if `users` is small enough to broadcast; otherwise return `df` unchanged.

    Use before parsing or joining so a small batch doesn't process every user's rows. `users` should be staged.
    """
    if users.count() > max_broadcast:
        return df
    return df.join(F.broadcast(users.select("user_id")), "user_id", "left_semi")


def collect_games_per_user(df: DataFrame, output_column: str) -> DataFrame:
    """Collect each user's distinct games into an array, whose length is bounded by the catalog size."""
    return df.groupBy("user_id").agg(F.collect_set("app_id").alias(output_column))


def count_players_per_game(df: DataFrame) -> DataFrame:
    return df.groupBy("app_id").agg(F.count_distinct("user_id").alias("n_players"))
