"""Discovery jobs built on the model and playtime data: game audiences, similar games and user segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import SEED
from playshelf.functions.vectors import is_zero
from playshelf.operators.interactions import collect_games_per_user, filter_played
from playshelf.operators.overlap import top_games_by_jaccard, with_shared_players
from playshelf.operators.scoring import rank_top_games, rank_top_users
from playshelf.operators.segments import segment_by_direction
from playshelf.operators.shelves import explode_rankings
from playshelf.plans.inputs import Inputs


def game_audience(
    spark: SparkSession, data_dir: str, n: int = 100, model_dir: str | None = None
) -> DataFrame:
    """Return the top `n` users by score for each game, excluding users who already own it."""
    inputs = Inputs(spark, data_dir, model_dir)
    model = inputs.deployed_model(spread=True)
    users = model.users.join(
        collect_games_per_user(inputs.table("playtime"), "owned"), "user_id", "left"
    )
    return rank_top_users(users, model.games, model.rank, n, exclude="owned")


def similar_games(
    spark: SparkSession, data_dir: str, n: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return each game's `n` nearest neighbours by cosine similarity, with their shared player counts."""
    inputs = Inputs(spark, data_dir, model_dir)
    model = inputs.deployed_model()
    games = model.games.where(~is_zero("features"))
    queries = games.select(
        F.col("app_id").alias("game"), "features", F.array("app_id").alias("itself")
    )
    nearest = explode_rankings(
        rank_top_games(queries, games, model.rank, n, exclude="itself", cosine=True),
        ["game"],
    )
    pairs = nearest.toDF("app_id", "pos", "other_app_id", "similarity")
    return with_shared_players(pairs, filter_played(inputs.table("playtime")))


def co_played_games(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` games for each game by Jaccard similarity of their players, as a model-free baseline."""
    return top_games_by_jaccard(
        filter_played(Inputs(spark, data_dir).table("playtime")), n
    )


def taste_segments(
    spark: SparkSession,
    data_dir: str,
    n_segments: int = 16,
    seed: int = SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster all users by factor vector direction to show which preferences the model has learned."""
    model = Inputs(spark, data_dir, model_dir).deployed_model()
    return segment_by_direction(model.users, model.rank, n_segments, seed)
