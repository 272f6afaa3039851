"""Intermediate results of individual training and serving steps, for tracing rows through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import MIN_MINUTES, N_CANDIDATES, SHELF_SIZE, USER_ID_OFFSET
from playshelf.operators import shelves
from playshelf.operators.catalog import build_details_url
from playshelf.operators.interactions import (
    USER_GAME_KEY,
    cast_columns,
    interactions,
    filter_played,
    with_compact_id,
)
from playshelf.operators.metrics import error_aggregates
from playshelf.operators.ranking import latest
from playshelf.operators.scaling import (
    GroupScaler,
    GroupScalerModel,
    rename_playtime_stats,
)
from playshelf.operators.splits import mark_holdout
from playshelf.plans.evaluation import holdout_predictions
from playshelf.plans.inputs import Inputs
from playshelf.plans.serving import unowned_shortlist


def typed_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the first three fields of each export line to integers; invalid values become null."""
    types = {"user_id": "bigint", "app_id": "int", "playtime_forever": "int"}
    fields = (
        F.split_part("line", F.lit("\t"), F.lit(pos)).alias(name)
        for pos, name in enumerate(types, start=1)
    )
    return cast_columns(
        Inputs(spark, data_dir)
        .table("export_lines")
        .select("file_name", "line_no", *fields),
        types,
    )


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawled rows with a non-null user, game and playtime."""
    return (
        Inputs(spark, data_dir)
        .table("playtime")
        .select(*USER_GAME_KEY, "playtime_forever")
        .dropna()
    )


def newest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest crawled row per user and game, breaking ties by highest playtime."""
    order_by = ["retrieved_at", "playtime_forever"]
    return latest(
        Inputs(spark, data_dir).table("playtime").select(*USER_GAME_KEY, *order_by),
        USER_GAME_KEY,
        order_by,
    )


def played_rows(
    spark: SparkSession, data_dir: str, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Filter crawled rows by the `min_minutes` threshold to exclude installation-only playtime."""
    return filter_played(Inputs(spark, data_dir).table("playtime"), min_minutes)


def rebased_rows(
    spark: SparkSession, data_dir: str, id_offset: int = USER_ID_OFFSET
) -> DataFrame:
    """Add the compact user ID to played rows; null on overflow."""
    return with_compact_id(played_rows(spark, data_dir), id_offset)


def rows_with_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the per-game mean and standard deviation to each interaction, even if its z-score is undefined."""
    inputs = Inputs(spark, data_dir)
    return rename_playtime_stats(
        inputs.game_scaler().attach_stats(interactions(inputs.table("playtime")))
    )


def held_out_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join training statistics to each holdout row; null for games absent from the training set."""
    scaler, holdout = _prepare_holdout(spark, data_dir)
    return rename_playtime_stats(scaler.attach_stats(holdout))


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a z-score to each holdout row; null if the game's training standard deviation is missing or zero."""
    scaler, holdout = _prepare_holdout(spark, data_dir)
    return scaler.score(holdout).drop("mean", "stddev")


def scorable_held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout rows with a non-null z-score."""
    scaler, holdout = _prepare_holdout(spark, data_dir)
    return scaler.transform(holdout)


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics for the deployed model and a zero-prediction baseline."""
    return holdout_predictions(spark, data_dir).agg(*error_aggregates())


def requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid requesting users with their compact IDs."""
    return with_compact_id(Inputs(spark, data_dir).requesters())


def candidate_lists(
    spark: SparkSession, data_dir: str, n: int = N_CANDIDATES
) -> DataFrame:
    """Return each requester's top `n` games and their scores as parallel arrays."""
    inputs = Inputs(spark, data_dir)
    return shelves.candidates(inputs.requesters(), inputs.deployed_model(), n)


def unowned_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ranked candidates for each requester, excluding owned games."""
    return unowned_shortlist(spark, data_dir, size=N_CANDIDATES)


def detailed_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available games in each shortlist with their catalog details."""
    shortlists = unowned_shortlist(spark, data_dir).select("user_id", "pos", "app_id")
    return shelves.with_details(shortlists, Inputs(spark, data_dir).catalog())


def personal_shelf_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requester's personal shelf with grid positions and scores."""
    return shelves.with_grid_position(Inputs(spark, data_dir).personal_shelves())


def chart_leaders(spark: SparkSession, data_dir: str, n: int = SHELF_SIZE) -> DataFrame:
    """Return the top `n` entries of the current chart, regardless of availability."""
    return Inputs(spark, data_dir).chart().where(F.col("pos") <= n)


def available_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the current chart to games available in the store, preserving their original positions."""
    inputs = Inputs(spark, data_dir)
    return shelves.filter_available(inputs.chart(), inputs.catalog())


def game_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banner, store and details URLs for each available game."""
    available_games = Inputs(spark, data_dir).catalog().where("available")
    return available_games.select(
        "app_id", "banner_url", "store_url", build_details_url()
    )


def _prepare_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[GroupScalerModel, DataFrame]:
    split_df = mark_holdout(Inputs(spark, data_dir).interactions())
    return GroupScaler().fit(split_df.where("NOT is_test")), split_df.where(
        "is_test"
    ).drop("is_test")
