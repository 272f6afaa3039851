"""Jobs that prepare playtime data for training: id mapping, dataset splits and per-game scaling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import HOLDOUT_FRACTION, N_FOLDS, SEED, USER_ID_OFFSET
from playshelf.operators.interactions import (
    interactions,
    out_of_range,
    filter_played,
    with_compact_id,
)
from playshelf.operators.model_store import ScalerStore
from playshelf.operators.numbering import build_user_index, extend_user_index
from playshelf.operators.scaling import (
    GroupScaler,
    compute_group_stats,
    rename_playtime_stats,
)
from playshelf.operators.splits import mark_holdout, build_tuning_shards
from playshelf.plans.inputs import Inputs
from playshelf.storage.runs import resolve_output_folder, resumable_folder
from playshelf.storage.tables import Table

log = logging.getLogger(__name__)


def compact_user_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the id offset from the data and map each player's id into the model's 32-bit range.

    Out-of-range users get a null `user_idx`. The offset is stored in the table metadata. Training reads
    it via `ids_dir` and saves it with the model, and serving then uses it to parse requests.
    """
    out = resolve_output_folder(spark, "compact_user_ids", data_dir, output_dir)
    played = filter_played(Inputs(spark, data_dir).table("playtime"))
    [id_offset] = played.agg(
        F.coalesce(F.min("user_id"), F.lit(USER_ID_OFFSET))
    ).first()
    users = with_compact_id(
        played.groupBy("user_id").agg(F.count("*").alias("n_rows")), id_offset
    )
    mapping = users.select(
        "user_id",
        F.lit(id_offset).cast("bigint").alias("id_offset"),
        "user_idx",
        "n_rows",
    )
    saved_mapping = Table(out / "user_ids").replace(mapping, id_offset=id_offset)
    if n_unmapped := saved_mapping.where("user_idx IS NULL").count():
        log.warning(
            "%d users lie more than 32 bits above the offset %d and have no compact id",
            n_unmapped,
            id_offset,
        )
    return saved_mapping


def dense_user_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign contiguous indices to the crawled users, then append new users from the updates.

    An existing index in `output_dir` is only appended to, so a user's index never changes.
    """
    inputs = Inputs(spark, data_dir)
    fingerprint = inputs.fingerprint(["playtime", "playtime_updates"])
    with resumable_folder(spark, "dense_user_index", fingerprint, output_dir) as out:
        index = Table(out / "user_index")
        if not index.exists():
            build_user_index(index, inputs.table("playtime"))
        extend_user_index(index, inputs.table("playtime_updates"))
    return index.read()


def game_playtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of lifetime playtime per game."""
    return rename_playtime_stats(
        compute_group_stats(interactions(Inputs(spark, data_dir).table("playtime")))
    )


def playtime_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize playtime per game, adding the mean, standard deviation and z-score to each interaction."""
    inputs = Inputs(spark, data_dir)
    scaler = inputs.game_scaler()
    df = with_compact_id(interactions(inputs.table("playtime")))
    return rename_playtime_stats(scaler.drop_undefined(scaler.score(df)))


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write the interactions with their train/test assignment, and quarantine rows with out-of-range ids."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, "holdout_split", data_dir, output_dir)
    Table(out / "out_of_range").replace(out_of_range(inputs.table("playtime")))
    return Table(out / "split").replace(
        mark_holdout(with_compact_id(inputs.interactions()), share, seed)
    )


def shard_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Split the tuning rows into disjoint shards, each with its own training and validation sets."""
    return build_tuning_shards(
        Inputs(spark, data_dir).interactions(), n_folds, seed=seed
    )


def holdout_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the scaler on the training set, save it, and apply the saved scaler to the training and test sets."""
    df = mark_holdout(Inputs(spark, data_dir).interactions())
    store = ScalerStore(
        resolve_output_folder(spark, "holdout_scaling", data_dir, output_dir) / "scaler"
    )
    store.publish(GroupScaler().fit(df.where("NOT is_test")))
    return store.load().transform(df)


def fold_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each tuning shard with the statistics of its own training rows."""
    scaled = Inputs(spark, data_dir).scaled_shards()
    return scaled.select("fold", "is_val", "user_id", "app_id", "playtime_forever", "z")
