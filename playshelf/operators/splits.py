"""Deterministic train, validation and test splits based on a hash of the user-game pair.

Independent jobs hold out the same rows, all rows of a pair land in the same split, and no shuffle is
needed. Each split salts the hash with its own tag, which makes it independent of the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import HOLDOUT_FRACTION, N_FOLDS, SEED, USER_ID_OFFSET
from playshelf.functions.columns import evaluate_once
from playshelf.functions.hashing import bucket, is_in_hash_sample
from playshelf.operators.interactions import USER_GAME_KEY, interactions
from playshelf.operators.scaling import GroupScaler, GroupScalerModel
from playshelf.storage.scratch import stage


def mark_holdout(
    df: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `is_test`, which is true for approximately `fraction` of the user-game pairs."""
    return df.withColumn(
        "is_test",
        evaluate_once(is_in_hash_sample(fraction, "holdout", seed, USER_GAME_KEY)),
    )


def split_and_scale(
    playtime: DataFrame, id_offset: int = USER_ID_OFFSET
) -> tuple[DataFrame, GroupScalerModel]:
    """Return the interactions (staged for reuse) with `is_test` and `z`, and the scaler fit on the training set."""
    split_df = stage(mark_holdout(interactions(playtime, id_offset=id_offset)))
    scaler = GroupScaler().fit(split_df.where("NOT is_test"))
    return scaler.transform(split_df), scaler


def assign_folds(
    df: DataFrame,
    n_folds: int = N_FOLDS,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `fold`, which hashes the pairs into disjoint shards, and `is_val`, true for `fraction` of each shard."""
    return df.withColumns(
        {
            "fold": bucket(n_folds, "fold", seed, USER_GAME_KEY),
            "is_val": is_in_hash_sample(fraction, "inner", seed, USER_GAME_KEY),
        }
    )


def build_tuning_shards(
    df: DataFrame,
    n_folds: int = N_FOLDS,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return the non-holdout rows with `fold` and `is_val` added."""
    return assign_folds(
        mark_holdout(df, fraction, seed).where("NOT is_test").drop("is_test"),
        n_folds,
        fraction,
        seed,
    )


def get_evaluation_names(n_folds: int = N_FOLDS) -> list[str]:
    return ["holdout", *(f"fold_{fold}" for fold in range(n_folds))]


def explode_by_evaluation(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Emit each row once per `evaluation` it belongs to, with `is_tested`, so one pass covers all evaluations.

    Every row belongs to 'holdout'. Its training rows also belong to their own fold's evaluation.
    """
    split_df = stage(assign_folds(mark_holdout(df), n_folds))
    evaluation_cols = F.expr(
        "stack(2, 'holdout', is_test, 'fold_' || fold, is_val) AS (evaluation, is_tested)"
    )
    exploded = split_df.select(*df.columns, "is_test", evaluation_cols).where(
        "evaluation = 'holdout' OR NOT is_test"
    )
    return exploded.drop("is_test")
