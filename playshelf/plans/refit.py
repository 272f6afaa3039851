"""Incremental model updates using warm-start refits and fold-in. The deployed tables are never modified."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.functions.arrow import create_local_df
from playshelf.operators.factorization import (
    fold_in_games,
    fold_in_users,
    refit,
    run_sweep,
    warm_start_sweeps,
)
from playshelf.operators.model_store import ModelStore
from playshelf.operators.sweeps import RatingMatrix
from playshelf.plans.inputs import Inputs
from playshelf.storage.runs import resolve_output_folder, resumable_folder
from playshelf.storage.scratch import scratch_scope
from playshelf.storage.tables import Table


def warm_start_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_sweeps: int = 3
) -> DataFrame:
    """Refit the model on current playtime for `n_sweeps` ALS sweeps, starting from the deployed game vectors."""
    inputs = Inputs(spark, data_dir)
    store = ModelStore(
        resolve_output_folder(spark, "warm_start_refit", data_dir, output_dir) / "model"
    )
    with scratch_scope(spark):
        return store.publish(
            refit(inputs.scaled(), inputs.table("game_factors"), n_sweeps)
        ).vectors()


def refit_until_converged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.002,
    max_sweeps: int = 20,
) -> DataFrame:
    """Refit until the relative loss improvement is at most `tolerance`, and return the loss per sweep.

    Runs at most `max_sweeps` sweeps. Game vectors and losses are checkpointed after each one,
    so an interrupted run resumes from the last completed sweep.
    """
    inputs = Inputs(spark, data_dir)
    inputs_id = inputs.fingerprint(["playtime", "game_factors"], tolerance, max_sweeps)

    def has_converged(losses: list[float]) -> bool:
        return len(losses) > 1 and losses[-2] - losses[-1] <= tolerance * losses[-2]

    def should_stop(losses: list[float]) -> bool:
        return has_converged(losses) or len(losses) >= max_sweeps

    with resumable_folder(
        spark, "refit_until_converged", inputs_id, output_dir
    ) as out, scratch_scope(spark):
        checkpoint = Table(out / "sweeps" / inputs_id)
        losses = checkpoint.note("losses", [])
        if not should_stop(losses):
            deployed = inputs.deployed_model()
            sweeps = warm_start_sweeps(
                RatingMatrix(inputs.scaled()),
                checkpoint.read() if losses else deployed.games,
            )
            while not should_stop(losses):
                model, loss = run_sweep(sweeps, deployed.rank)
                losses.append(loss)
                if should_stop(losses):
                    ModelStore(out / "model").publish(model, losses=losses)
                checkpoint.replace(model.games, losses=losses)
    report = [
        (sweep, loss, has_converged(losses[:sweep]))
        for sweep, loss in enumerate(losses, start=1)
    ]
    return create_local_df(spark, report, "sweep int, loss double, converged boolean")


def new_user_fold_in(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute vectors for new users from their playtime, and save a copy of the model that includes them."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, "new_user_fold_in", data_dir, output_dir)
    model = inputs.deployed_model()
    with scratch_scope(spark):
        user_factors = Table(out / "new_users").replace(
            fold_in_users(inputs.scaled(), model)
        )
    ModelStore(out / "model").publish(model.extended(users=user_factors))
    return user_factors


def new_game_fold_in(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute vectors for new games from their players, and save a copy of the model that includes them."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, "new_game_fold_in", data_dir, output_dir)
    model = inputs.deployed_model()
    with scratch_scope(spark):
        game_factors = Table(out / "new_games").replace(
            fold_in_games(inputs.scaled(), model)
        )
    ModelStore(out / "model").publish(model.extended(games=game_factors))
    return game_factors
