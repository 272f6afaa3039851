"""Hyperparameter tuning. The holdout is excluded, and each fold is scaled with its own training statistics.

Each search writes all fits and their settings to `results`, and the best trial's settings to `best_settings`,
which training reads via `tuning_dir`. Pass `export_dir` to read export files instead of the
playtime table. `metric` is the model selection metric: 'rmse', 'mse' or 'mae'.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.defaults import (
    ALPHA_GRID,
    N_FOLDS,
    RANK,
    RANK_GRID,
    REG_PARAM_GRID,
    USER_ID_OFFSET,
)
from playshelf.functions.arrow import create_local_df
from playshelf.operators.factorization import Solver, SweepSolver
from playshelf.operators.least_squares import FitSettings
from playshelf.operators.metrics import FIT_QUALITY_SCHEMA, FitQuality, mean_of_folds
from playshelf.operators.scaling import scale_with_training_stats
from playshelf.operators.search import (
    SETTINGS,
    SETTINGS_SCHEMA,
    best_settings,
    is_best,
    cross_validate_settings,
)
from playshelf.plans.inputs import Inputs
from playshelf.plans.training import train_and_save
from playshelf.sources import export_files
from playshelf.storage.folders import Folder
from playshelf.storage.runs import resumable_folder
from playshelf.storage.scratch import new_scratch_folder, scratch_scope
from playshelf.storage.tables import Table

# Each rank in the grid, then higher alpha, stronger regularization and both at the default rank.
TRIALS = (
    *map(FitSettings, RANK_GRID),
    FitSettings(alpha=10),
    FitSettings(reg_param=1),
    FitSettings(RANK, 1, 10),
)

_METRICS = ("rmse", "mse", "mae")
_ERROR_COLUMNS = ["zero_rmse", "rmse", "train_ratio"]


def rank_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks: Sequence[int] = RANK_GRID,
    n_folds: int = N_FOLDS,
    solver: Solver = SweepSolver,
    metric: str = "rmse",
    export_dir: str | None = None,
    id_offset: int = USER_ID_OFFSET,
) -> DataFrame:
    """Evaluate each rank on disjoint shards, and save the results and the best rank.

    Each fit uses a single shard, which makes the search cheap but overestimates the error;
    `kfold_cross_validation` estimates the final model's error. A resumed search reuses completed fits.
    """
    inputs = Inputs(spark, data_dir, export_dir=export_dir, id_offset=id_offset)
    inputs_id = inputs.fingerprint(["playtime"], n_folds, solver.__name__)
    with resumable_folder(
        spark, "rank_grid_search", inputs_id, output_dir
    ) as out, scratch_scope(spark):
        grid = [FitSettings(rank) for rank in sorted(ranks)]
        results = _run_grid_search(
            _build_scaled_folds(inputs, n_folds),
            grid,
            out,
            inputs_id,
            id_offset,
            metric,
            solver,
        )
        return results.select(
            "als_rank", "fold", *FitQuality._fields, "mean_rmse", "is_best"
        )


def best_rank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks: Sequence[int] = RANK_GRID,
) -> DataFrame:
    """Return the best rank and its mean RMSE, reusing any fits already saved in `output_dir`."""
    return best_settings(
        rank_grid_search(spark, data_dir, output_dir, ranks), "mean_rmse", ["als_rank"]
    )


def shard_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rank: int = RANK
) -> DataFrame:
    """Evaluate a single rank on the same shards as `rank_grid_search`."""
    return rank_grid_search(spark, data_dir, output_dir, ranks=[rank]).drop("is_best")


def kfold_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = RANK,
    n_folds: int = N_FOLDS,
    export_dir: str | None = None,
    id_offset: int = USER_ID_OFFSET,
) -> DataFrame:
    """Estimate the final model's error: validate on each fold after training on all the others."""
    inputs = Inputs(spark, data_dir, export_dir=export_dir, id_offset=id_offset)
    inputs_id = inputs.fingerprint(["playtime"], n_folds, "k-fold")
    with resumable_folder(
        spark, "kfold_cross_validation", inputs_id, output_dir
    ) as out, scratch_scope(spark):
        shards = inputs.shards(n_folds)
        folds = {
            fold: scale_with_training_stats(
                shards.withColumn("is_val", F.col("fold") == fold), ~F.col("is_val")
            )
            for fold in range(n_folds)
        }
        results = _run_grid_search(
            folds, [FitSettings(rank)], out, inputs_id, id_offset
        )
        return results.select("fold", *FitQuality._fields, "mean_rmse")


def regularization_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    alphas: Sequence[int] = ALPHA_GRID,
    rank: int = RANK,
    metric: str = "rmse",
    export_dir: str | None = None,
    id_offset: int = USER_ID_OFFSET,
) -> DataFrame:
    """Tune regularization and the confidence weight alpha on one train/validation split of all tuning data."""
    inputs = Inputs(spark, data_dir, export_dir=export_dir, id_offset=id_offset)
    inputs_id = inputs.fingerprint(["playtime"])
    with resumable_folder(
        spark, "regularization_search", inputs_id, output_dir
    ) as out, scratch_scope(spark):
        grid = [
            FitSettings(rank, reg_param, alpha)
            for reg_param in sorted(reg_params)
            for alpha in sorted(alphas)
        ]
        results = _run_grid_search(
            _build_scaled_folds(inputs, n_folds=1),
            grid,
            out,
            inputs_id,
            id_offset,
            metric,
        )
        return results.selectExpr(
            "reg_param", "int(alpha) AS alpha", "n_scored", *_ERROR_COLUMNS, "is_best"
        )


def export_tune_and_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    id_offset: int = USER_ID_OFFSET,
    trials: Sequence[FitSettings] = TRIALS,
    metric: str = "rmse",
    solver: Solver = SweepSolver,
) -> DataFrame:
    """Tune hyperparameters on an export, train with the best settings, and save the model for serving.

    Reads the files in `export_dir` if given, otherwise restores the archived export to files. Returns one
    row per trial with errors averaged across shards, plus a final row with the saved model's settings and
    holdout errors. Ties go to the earlier trial, and the first trial is used if none could be evaluated.
    """
    inputs = Inputs(spark, data_dir, export_dir=export_dir, id_offset=id_offset)
    inputs_id = inputs.fingerprint(
        ["playtime" if export_dir else "export_lines"], solver.__name__
    )
    with resumable_folder(
        spark, "export_tune_and_train", inputs_id, output_dir
    ) as out, scratch_scope(spark):
        if export_dir is None:
            export_folder = new_scratch_folder(spark)
            export_files.restore_files(inputs.table("export_lines"), export_folder)
            inputs = Inputs(
                spark, data_dir, export_dir=export_folder.path, id_offset=id_offset
            )
        inputs.stage_export()
        Table(out / "quarantine").replace(
            export_files.select_quarantined_lines(inputs.export_lines())
        )
        results = _run_grid_search(
            _build_scaled_folds(inputs, N_FOLDS),
            trials,
            out,
            inputs_id,
            id_offset,
            metric,
            solver,
        )
        [best_trial] = results.where("is_best").select("trial").first() or [1]
        metadata = (
            train_and_save(
                inputs.playtime(), out, trials[best_trial - 1], solver, id_offset
            )
            .current()
            .notes
        )

    final_fit = (
        len(trials) + 1,
        *astuple(FitSettings(**metadata["settings"])),
        *FitQuality(**metadata["quality"]),
    )
    final_fit = create_local_df(
        spark, [final_fit], f"trial int, {SETTINGS_SCHEMA}, {FIT_QUALITY_SCHEMA}"
    )
    per_trial = (
        results.select(*final_fit.columns).union(final_fit).groupBy("trial", *SETTINGS)
    )
    mean_columns = (mean_of_folds(name).alias(name) for name in _ERROR_COLUMNS)
    return per_trial.agg(F.sum("n_scored").alias("n_scored"), *mean_columns).drop(
        "n_blocks"
    )


def _build_scaled_folds(inputs: Inputs, n_folds: int) -> dict[int, DataFrame]:
    scaled = inputs.scaled_shards(n_folds)
    return {fold: scaled.where(F.col("fold") == fold) for fold in range(n_folds)}


def _run_grid_search(
    folds: Mapping[int, DataFrame],
    grid: Sequence[FitSettings],
    out: Folder,
    inputs_id: str,
    id_offset: int,
    metric: str = "rmse",
    solver: Solver = SweepSolver,
) -> DataFrame:
    """Save and return all fits with per-trial mean errors and an `is_best` flag; ties go to the earlier trial."""
    if metric not in _METRICS:
        raise ValueError(f"metric must be one of: {', '.join(_METRICS)}")
    evaluator = (
        None
        if metric == "rmse"
        else RegressionEvaluator(labelCol="z", metricName=metric)
    )
    fits = cross_validate_settings(
        folds, grid, out / "fits" / inputs_id, solver, evaluator, id_offset
    )
    mean_columns = {
        f"mean_{name}": mean_of_folds(name, Window.partitionBy("trial"))
        for name in ("rmse", "metric")
    }
    results = fits.withColumns(mean_columns)
    Table(out / "best_settings").replace(
        best_settings(results, "mean_metric", ["trial", *SETTINGS])
    )
    return Table(out / "results").replace(
        results.select("*", is_best(results, "mean_metric", ["trial"]))
    )
