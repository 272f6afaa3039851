"""Many fits side by side, each remembered as soon as it is finished."""

import logging
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import astuple
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import USER_ID_OFFSET
from playshelf.functions.arrow import create_local_df
from playshelf.operators.factorization import Rater, Solver, SweepSolver
from playshelf.operators.least_squares import FitSettings
from playshelf.operators.metrics import FIT_QUALITY_SCHEMA, FitQuality
from playshelf.operators.model import FactorModel
from playshelf.storage.folders import Folder
from playshelf.storage.runs import digest
from playshelf.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

# The fields of `FitSettings`, in their order, as stored results name them.
SETTINGS = ["als_rank", "reg_param", "alpha", "max_iter", "seed", "n_blocks"]
SETTINGS_SCHEMA = (
    "als_rank int, reg_param double, alpha double, max_iter int, seed int, n_blocks int"
)
_RESULT_SCHEMA = (
    f"trial int, {SETTINGS_SCHEMA}, fold int, {FIT_QUALITY_SCHEMA}, metric double"
)


class _Trial(NamedTuple):
    number: int
    fold: int
    settings: FitSettings
    evaluator: Evaluator | None

    @property
    def file_name(self) -> str:
        measure = self.evaluator and self.evaluator.explainParams()
        return f"fold-{self.fold}-{digest(self.settings, measure)}.json"

    def measure(self, model: FactorModel, rows: DataFrame, rate: Rater) -> dict:
        quality = rate(model, self.settings)
        if self.evaluator is None or quality.n_scored == 0:
            return {"quality": quality._asdict(), "metric": quality.rmse}
        metric = self.evaluator.evaluate(model.staged().predict(rows.where("is_val")))
        return {"quality": quality._asdict(), "metric": metric}

    def result_row(self, progress: Folder) -> tuple:
        measured = progress.read_json(self.file_name)
        settings = self.settings
        quality = FitQuality(**measured["quality"])
        if quality.n_scored == 0:
            log.warning(
                "Fold %d has no validation row that can be scored with %s",
                self.fold,
                settings,
            )
        return self.number, *astuple(settings), self.fold, *quality, measured["metric"]


def cross_validate_settings(
    folds: Mapping[int, DataFrame],
    grid: Sequence[FitSettings],
    progress: Folder,
    solver: Solver = SweepSolver,
    evaluator: Evaluator | None = None,
    id_offset: int = USER_ID_OFFSET,
    parallelism: int = 6,
) -> DataFrame:
    """Fit every setting on every fold, and return one row of settings and quality per fit.

    A fold holds scaled rows with `is_val`. `trial` counts the settings from 1. `metric` is the rmse, or
    what an MLlib `evaluator` makes of `prediction` against `z`. Results found in `progress` are not
    fitted again, so that folder must belong to these folds. `parallelism` fits run at once, filling
    each other's idle cores.
    """
    spark = progress.spark
    trials = [
        _Trial(no, fold, settings, evaluator)
        for no, settings in enumerate(grid, 1)
        for fold in folds
    ]
    finished = progress.names()
    unfinished = {
        trial.file_name: trial for trial in trials if trial.file_name not in finished
    }
    pending = sorted(unfinished.values(), key=lambda trial: -trial.settings.rank)

    def prepare(fold: int):
        prepared = solver(
            folds[fold].where("NOT is_val"), min(parallelism, len(pending)), id_offset
        )
        return fold, (prepared, prepared.rater(folds[fold], F.col("is_val")))

    def run(trial: _Trial) -> None:
        prepared, rate = solvers[trial.fold]
        with scratch_scope(spark):
            progress.write_json(
                trial.file_name,
                trial.measure(prepared.fit(trial.settings), folds[trial.fold], rate),
            )

    solvers = dict(
        _parallel_map(spark, prepare, {trial.fold for trial in pending}, parallelism)
    )
    _parallel_map(spark, run, pending, parallelism)
    return create_local_df(
        spark, [trial.result_row(progress) for trial in trials], _RESULT_SCHEMA
    )


def best_settings(
    results: DataFrame, metric: str, settings: Sequence[str]
) -> DataFrame:
    """The settings with the lowest `metric`, ties to the lower settings. No row if no metric is known."""
    return (
        results.dropna(subset=[metric])
        .orderBy(metric, *settings)
        .select(*settings, metric)
        .limit(1)
    )


def is_best(results: DataFrame, metric: str, settings: Sequence[str]) -> Column:
    """Whether a row of `results` has the `best_settings`."""
    best = best_settings(results, metric, settings).select(F.struct(*settings)).scalar()
    return F.struct(*settings).eqNullSafe(best).alias("is_best")


def _parallel_map(
    spark: SparkSession, function: Callable, items: Iterable, n_threads: int
) -> list:
    """Map in threads. Each call gets its own copy of the caller's job group and scratch scope."""
    calls = [
        partial(copy_context().run, inheritable_thread_target(spark)(function), item)
        for item in items
    ]
    with ThreadPoolExecutor(n_threads) as pool:
        return list(pool.map(operator.call, calls))
