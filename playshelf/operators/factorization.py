"""Matrix factorization of scaled playtime: full fits, warm-start refits, and fold-in of new users and games."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import USER_ID_OFFSET
from playshelf.functions.ids import compact_id
from playshelf.operators.least_squares import (
    FitSettings,
    aggregate_matrix_cells,
    solve_by_join,
)
from playshelf.operators.metrics import FitQuality, evaluate_fit
from playshelf.operators.model import FactorModel
from playshelf.operators.sweeps import (
    EvaluationMatrix,
    RatingMatrix,
    AlsSweeps,
    start_sweeps,
)
from playshelf.storage.scratch import get_shared_folder, stage

DEFAULT_SETTINGS = FitSettings()
# Maximum total size of the user vectors that MLlib may shuffle to the task for one game block.
MAX_BLOCK_BYTES = 128 * 2**20

Rater = Callable[[FactorModel, FitSettings], FitQuality]


class SweepSolver:
    """Fits models to scaled ratings (user_id, app_id, z) with this library's ALS sweeps.

    This is the default solver because it handles skew, where one game has a large share of all rows.
    """

    def __init__(
        self,
        ratings: DataFrame,
        concurrent_fits: int = 1,
        id_offset: int = USER_ID_OFFSET,
    ):
        self._matrix = RatingMatrix(ratings, concurrent_fits)
        self._id_offset = id_offset

    def fit(
        self,
        settings: FitSettings = DEFAULT_SETTINGS,
        initial_users: DataFrame | None = None,
    ) -> FactorModel:
        """Fit float32 vectors from `initial_users` or a random initialization, solving users last as MLlib does.

        The user vectors are recomputed on every read, so save the model to use it more than once.
        """
        sweeps = warm_start_sweeps(self._matrix, None, settings)
        if initial_users is None:
            sweeps.sweep(random_users=True, precision=np.float32)
        else:
            sweeps.sweep_from(initial_users, precision=np.float32)
        for _ in range(settings.iterations - 1):
            sweeps.sweep(precision=np.float32)
        return FactorModel(
            sweeps.users(), sweeps.games(), settings.rank, self._id_offset
        ).cast("array<float>")

    def rater(self, ratings: DataFrame, is_held_out: Column) -> Rater:
        """Return an evaluator equivalent to `evaluate_fit` that shares one shuffle across all of this solver's fits."""
        eval_matrix = EvaluationMatrix(self._matrix, ratings, is_held_out)

        def evaluate(model: FactorModel, settings: FitSettings) -> FitQuality:
            errors = eval_matrix.errors(model.games, settings)
            return (
                evaluate_fit(model, ratings, is_held_out)
                if errors is None
                else FitQuality.of(errors)
            )

        return evaluate


class MllibSolver:
    """Fits the same objective as `SweepSolver` with MLlib's ALS.

    In every iteration, MLlib shuffles the vectors of all players of a game block to one task. That suits
    a very large catalog without skew, but adding blocks cannot split a single popular game. So if a
    block would exceed `MAX_BLOCK_BYTES`, MLlib only initializes the vectors, and the iterations run by
    summing partial normal equations. The model is the same up to rounding.
    """

    def __init__(
        self,
        ratings: DataFrame,
        concurrent_fits: int = 1,
        id_offset: int = USER_ID_OFFSET,
    ):
        self._rows = stage(
            ratings.select(
                compact_id(F.col("user_id"), id_offset).alias("user_idx"), "app_id", "z"
            )
        )
        self._id_offset = id_offset

    def fit(self, settings: FitSettings = DEFAULT_SETTINGS) -> FactorModel:
        if self._fullest_block_bytes(settings) <= MAX_BLOCK_BYTES:
            return self._run_mllib(self._rows, settings, settings.iterations).staged()
        # MLlib's initialization depends only on the users, the seed and the blocks, so one row per user reproduces it.
        users = self._rows.select("user_idx").distinct()
        dummy_ratings = users.withColumns(
            {"app_id": F.pmod("user_idx", F.lit(settings.n_blocks)), "z": F.lit(1.0)}
        )
        initial_users = stage(
            self._run_mllib(dummy_ratings, settings, iterations=0).users
        )
        ratings = self._rows.withColumn(
            "user_id", F.col("user_idx").cast("bigint") + self._id_offset
        )
        return SweepSolver(ratings, id_offset=self._id_offset).fit(
            settings, initial_users
        )

    def _fullest_block_bytes(self, settings: FitSettings) -> int:
        blocks = self._rows.groupBy(F.pmod("app_id", F.lit(settings.n_blocks)))
        sizes = blocks.agg(F.approx_count_distinct("user_idx").alias("n_players"))
        return (
            (sizes.agg(F.max("n_players")).first()[0] or 0)
            * settings.rank
            * np.float32().itemsize
        )

    def _run_mllib(
        self, rows: DataFrame, settings: FitSettings, iterations: int
    ) -> FactorModel:
        spark = rows.sparkSession
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(
                (get_shared_folder(spark) / "checkpoints").path
            )
        estimator = ALS(
            userCol="user_idx",
            itemCol="app_id",
            ratingCol="z",
            implicitPrefs=True,
            rank=settings.rank,
            regParam=settings.reg_param,
            alpha=float(settings.alpha),
            maxIter=iterations,
            seed=settings.seed,
            numUserBlocks=settings.n_blocks,
            numItemBlocks=settings.n_blocks,
        )
        return FactorModel.from_mllib(estimator.fit(rows), self._id_offset)

    def rater(self, ratings: DataFrame, is_held_out: Column) -> Rater:
        return lambda model, _: evaluate_fit(model, ratings, is_held_out)


Solver = type[SweepSolver] | type[MllibSolver]


def warm_start_sweeps(
    matrix: RatingMatrix,
    games: DataFrame | None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> AlsSweeps:
    """Initialize sweeps over the matrix's games from their vectors in `games`, defaulting to zero vectors."""
    zero_vector = F.array_repeat(F.lit(0.0), settings.rank)
    if games is None:
        return start_sweeps(
            matrix, matrix.game_ids.withColumn("features", zero_vector), settings
        )
    initial_games = matrix.game_ids.join(games, "app_id", "left")
    features = F.coalesce(F.col("features").cast("array<double>"), zero_vector)
    return start_sweeps(
        matrix, initial_games.withColumn("features", features), settings
    )


def run_sweep(sweeps: AlsSweeps, rank: int) -> tuple[FactorModel, float]:
    """Run one sweep and return the updated double-precision model and its training loss."""
    users = sweeps.users()
    loss = sweeps.sweep()
    return FactorModel(users, sweeps.games(), rank), loss


def refit(
    ratings: DataFrame,
    games: DataFrame,
    n_sweeps: int,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> FactorModel:
    """Fit a model with `n_sweeps` sweeps, warm-started from the given game vectors. No randomness is involved."""
    sweeps = warm_start_sweeps(RatingMatrix(ratings), games, settings)
    for _ in range(n_sweeps - 1):
        sweeps.sweep()
    return run_sweep(sweeps, settings.rank)[0]


def fold_in_users(
    ratings: DataFrame, model: FactorModel, settings: FitSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute vectors (user_id, n_rows, features) for users missing from the model, using its game vectors."""
    rows = stage(
        ratings.join(model.games, "app_id", "left_semi").join(
            model.users, "user_id", "left_anti"
        )
    )
    return _with_row_counts(
        start_sweeps(RatingMatrix(rows), model.games, settings).users(), rows, "user_id"
    )


def fold_in_games(
    ratings: DataFrame, model: FactorModel, settings: FitSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute vectors (app_id, n_rows, features) for games missing from the model, using its user vectors."""
    rows = stage(
        ratings.join(model.games, "app_id", "left_anti").join(
            model.users, "user_id", "left_semi"
        )
    )
    return _with_row_counts(
        solve_by_join(aggregate_matrix_cells(rows), "app_id", model.users, settings),
        rows,
        "app_id",
    )


def _with_row_counts(vectors: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    counts = rows.groupBy(key).agg(F.count("*").alias("n_rows"))
    # Spark can't reliably estimate the size of lazily computed vectors, so it must not broadcast them.
    return vectors.hint("merge").join(counts, key).select(key, "n_rows", "features")
