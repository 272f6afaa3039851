"""Alternating least squares (ALS) sweeps. Each sweep updates all user vectors, then all game vectors.

The input is shuffled once and packed by user. If the game vectors are small enough to broadcast, a
sweep is a single pass: each task solves its users and immediately accumulates them into the games' normal
equations, so user vectors are never materialized or shuffled. Otherwise, each half-step is a join.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import (
    Batches,
    rebatch_by_entries,
    to_list_array,
    to_matrix,
)
from playshelf.functions.records import (
    Groups,
    sum_and_map_groups,
    pack_records,
    flatten_bundles,
    unpack_records,
)
from playshelf.operators import least_squares
from playshelf.operators.least_squares import (
    CELL_SUM_COLUMNS,
    EQUATION_SCHEMA,
    Cells,
    EquationAccumulator,
    FitSettings,
)
from playshelf.operators.scoring import GameBlock, collect_game_block
from playshelf.storage.scratch import stage

# Size limit for the packed equations of all games: about 67,000 games at rank 30. A task uses twice this much memory.
MAX_EQUATION_BYTES = 256 * 2**20
_USERS_PER_TASK = 750_000
_CELLS_PER_CHUNK = 150_000
_PREDICTIONS_PER_STEP = 2048
_EQUATIONS_PER_BATCH = 256
_BUNDLE_SCHEMA = "keys binary, lengths binary, records binary, likes_any boolean"
_BY_USER_SCHEMA = "user_id bigint, cells binary, likes_any boolean"
_USER_SCHEMA = "user_id bigint, features array<double>"
_CELL_SCHEMA = (
    "user_id bigint, app_id bigint, abs_z double, liked_z double, n_liked bigint"
)
_CELL = np.dtype(
    [("app_id", "<i8"), ("abs_z", "<f8"), ("liked_z", "<f8"), ("n_liked", "<i8")]
)
_RATED_CELL = np.dtype(
    [("app_id", "<i8"), ("is_held_out", "?"), ("n", "<i8"), ("z", "<f8"), ("zz", "<f8")]
)
_RATED_CELL_KEYS = ["app_id", "is_held_out"]


class RatingMatrix:
    """Scaled ratings (user_id, app_id, z), grouped by user once and reused across sweeps and fits.

    Each sweep task emits one equation per game regardless of its row count, so a small matrix is
    coalesced to proportionally fewer partitions when fits run concurrently. A large matrix keeps its
    partitions, so the last fits of a hyperparameter search still use all cores.
    """

    def __init__(self, ratings: DataFrame, concurrent_fits: int = 1):
        terms = "abs(z) AS abs_z", "greatest(z, 0) AS liked_z", "z > 0 AS n_liked"
        rows = ratings.selectExpr("user_id", "app_id", *terms)
        bundles = stage(
            sum_and_map_groups(
                rows, "user_id", ["app_id"], _CELL, _bundle_by_likes_any, _BUNDLE_SCHEMA
            )
        )
        n_partitions = bundles.rdd.getNumPartitions()
        self.n_tasks = max(2, n_partitions // concurrent_fits)
        if self.n_tasks < n_partitions:
            [n_users] = bundles.selectExpr(
                "zeroifnull(sum(length(keys))) div 8"
            ).first()
            self.n_tasks = min(
                n_partitions, max(self.n_tasks, n_users // _USERS_PER_TASK)
            )
        self._bundles = bundles.coalesce(self.n_tasks)
        self.game_ids = stage(
            bundles.select("records")
            .mapInArrow(_get_distinct_games, "app_id bigint")
            .distinct()
        )

    def map_users(
        self, func: Callable[[Batches], Batches], schema: str, only_liking: bool = False
    ) -> DataFrame:
        """Apply `func` to batches of (user_id, cells). With `only_liking`, skip users with no positive rating."""
        bundles = (
            self._bundles.where("likes_any") if only_liking else self._bundles
        ).drop("likes_any")
        return bundles.mapInArrow(
            lambda batches: func(flatten_bundles(batches, "user_id", _CELL, "cells")),
            schema,
        )

    @property
    def by_user(self) -> DataFrame:
        """One row (user_id, cells, likes_any) per user, for joins."""

        def add_likes_any(batches: Batches) -> Batches:
            for users in _chunk_batches(batches):
                groups = Groups(
                    users["user_id"].to_numpy(), *unpack_records(users["cells"], _CELL)
                )
                yield from users.append_column(
                    "likes_any", pa.array(groups.count_nonzero("n_liked") > 0)
                ).to_batches()

        return self.map_users(add_likes_any, _BY_USER_SCHEMA)

    def cells(self) -> DataFrame:
        def explode_cells(batches: Batches) -> Batches:
            for users in _chunk_batches(batches):
                cells, lengths = unpack_records(users["cells"], _CELL)
                user_ids = users["user_id"].to_numpy().repeat(lengths)
                yield pa.record_batch(
                    {"user_id": user_ids, **{name: cells[name] for name in _CELL.names}}
                )

        return self.map_users(explode_cells, _CELL_SCHEMA)


class EvaluationMatrix:
    """Scaled training and held-out ratings, joined to each user's training cells once and reused across fits."""

    def __init__(self, matrix: RatingMatrix, ratings: DataFrame, is_held_out: Column):
        def pack_ratings(chunks: Iterator[Groups]) -> Batches:
            for users in chunks:
                yield pa.record_batch(
                    {
                        "user_id": users.keys,
                        "rated": pack_records(users.records, users.lengths),
                    }
                )

        rows = ratings.withColumns(
            {"is_held_out": is_held_out, "n": F.lit(1), "zz": F.col("z") * F.col("z")}
        )
        packed_ratings = sum_and_map_groups(
            rows,
            "user_id",
            _RATED_CELL_KEYS,
            _RATED_CELL,
            pack_ratings,
            "user_id bigint, rated binary",
        ).hint("merge")
        users = matrix.by_user.join(packed_ratings, "user_id")
        merged_users = users.mapInArrow(_merge_users_without_likes, users.schema)
        self._by_user = stage(merged_users.drop("likes_any")).coalesce(matrix.n_tasks)

    def errors(self, games: DataFrame, settings: FitSettings) -> DataFrame | None:
        """Compute training and held-out RMSE in the same pass that solves the user vectors against `games`.

        Returns None if there are too many games to broadcast.
        """
        block = _broadcast_block(games, settings.rank, MAX_EQUATION_BYTES)
        if block is None:
            return None
        broadcast_games = games.sparkSession.sparkContext.broadcast(tuple(block))

        def sum_squared_errors(batches: Batches) -> Batches:
            ids, vectors = broadcast_games.value
            for users in rebatch_by_entries(
                batches, "rated", _CELLS_PER_CHUNK // 2 * _RATED_CELL.itemsize
            ):
                user_vectors = _Chunk.of(users, ids, settings).solve_users(vectors)
                cells, lengths = unpack_records(users["rated"], _RATED_CELL)
                game_indices = _get_game_indices(cells, ids)
                predictions = _compute_dot_products(
                    user_vectors,
                    np.arange(len(user_vectors)).repeat(lengths),
                    vectors,
                    game_indices,
                )
                is_held_out, n, z, zz = (
                    cells[name] for name in ("is_held_out", "n", "z", "zz")
                )
                terms = {
                    "n": n,
                    "zz": zz,
                    "errors": np.maximum(
                        predictions * (n * predictions - 2 * z) + zz, 0
                    ),
                }
                totals = {
                    name: np.bincount(is_held_out, term * (game_indices >= 0), 2)
                    for name, term in terms.items()
                }
                yield pa.record_batch({"is_held_out": [False, True], **totals})

        partial_sums = self._by_user.mapInArrow(
            sum_squared_errors,
            "is_held_out boolean, n double, zz double, errors double",
        )
        return (
            partial_sums.where("n > 0")
            .groupBy("is_held_out")
            .agg(
                F.expr("bigint(sum(n)) AS n_scored"),
                F.expr("sqrt(sum(errors) / sum(n)) AS rmse"),
                F.expr("sqrt(sum(zz) / sum(n)) AS zero_rmse"),
            )
        )


class AlsSweeps(ABC):
    """An ALS fit in progress. The current game vectors are its only state."""

    def __init__(self, matrix: RatingMatrix, settings: FitSettings):
        self._matrix = matrix
        self._settings = settings

    @abstractmethod
    def games(self) -> DataFrame:
        """Return the current game vectors as (app_id, features)."""

    @abstractmethod
    def users(self) -> DataFrame:
        """Solve the user vectors against the current game vectors, as the next sweep would."""

    @abstractmethod
    def sweep(
        self, random_users: bool = False, precision: DTypeLike = np.float64
    ) -> float:
        """Solve or randomly initialize the user vectors, then solve the game vectors. Return the training loss.

        `precision` is the dtype of the partial equations, which account for most of a sweep's shuffle traffic.
        """

    @abstractmethod
    def sweep_from(self, users: DataFrame, precision: DTypeLike = np.float64) -> float:
        """Like `sweep`, but use the given vectors (user_id, features), which must be staged and cover all users."""


def start_sweeps(
    matrix: RatingMatrix,
    games: DataFrame,
    settings: FitSettings,
    max_equation_bytes: int = MAX_EQUATION_BYTES,
) -> AlsSweeps:
    """Initialize a fit from `games`, which must contain a vector for every game in the matrix."""
    block = _broadcast_block(games, settings.rank, max_equation_bytes)
    return (
        _JoinSweeps(matrix, settings, stage(games))
        if block is None
        else _BroadcastSweeps(matrix, settings, block)
    )


def _broadcast_block(
    games: DataFrame, rank: int, max_equation_bytes: int
) -> GameBlock | None:
    return collect_game_block(
        games, rank, max_equation_bytes // (8 * least_squares.equation_width(rank))
    )


class _BroadcastSweeps(AlsSweeps):
    def __init__(self, matrix: RatingMatrix, settings: FitSettings, block: GameBlock):
        super().__init__(matrix, settings)
        self._spark = matrix.game_ids.sparkSession
        self._block = block

    def games(self) -> DataFrame:
        ids, vectors = self._block
        return self._spark.createDataFrame(
            pa.table({"app_id": ids, "features": to_list_array(vectors)})
        )

    def users(self) -> DataFrame:
        settings = self._settings
        broadcast_games = self._spark.sparkContext.broadcast(tuple(self._block))

        def solve_user_vectors(batches: Batches) -> Batches:
            ids, vectors = broadcast_games.value
            for chunk in _iter_chunks(batches, ids, settings):
                yield pa.record_batch(
                    {
                        "user_id": chunk.user_ids,
                        "features": to_list_array(chunk.solve_users(vectors)),
                    }
                )

        return self._matrix.map_users(solve_user_vectors, _USER_SCHEMA)

    def sweep(
        self, random_users: bool = False, precision: DTypeLike = np.float64
    ) -> float:
        settings = self._settings
        broadcast_games = self._spark.sparkContext.broadcast(tuple(self._block))

        def build_partial_equations(batches: Batches) -> Batches:
            return _build_game_equations(
                batches,
                GameBlock(*broadcast_games.value),
                settings,
                random_users,
                precision,
            )

        # Users with no positive rating have zero vectors, which contribute nothing to the game equations.
        partial_equations = self._matrix.map_users(
            build_partial_equations, EQUATION_SCHEMA, only_liking=True
        )
        loss = self._solve_games(partial_equations, precision)
        broadcast_games.destroy()
        return loss

    def sweep_from(self, users: DataFrame, precision: DTypeLike = np.float64) -> float:
        settings = self._settings
        game_ids = self._block.ids

        def build_partial_equations(batches: Batches) -> Batches:
            sums = EquationAccumulator(len(game_ids), settings.rank, precision)
            for rows in rebatch_by_entries(
                batches, "cells", _CELLS_PER_CHUNK // 2 * _CELL.itemsize
            ):
                chunk = _Chunk.of(rows, game_ids, settings)
                sums.add(
                    to_matrix(rows["features"], settings.rank),
                    chunk.cells_per_user,
                    chunk.game_nos,
                    chunk.cells,
                )
            return _iter_equation_batches(game_ids, sums)

        cells_with_vectors = self._matrix.by_user.join(users.hint("merge"), "user_id")
        return self._solve_games(
            cells_with_vectors.mapInArrow(build_partial_equations, EQUATION_SCHEMA),
            precision,
        )

    def _solve_games(self, partial_equations: DataFrame, precision: DTypeLike) -> float:
        settings = self._settings
        zero_gram = np.zeros((settings.rank, settings.rank))
        n_solver_tasks = min(self._matrix.n_tasks, len(self._block.ids) + 1)
        solutions = least_squares.solve_equations(
            partial_equations, zero_gram, precision, n_solver_tasks
        ).toArrow()
        self._block = GameBlock.from_arrow(
            solutions.rename_columns({"id": "app_id"}), settings.rank
        )
        return float(solutions["loss"].to_numpy().sum())


class _JoinSweeps(AlsSweeps):
    def __init__(self, matrix: RatingMatrix, settings: FitSettings, games: DataFrame):
        super().__init__(matrix, settings)
        self._games = games

    def games(self) -> DataFrame:
        return self._games

    def users(self) -> DataFrame:
        return least_squares.solve_by_join(
            self._matrix.cells(), "user_id", self._games, self._settings
        ).drop("loss")

    def sweep(
        self, random_users: bool = False, precision: DTypeLike = np.float64
    ) -> float:
        return self.sweep_from(
            stage(self._random_users() if random_users else self.users()), precision
        )

    def sweep_from(self, users: DataFrame, precision: DTypeLike = np.float64) -> float:
        solutions = stage(
            least_squares.solve_by_join(
                self._matrix.cells(), "app_id", users, self._settings, precision
            )
        )
        self._games = solutions.drop("loss")
        return solutions.agg(F.sum("loss")).first()[0] or 0.0

    def _random_users(self) -> DataFrame:
        settings = self._settings

        def init_user_vectors(batches: Batches) -> Batches:
            for batch in batches:
                vectors = _generate_unit_vectors(batch["user_id"].to_numpy(), settings)
                vectors[~batch["likes_any"].to_numpy(zero_copy_only=False)] = 0
                yield pa.record_batch(
                    {"user_id": batch["user_id"], "features": to_list_array(vectors)}
                )

        return self._matrix.by_user.select("user_id", "likes_any").mapInArrow(
            init_user_vectors, _USER_SCHEMA
        )


class _Chunk(NamedTuple):
    """A batch of users with all their cells, stored contiguously by user. `game_nos` index the broadcast games."""

    user_ids: np.ndarray
    cells_per_user: np.ndarray
    game_nos: np.ndarray
    cells: Cells

    @classmethod
    def of(
        cls, users: pa.Table, game_ids: np.ndarray, settings: FitSettings
    ) -> "_Chunk":
        cells, lengths = unpack_records(users["cells"], _CELL)
        # NumPy uses radix sort for small integer types, so downcast the indices to the smallest dtype that fits.
        game_indices = _get_game_indices(cells, game_ids).astype(
            np.min_scalar_type(len(game_ids))
        )
        sums = pa.table({name: cells[name] for name in CELL_SUM_COLUMNS})
        return cls(
            users["user_id"].to_numpy(),
            lengths,
            game_indices,
            Cells.from_arrow(sums, settings),
        )

    def solve_users(self, games: np.ndarray) -> np.ndarray:
        return least_squares.solve_runs(
            games, self.game_nos, self.cells, self.cells_per_user
        )


def _chunk_batches(batches: Batches) -> Iterator[pa.Table]:
    return rebatch_by_entries(batches, "cells", _CELLS_PER_CHUNK * _CELL.itemsize)


def _iter_chunks(
    batches: Batches, game_ids: np.ndarray, settings: FitSettings
) -> Iterator[_Chunk]:
    return (_Chunk.of(users, game_ids, settings) for users in _chunk_batches(batches))


def _build_game_equations(
    batches: Batches,
    games: GameBlock,
    settings: FitSettings,
    random_users: bool,
    precision: DTypeLike,
) -> Batches:
    """Yield each game's partial equation for these users, including their Gram matrix terms to save a pass."""

    def compute_user_vectors(chunk: _Chunk) -> np.ndarray:
        return (
            _generate_unit_vectors(chunk.user_ids, settings)
            if random_users
            else chunk.solve_users(games.vectors)
        )

    sums = EquationAccumulator(len(games.ids), settings.rank, precision)
    for chunk in _iter_chunks(batches, games.ids, settings):
        sums.add(
            compute_user_vectors(chunk),
            chunk.cells_per_user,
            chunk.game_nos,
            chunk.cells,
        )
    yield from _iter_equation_batches(games.ids, sums)


def _iter_equation_batches(game_ids: np.ndarray, sums: EquationAccumulator) -> Batches:
    for start in range(0, len(game_ids), _EQUATIONS_PER_BATCH):
        batch_slice = slice(start, start + _EQUATIONS_PER_BATCH)
        yield least_squares.to_equation_batch(
            game_ids[batch_slice], sums.packed(batch_slice)
        )


def _bundle_by_likes_any(chunks: Iterator[Groups]) -> Batches:
    for users in chunks:
        likes_any = users.count_nonzero("n_liked") > 0
        for flag in np.unique(likes_any):
            bundles = users.where(likes_any == flag).bundles()
            yield bundles.append_column(
                "likes_any", pa.array(np.full(bundles.num_rows, flag))
            )


def _merge_users_without_likes(batches: Batches) -> Batches:
    """Aggregate the rated cells of users without likes under one placeholder user, as their predictions are all zero."""
    placeholder = None
    merged_cells = np.empty(0, _RATED_CELL)
    for users in rebatch_by_entries(
        batches, "rated", _CELLS_PER_CHUNK * _RATED_CELL.itemsize
    ):
        yield from users.filter(users["likes_any"]).to_batches()
        without_likes = users.filter(pc.invert(users["likes_any"]))
        if without_likes.num_rows:
            cells = np.concatenate(
                [merged_cells, unpack_records(without_likes["rated"], _RATED_CELL)[0]]
            )
            placeholder = without_likes.take([0])
            merged_cells = Groups.summed(
                np.zeros(len(cells), np.int8), cells, _RATED_CELL_KEYS
            ).records
    if placeholder is not None:
        packed_ratings = pack_records(merged_cells, np.array([len(merged_cells)]))
        yield from placeholder.set_column(
            placeholder.column_names.index("rated"), "rated", packed_ratings
        ).to_batches()


def _get_distinct_games(batches: Batches) -> Batches:
    for bundles in rebatch_by_entries(
        batches, "records", _CELLS_PER_CHUNK * _CELL.itemsize
    ):
        cells, _ = unpack_records(bundles["records"], _CELL)
        yield pa.record_batch({"app_id": pa.array(cells["app_id"]).unique()})


def _get_game_indices(cells: np.ndarray, game_ids: np.ndarray) -> np.ndarray:
    """Return the index of each cell's game in `game_ids`, or -1 if it is missing."""
    return (
        pc.index_in(np.ascontiguousarray(cells["app_id"]), pa.array(game_ids))
        .fill_null(-1)
        .to_numpy()
    )


def _compute_dot_products(
    users: np.ndarray,
    user_indices: np.ndarray,
    games: np.ndarray,
    game_indices: np.ndarray,
) -> np.ndarray:
    products = np.empty(len(user_indices))
    for start in range(0, len(products), _PREDICTIONS_PER_STEP):
        batch_slice = slice(start, start + _PREDICTIONS_PER_STEP)
        products[batch_slice] = np.einsum(
            "ij,ij->i",
            users.take(user_indices[batch_slice], axis=0),
            games.take(game_indices[batch_slice], axis=0),
        )
    return products


def _generate_unit_vectors(ids: np.ndarray, settings: FitSettings) -> np.ndarray:
    """Generate pseudorandom unit vectors from only the seed and ID, so fits are reproducible on any cluster."""
    salts = np.random.default_rng(settings.seed).integers(
        2**64, size=settings.rank, dtype=np.uint64
    )
    bits = ids.astype(np.uint64)[:, None] + salts
    # The mixing function of the SplitMix64 generator (Steele, Lea and Flood, 2014).
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    vectors = bits.view(np.int64).astype(np.float64)
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors
