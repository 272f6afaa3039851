"""The half-steps of implicit-feedback alternating least squares (Hu, Koren and Volinsky, 2008).

A row with z-score z has preference 1 if z > 0, else 0, and confidence 1 + alpha * |z|. With
the game factors y fixed, a user's factor vector x solves

    (G + sum(alpha * |z| * y y') + reg * n * I) x = sum((1 + alpha * z) * y where z > 0)

where the sums run over the user's rows, G is the Gram matrix (the sum of y y' over all games), and n
counts the user's rows with z > 0. Games are solved likewise. This is the objective of MLlib's ALS.

Both sides of the equation are sums over rows, so each task pre-aggregates its own rows and shuffles
one small partial equation per game. This avoids skew from sending all players of a popular game to one task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf import defaults
from playshelf.functions.arrow import Batches, split_batches, to_list_array, to_matrix
from playshelf.operators.interactions import USER_GAME_KEY

CELL_SUM_COLUMNS = ["abs_z", "liked_z", "n_liked"]
EQUATION_SCHEMA = "id bigint, equation binary"

# Batch sizes that keep NumPy's temporary arrays in the CPU cache.
_CELLS_IN_CACHE = 4096
_EQUATIONS_IN_CACHE = 128
# Up to this many unknowns, the overhead of one LAPACK call per system outweighs the arithmetic.
_SMALL_SYSTEM_SIZE = 16
# Minimum width at which BLAS is fastest at row-by-row products of small matrices.
_FAST_WIDTH = 32


@dataclass(frozen=True)
class FitSettings:
    """ALS hyperparameters and settings for training from scratch.

    `n_blocks` applies only to MLlib, which seeds each user and game block separately. Use about
    one block per five million rows; the same block count gives the same factors on any cluster.
    """

    rank: int = defaults.RANK
    reg_param: float = defaults.REG_PARAM
    alpha: float = defaults.ALPHA
    iterations: int = defaults.ITERATIONS
    seed: int = defaults.SEED
    n_blocks: int = defaults.MLLIB_BLOCKS

    def __post_init__(self):
        if (
            self.rank < 1
            or self.iterations < 1
            or self.reg_param <= 0
            or self.alpha < 0
        ):
            raise ValueError(
                f"rank, iterations and reg_param must be positive and alpha not negative: {self}"
            )


class Cells(NamedTuple):
    """Coefficients of each user-game matrix cell in the left-hand side, right-hand side and regularization term."""

    weight: np.ndarray
    target: np.ndarray
    penalty: np.ndarray

    @classmethod
    def from_arrow(
        cls, cell_sums: pa.Table | pa.RecordBatch, settings: FitSettings
    ) -> "Cells":
        abs_z, liked_z, n_liked = (
            cell_sums[name].to_numpy() for name in CELL_SUM_COLUMNS
        )
        return cls(
            settings.alpha * abs_z,
            n_liked + settings.alpha * liked_z,
            settings.reg_param * n_liked,
        )

    def at(self, indices: np.ndarray) -> "Cells":
        return Cells(*(values[indices] for values in self))


def aggregate_matrix_cells(scaled_df: DataFrame) -> DataFrame:
    """Aggregate to one row per user-game pair, summing so that duplicate rows all contribute."""
    return scaled_df.groupBy(*USER_GAME_KEY).agg(
        F.expr("sum(abs(z)) AS abs_z"),
        F.expr("sum(greatest(z, 0)) AS liked_z"),
        F.expr("count_if(z > 0) AS n_liked"),
    )


def solve_by_join(
    cells_df: DataFrame,
    key: str,
    fixed_df: DataFrame,
    settings: FitSettings,
    precision: DTypeLike = np.float64,
) -> DataFrame:
    """Solve for the factors of the `key` side by joining the other side's fixed factors, which may be of any size.

    Returns (key, features, loss). Cells with no matching factor in `fixed_df` are dropped.
    """
    [join_key] = set(USER_GAME_KEY) - {key}
    joined_df = cells_df.join(fixed_df, join_key)
    if key == "user_id":
        # A user has few cells, at most one per game, so they are cheaper to shuffle than partial equations.
        joined_df = joined_df.repartition(key)

    def build_partials(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in split_batches(batches, 10_000):
            ids, lengths = np.unique(batch[key].to_numpy(), return_counts=True)
            factors = to_matrix(batch["features"], settings.rank)
            yield ids, build_normal_equations(
                factors,
                np.arange(len(factors)),
                Cells.from_arrow(batch, settings),
                lengths,
            )

    def aggregate_partition(batches: Batches) -> Batches:
        return (
            to_equation_batch(ids, sums.astype(precision))
            for ids, sums in _sum_by_sorted_id(build_partials(batches))
        )

    partials_df = (
        joined_df.select(key, "features", *CELL_SUM_COLUMNS)
        .sortWithinPartitions(key)
        .mapInArrow(aggregate_partition, EQUATION_SCHEMA)
    )
    return solve_equations(
        partials_df, gram_matrix(fixed_df, settings.rank), precision
    ).withColumnRenamed("id", key)


def gram_matrix(factors_df: DataFrame, rank: int) -> np.ndarray:
    """Sum the outer products of all `features`. Only rank * rank values are collected to the driver."""

    def compute_partial_gram(batches: Batches) -> Batches:
        matrices = (to_matrix(batch["features"], rank) for batch in batches)
        total = sum((matrix.T @ matrix for matrix in matrices), np.zeros((rank, rank)))
        yield pa.record_batch({"entry": np.arange(rank * rank), "value": total.ravel()})

    partials_df = factors_df.select("features").mapInArrow(
        compute_partial_gram, "entry bigint, value double"
    )
    entries = partials_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(rank * rank)
    gram[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    return gram.reshape(rank, rank)


def solve_equations(
    partials_df: DataFrame,
    gram: np.ndarray,
    precision: DTypeLike,
    n_partitions: int | None = None,
) -> DataFrame:
    """Sum the partial equations by id, add `gram` to the left-hand side, and solve.

    Returns (id, features, loss). The losses sum to the model's training loss after this half-step.
    """
    rank = len(gram)
    triu_idx = np.triu_indices(rank)
    unpack_idx = np.zeros((rank, rank), np.intp)
    unpack_idx[triu_idx] = unpack_idx.T[triu_idx] = np.arange(len(triu_idx[0]))

    def decode(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = np.frombuffer(b"".join(batch["equation"].to_pylist()), precision)
        return batch["id"].to_numpy(), values.reshape(batch.num_rows, -1)

    def solve_partition(batches: Batches) -> Batches:
        for ids, sums in _sum_by_sorted_id(
            map(decode, split_batches(batches, _EQUATIONS_IN_CACHE))
        ):
            rhs = sums[:, -rank - 1 : -1]
            loss_terms = sums[:, -1]
            is_nonzero = rhs.any(axis=1)
            factors = np.zeros_like(rhs)
            factors[is_nonzero] = np.linalg.solve(
                sums[is_nonzero].take(unpack_idx, axis=1) + gram,
                rhs[is_nonzero, :, None],
            )[:, :, 0]
            loss = loss_terms - np.einsum("ij,ij->i", rhs, factors)
            yield pa.record_batch(
                {"id": ids, "features": to_list_array(factors), "loss": loss}
            )

    partitioned_df = (
        partials_df.repartition(n_partitions, "id")
        if n_partitions
        else partials_df.repartition("id")
    )
    return partitioned_df.sortWithinPartitions("id").mapInArrow(
        solve_partition, "id bigint, features array<double>, loss double"
    )


def equation_width(rank: int) -> int:
    """Return the length of a packed equation: its matrix's upper triangle, its right-hand side, and a loss term."""
    return rank * (rank + 1) // 2 + rank + 1


def build_normal_equations(
    factors: np.ndarray, factor_idx: np.ndarray, cells: Cells, lengths: np.ndarray
) -> np.ndarray:
    """Build a packed equation, excluding G, for each contiguous run of cells. Cell i uses `factors[factor_idx[i]]`."""
    rank = factors.shape[1]
    rows, columns = np.triu_indices(rank)
    triu_idx = rows * rank + columns
    packed = np.zeros((len(lengths), equation_width(rank)), factors.dtype)
    sqrt_weights = np.sqrt(cells.weight).astype(factors.dtype)
    targets = cells.target.astype(factors.dtype)
    for run_idx, cell_idx in group_runs_by_length(lengths, lengths > 0):
        cell_factors = factors.take(factor_idx[cell_idx], axis=0)
        packed[run_idx, len(rows) : -1] = (
            targets[cell_idx][:, None, :] @ cell_factors
        )[:, 0]
        cell_factors *= sqrt_weights[cell_idx, None]
        packed[run_idx, : len(rows)] = (
            (cell_factors.mT @ cell_factors)
            .reshape(len(run_idx), -1)
            .take(triu_idx, axis=1)
        )
    cell_to_run = np.repeat(np.arange(len(lengths)), lengths)
    loss_terms = (
        cells.target
        + cells.penalty * np.einsum("ij,ij->i", factors, factors)[factor_idx]
    )
    packed[:, np.flatnonzero(rows == columns)] += np.bincount(
        cell_to_run, cells.penalty, len(lengths)
    )[:, None]
    packed[:, -1] = np.bincount(cell_to_run, loss_terms, len(lengths))
    return packed


class EquationAccumulator:
    """Accumulates normal equations in place for a fixed set of ids, from batches of the other side's factors."""

    def __init__(self, n_ids: int, rank: int, precision: DTypeLike):
        self._left = np.zeros((n_ids, rank, rank), precision)
        self._right = np.zeros((n_ids, rank), precision)
        self._penalties = np.zeros(n_ids)
        self._loss_terms = np.zeros(n_ids)
        self._gram = np.zeros((rank, rank))

    def add(
        self,
        factors: np.ndarray,
        lengths: np.ndarray,
        equation_idx: np.ndarray,
        cells: Cells,
    ) -> None:
        """Accumulate one run of cells per factor vector and update G. Cell i goes to equation `equation_idx[i]`."""
        n_ids = len(self._left)
        precision = self._left.dtype
        factors = factors.astype(precision, copy=False)
        self._gram += factors.T @ factors
        squared_norms = np.einsum("ij,ij->i", factors, factors).repeat(lengths)
        self._penalties += np.bincount(equation_idx, cells.penalty, n_ids)
        self._loss_terms += np.bincount(
            equation_idx, cells.target + cells.penalty * squared_norms, n_ids
        )

        sort_order = np.argsort(equation_idx, kind="stable")
        cells_per_id = np.bincount(equation_idx, minlength=n_ids)
        factor_idx = np.arange(len(factors)).repeat(lengths)
        columns = [
            values.take(sort_order)
            for values in (
                factor_idx,
                *(coeffs.astype(precision) for coeffs in cells[:2]),
            )
        ]
        for run_idx, (padded_idx, weight, target) in _batch_padded_runs(
            cells_per_id, cells_per_id > 0, columns
        ):
            for start in range(0, padded_idx.shape[1], _CELLS_IN_CACHE):
                chunk = slice(start, start + _CELLS_IN_CACHE)
                cell_factors = factors.take(padded_idx[:, chunk], axis=0)
                self._right[run_idx] += (target[:, None, chunk] @ cell_factors)[:, 0]
                self._left[run_idx] += (
                    np.einsum("icr,ic->icr", cell_factors, weight[:, chunk]).mT
                    @ cell_factors
                )

    def packed(self, equation_idx: slice) -> np.ndarray:
        """Return a slice of the equations in the packed layout described in `equation_width`."""
        rows, columns = np.triu_indices(len(self._gram))
        upper = self._left[equation_idx][:, rows, columns] + self._gram[rows, columns]
        upper[:, rows == columns] += self._penalties[equation_idx, None]
        return np.hstack(
            [upper, self._right[equation_idx], self._loss_terms[equation_idx, None]],
            dtype=self._left.dtype,
        )


def solve_runs(
    factors: np.ndarray, factor_idx: np.ndarray, cells: Cells, lengths: np.ndarray
) -> np.ndarray:
    """Solve the normal equations of each run of cells. `factors` must hold all factors of the other side.

    G + reg * n * I is diagonal in the eigenbasis of G. For users with fewer games than the rank,
    which is nearly all of them, the Woodbury identity reduces the system to one unknown per game.
    """
    rank = factors.shape[1]
    eigenvalues, basis = np.linalg.eigh(factors.T @ factors)
    if 3 * _FAST_WIDTH // 4 <= rank < _FAST_WIDTH:
        padding = (0, _FAST_WIDTH - rank)
        eigenvalues = np.pad(eigenvalues, padding)
        basis = np.pad(basis, ((0, 0), padding))
    rotated, width = factors @ basis, len(eigenvalues)
    penalties = np.add.reduceat(cells.penalty, np.cumsum(lengths) - lengths)
    distinct_penalties, penalty_idx = np.unique(penalties, return_inverse=True)
    diagonals = eigenvalues + distinct_penalties[:, None]
    inverses = np.divide(
        1, diagonals, out=np.zeros_like(diagonals), where=diagonals != 0
    )
    solved_factors = np.zeros((len(lengths), rank))
    for run_idx, (padded_idx, weight, target) in _batch_padded_runs(
        lengths, penalties > 0, [factor_idx, cells.weight, cells.target]
    ):
        cell_factors = rotated.take(padded_idx, axis=0)
        length = padded_idx.shape[1]
        if length < rank:
            scaled = np.einsum(
                "icr,ir->icr", cell_factors, inverses.take(penalty_idx[run_idx], axis=0)
            )
            reduced_lhs = cell_factors @ (
                scaled.mT if width >= _FAST_WIDTH else np.ascontiguousarray(scaled.mT)
            )
            reduced_lhs *= weight[:, :, None]
            reduced_lhs.reshape(len(run_idx), -1)[:, :: length + 1] += 1
            solution = (_solve_batched(reduced_lhs, target)[:, None, :] @ scaled)[:, 0]
        else:
            lhs = np.einsum("icr,ic->icr", cell_factors, weight).mT @ cell_factors
            lhs.reshape(len(run_idx), -1)[:, :: width + 1] += diagonals[
                penalty_idx[run_idx]
            ]
            solution = _solve_batched(lhs, (target[:, None, :] @ cell_factors)[:, 0])
        solved_factors[run_idx] = solution @ basis.T
    return solved_factors


def _batch_padded_runs(
    lengths: np.ndarray, mask: np.ndarray, columns: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Batch the runs selected by `mask` by similar length.

    Yields (run indices, one matrix per column with a row per run). Runs are zero-padded to the next
    length with three significant bits, which produces a few large buckets.
    """
    bucket_steps = 2 ** np.maximum(np.frexp(lengths)[1] - 3, 0)
    widths = -(-lengths // bucket_steps) * bucket_steps
    selected = np.flatnonzero(mask)
    selected = selected[
        np.argsort(
            widths[selected].astype(np.min_scalar_type(widths.max(initial=0))),
            kind="stable",
        )
    ]
    run_starts = (np.cumsum(lengths) - lengths)[selected]
    lengths = lengths[selected]
    widths = widths[selected]
    start = 0
    while start < len(selected):
        width = int(widths[start])
        end = min(
            int(widths.searchsorted(width, "right")),
            start + max(1, _CELLS_IN_CACHE // width),
        )
        offsets = np.arange(width)
        cell_idx, in_bounds = (
            run_starts[start:end, None] + offsets,
            offsets < lengths[start:end, None],
        )
        yield selected[start:end], [
            values.take(cell_idx, mode="clip") * in_bounds for values in columns
        ]
        start = end


def _solve_batched(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a batch of linear systems that are positive definite up to row scaling, and so need no pivoting."""
    n_systems, size = rhs.shape
    if size > _SMALL_SYSTEM_SIZE or n_systems < 8 * size:
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
    augmented = np.empty((size, size + 1, n_systems))
    augmented[:, :size], augmented[:, size] = lhs.transpose(1, 2, 0), rhs.T
    for pivot in range(size):
        trailing = slice(pivot + 1, None)
        augmented[pivot, trailing] /= augmented[pivot, pivot]
        augmented[trailing, trailing] -= (
            augmented[trailing, pivot, None] * augmented[pivot, trailing]
        )
    for pivot in range(size - 1, 0, -1):
        augmented[:pivot, size] -= augmented[:pivot, pivot] * augmented[pivot, size]
    return np.ascontiguousarray(augmented[:, size].T)


def group_runs_by_length(
    lengths: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch the runs selected by `mask` by length for vectorization. Yields (run indices, element index matrix)."""
    run_starts = np.cumsum(lengths) - lengths
    selected = np.flatnonzero(mask)
    selected = selected[np.argsort(lengths[selected], kind="stable")]
    for run_idx in np.split(selected, np.flatnonzero(np.diff(lengths[selected])) + 1):
        if len(run_idx):
            offsets = np.arange(lengths[run_idx[0]])
            batch_size = max(1, _CELLS_IN_CACHE // len(offsets))
            for start in range(0, len(run_idx), batch_size):
                batch = run_idx[start : start + batch_size]
                yield batch, run_starts[batch, None] + offsets


def to_equation_batch(ids: np.ndarray, packed: np.ndarray) -> pa.RecordBatch:
    """Serialize equations as binary values, which Spark shuffles without per-element overhead."""
    row_type = pa.binary(packed.shape[1] * packed.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(ids), [None, pa.py_buffer(packed.ravel())]
    )
    return pa.record_batch({"id": ids, "equation": rows.cast(pa.binary())})


def _sum_by_sorted_id(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum rows by id over a stream of chunks sorted by id, buffering one chunk at a time."""
    pending_ids = pending_sums = None
    for ids, rows in chunks:
        ids, lengths = np.unique(ids, return_counts=True)
        sums = np.empty((len(ids), rows.shape[1]))
        for run_idx, row_idx in group_runs_by_length(lengths, lengths > 0):
            sums[run_idx] = rows[row_idx].sum(axis=1, dtype=np.float64)
        if pending_ids is not None:
            if pending_ids[-1] == ids[0]:
                sums[0] += pending_sums[-1]
                pending_ids = pending_ids[:-1]
                pending_sums = pending_sums[:-1]
            yield pending_ids, pending_sums
        pending_ids, pending_sums = ids, sums
    if pending_ids is not None:
        yield pending_ids, pending_sums
