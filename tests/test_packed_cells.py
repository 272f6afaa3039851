"""Tests for the packed rating matrix and the batched least-squares routines that read it."""

import numpy as np
import pytest

from playshelf.operators.least_squares import (
    Cells,
    EquationAccumulator,
    build_normal_equations,
    aggregate_matrix_cells,
    solve_runs,
)
from playshelf.operators.sweeps import RatingMatrix
from tests.comparing import assert_same_rows


def test_packs_user_cells_into_one_binary_value_across_batches(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 25000, 7, id % 50 - 9) AS user_id", "id AS app_id", "sin(id) AS z"
    )
    matrix = RatingMatrix(df.union(df))
    assert dict(matrix.by_user.dtypes)["cells"] == "binary"
    likes_df = (
        df.selectExpr("user_id", "z > 0 AS liked")
        .groupBy("user_id")
        .agg({"liked": "max"})
    )
    assert sorted(matrix.by_user.select("user_id", "likes_any").collect()) == sorted(
        likes_df.collect()
    )
    assert_same_rows(
        matrix.cells().toArrow(), aggregate_matrix_cells(df.union(df)).toArrow()
    )


def _make_cell_runs(n_games: int) -> tuple[np.ndarray, np.ndarray, Cells]:
    rng = np.random.default_rng(3)
    lengths = np.append(rng.integers(1, 18, 3000), [*range(18, 70), 5000])
    z = rng.normal(size=lengths.sum())
    game_indices = np.minimum(rng.integers(0, 2 * n_games, len(z)), n_games - 1)
    return (
        lengths,
        game_indices,
        Cells(40 * abs(z), (z > 0) * (1 + 40 * z), 0.01 * (z > 0)),
    )


@pytest.mark.parametrize("rank", [1, 10, 30, 50])
def test_solve_runs_matches_direct_solve_for_any_run_length(rank):
    game_factors = np.random.default_rng(4).normal(size=(80, rank))
    lengths, game_indices, cells = _make_cell_runs(len(game_factors))
    solutions = solve_runs(game_factors, game_indices, cells, lengths)
    for solution, run in zip(
        solutions,
        np.split(np.arange(len(game_indices)), lengths.cumsum()[:-1]),
        strict=True,
    ):
        run_factors, (weight, target, penalty) = game_factors[
            game_indices[run]
        ], cells.at(run)
        lhs = (
            game_factors.T @ game_factors
            + run_factors.T * weight @ run_factors
            + penalty.sum() * np.eye(rank)
        )
        assert np.allclose(
            solution, np.linalg.solve(lhs, target @ run_factors), rtol=0, atol=1e-10
        )


def test_accumulated_normal_equations_match_batch_computation():
    lengths, game_indices, cells = _make_cell_runs(80)
    user_factors = np.random.default_rng(5).normal(size=(len(lengths), 4))
    accumulator = EquationAccumulator(81, 4, np.float64)
    for _ in range(2):
        accumulator.add(user_factors, lengths, game_indices, cells)
    order = np.argsort(game_indices)
    user_indices = np.arange(len(user_factors)).repeat(lengths)
    expected = build_normal_equations(
        user_factors,
        user_indices[order],
        cells.at(order),
        np.bincount(game_indices, minlength=81),
    )
    expected[:, :10] += (user_factors.T @ user_factors)[np.triu_indices(4)]
    np.testing.assert_allclose(accumulator.packed(slice(None)), 2 * expected, rtol=1e-9)
