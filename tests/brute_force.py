"""Row-by-row reference implementation of the factor model's equations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Vectors = dict[int, np.ndarray]
Rows = list[tuple[int, int, float]]


def to_vectors(table: DataFrame | pa.Table, key_col: str) -> Vectors:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    vectors = {
        row[key_col]: np.array(row["features"])
        for row in table.select([key_col, "features"]).to_pylist()
    }
    assert len(vectors) == table.num_rows
    return vectors


def split_factors(factors: DataFrame) -> tuple[Vectors, Vectors]:
    return to_vectors(factors.where("side = 'user'"), "id"), to_vectors(
        factors.where("side = 'game'"), "id"
    )


def to_rows(table: pa.Table) -> Rows:
    return [
        (row["user_id"], row["app_id"], row["z"])
        for row in table.select(["user_id", "app_id", "z"]).to_pylist()
    ]


def solve_users(
    rows: Rows, games: Vectors, reg_param: float = 0.1, alpha: float = 1
) -> Vectors:
    game_matrix = np.array(list(games.values()))
    gram = game_matrix.T @ game_matrix
    identity = np.eye(game_matrix.shape[1])
    lhs = {user: gram.copy() for user, _, _ in rows}
    rhs = {user: np.zeros(len(gram)) for user in lhs}
    for user, game, z in rows:
        lhs[user] += alpha * abs(z) * np.outer(games[game], games[game])
        if z > 0:
            lhs[user] += reg_param * identity
            rhs[user] += (1 + alpha * z) * games[game]
    return {
        user: np.linalg.solve(lhs[user], rhs[user]) if rhs[user].any() else rhs[user]
        for user in lhs
    }


def solve_games(
    rows: Rows, users: Vectors, reg_param: float = 0.1, alpha: float = 1
) -> Vectors:
    return solve_users(
        [(game, user, z) for user, game, z in rows], users, reg_param, alpha
    )


def loss(
    rows: Rows, users: Vectors, games: Vectors, reg_param: float = 0.1, alpha: float = 1
) -> float:
    total = (
        (np.array(list(users.values())) @ np.array(list(games.values())).T) ** 2
    ).sum()
    for user, game, z in rows:
        score = users[user] @ games[game]
        total += (1 + alpha * abs(z)) * ((z > 0) - score) ** 2 - score**2
        total += (
            (z > 0)
            * reg_param
            * (users[user] @ users[user] + games[game] @ games[game])
        )
    return total


def rmse(rows: Rows, users: Vectors, games: Vectors) -> float:
    errors = [
        users[user] @ games[game] - z
        for user, game, z in rows
        if user in users and game in games
    ]
    return np.sqrt(np.mean(np.square(errors)))


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-9
) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(expected.values()),
        rtol=0,
        atol=tolerance,
    )
