"""Test that ALS factors still match MLlib when an item block has too many users for one task."""

import pytest
from pyspark.ml.recommendation import ALS

from playshelf.defaults import USER_ID_OFFSET
from playshelf.operators import factorization, sweeps
from playshelf.operators.least_squares import FitSettings
from tests.brute_force import assert_same_vectors, to_vectors


@pytest.mark.parametrize("can_broadcast", [True, False], ids=["broadcast", "joined"])
def test_oversized_block_skips_mllib_iterations_and_yields_same_model(
    spark, monkeypatch, can_broadcast
):
    user_expr = f"{USER_ID_OFFSET} + id % 301 - 20 AS user_id"
    game_expr = "if(id % 3 = 0, 10, pmod(hash(id), 25)) AS app_id"
    ratings_df = spark.range(2000).selectExpr(
        user_expr, game_expr, "sin(id * id) - 0.5 AS z"
    )
    solver = factorization.MllibSolver(ratings_df)
    settings = FitSettings(
        rank=4, reg_param=0.2, alpha=3, iterations=3, seed=5, n_blocks=3
    )
    expected = solver.fit(settings)

    original_fit, max_iters = ALS.fit, []
    monkeypatch.setattr(
        ALS,
        "fit",
        lambda self, df: max_iters.append(self.getMaxIter()) or original_fit(self, df),
    )
    monkeypatch.setattr(factorization, "MAX_BLOCK_BYTES", 1000, raising=False)
    if not can_broadcast:
        monkeypatch.setattr(sweeps, "_broadcast_block", lambda *_: None)
    model = solver.fit(settings)
    assert max_iters == [0]
    assert_same_vectors(
        to_vectors(model.users, "user_id"),
        to_vectors(expected.users, "user_id"),
        tolerance=1e-5,
    )
    assert_same_vectors(
        to_vectors(model.games, "app_id"),
        to_vectors(expected.games, "app_id"),
        tolerance=1e-5,
    )
