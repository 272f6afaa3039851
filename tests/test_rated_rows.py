"""Users with no positive ratings are evaluated in aggregate, and all their rows still count toward the metrics."""

import pytest
from pyspark.sql import functions as F

from playshelf.operators import sweeps
from playshelf.operators.factorization import SweepSolver
from playshelf.operators.least_squares import FitSettings
from playshelf.operators.metrics import evaluate_fit


@pytest.mark.parametrize("n_liking", [0, 20])
def test_users_without_positive_ratings_are_not_rescanned_per_fit(
    spark, monkeypatch, n_liking
):
    z_expr = f"if(id % 1001 < {n_liking}, sin(id), -abs(sin(id))) AS z"
    # Game 99 occurs only among the held-out rows, so it must not be scored.
    app_id_expr = "if(id % 28 = 0, 99, id % 6) AS app_id"
    scaled_df = spark.range(9000).selectExpr(
        "id % 1001 AS user_id", app_id_expr, z_expr, "id % 4 = 0 AS is_val"
    )
    solver = SweepSolver(scaled_df.where("NOT is_val"))
    settings = FitSettings(rank=3, iterations=1)
    staged_dfs = []
    model = solver.fit(settings)
    monkeypatch.setattr(sweeps, "stage", lambda df: staged_dfs.append(df) or df)
    metrics = solver.rater(scaled_df, F.col("is_val"))(model, settings)
    assert tuple(metrics) == pytest.approx(
        tuple(evaluate_fit(model, scaled_df, F.col("is_val")))
    )
    assert staged_dfs[0].count() < 50
