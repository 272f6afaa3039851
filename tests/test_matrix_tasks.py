"""Tests for the number of tasks used to read the rating matrix during a hyperparameter search."""

from playshelf.operators import sweeps


def test_task_count_scales_with_matrix_size_for_concurrent_fits(spark, monkeypatch):
    monkeypatch.setattr(sweeps, "stage", lambda df: df.repartition(6))
    monkeypatch.setattr(sweeps, "_USERS_PER_TASK", 100)

    def get_task_count(n_users: int) -> int:
        df = spark.range(n_users).selectExpr(
            "id AS user_id", "id % 5 AS app_id", "1D AS z"
        )
        return sweeps.RatingMatrix(df, concurrent_fits=6).n_tasks

    assert [get_task_count(n_users) for n_users in (100, 400, 2000)] == [2, 4, 6]
