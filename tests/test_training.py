"""Tests for training, refitting and hyperparameter search against the `brute_force` reference implementation."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from playshelf.defaults import RANK, USER_ID_OFFSET
from playshelf.functions.arrow import create_local_df
from playshelf.operators import search
from playshelf.operators.factorization import MllibSolver, SweepSolver
from playshelf.operators.least_squares import FitSettings
from playshelf.operators.metrics import error_aggregates, evaluate_fit, mean_of_folds
from playshelf.operators.model_store import ModelStore
from playshelf.operators.scaling import GroupScaler
from playshelf.operators.sweeps import MAX_EQUATION_BYTES, RatingMatrix, start_sweeps
from playshelf.plans import inputs_sql, refit, serving, serving_sql, tuning
from playshelf.plans.inputs import Inputs
from playshelf.storage.tables import Table
from tests import awkward_data, brute_force
from tests.brute_force import (
    assert_same_vectors,
    to_rows,
    split_factors,
    solve_games,
    solve_users,
    to_vectors,
)
from tests.comparing import assert_same_rows, run_sql


def _rows(data_dir: str, statement: str, condition: str = "true") -> brute_force.Rows:
    return to_rows(run_sql(data_dir, f"FROM ({statement}) WHERE {condition}"))


def _collect_model_vectors(model) -> tuple[brute_force.Vectors, brute_force.Vectors]:
    return to_vectors(model.users, "user_id"), to_vectors(model.games, "app_id")


def _run_warm_start_sweeps(spark, data_dir: str, n_sweeps: int) -> list[tuple]:
    rows = _rows(data_dir, inputs_sql.SCALED)
    _, deployed_games = _collect_model_vectors(Inputs(spark, data_dir).deployed_model())
    games = {game: deployed_games.get(game, np.zeros(RANK)) for _, game, _ in rows}
    history = []
    for _ in range(n_sweeps):
        users = solve_users(rows, games)
        games = solve_games(rows, users)
        history.append((users, games, brute_force.loss(rows, users, games)))
    return history


def _assert_counts(
    metrics, training_rows: brute_force.Rows, validation_rows: brute_force.Rows
) -> None:
    users, games, _ = map(set, zip(*training_rows, strict=True))
    labels = [z for user, game, z in validation_rows if user in users and game in games]
    assert (metrics.n_scored, metrics.zero_rmse) == (
        len(labels),
        pytest.approx(np.sqrt(np.mean(np.square(labels)))),
    )
    assert metrics.asDict().get("n_train", len(training_rows)) == len(training_rows)


@pytest.mark.parametrize(
    "max_bytes", [MAX_EQUATION_BYTES, 0], ids=["broadcast", "joined"]
)
def test_sweep_factors_and_loss_match_reference(spark, sample_dir, max_bytes):
    settings = FitSettings(rank=6, reg_param=0.3, alpha=4)
    rows = _rows(sample_dir, inputs_sql.SCALED)
    matrix = RatingMatrix(Inputs(spark, sample_dir).scaled())
    initial_df = matrix.game_ids.withColumn(
        "features", F.expr("transform(sequence(1, 6), i -> sin(i * app_id))")
    )
    sweeps = start_sweeps(matrix, initial_df, settings, max_bytes)

    users = solve_users(rows, to_vectors(initial_df, "app_id"), 0.3, 4)
    games = solve_games(rows, users, 0.3, 4)
    assert_same_vectors(to_vectors(sweeps.users(), "user_id"), users)
    assert sweeps.sweep() == pytest.approx(brute_force.loss(rows, users, games, 0.3, 4))
    assert_same_vectors(to_vectors(sweeps.games(), "app_id"), games)


def test_random_initialization_matches_for_broadcast_and_join_sweeps(
    spark, awkward_dir
):
    matrix = RatingMatrix(Inputs(spark, awkward_dir).scaled())
    zeros_df = matrix.game_ids.withColumn("features", F.array_repeat(F.lit(0.0), 4))
    strategies = [
        start_sweeps(matrix, zeros_df, FitSettings(rank=4), max_bytes)
        for max_bytes in (MAX_EQUATION_BYTES, 0)
    ]
    assert strategies[0].sweep(random_users=True) == pytest.approx(
        strategies[1].sweep(random_users=True)
    )
    assert_same_vectors(
        *(to_vectors(sweeps.games(), "app_id") for sweeps in strategies)
    )


@pytest.mark.parametrize("solver", [SweepSolver, MllibSolver])
def test_solver_learns_synthetic_preferences(spark, solver):
    """Users favor games with matching id parity; each user's held-out game should outscore opposite-parity games."""
    ratings = [
        (USER_ID_OFFSET + u, g, 5 if (u + g) % 2 else 100)
        for u in range(40)
        for g in range(20)
        if g != u % 20
    ]
    ratings = create_local_df(
        spark, ratings, "user_id bigint, app_id bigint, playtime_forever int"
    )
    users, games = _collect_model_vectors(
        solver(GroupScaler().fit(ratings).transform(ratings)).fit(FitSettings(rank=2))
    )
    for user_idx in range(40):
        scores = {
            game: users[USER_ID_OFFSET + user_idx] @ vector
            for game, vector in games.items()
        }
        assert (
            scores[user_idx % 20]
            > max(score for game, score in scores.items() if (user_idx + game) % 2)
            + 0.5
        )


def test_warm_start_runs_three_sweeps_from_deployed_game_factors(spark, awkward_dir):
    users, games = split_factors(refit.warm_start_refit(spark, awkward_dir))
    expected_users, expected_games, _ = _run_warm_start_sweeps(spark, awkward_dir, 3)[
        -1
    ]
    assert_same_vectors(users, expected_users)
    assert_same_vectors(games, expected_games)


def test_interrupted_refit_resumes_from_last_sweep(
    spark, awkward_dir, folder, stopped_at_commit
):
    with stopped_at_commit(3):
        refit.refit_until_converged(spark, awkward_dir, folder.path, tolerance=0.03)
    report = sorted(
        refit.refit_until_converged(
            spark, awkward_dir, folder.path, tolerance=0.03
        ).collect()
    )

    history = _run_warm_start_sweeps(spark, awkward_dir, len(report))
    losses = np.array([loss for _, _, loss in history])
    assert [row.loss for row in report] == pytest.approx(losses)
    assert [row.converged for row in report] == [
        False,
        *(-np.diff(losses) <= 0.03 * losses[:-1]),
    ]
    assert [row.sweep for row in report if row.converged] == [len(report)]
    for saved, expected in zip(
        _collect_model_vectors(ModelStore(folder / "model").load()),
        history[-1][:2],
        strict=True,
    ):
        assert_same_vectors(saved, expected)
    [checkpoint_name] = (folder / "sweeps").names()
    assert Table(folder / "sweeps" / checkpoint_name).current().version == len(report)


def test_fold_in_solves_new_users_and_games_against_full_deployed_model(
    spark, awkward_dir, folder
):
    rows = _rows(awkward_dir, inputs_sql.SCALED)
    users, games = _collect_model_vectors(Inputs(spark, awkward_dir).deployed_model())
    user_rows = [row for row in rows if row[0] not in users and row[1] in games]
    game_rows = [row for row in rows if row[0] in users and row[1] not in games]

    new_users_df = refit.new_user_fold_in(spark, awkward_dir, (folder / "users").path)
    new_games_df = refit.new_game_fold_in(spark, awkward_dir, (folder / "games").path)
    assert_same_vectors(
        to_vectors(new_users_df, "user_id"), solve_users(user_rows, games)
    )
    assert_same_vectors(
        to_vectors(new_games_df, "app_id"), solve_games(game_rows, users)
    )
    assert new_users_df.agg(F.sum("n_rows")).first() == (len(user_rows),)
    assert new_games_df.agg(F.sum("n_rows")).first() == (len(game_rows),)
    saved_users, saved_games = _collect_model_vectors(
        ModelStore(folder / "users" / "model").load()
    )
    assert_same_vectors(
        saved_users, users | to_vectors(new_users_df, "user_id"), tolerance=0
    )
    assert_same_vectors(saved_games, games, tolerance=0)


def test_solver_error_metrics_match_join_based_evaluation(
    spark, awkward_dir, monkeypatch
):
    scaled_df = Inputs(spark, awkward_dir).scaled_shards(n_folds=1)
    settings = FitSettings(rank=4, alpha=3, iterations=2)
    solver = SweepSolver(scaled_df.where("NOT is_val"))
    model = solver.fit(settings)
    evaluate = solver.rater(scaled_df, F.col("is_val"))
    expected = pytest.approx(tuple(evaluate_fit(model, scaled_df, F.col("is_val"))))
    assert tuple(evaluate(model, settings)) == expected
    monkeypatch.setattr("playshelf.operators.sweeps.MAX_EQUATION_BYTES", 0)
    assert tuple(evaluate(model, settings)) == expected


def test_k_fold_validation_trains_on_all_other_folds(spark, sample_dir):
    results = sorted(tuning.kfold_cross_validation(spark, sample_dir).collect())
    assert [row.fold for row in results] == [0, 1, 2]
    for row in results:
        scaled_sql = inputs_sql.scaled(inputs_sql.SHARDS, f"fold != {row.fold}")
        _assert_counts(
            row,
            *(
                _rows(sample_dir, scaled_sql, f"fold {op} {row.fold}")
                for op in ("!=", "=")
            ),
        )
        assert row.mean_rmse == pytest.approx(
            np.mean([result.rmse for result in results])
        )
        assert row.rmse <= 1.02 * row.zero_rmse and row.train_ratio < 0.97


def test_mean_of_folds_is_unweighted_and_propagates_nulls(spark):
    df = create_local_df(
        spark,
        [(0, 0.0, 1.0), (0, 0.0, -1.0), (1, 0.0, 3.0)],
        "fold int, prediction double, z double",
    )
    assert df.agg(*error_aggregates()).first().rmse == pytest.approx(
        RegressionEvaluator(labelCol="z").evaluate(df)
    )
    assert df.groupBy("fold").agg(*error_aggregates()).agg(
        mean_of_folds("rmse")
    ).first() == (2,)
    assert create_local_df(spark, zip([1.0, None]), "rmse double").agg(
        mean_of_folds("rmse")
    ).first() == (None,)


def test_select_best_settings_breaks_ties_by_lowest_parameter_value(spark):
    results_df = create_local_df(
        spark, [(30, 1.0), (8, 1.0), (4, None), (2, 1.5)], "als_rank int, rmse double"
    )
    assert search.best_settings(results_df, "rmse", ["als_rank"]).collect() == [
        (8, 1.0)
    ]
    null_rmse_df = results_df.where("rmse IS NULL")
    assert null_rmse_df.select(
        search.is_best(null_rmse_df, "rmse", ["als_rank"])
    ).collect() == [(False,)]


def test_cross_validation_reports_mllib_evaluator_metric(spark, awkward_dir, folder):
    folds = {0: Inputs(spark, awkward_dir).scaled_shards(n_folds=1)}
    grid = [FitSettings(rank=2, iterations=2)]
    evaluator = RegressionEvaluator(labelCol="z", metricName="mse")
    result = search.cross_validate_settings(
        folds, grid, folder, MllibSolver, evaluator
    ).first()
    assert result.metric == pytest.approx(result.rmse**2)


def test_cross_validation_reports_empty_fold(spark, folder, caplog):
    empty_df = create_local_df(
        spark, [], "user_id bigint, app_id bigint, z double, is_val boolean"
    )
    result = search.cross_validate_settings(
        {0: empty_df}, [FitSettings(rank=2, iterations=1)], folder
    ).first()
    assert (result.n_train, result.n_scored, result.rmse) == (0, 0, None)
    assert "Fold 0 has no validation row" in caplog.text


def test_pipeline_resumes_and_serves_saved_model(
    spark, awkward_dir, folder, tmp_path, stopped_at_commit
):
    out = folder / "chain"
    with stopped_at_commit(4):
        serving.train_and_serve(spark, awkward_dir, out.path, rank=4)
    feed_df = serving.train_and_serve(spark, awkward_dir, out.path, rank=4)
    assert [
        Table(out / stage).current().version for stage in ("export", "model", "feed")
    ] == [1, 1, 1]

    users, games = _collect_model_vectors(ModelStore(out / "model").load())
    trained_factors = {
        "user_factors": [
            (user - USER_ID_OFFSET, vector.tolist()) for user, vector in users.items()
        ],
        "game_factors": [(game, vector.tolist()) for game, vector in games.items()],
    }
    trained_data_dir = awkward_data.write_tables(
        tmp_path / "data", **awkward_data.tables() | trained_factors
    )
    expected = run_sql(trained_data_dir, serving_sql.PAGES)
    assert_same_rows(
        feed_df.drop("score").toArrow(),
        expected.select(["user_id", "shelf", "pos", "app_id", "name"]),
    )
    for row in feed_df.collect():
        assert row.score == (
            pytest.approx(users[row.user_id] @ games[row.app_id])
            if row.shelf == "personal"
            else None
        )
    saved_model_feed_df = serving.recommendation_feed(
        spark, awkward_dir, model_dir=(out / "model").path
    )
    assert_same_rows(saved_model_feed_df.toArrow(), expected)
