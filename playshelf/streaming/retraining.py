"""Continuous retraining that hot-swaps improved models into a running request stream.

The two streams share only a model store. The retraining stream publishes to it, and the serving stream
loads the current model at the start of every micro-batch, so each request is served by exactly one model.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playshelf.functions.arrow import create_local_df
from playshelf.operators.factorization import fold_in_users, refit
from playshelf.operators.least_squares import FitSettings
from playshelf.operators.metrics import evaluate_holdout_ranking, select_holdout_users
from playshelf.operators.model import FactorModel
from playshelf.operators.model_store import ModelStore
from playshelf.operators.readings import CurrentPlaytime
from playshelf.operators.splits import split_and_scale
from playshelf.plans.inputs import SHELF_TABLES, Inputs
from playshelf.storage.folders import Folder
from playshelf.storage.runs import resumable_folder
from playshelf.storage.scratch import stage
from playshelf.storage.tables import Table
from playshelf.streaming.pages import PageServer
from playshelf.streaming.runner import await_all, is_new_batch, start_stream

LIVE_TABLES = [*SHELF_TABLES, "chart_responses", "playtime", "playtime_updates"]

# Floating-point summation order can give identical models slightly different mean recall.
_MIN_GAIN = 1e-9
_TRIAL_SCHEMA = (
    "n_readings bigint, incumbent_version int, incumbent_recall double, extended_recall double, "
    "refitted_recall double, winner string"
)


class _TrialResult(NamedTuple):
    n_readings: int
    incumbent_version: int
    incumbent_recall: float
    extended_recall: float
    refitted_recall: float
    winner: str


class LiveRecommender:
    """Serves requests with the best model so far and runs a retraining trial every `retrain_after` updates.

    Two challengers are fitted on the training split of the current playtime: the incumbent with new
    users folded in, and a full refit of the incumbent. A challenger is promoted only if it has the best
    recall@10 on the holdout set. The holdout pairs are the same in every trial, so no challenger is
    evaluated on rows that an earlier one was trained on.
    """

    def __init__(
        self, inputs: Inputs, out: Folder, retrain_after: int, n_sweeps: int = 3
    ):
        self.models = ModelStore(out / "model")
        self.trials = Table(out / "trials")
        self._out = out
        self._retrain_after = retrain_after
        self._n_sweeps = n_sweeps
        self._playtime = CurrentPlaytime(out / "playtime")
        self._server = PageServer(inputs, out)
        if not self._playtime.table.exists():
            self._playtime.load_crawl(inputs.table("playtime"))
        if not self.models.exists():
            self.models.publish(inputs.deployed_model())

    def start_retraining(
        self, updates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        checkpoint = self._out / "retraining_checkpoint"
        return start_stream(
            updates.dropDuplicates(["update_id"]),
            checkpoint,
            self._take_readings,
            interval,
        )

    def start_serving(
        self, requests: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        checkpoint = self._out / "serving_checkpoint"
        return start_stream(
            requests.dropDuplicates(["request_id"]), checkpoint, self._answer, interval
        )

    def answers(self) -> DataFrame:
        """Return (request_id, user_id, model_version, personal, popular) rows. The deployed model is version 1."""
        return self._server.answers.read()

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        commit = self.models.current()
        self._server.answer(
            requests, batch_id, self.models.load(commit), model_version=commit.version
        )

    def _take_readings(self, updates: DataFrame, batch_id: int) -> None:
        playtime = self._playtime
        if is_new_batch(playtime.table, batch_id):
            n_readings = playtime.table.note("n_readings", 0) + updates.count()
            playtime.merge(updates, batch_id=batch_id, n_readings=n_readings)
        n_readings = playtime.table.note("n_readings")
        if n_readings - self.trials.note("n_readings", 0) < self._retrain_after:
            return
        # If the last run stopped right after a promotion, recover the trial result from the model's metadata.
        saved_trial = self.models.note("trial", {})
        trial = (
            _TrialResult(**saved_trial)
            if saved_trial.get("n_readings") == n_readings
            else self._challenge(n_readings)
        )
        self.trials.append(
            create_local_df(self._out.spark, [trial], _TRIAL_SCHEMA),
            n_readings=n_readings,
        )

    def _challenge(self, n_readings: int) -> _TrialResult:
        commit = self.models.current()
        incumbent = self.models.load(commit)
        scaled_df, scaler = split_and_scale(self._playtime.read())
        train_df = scaled_df.where("NOT is_test")
        settings = FitSettings(incumbent.rank)
        new_user_factors = stage(fold_in_users(train_df, incumbent, settings))
        candidates = {
            "incumbent": incumbent,
            "extended": incumbent.extended(users=new_user_factors),
            "refitted": refit(train_df, incumbent.games, self._n_sweeps, settings),
        }
        recalls = _compute_model_recalls(
            candidates, select_holdout_users(scaled_df), new_user_factors
        )
        winner = max(recalls, key=recalls.get)
        if recalls[winner] <= recalls["incumbent"] + _MIN_GAIN:
            return _TrialResult(
                n_readings, commit.version, *recalls.values(), "incumbent"
            )
        trial = _TrialResult(n_readings, commit.version, *recalls.values(), winner)
        self.models.publish(
            candidates[winner].cast(incumbent.vector_type),
            scaler,
            trial=trial._asdict(),
        )
        return trial


def _compute_model_recalls(
    candidates: dict[str, FactorModel], users: DataFrame, new_user_factors: DataFrame
) -> dict[str, float]:
    """Return each candidate model's mean recall over all `users`.

    The extended model differs from the incumbent only for users in `new_user_factors`, so the rest are not rescored.
    """
    n_users, incumbent_recall = _compute_recall(candidates["incumbent"], users)
    new_users = stage(users.join(new_user_factors, "user_id", "left_semi"))
    n_new_users, recall_with_factors = _compute_recall(
        replace(candidates["extended"], users=new_user_factors), new_users
    )
    _, recall_without_factors = _compute_recall(
        replace(candidates["incumbent"], users=new_user_factors.limit(0)), new_users
    )
    extended_recall = incumbent_recall + (
        recall_with_factors - recall_without_factors
    ) * n_new_users / max(n_users, 1)
    return {
        "incumbent": incumbent_recall,
        "extended": extended_recall,
        "refitted": _compute_recall(candidates["refitted"], users)[1],
    }


def _compute_recall(model: FactorModel, users: DataFrame) -> tuple[int, float]:
    return (
        evaluate_holdout_ranking(model, users)
        .select("n_users", F.zeroifnull("recall_at_k"))
        .first()
    )


def retrain_while_serving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    retrain_after: int = 100_000,
) -> DataFrame:
    """Retrain as playtime updates accumulate, and switch the running request stream to each improved model."""
    inputs = Inputs(spark, data_dir)
    fingerprint = inputs.fingerprint(LIVE_TABLES, retrain_after)
    with resumable_folder(
        spark, "retrain_while_serving", fingerprint, output_dir
    ) as out:
        recommender = LiveRecommender(inputs, out, retrain_after)
        retraining_query = recommender.start_retraining(
            inputs.stream("playtime_updates"), interval
        )
        serving_query = recommender.start_serving(
            inputs.stream("page_requests"), interval
        )
        await_all(retraining_query, serving_query)
    return recommender.answers()
