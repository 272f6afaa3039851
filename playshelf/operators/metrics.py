"""Evaluation metrics for predictions and rankings."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from playshelf.defaults import SHELF_SIZE
from playshelf.functions.arrow import Batches, create_local_df, to_ragged_list_array
from playshelf.functions.records import Groups, sum_and_map_groups
from playshelf.operators.model import FactorModel
from playshelf.operators.scoring import rank_top_games
from playshelf.storage.scratch import stage

_GAME_FLAGS_DTYPE = np.dtype(
    [("app_id", "<i8"), ("relevant", "?"), ("seen", "?"), ("liked", "?")]
)


class FitQuality(NamedTuple):
    """Error metrics of a fitted model. `train_ratio` is the training RMSE relative to that of predicting zero."""

    n_train: int
    n_scored: int
    zero_rmse: float | None
    rmse: float | None
    train_ratio: float | None

    @classmethod
    def of(cls, errors_df: DataFrame) -> "FitQuality":
        """Build from `error_aggregates` grouped by `is_held_out`."""
        errors_by_split = {
            row.is_held_out: (row.n_scored, row.zero_rmse, row.rmse)
            for row in errors_df.collect()
        }
        n_train, train_zero_rmse, train_rmse = errors_by_split.get(
            False, (0, None, None)
        )
        train_ratio = train_rmse / train_zero_rmse if train_zero_rmse else None
        return cls(n_train, *errors_by_split.get(True, (0, None, None)), train_ratio)


FIT_QUALITY_SCHEMA = (
    "n_train bigint, n_scored bigint, zero_rmse double, rmse double, train_ratio double"
)


def error_aggregates() -> list[Column]:
    """Return the aggregates `n_scored`, `rmse` and `zero_rmse` for rows with `z` and `prediction`.

    Z-scores have a standard deviation of 1, so `rmse` is only meaningful compared with `zero_rmse`,
    the baseline of always predicting zero.
    """
    return [
        F.expr("count(prediction) AS n_scored"),
        F.expr("sqrt(avg((prediction - z) * (prediction - z))) AS rmse"),
        F.expr("sqrt(avg(z * z)) AS zero_rmse"),
    ]


def mean_of_folds(metric: str, window: WindowSpec | None = None) -> Column:
    """Return a metric's unweighted mean across folds. A null fold makes the result null instead of being skipped."""
    is_complete = F.bool_and(F.col(metric).isNotNull())
    mean = F.avg(metric)
    return (
        F.when(is_complete.over(window), mean.over(window))
        if window is not None
        else F.when(is_complete, mean)
    )


def evaluate_fit(
    model: FactorModel, scaled_df: DataFrame, is_held_out: Column
) -> FitQuality:
    """Evaluate a model on its training and holdout rows in a single pass."""
    labeled_df = scaled_df.select(
        "user_id", "app_id", "z", is_held_out.alias("is_held_out")
    )
    return FitQuality.of(
        _disable_user_broadcast(model)
        .predict(labeled_df)
        .groupBy("is_held_out")
        .agg(*error_aggregates())
    )


def evaluate_rankings(rankings_df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute `n_users` and mean precision, recall and NDCG at each cutoff `k`.

    `rankings_df` has one row per user with `app_ids`, ranked best first, and a non-empty `relevant` list.
    """

    def build_dcg_expr(positions_expr: str) -> str:
        return f"aggregate({positions_expr}, 0D, (total, place) -> total + 1 / log2(place + 1))"

    hits_df = (
        rankings_df.selectExpr(
            "size(relevant) AS n_relevant",
            "transform(array_intersect(app_ids, relevant), game -> array_position(app_ids, game)) AS places",
        )
        .select("*", F.explode(F.lit(list(cutoffs))).alias("k"))
        .withColumn("hits", F.expr("filter(places, place -> place <= k)"))
    )
    metrics_df = hits_df.groupBy("k").agg(
        F.expr("count(*) AS n_users"),
        F.expr("avg(size(hits) / k) AS precision_at_k"),
        F.expr("avg(size(hits) / n_relevant) AS recall_at_k"),
        F.expr(
            f"avg({build_dcg_expr('hits')} / {build_dcg_expr('sequence(1, least(k, n_relevant))')}) AS ndcg_at_k"
        ),
    )
    cutoffs_df = create_local_df(
        rankings_df.sparkSession, [(k,) for k in cutoffs], "k int"
    )
    return cutoffs_df.join(metrics_df, "k", "left").fillna(0, ["n_users"])


def compute_list_overlap(lists_df: DataFrame, incumbent_df: DataFrame) -> DataFrame:
    """Compute `n_users` in `lists_df` and `overlap`, the mean fraction of a user's `app_ids` in their incumbent list.

    Both inputs have one row per user. If they are the same DataFrame, the self-join is skipped because
    the lists are long.
    """
    if lists_df is incumbent_df:
        paired_df = lists_df.withColumn("incumbent", F.col("app_ids"))
    else:
        paired_df = lists_df.join(
            incumbent_df.selectExpr("user_id", "app_ids AS incumbent"),
            "user_id",
            "left",
        )
    overlap_expr = (
        "try_divide(array_size(array_intersect(app_ids, incumbent)), size(app_ids))"
    )
    return paired_df.selectExpr(
        "count(*) AS n_users", f"avg({overlap_expr}) AS overlap"
    )


def select_holdout_users(scaled_df: DataFrame) -> DataFrame:
    """Select the users eligible for ranking evaluation: those with a positive interaction in both `is_test` splits.

    `relevant` lists their holdout games with z > 0, and `seen` lists all their training games.
    """

    def collect_flagged_games(users: Groups, flag: str) -> pa.ListArray:
        return to_ragged_list_array(
            users.records["app_id"][users.records[flag]], users.count_nonzero(flag)
        )

    def select_eligible_users(chunks: Iterator[Groups]) -> Batches:
        for chunk in chunks:
            users = chunk.where(
                (chunk.count_nonzero("liked") > 0)
                & (chunk.count_nonzero("relevant") > 0)
            )
            yield pa.record_batch(
                {"user_id": users.keys}
                | {
                    flag: collect_flagged_games(users, flag)
                    for flag in ("relevant", "seen")
                }
            )

    flag_exprs = (
        "is_test AND z > 0 AS relevant",
        "NOT is_test AS seen",
        "NOT is_test AND z > 0 AS liked",
    )
    flagged_df = scaled_df.selectExpr("user_id", "app_id", *flag_exprs)
    schema = "user_id bigint, relevant array<bigint>, seen array<bigint>"
    return stage(
        sum_and_map_groups(
            flagged_df,
            "user_id",
            ["app_id"],
            _GAME_FLAGS_DTYPE,
            select_eligible_users,
            schema,
        )
    )


def evaluate_holdout_ranking(
    model: FactorModel, users_df: DataFrame, k: int = SHELF_SIZE
) -> DataFrame:
    """Run `evaluate_rankings` on a model's top `k` unseen games for the users from `select_holdout_users`.

    Users missing from the model get a zero vector, so that all models are evaluated on the same users.
    """
    features = F.coalesce(
        "features", F.array_repeat(F.lit(0.0).cast("float"), model.rank)
    )
    queries_df = users_df.join(
        _disable_user_broadcast(model).users, "user_id", "left"
    ).withColumn("features", features)
    return evaluate_rankings(
        rank_top_games(queries_df, model.games, model.rank, k, exclude="seen"), [k]
    )


def _disable_user_broadcast(model: FactorModel) -> FactorModel:
    """Hint a sort-merge join. A newly fitted model computes user factors lazily, so Spark's size estimate is unreliable."""
    return replace(model, users=model.users.hint("merge"))
