"""Approximate top-N games per user, scoring only the candidate games of the user's cluster.

The index is built once from all users, without scoring any user-game pair. Within a cluster (the
`taste` column), the mean and standard deviation of a game's score follow from the mean and
covariance of the normalized user vectors. These give its probability of being in a user's top N,
and the most probable games are selected until their cumulative probability reaches the target
recall. If the users have no cluster structure, nearly all games remain candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import Batches, split_batches, to_matrix
from playshelf.operators.scoring import (
    MAX_BLOCK_GAMES,
    GameBlock,
    select_top_n_columns,
    rank_by_blocks,
    with_rankings,
)
from playshelf.operators.segments import UserClusters, fit_user_clusters

# (1 + tanh(0.85 x)) / 2 is within 0.01 of the standard normal CDF.
_NORMAL_CDF_SLOPE = 0.85


def approximate_top_games(
    users: DataFrame,
    games: DataFrame,
    rank: int,
    n: int,
    recall: float = 0.98,
    n_clusters: int = 64,
    max_block: int = MAX_BLOCK_GAMES,
) -> DataFrame:
    """Approximate `rank_top_games` for users with non-zero vectors, finding about `recall` of the true top games.

    The scores of the returned games are exact, and `max_block` does not affect the result.
    """
    clusters = fit_user_clusters(users, rank, n_clusters, max_passes=1)
    # Append one flag per cluster to each vector, so every block carries which clusters its games are scored for.
    flags = F.expr(
        f"transform(sequence(0, {n_clusters - 1}), taste -> double(array_contains(tastes, taste)))"
    )
    candidates = (
        select_candidate_games(games, clusters, n, recall)
        .groupBy("app_id")
        .agg(F.collect_list("taste").alias("tastes"))
    )
    flagged_games = games.join(candidates.hint("merge"), "app_id").withColumn(
        "features", F.concat("features", flags)
    )

    def score_block(batches: Batches, block: GameBlock) -> Batches:
        for batch in split_batches(batches, 10_000):
            user_vectors = to_matrix(batch["features"], rank)
            cluster_ids = clusters.of(user_vectors)
            app_ids = np.zeros((len(batch), n), np.int64)
            scores = np.full((len(batch), n), -np.inf)
            for cluster in np.unique(cluster_ids):
                user_rows = np.flatnonzero(cluster_ids == cluster)
                game_rows = np.flatnonzero(block.vectors[:, rank + cluster])
                game_vectors = block.vectors[game_rows, :rank]
                for chunk in np.split(user_rows, range(256, len(user_rows), 256)):
                    top_indices, scores[chunk, : len(game_rows)] = select_top_n_columns(
                        user_vectors[chunk] @ game_vectors.T, n
                    )
                    app_ids[chunk, : len(game_rows)] = block.ids[game_rows[top_indices]]
            yield with_rankings(batch.drop_columns(["features"]), app_ids, scores)

    return rank_by_blocks(
        users.hint("rebalance"),
        flagged_games,
        rank + n_clusters,
        n,
        score_block,
        ["features"],
        max_block,
    )


def select_candidate_games(
    games: DataFrame, clusters: UserClusters, n: int, recall: float
) -> DataFrame:
    """Return the games to score for each cluster as (taste, app_id), at least `n + n // 2` each if available."""

    def compute_score_stats(batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_matrix(batch["features"], clusters.means.shape[1])
            for cluster, (mean, covariance) in enumerate(
                zip(clusters.means, clusters.covariances, strict=True)
            ):
                stddev = np.sqrt(
                    np.maximum((vectors @ covariance * vectors).sum(axis=1), 1e-24)
                )
                columns = [
                    np.full(len(batch), cluster),
                    batch["app_id"],
                    vectors @ mean,
                    stddev,
                ]
                yield pa.record_batch(columns, ["taste", "app_id", "mean", "spread"])

    def select_for_cluster(stats: pa.Table) -> pa.Table:
        stats = stats.sort_by("app_id")
        margins = _standardized_margins(
            stats["mean"].to_numpy(), stats["spread"].to_numpy(), n
        )
        descending_order = np.argsort(-margins, kind="stable")
        cumulative_prob = np.cumsum(_approx_normal_cdf(margins[descending_order]))
        n_candidates = max(
            np.searchsorted(cumulative_prob, recall * cumulative_prob[-1]) + 1,
            n + n // 2,
        )
        return stats.select(["taste", "app_id"]).take(descending_order[:n_candidates])

    score_stats = games.mapInArrow(
        compute_score_stats, "taste bigint, app_id bigint, mean double, spread double"
    )
    return score_stats.groupBy("taste").applyInArrow(
        select_for_cluster, "taste bigint, app_id bigint"
    )


def _standardized_margins(means: np.ndarray, stddevs: np.ndarray, n: int) -> np.ndarray:
    """Return each game's margin, in standard deviations, over the score that `n` games are expected to reach."""
    low = (means - 10 * stddevs).min()
    high = (means + 10 * stddevs).max()
    for _ in range(30):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _approx_normal_cdf((means - mid) / stddevs).sum() > n
            else (low, mid)
        )
    return (means - low) / stddevs


def _approx_normal_cdf(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_NORMAL_CDF_SLOPE * margins)) / 2
