"""User segmentation by k-means on L2-normalized user vectors.

A vector's norm reflects how much data a user has; only its direction encodes their preferences. Initial
centers are sampled by user ID hash and tasks compute partial sums as integers, so the clusters are
deterministic regardless of partitioning.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playshelf.defaults import SEED
from playshelf.functions.arrow import Batches, split_batches, to_list_array, to_matrix
from playshelf.functions.vectors import is_zero
from playshelf.operators.sampling import sample_by_key

# Fixed-point scale factors for summing unit vectors: fine for the means, coarse for the pairwise products.
_FINE, _COARSE = 2**40, 2**16
# Users sampled per center for initialization. Every subsequent pass reads all users.
_CANDIDATES_PER_CENTER = 20


class UserClusters(NamedTuple):
    """Centers for nearest-center assignment, with the mean and covariance of each cluster's unit vectors."""

    centers: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return _find_nearest_centers(_normalize_vectors(vectors), self.centers)


def fit_user_clusters(
    users: DataFrame,
    rank: int,
    n_clusters: int,
    seed: int = SEED,
    max_passes: int = 100,
    min_stable_fraction: float = 0.99,
) -> UserClusters:
    """Cluster users with non-zero vectors until at least `min_stable_fraction` of assignments are unchanged."""
    candidates = sample_by_key(
        users, "user_id", _CANDIDATES_PER_CENTER * n_clusters, seed
    ).toArrow()
    centers = _init_centers(
        _normalize_vectors(to_matrix(candidates["features"], rank)), n_clusters, seed
    )
    clusters, _ = _run_kmeans_step(users, centers, centers)
    for _ in range(max_passes - 1):
        next_clusters, stable_fraction = _run_kmeans_step(
            users, clusters.means, clusters.centers
        )
        if stable_fraction >= min_stable_fraction:
            break
        clusters = next_clusters
    return clusters


def segment_by_direction(
    users: DataFrame, rank: int, n_segments: int, seed: int = SEED
) -> DataFrame:
    """Return (user_id, segment, distance), using squared distance to the segment mean. Zero vectors get nulls."""
    nonzero_users = users.where(~is_zero("features"))
    clusters = fit_user_clusters(nonzero_users, rank, n_segments, seed)

    def assign_segments(batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_matrix(batch["features"], rank)
            segments = clusters.of(vectors).astype(np.int32)
            distances = (
                (_normalize_vectors(vectors) - clusters.means[segments]) ** 2
            ).sum(axis=1)
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"],
                    "segment": segments,
                    "distance": distances,
                }
            )

    assignments = nonzero_users.mapInArrow(
        assign_segments, "user_id bigint, segment int, distance double"
    )
    return assignments.unionByName(
        users.where(is_zero("features")).select("user_id"), allowMissingColumns=True
    )


def _run_kmeans_step(
    users: DataFrame, centers: np.ndarray, prev_centers: np.ndarray
) -> tuple[UserClusters, float]:
    """Run one k-means iteration. Return the non-empty clusters and the fraction of unchanged assignments."""
    n_centers, rank = centers.shape

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in split_batches(batches, 2**20):
            unit_vectors = _normalize_vectors(to_matrix(batch["features"], rank))
            labels = _find_nearest_centers(unit_vectors, centers)
            prev_labels = _find_nearest_centers(unit_vectors, prev_centers)
            sums = np.zeros((n_centers, 2 + rank + rank**2), np.int64)
            for center in np.unique(labels):
                in_cluster = labels == center
                fine = np.rint(unit_vectors[in_cluster] * _FINE)
                coarse = np.rint(unit_vectors[in_cluster] * _COARSE)
                sums[center, :2] = (
                    in_cluster.sum(),
                    (prev_labels[in_cluster] == center).sum(),
                )
                sums[center, 2 : 2 + rank] = fine.astype(np.int64).sum(axis=0)
                sums[center, 2 + rank :] = (coarse.T @ coarse).ravel()
            yield pa.record_batch(
                {"center": np.arange(n_centers), "sums": to_list_array(sums)}
            )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
            for batch in batches
        )
        sums = sum(partial.sum(axis=0, dtype=object) for partial in partials).astype(
            np.float64
        )
        yield pa.record_batch(
            {"center": [key[0].as_py()], "sums": to_list_array(sums[None, :])}
        )

    partial_sums = users.select("features").mapInArrow(
        compute_partial_sums, "center bigint, sums array<bigint>"
    )
    cluster_sums = partial_sums.groupBy("center").applyInArrow(
        merge_partial_sums, "center bigint, sums array<double>"
    )
    totals = cluster_sums.toArrow().sort_by("center")
    counts, n_stable, sums, products = np.split(
        to_matrix(totals["sums"], 2 + rank + rank**2), [1, 2, 2 + rank], axis=1
    )
    means = sums / counts / _FINE
    covariances = (products / counts / _COARSE**2).reshape(-1, rank, rank) - means[
        :, :, None
    ] * means[:, None, :]
    stable_fraction = n_stable.sum() / counts.sum() if len(counts) else 1.0
    return (
        UserClusters(centers[totals["center"].to_numpy()], means, covariances),
        stable_fraction,
    )


def _init_centers(candidates: np.ndarray, n_centers: int, seed: int) -> np.ndarray:
    """Run greedy k-means++: pick the best of a few candidates sampled by squared distance to the nearest center."""
    rng = np.random.default_rng(seed)
    center_indices = []
    min_sq_dists = np.full(len(candidates), 4.0)
    while len(center_indices) < n_centers and min_sq_dists.sum() > 1e-9:
        trial_indices = rng.choice(
            len(candidates), 8, p=min_sq_dists / min_sq_dists.sum()
        )
        trial_sq_dists = np.clip(
            2 - 2 * candidates[trial_indices] @ candidates.T, 0, min_sq_dists
        )
        best_trial = trial_sq_dists.sum(axis=1).argmin()
        center_indices.append(trial_indices[best_trial])
        min_sq_dists = trial_sq_dists[best_trial]
    return candidates[center_indices]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_nearest_centers(unit_vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return nearest-center indices. Rounding breaks ties by center order rather than floating-point error."""
    return np.round(
        unit_vectors @ centers.T - (centers**2).sum(axis=1) / 2, 9
    ).argmax(axis=1)
