"""Exact search for the highest inner products, in a pivot-distance index (Jagadish et al., iDistance, 2005).

Every vector is keyed by its nearest pivot and its distance from it. Sorted by that distance, a
pivot's vectors form annuli. By the triangle inequality a query is at least as far from any vector
of an annulus as from the annulus itself, and that caps the scores in it. A query first searches
its own pivot's cell, and then only the cells and annuli whose ceiling reaches its k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import Batches, split_batches
from playshelf.llm.vectors import is_finite, to_padded_matrix, sample_vectors
from playshelf.operators.ranking import top_n_per_group
from playshelf.storage.scratch import stage

# Two vectors within this squared length have an inner product that fits a bigint.
_MAX_SQUARED_NORM = 2.0**62
_NO_SCORE = np.iinfo(np.int64).min + 1
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# The most distances between vectors and pivots that are held at a time.
_DISTANCES_PER_STEP = 2**18


class Annuli(NamedTuple):
    """Rings around pivots: their radii, and the largest squared length of a vector in each."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    max_square: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """For each query and annulus, a score that no vector in it exceeds, with room for rounding."""
        squares = _squared_norms(queries)[:, None]
        distances = _pairwise_distances(queries, self.pivots)
        gaps = np.maximum(np.maximum(self.inner - distances, distances - self.outer), 0)
        by_distance = (squares + self.max_square - gaps**2) / 2
        by_direction = queries @ self.pivots.T + np.sqrt(squares) * self.outer
        return np.minimum(by_distance, by_direction) + 1e-6 * (
            squares + self.max_square + _squared_norms(self.pivots)
        )


@dataclass(frozen=True)
class PivotIndex:
    """All usable vectors as (vec_id, vector, pivot, distance), and each pivot's cell as one wide annulus."""

    entries: DataFrame
    cells: Annuli

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 64,
        sample_size: int = 8192,
        cell_size: int = 16_384,
        max_pivots: int = 4096,
    ) -> PivotIndex:
        """Index (vec_id, vector), a list of whole numbers. The pivots change the work of a search, not its result.

        There are `n_pivots`, or one per `cell_size` vectors if that is more, up to `max_pivots`.
        They are k-means of a sample of `sample_size` vectors, or of eight per pivot if that is more.

        A row takes no part if its id or vector is null, a component is null, or the vector is so
        long that a score could overflow. Components that a shorter vector lacks count as zero.
        Other columns are ignored.
        """
        usable = vectors.select("vec_id", "vector").where(
            F.col("vec_id").isNotNull() & is_finite("vector")
        )
        n_pivots = max(n_pivots, min(vectors.count() // cell_size, max_pivots))
        pivots = _k_means(
            sample_vectors(usable, max(sample_size, 8 * n_pivots)), n_pivots
        )
        entries = stage(_assign_pivots(usable, pivots))
        extents = (
            entries.groupBy("pivot")
            .agg(F.min("distance"), F.max("distance"), F.max("square"))
            .collect()
        )
        bounds = np.zeros((3, len(pivots)))
        for pivot, *extent in extents:
            bounds[:, pivot] = extent
        return cls(entries.drop("square"), Annuli(pivots, *bounds))

    def search(
        self,
        queries: DataFrame,
        k: int,
        block_size: int = 16_384,
        annulus_size: int = 256,
    ) -> DataFrame:
        """(query_id, rank, vec_id, score): the `k` highest inner products of each (query_id, vector), or all if fewer.

        Ties go to the smaller vec_id. Repeated rows of the index are separate candidates, but no
        row with the query's own id is one. Queries must be usable like indexed rows; of several
        with one id, the smallest vector is used. Empty inputs give no rows. A task meets about
        `block_size` queries with as many vectors, however large a cell is.
        """
        usable = queries.where(F.col("query_id").isNotNull() & is_finite("vector"))
        distinct = usable.groupBy("query_id").agg(F.min("vector").alias("vector"))
        at_home = stage(
            _assign_pivots(distinct, self.cells.pivots).select(
                "query_id", "vector", "pivot"
            )
        )

        def best(hits: DataFrame) -> DataFrame:
            return top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)

        def visit(visits: DataFrame) -> DataFrame:
            return self._search_cells(visits, k, block_size, annulus_size)

        near = stage(best(visit(at_home.withColumn("floor", F.lit(_NO_SCORE)))))
        floors = near.where(F.col("pos") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        informed = at_home.join(floors, "query_id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(_NO_SCORE))
        )
        found = best(near.drop("pos").union(visit(self._other_cells(stage(informed)))))
        return found.select("query_id", F.col("pos").alias("rank"), "vec_id", "score")

    def _other_cells(self, queries: DataFrame) -> DataFrame:
        """Repeat each query for every cell but its own that may hold a score as high as its floor."""
        cells = self.cells

        def route(batches: Batches) -> Batches:
            for batch in split_batches(batches, max(1, 2**16 // len(cells.pivots))):
                ceilings = cells.ceilings(
                    to_padded_matrix(batch["vector"], cells.pivots.shape[1])
                )
                promising = ceilings >= batch["floor"].to_numpy()[:, None]
                promising[np.arange(len(batch)), batch["pivot"].to_numpy()] = False
                rows, pivots = np.nonzero(promising)
                yield batch.drop_columns("pivot").take(rows).append_column(
                    "pivot", pa.array(pivots)
                )

        return queries.mapInArrow(
            route, "query_id bigint, vector array<bigint>, floor bigint, pivot bigint"
        )

    def _search_cells(
        self, visits: DataFrame, k: int, block_size: int, annulus_size: int
    ) -> DataFrame:
        """The best hits of each visit of a query to a cell. Every block of visitors meets every shard of the cell."""
        pivots = self.cells.pivots

        def n_blocks(rows: DataFrame, name: str) -> DataFrame:
            return rows.groupBy("pivot").agg(
                F.ceil(F.count("*") / block_size).alias(name)
            )

        def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
            rows = rows.join(F.broadcast(layout), "pivot").withColumn(
                own, F.pmod(F.xxhash64(key), F.col(own))
            )
            rows = rows.withColumn(
                other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))
            )
            return rows.groupBy("pivot", "shard", "block")

        def search_tile(
            key: tuple[pa.Scalar, ...], visitors: pa.Table, shard: pa.Table
        ) -> pa.Table:
            return _search_annuli(
                visitors, shard, pivots[key[0].as_py()], k, annulus_size
            )

        layout = stage(
            n_blocks(self.entries, "shard")
            .join(n_blocks(visits, "block"), "pivot")
            .coalesce(1)
        )
        tiles = dealt(visits, "query_id", "block", "shard").cogroup(
            dealt(self.entries, "vec_id", "shard", "block")
        )
        return tiles.applyInArrow(search_tile, _HITS_SCHEMA)


def _search_annuli(
    visitors: pa.Table, shard: pa.Table, pivot: np.ndarray, k: int, annulus_size: int
) -> pa.Table:
    """Each query opens annuli in the order of their ceilings, and stops at the first that is below its floor."""
    shard = shard.sort_by("distance")
    distances = shard["distance"].to_numpy()
    ids, vectors = shard["vec_id"].to_numpy(), to_padded_matrix(
        shard["vector"], len(pivot)
    )
    query_ids = visitors["query_id"].to_numpy()
    queries = to_padded_matrix(visitors["vector"], len(pivot))
    starts = np.arange(0, len(ids), annulus_size)
    outer, max_square = (
        np.maximum.reduceat(values, starts)
        for values in (distances, _squared_norms(vectors))
    )
    ceilings = Annuli(pivot[None, :], distances[starts], outer, max_square).ceilings(
        queries
    )
    if _squared_norms(queries).max(initial=0) * max_square.max(initial=0) >= 2.0**104:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)

    floors = visitors["floor"].to_numpy().copy()
    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    for next_annulus in np.argsort(-ceilings, axis=1).T:
        going_on = ceilings[np.arange(len(queries)), next_annulus] >= floors
        if not going_on.any():
            break
        for annulus in np.unique(next_annulus[going_on]):
            rows = np.flatnonzero(going_on & (next_annulus == annulus))
            members = starts[annulus] + np.argsort(
                ids[starts[annulus] : starts[annulus] + annulus_size]
            )
            scores = (queries[rows] @ vectors[members].T).astype(np.int64)
            scores[query_ids[rows, None] == ids[members]] = _NO_SCORE
            improving = scores.max(axis=1) >= floors[rows]
            rows, scores = rows[improving], scores[improving]

            leaders = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores = np.hstack(
                [best_scores[rows], np.take_along_axis(scores, leaders, axis=1)]
            )
            found = np.hstack([best_ids[rows], ids[members][leaders]])
            order = np.lexsort((found, -scores), axis=1)[:, :k]
            best_scores[rows], best_ids[rows] = (
                np.take_along_axis(both, order, axis=1) for both in (scores, found)
            )
            floors[rows] = np.maximum(floors[rows], best_scores[rows, -1])
    is_hit = (best_scores > _NO_SCORE) & (best_scores >= floors[:, None])
    hit_queries = np.repeat(query_ids, is_hit.sum(axis=1))
    return pa.table(
        {
            "query_id": hit_queries,
            "vec_id": best_ids[is_hit],
            "score": best_scores[is_hit],
        }
    )


def _assign_pivots(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add to (id, vector) the nearest pivot, the distance from it and the squared length."""
    id_column = rows.columns[0]

    def assign(batches: Batches) -> Batches:
        for batch in split_batches(batches, 4096):
            vectors = to_padded_matrix(batch["vector"], pivots.shape[1])
            nearest = _nearest_pivots(vectors, pivots)
            squares = _squared_norms(vectors)
            columns = [
                *batch.columns,
                nearest,
                np.sqrt(_squared_norms(vectors - pivots[nearest])),
                squares,
            ]
            keyed = pa.record_batch(
                columns, [*batch.column_names, "pivot", "distance", "square"]
            )
            yield keyed.filter(squares <= _MAX_SQUARED_NORM)

    typed = rows.select(
        F.col(id_column).cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed.mapInArrow(
        assign, f"{typed.schema.toDDL()}, pivot bigint, distance double, square double"
    )


def _k_means(sample: np.ndarray, k: int, n_steps: int = 8) -> np.ndarray:
    sample = sample[_squared_norms(sample) <= _MAX_SQUARED_NORM]
    centers = sample[:k].copy() if len(sample) else np.zeros((1, sample.shape[1]))
    for _ in range(n_steps):
        nearest = _nearest_pivots(sample, centers)
        for center in np.unique(nearest):
            centers[center] = sample[nearest == center].mean(axis=0)
    return centers


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    parts = np.array_split(
        vectors, len(vectors) * len(pivots) // _DISTANCES_PER_STEP or 1
    )
    return np.concatenate(
        [_pairwise_distances(part, pivots).argmin(axis=1) for part in parts]
    )


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None]
            - 2 * vectors @ pivots.T
            + _squared_norms(pivots),
            0,
        )
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
