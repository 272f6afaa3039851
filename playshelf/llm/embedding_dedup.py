"""Near-duplicate detection for embeddings using a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2013).

Each vector is represented by its nearest pivots, ordered by distance, and added to the posting lists
of the first few. Vectors that share a posting list and enough pivots form candidate pairs, which are
verified by cosine similarity. Each pair is evaluated only in its first shared posting list, so links
can be counted without materializing the edge list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import to_list_array
from playshelf.llm.components import (
    connected_components,
    find_local_roots,
    replicate_to_tiles,
)
from playshelf.llm.corpus import stage_result
from playshelf.llm.vectors import is_finite, to_padded_matrix, sample_vectors
from playshelf.storage.scratch import stage


@dataclass(frozen=True)
class PermutationIndex:
    """Configuration for the pivot-permutation index.

    Pivots are selected from a sample of at most `n_pivots` vectors; more pivots give shorter posting lists.
    If unset, the sample size scales with the table, between `min_pivots` and `max_pivots`.
    Each vector stores its `n_nearest` pivots and is indexed under the first `n_lists`. Candidate pairs share
    at least `min_shared` of their nearest pivots. Posting lists are compared in blocks of `block_size` vectors.
    With one pivot, every pair within a label is a candidate, which gives an exact baseline for measuring recall.
    """

    n_pivots: int | None = None
    n_nearest: int = 12
    n_lists: int = 4
    min_shared: int = 4
    block_size: int = 1024
    min_pivots: int = 512
    max_pivots: int = 16_384

    def pivots_for(self, n_vectors: int) -> int:
        """Return the pivot count p, scaled with sqrt(n) to balance indexing (n * p) and comparison (n * n / p) costs."""
        return self.n_pivots or min(
            max(2 * math.isqrt(n_vectors), self.min_pivots), self.max_pivots
        )


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: PermutationIndex = PermutationIndex(),
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) input row.

    Rows with the same label are linked if they are a candidate pair and their double-precision cosine
    similarity is at least `min_cosine`. component_id is the smallest id in the connected component, and
    `kept` is true when it equals the row's vec_id. A row has no links if its label is null, or its vector
    is null, zero or has a null or non-finite element. Shorter vectors are zero-padded. Duplicate rows
    are linked to each other, but a shared id alone does not create a link. Null ids sort last.
    Other columns are ignored, and empty input returns no rows.
    """
    is_valid = (
        F.col("label").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = (
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("first", "second")
    )
    hashed = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        F.when(is_valid, F.struct(*hashes)).alias("digest"),
    )

    def build() -> DataFrame:
        # Collapse exact duplicates into one node, weighted by their count.
        duplicate_groups = hashed.where("digest IS NOT NULL").groupBy(
            "digest", "label", F.col("embedding").alias("vector")
        )
        nodes = duplicate_groups.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies")
        )
        nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))
        max_label_size = (
            nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        pivots = _select_separated_pivots(
            _l2_normalize(sample_vectors(nodes, index.pivots_for(max_label_size))),
            min_cosine,
        )
        tile_components = stage(
            _compare_posting_lists(nodes, pivots, min_cosine, index)
        )

        degrees = tile_components.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked = nodes.join(degrees, "node", "left").join(
            connected_components(tile_components.drop("n_links")), "node", "left"
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1
        root = F.coalesce("root", "node")
        linked = stage(
            linked.select(
                "digest", "first_id", n_links.alias("n_links"), root.alias("root")
            )
        )
        component_ids = stage(
            linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        result = hashed.select("vec_id", "digest").join(
            linked.join(component_ids, "root"), "digest", "left"
        )
        component_id = F.coalesce("component_id", "vec_id")
        return result.select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    return stage_result(embeddings.sparkSession, build)


def _select_separated_pivots(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Select pivots over 3 * arccos(min_cosine) apart, since many pivots in one duplicate cluster would split it."""
    max_pivot_cosine = np.cos(min(3 * np.arccos(min_cosine), np.pi))
    is_pivot = np.ones(len(sample), bool)
    for row in range(len(sample)):
        if is_pivot[row]:
            is_pivot[row + 1 :] &= sample[row + 1 :] @ sample[row] < max_pivot_cosine
    return sample[is_pivot]


def _compare_posting_lists(
    nodes: DataFrame, pivots: np.ndarray, min_cosine: float, index: PermutationIndex
) -> DataFrame:
    """Return (node, root, n_links) for each linked node in each tile, where root identifies its tile-local component."""
    n_dims = pivots.shape[1]

    @F.arrow_udf("array<int>")
    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n_nearest = min(index.n_nearest, len(pivots))
        chunk_size = 2**21 // (len(pivots) + 1) + 1
        for vectors in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            distances = -_l2_normalize(to_padded_matrix(vectors, n_dims)) @ pivots.T
            nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            yield to_list_array(
                np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_components(tile, n_dims, min_cosine, index)

    indexed_nodes = stage(
        nodes.select(
            "node",
            "n_copies",
            "label",
            "vector",
            find_nearest_pivots("vector").alias("nearest"),
        )
    )
    postings = indexed_nodes.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.n_lists))
    )
    list_sizes = stage(postings.groupBy("label", "pivot").count().where("count > 1"))
    n_blocks = F.ceil(F.col("count") / index.block_size)
    tiles = replicate_to_tiles(
        postings.join(list_sizes, ["label", "pivot"]),
        F.pmod(F.xxhash64("node"), n_blocks),
        n_blocks,
    )
    return tiles.groupBy("label", "pivot", "low", "high").applyInArrow(
        compare_tile, "node long, root long, n_links long"
    )


def _find_tile_components(
    tile: pa.Table, n_dims: int, min_cosine: float, index: PermutationIndex
) -> pa.Table:
    nodes, n_copies, blocks = (
        tile[name].to_numpy() for name in ("node", "n_copies", "block")
    )
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    nearest = (
        tile["nearest"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    posting_pivots = nearest[:, : index.n_lists]

    is_candidate = _count_shared_pivots(nearest, low, high) >= min(
        index.min_shared, nearest.shape[1]
    )
    is_candidate &= (
        _count_shared_pivots(posting_pivots, low, high, below=tile["pivot"][0].as_py())
        == 0
    )
    if tile["low"][0] == tile["high"][0]:
        is_candidate = np.triu(is_candidate, 1)
    low_mask = is_candidate.any(axis=1)
    high_mask = is_candidate.any(axis=0)
    low = low[low_mask]
    high = high[high_mask]
    is_candidate = is_candidate[low_mask][:, high_mask]

    unit_vectors = _l2_normalize(to_padded_matrix(tile["vector"], n_dims))
    rows, columns = np.nonzero(
        is_candidate & (unit_vectors[low] @ unit_vectors[high].T >= min_cosine)
    )
    left, right = low[rows], high[columns]
    n_links = np.bincount(left, n_copies[right], len(tile)) + np.bincount(
        right, n_copies[left], len(tile)
    )
    roots = nodes[find_local_roots(len(tile), left, right)]
    return pa.table(
        {"node": nodes, "root": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def _count_shared_pivots(
    nearest: np.ndarray, left: np.ndarray, right: np.ndarray, below: float = np.inf
) -> np.ndarray:
    """Count the shared pivots with an id less than `below` for each pair of left and right rows."""
    pivots, codes = np.unique(nearest, return_inverse=True)
    has_pivot = np.zeros((len(pivots), len(right)), np.uint8)
    has_pivot[codes[right], np.arange(len(right))[:, None]] = nearest[right] < below
    return has_pivot[codes[left]].sum(axis=1, dtype=np.uint16)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
