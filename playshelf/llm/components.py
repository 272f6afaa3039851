"""Connected components, and tiling of large candidate groups for pairwise comparison."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import Batches, rebatch_by_entries
from playshelf.storage.scratch import stage


def connected_components(pairs: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Return (node, root) for every non-root node in the edge list `pairs` (two id columns).

    A component's root is its smallest node. Tasks first reduce each chunk of `chunk_size` edges to star
    graphs. Each iteration then reconnects a node's other neighbours to its smallest one and applies pointer
    jumping, until only stars remain (based on Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). Neighbours are aggregated to their minimum and never collected. Every iteration is
    staged, so losing an executor recomputes at most part of one iteration.
    """

    def reduce_to_stars(batches: Batches) -> Batches:
        for chunk in rebatch_by_entries(batches, "ends", 2 * chunk_size):
            nodes, endpoints = np.unique(
                chunk["ends"].combine_chunks().flatten(), return_inverse=True
            )
            roots = nodes[find_local_roots(len(nodes), endpoints[::2], endpoints[1::2])]
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    packed_edges = pairs.select(F.array(*pairs.columns).alias("ends")).hint("rebalance")
    edges = stage(packed_edges.mapInArrow(reduce_to_stars, "node bigint, root bigint"))
    while True:
        parents = stage(
            edges.groupBy("node").agg(
                F.min("root").alias("parent"), F.max("root").alias("largest")
            )
        )
        multi_parent_nodes = parents.where("parent != largest")
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        if (
            multi_parent_nodes.isEmpty()
            and parents.join(grandparents, "parent", "left_semi").count() == 0
        ):
            return parents.select("node", F.col("parent").alias("root"))
        rewired_edges = (
            edges.join(multi_parent_nodes, "node")
            .where("root != parent")
            .select("root", "parent")
            .distinct()
        )
        next_edges = (
            parents.select("node", "parent")
            .union(rewired_edges)
            .join(grandparents, "parent", "left")
        )
        edges = stage(
            next_edges.select("node", F.coalesce("grandparent", "parent").alias("root"))
        )


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest connected node for each node from 0 to `n_nodes - 1`. Runs locally within a task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def replicate_to_tiles(df: DataFrame, block: Column, n_partners: Column) -> DataFrame:
    """Replicate each row to every tile (low, high) that pairs its `block` with one of the first `n_partners` blocks."""
    paired_df = df.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return paired_df.withColumns(tile_cols).drop("partner")
