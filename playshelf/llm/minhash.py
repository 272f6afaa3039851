"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets m half keys of a few minhashes each, and every pair of half keys is the key of one
hash table (Andoni and Indyk, E2LSH, 2005). This yields m * (m - 1) / 2 tables from the minhashes that
m / 2 ordinary bands would need. Documents that share a key are candidates, and are joined by an edge
if their full sets of shingles, each a 64-bit hash, meet the similarity threshold.

Only connected components are needed, so the pairs in a bucket are never materialized. Each set is
first compared with its two most frequent bucket leaders, which connects clusters of duplicates at
linear cost. Buckets that still span multiple components are then compared exhaustively, in tiles.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import list_lengths, to_ragged_list_array, to_list_array
from playshelf.functions.key_filter import split_by_key_filter
from playshelf.llm.components import connected_components, replicate_to_tiles
from playshelf.llm.corpus import temp_column_name, stage_result, with_struct_fields
from playshelf.llm.text import (
    Words,
    combine_hashes,
    hash_ranges,
    iter_text_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from playshelf.operators.ranking import top_n_per_group
from playshelf.storage.scratch import stage


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for near-duplicate matching and candidate generation.

    Documents match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at
    least `threshold`. A pair exactly at the threshold is missed with probability at most
    `miss_rate`. Each side of a tile holds about `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    half_key_size: int = 4
    miss_rate: float = 1e-5
    block_shingles: int = 500_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def n_half_keys(self) -> int:
        """The minimum number of half keys for a pair at the threshold to share two, within `miss_rate`."""
        p = self.threshold**self.half_key_size
        return next(
            m
            for m in itertools.count(2)
            if (1 - p) ** m + m * p * (1 - p) ** (m - 1) <= self.miss_rate
        )

    def links(self, n_shared, n_left, n_right):
        """Check the Jaccard threshold from set sizes (columns or arrays), using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            n_shared * ratio.denominator
            >= (n_left + n_right - n_shared) * ratio.numerator
        )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row.

    `component_id` is the smallest id in the row's connected component, with nulls sorted last.
    `kept` is true if the row's id equals its `component_id`.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, null or
    wordless texts match nothing, and long texts are not truncated. Each row is a separate document,
    so duplicate rows match each other, but a shared id alone is not a match. Other columns are
    ignored, and empty input returns no rows.
    """
    keyed_df = _assign_canonical_keys(docs, settings)
    component_id = F.coalesce("survivor", "row_key")["doc_id"]
    labeled_df = keyed_df.select(
        "row_key.doc_id", "n_shingles", component_id.alias("component_id")
    )
    return labeled_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row with the smallest id per `find_near_duplicates` component."""
    key_col = temp_column_name()
    matchable_df = _assign_canonical_keys(docs, settings).where("survivor IS NOT NULL")
    key_counts = matchable_df.groupBy(
        F.col("row_key").alias(key_col), F.expr("row_key = survivor AS stays")
    ).count()
    duplicate_keys = stage(key_counts.where("NOT stays OR count > 1"))
    candidates, unaffected_df = split_by_key_filter(
        docs.withColumn(key_col, _row_key()), duplicate_keys, key_col
    )
    deduped_df = candidates.join(duplicate_keys, key_col, "left_anti")
    repeated_keys = duplicate_keys.where("stays")
    if not repeated_keys.isEmpty():
        deduped_df = deduped_df.union(
            candidates.join(repeated_keys, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return unaffected_df.drop(key_col).union(deduped_df.drop(key_col))


def _row_key() -> Column:
    """Build a key that sorts by id and uses a text hash to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _assign_canonical_keys(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return (row_key, n_shingles, survivor) for every row; `survivor` is the smallest key in its component."""
    texts = docs.select(_row_key().alias("row_key"), "text")

    def build() -> DataFrame:
        signatures = stage(_compute_signatures(texts, settings, with_shingles=False))
        # Collapse identical shingle sets into one node, so exact duplicates are never compared.
        nodes = (
            signatures.where("n_shingles > 0")
            .groupBy("digest", "half_keys")
            .agg(F.min("row_key").alias("row_key"))
        )
        nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))
        members = stage(_bucket_members(nodes, settings.n_half_keys))
        candidate_nodes = stage(
            nodes.select("row_key", "node").join(
                _top_bucket_representatives(members), "node"
            )
        )
        prefiltered_df, _ = split_by_key_filter(texts, candidate_nodes, "row_key")
        candidates = (
            prefiltered_df.distinct().join(candidate_nodes, "row_key").drop("row_key")
        )
        sets = stage(
            _compute_signatures(candidates, settings, with_shingles=True).drop("digest")
        )

        roots = connected_components(stage(_links_to_leaders(sets, settings)))
        remaining_edges = stage(_find_remaining_edges(members, sets, roots, settings))
        if not remaining_edges.isEmpty():
            roots = connected_components(roots.union(remaining_edges))

        node_roots = stage(_with_root(nodes, roots).select("digest", "row_key", "root"))
        canonical_keys = stage(
            node_roots.groupBy("root").agg(F.min("row_key").alias("survivor"))
        )
        keys_by_digest = node_roots.join(canonical_keys, "root").select(
            "digest", "survivor"
        )
        return signatures.join(keys_by_digest, "digest", "left").select(
            "row_key", "n_shingles", "survivor"
        )

    return stage_result(docs.sparkSession, build)


def _bucket_members(nodes: DataFrame, n_half_keys: int) -> DataFrame:
    """Return (bucket, node, leader, table, n_tables) for multi-node buckets; `leader` is the smallest node.

    Buckets with identical members are deduplicated, keeping their count and first table. Bucket keys
    are built only from half keys shared with another node, so most nodes produce none.
    """
    half_keys = nodes.select(
        "node", F.posexplode("half_keys").alias("place", "half_key")
    )
    shared_keys = stage(
        half_keys.groupBy("half_key").count().where("count > 1").select("half_key")
    )
    by_node = half_keys.join(shared_keys, "half_key", "left_semi").groupBy("node")
    by_node = stage(
        by_node.agg(
            F.collect_list(F.struct("place", "half_key")).alias("halves")
        ).where(F.size("halves") > 1)
    )
    pairs = by_node.withColumn("a", F.explode("halves")).select(
        "node", "a", F.explode("halves").alias("b")
    )
    bucket_keys = pairs.where("a.place < b.place").select(
        "node",
        F.xxhash64("a.half_key", "b.half_key").alias("bucket"),
        (F.col("a.place") * n_half_keys + F.col("b.place")).alias("table"),
    )
    buckets = bucket_keys.groupBy("bucket", "table").agg(
        F.min("node").alias("leader"),
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    distinct_buckets = buckets.where("size > 1").groupBy("leader", "size", "members")
    distinct_buckets = distinct_buckets.agg(
        F.min_by("bucket", "table").alias("bucket"),
        F.min("table").alias("table"),
        F.count("*").alias("n_tables"),
    )
    return bucket_keys.drop("table").join(
        stage(distinct_buckets.drop("size", "members")), "bucket"
    )


def _top_bucket_representatives(members: DataFrame) -> DataFrame:
    """Return (node, leaders) with up to two of each node's most frequent bucket leaders, excluding itself."""
    leader_counts = members.groupBy("node", "leader").agg(
        F.sum("n_tables").alias("n_tables")
    )
    top_leaders = top_n_per_group(
        leader_counts,
        ["node"],
        [F.expr("node = leader"), F.desc("n_tables"), "leader"],
        2,
    )
    return top_leaders.groupBy("node").agg(
        F.collect_list(F.nullif("leader", "node")).alias("leaders")
    )


def _links_to_leaders(sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    candidates = sets.withColumn("leader", F.explode("leaders"))
    leaders = sets.selectExpr(
        "node AS leader", "shingles AS leader_shingles", "n_shingles AS leader_size"
    )
    leaders, _ = split_by_key_filter(leaders, candidates, "leader")
    pairs = candidates.join(leaders, "leader")
    n_shared = F.size(F.array_intersect("shingles", "leader_shingles")).cast("bigint")
    overlaps = with_struct_fields(pairs, F.struct(n_shared.alias("n_shared")))
    is_match = settings.links(
        F.col("n_shared"), F.col("n_shingles"), F.col("leader_size")
    )
    return overlaps.where(is_match).select("node", "leader")


def _find_remaining_edges(
    members: DataFrame, sets: DataFrame, roots: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find enough additional edges to merge any two components that have a similar pair in the same bucket.

    A bucket's `host` is its largest component; nodes from other components are flagged `is_guest`.
    Buckets with the same host are processed together, so a shingle set is shuffled once per host
    rather than once per table. Guest blocks are compared with each other and with host blocks;
    host blocks are never compared with each other.
    """
    member_roots = stage(
        _with_root(members, roots).select("bucket", "table", "node", "root")
    )
    root_counts = member_roots.groupBy("bucket", "root").count().groupBy("bucket")
    hosts = root_counts.agg(
        F.max_by("root", F.struct("count", -F.col("root"))).alias("host"),
        F.count("*").alias("n_roots"),
    )
    assignments = member_roots.join(
        stage(hosts.where("n_roots > 1")), "bucket"
    ).groupBy("host", "node", "root")
    assignments = assignments.agg(F.collect_set("table").alias("tables")).join(
        sets.select("node", "n_shingles"), "node"
    )
    assignments = stage(
        assignments.withColumn("is_guest", F.col("root") != F.col("host"))
    )

    # Count each text as at least 250 shingles, which also bounds the number of rows per block.
    load = F.greatest("n_shingles", F.lit(250)) / settings.block_shingles
    block_counts = assignments.groupBy("host").agg(
        F.ceil(F.sum(F.when(F.col("is_guest"), load)))
        .cast("int")
        .alias("n_guest_blocks"),
        F.ceil(F.sum(F.when(~F.col("is_guest"), load)))
        .cast("int")
        .alias("n_host_blocks"),
    )
    is_guest = F.col("is_guest")
    guest_blocks = F.col("n_guest_blocks")
    host_blocks = F.col("n_host_blocks")
    node_hash = F.hash("node")
    candidate_sets, _ = split_by_key_filter(
        sets.select("node", "half_keys", "shingles"), assignments, "node"
    )
    tiles = replicate_to_tiles(
        assignments.join(stage(block_counts), "host").join(candidate_sets, "node"),
        F.when(is_guest, F.pmod(node_hash, guest_blocks)).otherwise(
            guest_blocks + F.pmod(node_hash, host_blocks)
        ),
        F.when(is_guest, guest_blocks + host_blocks).otherwise(guest_blocks),
    )
    tiles = tiles.select(
        "host", "low", "high", "block", "root", "tables", "half_keys", "shingles"
    )
    by_tile = tiles.groupBy("host", "low", "high")
    return by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, settings), "node bigint, root bigint"
    )


def _find_tile_edges(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Find edges between the components in a tile, at most one per row.

    To avoid duplicate comparisons, a pair is compared only under the host of its first shared table.
    """
    tile = tile.sort_by("block").combine_chunks().to_batches()[0]
    half_keys = tile["half_keys"].flatten().to_numpy().reshape(len(tile), -1)
    sizes = list_lengths(tile["shingles"])
    roots = tile["root"].to_numpy().copy()
    shingles = tile["shingles"].flatten().dictionary_encode()
    sets = np.split(shingles.indices.to_numpy(), np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(shingles.dictionary), bool)

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    n_low = np.count_nonzero(tile["block"].to_numpy() == low)
    edges = []
    for row in range(n_low):
        candidates = np.arange(row + 1 if low == high else n_low, len(tile))
        candidates = candidates[roots[candidates] != roots[row]]
        n_matching = np.cumsum(half_keys[candidates] == half_keys[row], axis=1)
        first_table = (n_matching >= 1).argmax(axis=1) * half_keys.shape[1] + (
            n_matching >= 2
        ).argmax(axis=1)
        candidates = candidates[
            (n_matching[:, -1] >= 2) & np.isin(first_table, tile["tables"][row].values)
        ]
        if len(candidates):
            in_current_set[sets[row]] = True
            hits = in_current_set[
                np.concatenate([sets[candidate] for candidate in candidates])
            ]
            in_current_set[sets[row]] = False
            n_shared = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matched_roots = np.unique(
                roots[
                    candidates[settings.links(n_shared, sizes[row], sizes[candidates])]
                ]
            )
            edges += [(root, roots[row]) for root in matched_roots]
            roots[np.isin(roots, matched_roots)] = roots[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _compute_signatures(
    texts: DataFrame, settings: MinHashSettings, with_shingles: bool
) -> DataFrame:
    """Replace `text` with its shingle set's size, digest, half keys and, optionally, the set itself."""
    fields = [
        "n_shingles bigint",
        "digest binary",
        "half_keys array<bigint>",
        "shingles array<bigint>",
    ]
    fields = fields if with_shingles else fields[:-1]

    @F.arrow_udf(", ".join(fields))
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = _hash_shingles(chunk, settings.shingle_words)
            offsets = lengths_to_offsets(sizes)
            columns = [
                sizes,
                hash_ranges(shingles, offsets[:-1], offsets[1:]),
                to_list_array(
                    _compute_half_keys(shingles, sizes, settings).view(np.int64)
                ),
                to_ragged_list_array(shingles.view(np.int64), sizes),
            ]
            yield pa.StructArray.from_arrays(
                columns[: len(fields)], [field.split()[0] for field in fields]
            )

    return with_struct_fields(texts, sketch("text")).drop("text")


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still fills one shingle.
    starts = lengths_to_offsets(words.counts + width)
    hashes = np.zeros(starts[-1] + width, np.uint64)
    hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    shingles = hashes[:-width].copy()
    for step in range(1, width):
        shingles = combine_hashes(shingles, hashes[step : step - width])

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = shingles[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], np.diff(lengths_to_offsets(is_new)[offsets])


def _compute_half_keys(
    shingles: np.ndarray, sizes: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Compute one row of half keys per set. Multiplying by an odd number permutes the 32-bit shingle hashes."""
    seeds = np.arange(settings.n_half_keys * settings.half_key_size, dtype=np.uint64)
    multipliers = (
        (combine_hashes(seeds, 1) | 1)
        .astype(np.uint32)
        .reshape(settings.n_half_keys, -1)
    )
    values = shingles.astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    half_keys = np.zeros((len(sizes), settings.n_half_keys), np.uint64)
    for key_index, key_multipliers in enumerate(multipliers):
        half_key = key_index
        for multiplier in key_multipliers:
            half_key = combine_hashes(
                np.minimum.reduceat(values * multiplier, starts).astype(np.uint64),
                half_key,
            )
        half_keys[sizes > 0, key_index] = half_key
    return half_keys
