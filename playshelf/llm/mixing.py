"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order, repeated as needed to reach its
target, and split into blocks of equal word count. The exact block counts are divided between the
two halves of the output shards by one multivariate hypergeometric draw, then recursively within
each half (Sanders et al., "Efficient Parallel Random Sampling", 2018). Shards therefore get the
per-source counts that a global shuffle of all blocks would produce, without a global sort. Each
shard takes its own range of every source's permuted blocks and shuffles its documents locally.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import SEED
from playshelf.functions.arrow import Batches, create_local_df
from playshelf.llm.corpus import temp_column_name
from playshelf.llm.prefix_sums import with_exclusive_prefix_sum
from playshelf.llm.text import concat_ranges, word_count
from playshelf.storage.scratch import stage

Weights = Mapping[str | None, float] | Sequence[float]

# Every node of the tree holds one count per source.
_MAX_SOURCES = 100_000
# NumPy requires a population below 10 ** 9, so the block size grows if a mix would exceed this count.
_MAX_BLOCKS = 9 * 10**8
# Number of tree levels expanded per Spark stage.
_LEVELS_PER_STAGE = 6

_SOURCES_SCHEMA = (
    "name string, source_no bigint, source_size bigint, target double, quota bigint"
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `documents` has one row per input row: (row_no, doc_id, source, size, source_size, target).
    `draws` has one row per sampled occurrence: (row_no, row_key, size, taken, shard, position).
    """

    documents: DataFrame
    draws: DataFrame
    n_shards: int

    def report(self) -> DataFrame:
        """Return `documents` with `taken` (words sampled, including repeats) and the assigned `shards`."""
        shards = F.sort_array(F.collect_list("shard")).alias("shards")
        usage_df = self.draws.groupBy("row_no").agg(
            F.sum("taken").alias("taken"), shards
        )
        defaults = {
            "taken": F.coalesce("taken", F.lit(0)),
            "shards": F.coalesce("shards", F.array()),
        }
        return (
            self.documents.join(usage_df, "row_no", "left")
            .withColumns(defaults)
            .drop("row_no")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus from the planned `docs`, with one internally shuffled partition per shard.

        Input columns are preserved. A document appears once per draw, and a partially sampled
        document is truncated to its leading words.
        """
        key_col = temp_column_name()
        draw_col = temp_column_name()
        draws = self.draws.select(
            F.col("row_key").alias(key_col), F.struct("*").alias(draw_col)
        )
        mixed_df = (
            docs.withColumn(key_col, _row_hash())
            .dropDuplicates([key_col])
            .join(draws, key_col)
        )
        size, taken, shard, position = (
            F.col(draw_col)[name] for name in ("size", "taken", "shard", "position")
        )
        spaced_words = F.regexp_extract_all("text", F.lit(r"\G\s*+\S+"), 0)
        truncated_text = F.array_join(F.slice(spaced_words, 1, taken.cast("int")), "")
        mixed_df = mixed_df.withColumn(
            "text", F.when(taken < size, truncated_text).otherwise(F.col("text"))
        )
        return (
            mixed_df.repartitionById(self.n_shards, shard.cast("int"))
            .sortWithinPartitions(position)
            .drop(key_col, draw_col)
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    whole_documents: bool = False,
    block_words: int = 4096,
    shard_blocks: int = 1024,
    seed: int = SEED,
) -> MixPlan:
    """Plan a weighted mix of `budget` times the total word count, using each document at most `max_epochs` times.

    `weights` maps sources to weights (0 if missing), or is a list cycled over the sources in code
    point order, null last. Any shortfall in one source is redistributed to the others. Each source
    contributes its target, rounded to a whole word, so its last document may be truncated. With
    `whole_documents`, that document is included if at least half is needed, and dropped otherwise.

    Null is a valid source, and ids may be null or duplicated. Null or wordless texts are never
    sampled, and long texts are counted in full. Duplicate rows are separate documents. The plan
    depends on the rows and the seed, not on row order or partitioning. Extra columns may have any
    names, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        _row_hash().alias("row_key"),
    )
    doc_sizes = stage(doc_sizes.withColumn("row_no", F.monotonically_increasing_id()))
    source_sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(_MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > _MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {_MAX_SOURCES} sources; group the small ones"
        )
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = (
        weights
        if isinstance(weights, Mapping)
        else dict(zip(names, itertools.cycle(weights)))
    )
    targets = allocate_by_weight(
        Fraction(str(budget)) * sum(source_sizes.values()),
        [Fraction(str(source_weights.get(name, 0))) for name in names],
        [max_epochs * source_sizes[name] for name in names],
    )
    quotas = [round(target) for target in targets]
    sources = zip(
        names,
        itertools.count(),
        map(source_sizes.get, names),
        map(float, targets),
        quotas,
    )
    sources = create_local_df(spark, sources, _SOURCES_SCHEMA)
    documents = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )

    sort_key = F.xxhash64(F.lit(seed), "row_key")
    doc_offsets = with_exclusive_prefix_sum(
        documents.where("size > 0"), "offset", F.col("size"), "source_no", sort_key
    )
    # Duplicate rows tie on the sort key, so materialize their offsets before anything depends on them.
    doc_offsets = stage(
        doc_offsets.select(
            "row_no", "row_key", "size", "source_no", "source_size", "quota", "offset"
        )
    )
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    words_needed = F.least("size", F.col("quota") - start)
    samples = doc_offsets.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    samples = samples.where(
        2 * words_needed >= F.col("size") if whole_documents else words_needed > 0
    )

    block_words = max(block_words, math.ceil(sum(quotas) / _MAX_BLOCKS))
    n_blocks = np.array([-(-quota // block_words) for quota in quotas], np.int64)
    n_shards = max(1, math.ceil(n_blocks.sum() / shard_blocks))
    samples = samples.withColumn(
        "block", F.call_function("div", start, F.lit(block_words))
    )
    draws = samples.join(
        assign_blocks_to_shards(spark, n_blocks, n_shards, seed), ["source_no", "block"]
    ).select(
        "row_no",
        "row_key",
        "size",
        (F.col("size") if whole_documents else words_needed).alias("taken"),
        "shard",
        F.xxhash64(F.lit(seed), "source_no", start).alias("position"),
    )
    return MixPlan(
        documents.select("row_no", "doc_id", "source", "size", "source_size", "target"),
        draws,
        n_shards,
    )


def allocate_by_weight(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap proportionally among the rest."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights can't be negative")
    allocations = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        allocations[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total = total - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations


def assign_blocks_to_shards(
    spark: SparkSession, n_blocks: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Return one (shard, source_no, block) row per source block. Shard sizes differ by at most one block."""
    rng = np.random.default_rng(seed)
    # A stride coprime to a source's block count yields a permutation of its blocks.
    strides = np.array(
        [_next_coprime(int(rng.integers(n + 1)), n) for n in n_blocks.tolist()],
        np.int64,
    )
    shifts = rng.integers(n_blocks + 1)

    def expand_nodes(batches: Batches) -> Batches:
        for batch in batches:
            for node in _iter_shard_ranges(batch):
                descendants = [
                    child._asdict() for child in node.descend(_LEVELS_PER_STAGE, seed)
                ]
                yield pa.RecordBatch.from_pylist(descendants, batch.schema)

    def emit_assignments(batches: Batches) -> Batches:
        for node in (node for batch in batches for node in _iter_shard_ranges(batch)):
            for leaf in node.descend(_LEVELS_PER_STAGE, seed):
                sources = np.repeat(np.arange(len(n_blocks)), leaf.counts)
                blocks = (
                    concat_ranges(leaf.firsts, leaf.counts) * strides[sources]
                    + shifts[sources]
                ) % n_blocks[sources]
                shards = np.full(len(blocks), leaf.shard)
                yield pa.record_batch(
                    {"shard": shards, "source_no": sources, "block": blocks}
                )

    root = _ShardRange(0, n_shards, n_blocks, np.zeros_like(n_blocks))
    nodes = create_local_df(
        spark,
        [root],
        "shard bigint, n_shards bigint, counts array<bigint>, firsts array<bigint>",
    )
    for _ in range(math.ceil((n_shards - 1).bit_length() / _LEVELS_PER_STAGE) - 1):
        nodes = nodes.mapInArrow(expand_nodes, nodes.schema).repartition(
            spark.sparkContext.defaultParallelism, "shard"
        )
    # Hint a sort-merge join, or Spark would estimate the output size from the few input nodes and broadcast it.
    return nodes.mapInArrow(
        emit_assignments, "shard bigint, source_no bigint, block bigint"
    ).hint("merge")


class _ShardRange(NamedTuple):
    """A range of `n_shards` shards starting at `shard`, with `counts` permuted blocks per source starting at `firsts`."""

    shard: int
    n_shards: int
    counts: np.ndarray
    firsts: np.ndarray

    def descend(self, n_levels: int, seed: int) -> Iterator[_ShardRange]:
        """Yield the nodes `n_levels` below this one. Draws are seeded per node, so task retries are deterministic."""
        if n_levels == 0 or self.n_shards == 1:
            yield self
            return
        n_left = self.n_shards // 2
        rng = np.random.default_rng([seed, self.shard, self.n_shards])
        left = rng.multivariate_hypergeometric(
            self.counts, int(self.counts.sum()) * n_left // self.n_shards
        )
        yield from _ShardRange(self.shard, n_left, left, self.firsts).descend(
            n_levels - 1, seed
        )
        right = _ShardRange(
            self.shard + n_left,
            self.n_shards - n_left,
            self.counts - left,
            self.firsts + left,
        )
        yield from right.descend(n_levels - 1, seed)


def _iter_shard_ranges(batch: pa.RecordBatch) -> Iterator[_ShardRange]:
    for shard, n_shards, counts, starts in zip(*batch.columns, strict=True):
        yield _ShardRange(
            shard.as_py(),
            n_shards.as_py(),
            counts.values.to_numpy(),
            starts.values.to_numpy(),
        )


def _next_coprime(start: int, n: int) -> int:
    return next(stride for stride in itertools.count(start) if math.gcd(stride, n) == 1)


def _row_hash() -> Column:
    """Return a 128-bit hash of the whole row. JSON disambiguates nulls and covers types that Spark can't hash."""
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    return F.struct(
        *(
            F.xxhash64(F.lit(salt), metadata_json, "text").alias(salt)
            for salt in ("first", "second")
        )
    )
