"""Count the players shared by pairs of games.

A self-join of playtime on user would emit millions of pairs for each user with a large library.
Both operators avoid it: one checks only the given pairs, the other aggregates within tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import (
    Batches,
    rebatch_by_entries,
    list_lengths,
    to_ragged_list_array,
    to_list_array,
)
from playshelf.operators.interactions import USER_GAME_KEY, collect_games_per_user
from playshelf.operators.numbering import assign_sequential_ids
from playshelf.operators.scoring import select_top_n_columns
from playshelf.storage.scratch import stage

ENTRIES_PER_SHARD = 8_000_000
# Memory limits: a task holds its stripe's counts (4 bytes each) and one chunk of libraries at a time.
_COUNTS_PER_STRIPE = 5_000_000
_ENTRIES_PER_CHUNK = 250_000


def with_shared_players(pairs_df: DataFrame, played_df: DataFrame) -> DataFrame:
    """Add `n_shared_players` to the given game pairs (app_id, other_app_id).

    The players of each pair's smaller game are semi-joined against those of the larger, so a popular
    game's rows do not fan out across all the pairs it appears in.
    """
    players_df = stage(played_df.select(*USER_GAME_KEY).distinct())
    player_counts_df = players_df.groupBy("app_id").count()
    is_app_smaller = "struct(coalesce(size, 0), app_id) < struct(coalesce(other_size, 0), other_app_id AS app_id)"
    ordered_pairs_df = stage(
        pairs_df.join(player_counts_df.toDF("app_id", "size"), "app_id", "left")
        .join(
            player_counts_df.toDF("other_app_id", "other_size"), "other_app_id", "left"
        )
        .selectExpr(
            *pairs_df.columns,
            f"if({is_app_smaller}, app_id, other_app_id) AS smaller",
            f"if({is_app_smaller}, other_app_id, app_id) AS larger",
        )
    )
    shared_counts_df = (
        players_df.toDF("user_id", "smaller")
        .join(ordered_pairs_df.select("smaller", "larger").distinct(), "smaller")
        .join(players_df.toDF("user_id", "larger"), ["user_id", "larger"], "left_semi")
        .groupBy("smaller", "larger")
        .count()
    )
    pair_counts_df = ordered_pairs_df.join(
        shared_counts_df, ["smaller", "larger"], "left"
    )
    return pair_counts_df.select(
        *pairs_df.columns, F.zeroifnull("count").alias("n_shared_players")
    )


def top_games_by_jaccard(
    played_df: DataFrame, n: int, entries_per_shard: int = ENTRIES_PER_SHARD
) -> DataFrame:
    """Return each game's top `n` other games by exact Jaccard similarity of their player sets.

    Co-occurrence counts are the product of the user-game matrix's transpose with the matrix, computed in
    tiles: each task takes one shard of users and one stripe of games, and emits one row of counts per game.
    Each game's key encodes its index in app_id order and its player count. Rows can therefore be reduced
    to their top `n` as they are aggregated, with no broadcast, regardless of catalog size.
    """
    players_df = stage(played_df.select(*USER_GAME_KEY).distinct())
    player_counts_df = stage(
        players_df.groupBy("app_id").agg(F.count("*").alias("size"))
    )
    stats_df = player_counts_df.agg(
        F.zeroifnull(F.max("size")) + 1, F.count("*"), F.zeroifnull(F.sum("size"))
    )
    key_base, n_games, n_entries = stats_df.first()
    indexed_df = assign_sequential_ids(player_counts_df, "app_id", "game_no").join(
        player_counts_df, "app_id"
    )
    keys_df = stage(
        indexed_df.select(
            "app_id", (F.col("game_no") * key_base + F.col("size")).alias("key")
        )
    )
    libraries = collect_games_per_user(
        players_df.join(keys_df, "app_id").selectExpr("user_id", "key AS app_id"),
        "app_ids",
    )
    min_tiles = max(1, math.ceil(n_entries / entries_per_shard))
    top_n_df = _merge_shards_top_n(
        _count_cooccurrences(libraries, key_base, n_games, min_tiles), key_base, n
    )
    decoded_df = top_n_df.join(keys_df, "key").join(
        keys_df.toDF("other_app_id", "other_key"), "other_key"
    )
    return decoded_df.select(
        "app_id", "pos", "other_app_id", "n_shared_players", "jaccard"
    )


def _count_cooccurrences(
    libraries: DataFrame, key_base: int, n_games: int, min_tiles: int
) -> DataFrame:
    """Return one row of counts per game and shard. Games are striped to fit task memory and use idle cores."""
    n_cores = libraries.sparkSession.sparkContext.defaultParallelism
    n_stripes = max(1, n_cores // min_tiles, math.ceil(n_games**2 / _COUNTS_PER_STRIPE))
    n_shards = max(math.ceil(min_tiles / n_stripes), n_cores // n_stripes)

    def count_partition(batches: Batches) -> Batches:
        return _count_tile_cooccurrences(batches, key_base, n_games, n_stripes)

    stripe_expr = f"int(game div {key_base} % {n_stripes})"
    return (
        libraries.where("size(app_ids) > 1")
        .selectExpr(
            "*",
            f"explode(array_distinct(transform(app_ids, game -> {stripe_expr}))) AS stripe",
        )
        .repartitionById(
            n_shards * n_stripes,
            F.expr(f"pmod(hash(user_id), {n_shards}) * {n_stripes} + stripe"),
        )
        .selectExpr(
            "app_ids", f"filter(app_ids, game -> {stripe_expr} = stripe) AS in_stripe"
        )
        .mapInArrow(
            count_partition, "app_id bigint, others array<bigint>, counts array<int>"
        )
    )


def _merge_shards_top_n(
    partial_counts_df: DataFrame, key_base: int, n: int
) -> DataFrame:
    """Sum each game's partial counts and keep its top `n` by Jaccard. `key % key_base` is a game's player count."""

    def merge_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        key = group_key[0].as_py()
        other_keys, counts = _sum_sparse_rows(batches)
        [top_idx], [jaccard] = select_top_n_columns(
            (counts / (key % key_base + other_keys % key_base - counts))[None, :], n
        )
        columns = [
            np.full(len(top_idx), key),
            np.arange(1, len(top_idx) + 1, dtype=np.int32),
            other_keys[top_idx],
            counts[top_idx],
        ]
        yield pa.record_batch(
            [*columns, jaccard],
            ["key", "pos", "other_key", "n_shared_players", "jaccard"],
        )

    schema = (
        "key bigint, pos int, other_key bigint, n_shared_players bigint, jaccard double"
    )
    return partial_counts_df.groupBy("app_id").applyInArrow(merge_group, schema)


def _count_tile_cooccurrences(
    tile: Batches, key_base: int, n_games: int, n_stripes: int
) -> Batches:
    """Yield the co-occurring games and their shared player counts for each game in the tile's stripe."""
    totals = np.zeros((math.ceil(n_games / n_stripes), n_games), np.int32)
    row_keys = np.zeros(len(totals), np.int64)
    column_keys = np.zeros(n_games, np.int64)
    for chunk in rebatch_by_entries(tile, "app_ids", _ENTRIES_PER_CHUNK):
        keys = pc.list_flatten(chunk["app_ids"]).to_numpy()
        game_idx = keys // key_base
        column_keys[game_idx] = keys
        for key, counts in _count_chunk_cooccurrences(chunk, game_idx, n_games):
            counts[key // key_base] = 0
            row = key // key_base // n_stripes
            row_keys[row] = key
            totals[row] += counts
    for key, counts in zip(row_keys, totals, strict=True):
        nonzero_idx = np.flatnonzero(counts)
        if len(nonzero_idx):
            list_arrays = to_list_array(column_keys[None, nonzero_idx]), to_list_array(
                counts[None, nonzero_idx]
            )
            yield pa.record_batch([[key], *list_arrays], ["app_id", "others", "counts"])


def _count_chunk_cooccurrences(
    chunk: pa.Table, game_idx: np.ndarray, n_games: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each game in the stripe, yield its key and a dense vector of its co-occurrence counts in this chunk."""
    lengths = list_lengths(chunk["app_ids"])
    libraries = to_ragged_list_array(game_idx, lengths)

    # Large libraries are faster to sum as dense indicator rows than one game at a time.
    is_dense = lengths * 16 > n_games
    dense_row_idx = np.cumsum(is_dense) - 1
    indicators = np.zeros((is_dense.sum(), n_games), np.uint8)
    indicators[
        np.repeat(dense_row_idx[is_dense], lengths[is_dense]),
        game_idx[np.repeat(is_dense, lengths)],
    ] = 1

    game_user_pairs = pa.table(
        {
            "app_id": pc.list_flatten(chunk["in_stripe"]),
            "user_no": np.repeat(
                np.arange(len(lengths)), list_lengths(chunk["in_stripe"])
            ),
        }
    )
    games = game_user_pairs.group_by("app_id", use_threads=False).aggregate(
        [("user_no", "list")]
    )
    for key, user_idx in zip(
        games["app_id"].to_numpy(), games["user_no_list"].to_numpy(), strict=True
    ):
        counts = indicators[dense_row_idx[user_idx[is_dense[user_idx]]]].sum(
            axis=0, dtype=np.int32
        )
        counts += np.bincount(
            libraries.take(user_idx[~is_dense[user_idx]]).flatten(), minlength=n_games
        )
        yield key, counts


def _sum_sparse_rows(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    other_keys = counts = np.empty(0, np.int64)
    for batch in batches:
        other_keys, inverse = np.unique(
            np.concatenate([other_keys, batch["others"].flatten()]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.concatenate([counts, batch["counts"].flatten()])
        ).astype(np.int64)
    return other_keys, counts
