"""Top-N scoring of games per user and users per game.

Each task multiplies a batch of user vectors by a block of game vectors and keeps only the top scores,
so the user-game cross product is never materialized. A catalog of at most `max_block` games is broadcast
as one block, which avoids shuffling the users. A larger catalog is split into blocks that are cogrouped
with user shards, and the per-block rankings are merged. Both strategies give the same result.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from playshelf.functions.arrow import (
    Batches,
    rebatch_by_entries,
    list_lengths,
    split_batches,
    to_list_array,
    to_matrix,
)
from playshelf.functions.ids import INT64_MAX
from playshelf.operators.ranking import top_n_per_group
from playshelf.storage.scratch import stage

MAX_BLOCK_GAMES = 50_000
_ROWS_PER_SHARD = 200_000
_SCORES_PER_STEP = 500_000
_MIN_GROUP_SIZE = 8


class GameBlock(NamedTuple):
    """Game ids in ascending order, and their vectors as the rows of a matrix."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_arrow(cls, games: pa.Table, rank: int) -> "GameBlock":
        games = games.sort_by("app_id")
        return cls(games["app_id"].to_numpy(), to_matrix(games["features"], rank))


Kernel = Callable[[Batches, GameBlock], Batches]


def collect_game_block(
    games_df: DataFrame, rank: int, max_games: int
) -> GameBlock | None:
    """Collect all game vectors to the driver as one block, or return None if there are more than `max_games`."""
    games = games_df.select("app_id", "features").limit(max_games + 1).toArrow()
    return GameBlock.from_arrow(games, rank) if games.num_rows <= max_games else None


def rank_top_games(
    df: DataFrame,
    games_df: DataFrame,
    rank: int,
    n: int,
    *,
    exclude: str | None = None,
    cosine: bool = False,
    max_block: int = MAX_BLOCK_GAMES,
) -> DataFrame:
    """Replace each row's `features` with the `app_ids` and `scores` of its top `n` games.

    Games are sorted by descending score, then ascending id; a null vector yields an empty ranking.
    `exclude` names an array column of games to skip, which is dropped from the output. With `cosine`,
    all vectors must be nonzero. The remaining columns must uniquely identify a row.
    """
    drop_cols = ["features", exclude] if exclude else ["features"]

    def kernel(batches: Batches, block: GameBlock) -> Batches:
        chunk_size = max(1, _SCORES_PER_STEP // max(1, len(block.ids)))
        for batch in batches:
            chunk_rankings = [
                select_top_n_columns(_compute_scores(chunk, block, exclude, cosine), n)
                for chunk in split_batches([batch], chunk_size)
            ]
            if chunk_rankings:
                col_indices, scores = map(
                    np.concatenate, zip(*chunk_rankings, strict=True)
                )
                yield with_rankings(
                    batch.drop_columns(drop_cols), block.ids[col_indices], scores
                )

    return rank_by_blocks(df, games_df, rank, n, kernel, drop_cols, max_block)


def rank_top_users(
    users_df: DataFrame,
    games_df: DataFrame,
    rank: int,
    n: int,
    exclude: str | None = None,
    max_block: int = MAX_BLOCK_GAMES,
) -> DataFrame:
    """Return each game's top `n` users with a positive score, as (app_id, pos, user_id, score) rows.

    Ties are broken by ascending user id. `exclude` names an array column of games a user is not ranked for.
    """

    def kernel(batches: Batches, block: GameBlock) -> Batches:
        n_games = len(block.ids)
        top_user_ids = np.zeros((n_games, n), np.int64)
        scores = np.full((n_games, n), -np.inf)
        # Users are sorted by ascending id, so among tied scores the lower column index has the lower id.
        for batch in split_batches(
            batches, max(2 * n, 4 * _SCORES_PER_STEP // max(1, n_games))
        ):
            col_indices, scores = select_top_n_columns(
                np.hstack([scores, _compute_scores(batch, block, exclude).T]), n
            )
            retained_user_ids = np.take_along_axis(
                top_user_ids, np.minimum(col_indices, n - 1), axis=1
            )
            top_user_ids = np.where(
                col_indices < n,
                retained_user_ids,
                batch["user_id"].to_numpy()[np.maximum(col_indices - n, 0)],
            )
        game_indices, positions = np.nonzero(scores > 0)
        yield pa.record_batch(
            {
                "app_id": block.ids[game_indices],
                "user_id": top_user_ids[game_indices, positions],
                "score": scores[game_indices, positions],
            }
        )

    schema = StructType.fromDDL("app_id bigint, user_id bigint, score double")
    candidates_df, _ = _map_blocks(
        users_df, games_df, rank, kernel, schema, max_block, sort_by="user_id"
    )
    return top_n_per_group(
        candidates_df, ["app_id"], [F.desc("score"), "user_id"], n
    ).select("app_id", "pos", "user_id", "score")


def find_nearest_listed_game(
    df: DataFrame,
    games_df: DataFrame,
    rank: int,
    candidates_col: str,
    max_block: int = MAX_BLOCK_GAMES,
) -> DataFrame:
    """Like `rank_top_games` with cosine similarity and n = 1, but score only the games in each row's `candidates_col`."""

    def kernel(batches: Batches, block: GameBlock) -> Batches:
        game_norms = np.linalg.norm(block.vectors, axis=1)
        for chunk in rebatch_by_entries(
            batches, candidates_col, _SCORES_PER_STEP // rank
        ):
            vectors = to_matrix(chunk["features"], rank)
            row_indices, col_indices = _get_listed_game_indices(
                chunk[candidates_col], block
            )
            dot_products = np.einsum(
                "ij,ij->i",
                vectors.take(row_indices, axis=0),
                block.vectors.take(col_indices, axis=0),
            )
            similarities = dot_products / (
                np.linalg.norm(vectors, axis=1)[row_indices] * game_norms[col_indices]
            )
            max_similarities = np.full(chunk.num_rows, -np.inf)
            nearest_ids = np.full(chunk.num_rows, INT64_MAX)
            np.maximum.at(max_similarities, row_indices, similarities)
            is_nearest = similarities == max_similarities[row_indices]
            np.minimum.at(
                nearest_ids, row_indices[is_nearest], block.ids[col_indices[is_nearest]]
            )
            [key_batch] = (
                chunk.drop_columns(["features", candidates_col])
                .combine_chunks()
                .to_batches()
            )
            yield with_rankings(
                key_batch, nearest_ids[:, None], max_similarities[:, None]
            )

    return rank_by_blocks(
        df, games_df, rank, 1, kernel, ["features", candidates_col], max_block
    )


def select_top_n_columns(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top `n` scores, by descending score, then ascending index.

    Wide rows are split into strided groups. The top scores must be in the `n` groups with the largest
    maxima, so only those are searched. If a tie makes those groups ambiguous, the full row is searched.
    """
    n_rows, n_cols = scores.shape
    group_size = math.isqrt(n_cols // n) if n > 0 else 0
    if group_size < _MIN_GROUP_SIZE:
        return _select_top_n_ungrouped(scores, n)
    n_groups, remainder = divmod(n_cols, group_size)
    group_maxima = (
        scores[:, : group_size * n_groups]
        .reshape(n_rows, group_size, n_groups)
        .max(axis=1)
    )
    top_groups = np.argpartition(group_maxima, -n - 1, axis=1)[:, -n - 1 :]
    member_indices = (
        np.sort(top_groups[:, 1:], axis=1)[:, None, :]
        + n_groups * np.arange(group_size)[:, None]
    )
    remainder_indices = np.broadcast_to(
        np.arange(n_cols - remainder, n_cols), (n_rows, remainder)
    )
    candidate_indices = np.hstack(
        [member_indices.reshape(n_rows, group_size * n), remainder_indices]
    )
    positions, values = _select_top_n_ungrouped(
        np.take_along_axis(scores, candidate_indices, axis=1), n
    )
    col_indices = np.take_along_axis(candidate_indices, positions, axis=1)
    top_group_maxima = np.take_along_axis(group_maxima, top_groups, axis=1)
    needs_full_scan = ~(top_group_maxima[:, 1:].min(axis=1) > top_group_maxima[:, 0])
    if needs_full_scan.any():
        col_indices[needs_full_scan], values[needs_full_scan] = _select_top_n_ungrouped(
            scores[needs_full_scan], n
        )
    return col_indices, values


def _select_top_n_ungrouped(
    scores: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    n_candidates = min(n + 1, scores.shape[1])
    candidate_indices = np.sort(
        np.argpartition(scores, -n_candidates, axis=1)[:, -n_candidates:], axis=1
    )
    col_indices = np.take_along_axis(
        candidate_indices,
        _argsort_descending(np.take_along_axis(scores, candidate_indices, axis=1)),
        axis=1,
    )
    values = np.take_along_axis(scores, col_indices, axis=1)
    if n_candidates > n:
        # argpartition breaks ties at the cutoff arbitrarily, so re-rank those rows with a stable sort.
        has_cutoff_tie = values[:, n - 1] == values[:, n]
        tied_row_scores = scores[has_cutoff_tie]
        col_indices[has_cutoff_tie] = _argsort_descending(
            np.where(
                tied_row_scores >= values[has_cutoff_tie, n:], tied_row_scores, -np.inf
            )
        )[:, :n_candidates]
    return col_indices[:, :n], values[:, :n]


def with_rankings(
    batch: pa.RecordBatch, app_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Append the `app_ids` and `scores` list columns, omitting games with a score of negative infinity."""
    is_eligible = scores > -np.inf
    scores_without_negative_zero = scores + 0.0
    ranked_batch = batch.append_column("app_ids", to_list_array(app_ids, is_eligible))
    return ranked_batch.append_column(
        "scores", to_list_array(scores_without_negative_zero, is_eligible)
    )


def rank_by_blocks(
    df: DataFrame,
    games_df: DataFrame,
    rank: int,
    n: int,
    kernel: Kernel,
    drop_cols: list[str],
    max_block: int,
) -> DataFrame:
    """Run a kernel that ranks one block's games for each row, and merge the rankings of all blocks."""
    key_fields = [field for field in df.schema if field.name not in drop_cols]
    key_cols = [field.name for field in key_fields]
    schema = (
        StructType(key_fields)
        .add("app_ids", ArrayType(LongType()))
        .add("scores", ArrayType(DoubleType()))
    )
    ranked_df, n_blocks = _map_blocks(df, games_df, rank, kernel, schema, max_block)
    if n_blocks == 1:
        return ranked_df
    entries = F.expr(
        "zip_with(scores, app_ids, (score, app_id) -> struct(-score AS cost, app_id, score))"
    )
    top_entries = F.slice(F.sort_array(F.flatten(F.collect_list(entries))), 1, n).alias(
        "_best"
    )
    return (
        ranked_df.groupBy(*key_cols)
        .agg(top_entries)
        .selectExpr(*key_cols, "_best.app_id AS app_ids", "_best.score AS scores")
    )


def _compute_scores(
    batch: pa.RecordBatch, block: GameBlock, exclude: str | None, cosine: bool = False
) -> np.ndarray:
    has_vector = batch["features"].is_valid().to_numpy(zero_copy_only=False)
    vectors = np.zeros((batch.num_rows, block.vectors.shape[1]))
    vectors[has_vector] = to_matrix(batch["features"].drop_null(), vectors.shape[1])
    scores = vectors @ block.vectors.T
    if cosine:
        scores /= np.outer(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(block.vectors, axis=1)
        )
    scores[~has_vector] = -np.inf
    if exclude:
        scores[_get_listed_game_indices(batch[exclude], block)] = -np.inf
    return scores


def _get_listed_game_indices(
    game_lists: pa.Array | pa.ChunkedArray, block: GameBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score matrix row and column indices of each game in `game_lists` that is in the block."""
    row_indices = np.repeat(np.arange(len(game_lists)), list_lengths(game_lists))
    col_indices = (
        pc.index_in(pc.list_flatten(game_lists), pa.array(block.ids))
        .fill_null(-1)
        .to_numpy()
    )
    return row_indices[col_indices >= 0], col_indices[col_indices >= 0]


def _argsort_descending(scores: np.ndarray) -> np.ndarray:
    return np.argsort(-scores, axis=1, kind="stable")


def _map_blocks(
    df: DataFrame,
    games_df: DataFrame,
    rank: int,
    kernel: Kernel,
    schema: StructType,
    max_block: int,
    sort_by: str | None = None,
) -> tuple[DataFrame, int]:
    """Run the kernel so that each row is processed once per game block. Return its output and the number of blocks."""
    block = collect_game_block(games_df, rank, max_block)
    if block is not None:
        broadcast_block = df.sparkSession.sparkContext.broadcast(tuple(block))
        sorted_df = df.sortWithinPartitions(sort_by) if sort_by else df
        return (
            sorted_df.mapInArrow(
                lambda batches: kernel(batches, GameBlock(*broadcast_block.value)),
                schema,
            ),
            1,
        )

    df = stage(df)
    n_shards = max(1, math.ceil(df.count() / _ROWS_PER_SHARD))
    n_blocks = math.ceil(games_df.count() / max_block)

    def bucket_and_replicate(
        input_df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucket_id = F.pmod(F.hash(*input_df.columns), F.lit(n_buckets))
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        return input_df.select(
            "*", bucket_id.alias(bucket_col), replica_id.alias(replica_col)
        ).groupBy("_shard", "_block")

    def apply_kernel(shard: pa.Table, block_games: pa.Table) -> pa.Table:
        shard = shard.drop_columns(["_shard", "_block"])
        batches = split_batches(
            (shard.sort_by(sort_by) if sort_by else shard).to_batches(), 10_000
        )
        results = list(kernel(batches, GameBlock.from_arrow(block_games, rank)))
        return pa.Table.from_batches(results) if results else pa.table({})

    shards = bucket_and_replicate(df, "_shard", n_shards, "_block", n_blocks)
    blocks = bucket_and_replicate(
        games_df.select("app_id", "features"), "_block", n_blocks, "_shard", n_shards
    )
    return shards.cogroup(blocks).applyInArrow(apply_kernel, schema), n_blocks
