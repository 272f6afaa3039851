"""Tests that compare rankings and overlaps with brute-force results, with and without broadcasting."""

import numpy as np
import pytest

from playshelf.functions.arrow import create_local_df, to_matrix
from playshelf.functions.vectors import dot, is_zero
from playshelf.operators.approximate import (
    approximate_top_games,
    select_candidate_games,
)
from playshelf.operators.interactions import filter_played
from playshelf.operators.overlap import top_games_by_jaccard
from playshelf.operators.scoring import (
    MAX_BLOCK_GAMES,
    select_top_n_columns,
    find_nearest_listed_game,
    rank_top_games,
    rank_top_users,
)
from playshelf.operators.segments import fit_user_clusters, segment_by_direction
from playshelf.plans import discovery_sql
from playshelf.plans.discovery import taste_segments
from playshelf.plans.inputs import Inputs
from playshelf.plans.serving import approx_top_100
from playshelf.sources.tables import read_table
from tests.brute_force import to_vectors
from tests.comparing import assert_same_rows, run_sql

RANK = 3
_rng = np.random.default_rng(5)
USER_FACTORS = np.vstack([np.zeros(RANK), _rng.integers(-2, 3, (79, RANK))])
GAME_FACTORS = np.vstack([_rng.integers(-2, 3, (59, RANK)), np.zeros(RANK)])
OWNED_GAMES = [
    None,
    list(range(60)),
    [],
    *(_rng.choice(70, 8).tolist() for _ in USER_FACTORS[3:]),
]

parametrize_block_size = pytest.mark.parametrize(
    "max_block", [MAX_BLOCK_GAMES, 7], ids=["broadcast", "tiled"]
)


@pytest.fixture
def users(spark):
    rows = zip(
        range(len(USER_FACTORS)), USER_FACTORS.tolist(), OWNED_GAMES, strict=True
    )
    return create_local_df(
        spark, rows, "user_id bigint, features array<float>, owned array<bigint>"
    ).repartition(3)


@pytest.fixture
def games(spark):
    return create_local_df(
        spark, enumerate(GAME_FACTORS.tolist()), "app_id bigint, features array<float>"
    ).repartition(2)


def _get_top_n(scores, candidates, n: int) -> list[tuple[int, float]]:
    return [
        (i, scores[i]) for i in sorted(candidates, key=lambda i: (-scores[i], i))[:n]
    ]


@pytest.mark.parametrize("width", [0, 1, 5, 6, 200])
def test_select_top_n_columns_matches_stable_sort(width):
    scores = np.random.default_rng(width).choice(
        [-np.inf, -1.0, 0.0, 0.5, *range(1, width // 4)], (300, width)
    )
    columns, values = select_top_n_columns(scores, 5)
    np.testing.assert_array_equal(
        columns, np.argsort(-scores, axis=1, kind="stable")[:, :5]
    )
    np.testing.assert_array_equal(values, np.take_along_axis(scores, columns, axis=1))


def test_dot_product_of_floats_uses_double_precision(spark):
    vectors_df = create_local_df(
        spark,
        [([4097, 0.5], [4097, 1]), (None, [1, 1])],
        "a array<float>, b array<float>",
    )
    assert vectors_df.select(dot("a", "b", 2)).collect() == [(4097**2 + 0.5,), (None,)]


@parametrize_block_size
def test_rank_top_games(users, games, max_block):
    rankings = rank_top_games(
        users, games, RANK, 10, exclude="owned", max_block=max_block
    ).collect()
    assert {
        row.user_id: list(zip(row.app_ids, row.scores, strict=True)) for row in rankings
    } == {
        user: _get_top_n(
            GAME_FACTORS @ vector, set(range(60)) - set(OWNED_GAMES[user] or []), 10
        )
        for user, vector in enumerate(USER_FACTORS)
    }


def test_rank_top_games_returns_empty_lists_for_empty_catalog(users, games):
    assert [
        row.app_ids
        for row in rank_top_games(
            users, games.limit(0), RANK, 10, exclude="owned"
        ).collect()
    ] == [[]] * 80


@parametrize_block_size
def test_rank_top_users(users, games, max_block):
    expected = []
    for game, scores in enumerate(GAME_FACTORS @ USER_FACTORS.T):
        candidates = [
            user
            for user, owned in enumerate(OWNED_GAMES)
            if scores[user] > 0 and game not in (owned or [])
        ]
        expected += [
            (game, pos, *entry)
            for pos, entry in enumerate(_get_top_n(scores, candidates, 4), start=1)
        ]
    assert (
        sorted(rank_top_users(users, games, RANK, 4, "owned", max_block).collect())
        == expected
    )


@parametrize_block_size
def test_find_nearest_listed_game(users, games, max_block):
    is_nonzero = "exists(features, x -> x != 0)"
    rows = find_nearest_listed_game(
        users.where(is_nonzero), games.where(is_nonzero), RANK, "owned", max_block
    ).collect()
    assert len(rows) == USER_FACTORS.any(axis=1).sum()
    for user, app_ids, scores in rows:
        candidates = [
            game
            for game in OWNED_GAMES[user] or []
            if game < 60 and GAME_FACTORS[game].any()
        ]
        norm = np.linalg.norm
        similarities = {
            game: USER_FACTORS[user]
            @ GAME_FACTORS[game]
            / (norm(USER_FACTORS[user]) * norm(GAME_FACTORS[game]))
            for game in candidates
        }
        assert list(zip(app_ids, scores, strict=True)) == _get_top_n(
            similarities, similarities, 1
        )


def _recall_per_user(
    all_scores: np.ndarray, retrieved_scores: np.ndarray
) -> np.ndarray:
    return (
        retrieved_scores
        >= np.sort(all_scores, axis=1)[:, -retrieved_scores.shape[1], None] - 1e-12
    ).mean(axis=1)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_approximate_rankings_have_exact_scores_and_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model = Inputs(spark, data_dir).deployed_model()
    users = model.users.toArrow().sort_by("user_id")
    games = model.games.toArrow().sort_by("app_id")
    user_vectors = to_matrix(users["features"], model.rank)
    is_nonzero = user_vectors.any(axis=1)
    all_scores = user_vectors[is_nonzero] @ to_matrix(games["features"], model.rank).T

    result = (
        approx_top_100(spark, data_dir)
        .toArrow()
        .sort_by([("user_id", "ascending"), ("pos", "ascending")])
    )
    user_ids, _, app_ids, retrieved_scores = (
        column.to_numpy().reshape(-1, 100) for column in result.columns
    )
    np.testing.assert_array_equal(
        user_ids[:, 0], users["user_id"].to_numpy()[is_nonzero]
    )
    game_indices = np.searchsorted(games["app_id"].to_numpy(), app_ids)
    np.testing.assert_array_equal(
        retrieved_scores, np.take_along_axis(all_scores, game_indices, axis=1)
    )
    assert (
        (np.diff(retrieved_scores) < 0)
        | (np.diff(retrieved_scores) == 0) & (np.diff(app_ids) > 0)
    ).all()
    recall = _recall_per_user(all_scores, retrieved_scores)
    assert recall.mean() >= 0.95 and (recall >= 0.7).mean() >= 0.99


@pytest.mark.parametrize(
    "max_block", [MAX_BLOCK_GAMES, 400], ids=["broadcast", "tiled"]
)
def test_approximate_rankings_maintain_recall_on_random_factors(spark, max_block):
    user_vectors, game_vectors = np.split(
        np.random.default_rng(1).normal(size=(7000, 20)), [6000]
    )
    users_df = create_local_df(
        spark,
        enumerate(user_vectors.tolist()),
        "user_id bigint, features array<double>",
    )
    games_df = create_local_df(
        spark, enumerate(game_vectors.tolist()), "app_id bigint, features array<double>"
    )
    result = (
        approximate_top_games(users_df, games_df, 20, 30, max_block=max_block)
        .toArrow()
        .sort_by("user_id")
    )
    assert (
        _recall_per_user(
            user_vectors @ game_vectors.T, to_matrix(result["scores"], 30)
        ).mean()
        >= 0.95
    )


def test_approximate_rankings_prune_candidates_and_are_independent_of_block_size(
    spark, sample_dir
):
    model = Inputs(spark, sample_dir).deployed_model()
    users_df = model.users.where(~is_zero("features"))
    clusters = fit_user_clusters(users_df, model.rank, 64, max_passes=1)
    candidate_counts = np.bincount(
        select_candidate_games(model.games, clusters, 100, 0.98).toArrow()["taste"]
    )
    assert (
        candidate_counts[
            clusters.of(to_matrix(users_df.toArrow()["features"], model.rank))
        ].mean()
        < model.games.count() / 8
    )

    broadcast_df = approximate_top_games(users_df, model.games, model.rank, 100)
    tiled_df = approximate_top_games(
        users_df.repartition(5), model.games, model.rank, 100, max_block=300
    )
    assert_same_rows(tiled_df.toArrow(), broadcast_df.toArrow())


def test_segments_are_independent_of_partitioning(spark, awkward_dir):
    model = Inputs(spark, awkward_dir).deployed_model()
    single_partition_rows, multi_partition_rows = (
        segment_by_direction(model.users.repartition(n), model.rank, 4).collect()
        for n in (1, 7)
    )
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)
    assert segment_by_direction(model.users.limit(0), model.rank, 4).collect() == []


def test_overlaps_aggregate_across_shards(spark, awkward_dir):
    played_df = filter_played(read_table(spark, awkward_dir, "playtime"))
    result_df = top_games_by_jaccard(played_df, 10, entries_per_shard=200)
    assert_same_rows(
        result_df.toArrow(), run_sql(awkward_dir, discovery_sql.MOST_OVERLAPPING_GAMES)
    )


@pytest.mark.parametrize(
    ("data", "explained"), [("awkward_dir", 0.3), ("sample_dir", 0.5)]
)
def test_segments_explain_variance_and_assign_most_users_to_nearest_centroid(
    spark, request, data, explained
):
    data_dir = request.getfixturevalue(data)
    vectors = to_vectors(Inputs(spark, data_dir).deployed_model().users, "user_id")
    rows = taste_segments(spark, data_dir).collect()
    assert len(rows) == len(vectors)
    assert {row.user_id: row.segment is not None for row in rows} == {
        user: x.any() for user, x in vectors.items()
    }

    assigned_rows = [row for row in rows if row.segment is not None]
    points = np.array(
        [
            vectors[row.user_id] / np.linalg.norm(vectors[row.user_id])
            for row in assigned_rows
        ]
    )
    segments, labels = np.unique(
        [row.segment for row in assigned_rows], return_inverse=True
    )
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(segments))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segments) <= set(range(16))
    np.testing.assert_allclose(
        [row.distance for row in assigned_rows],
        distances[range(len(labels)), labels],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        sum(row.distance for row in assigned_rows)
        <= (1 - explained) * ((points - points.mean(axis=0)) ** 2).sum()
    )
