"""Integration tests for offsets, settings and models passed between jobs. All IDs and lines are synthetic."""

import json
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from playshelf.plans import inputs_sql, serving, tuning
from playshelf.plans.inputs import Inputs
from playshelf.storage.tables import Table
from playshelf.streaming.pages import stream_recommendation_feed
from tests.awkward_data import GAMES, tables, write_tables
from tests.brute_force import solve_users, to_vectors
from tests.comparing import run_sql

DAY = datetime(2024, 2, 1)


@pytest.fixture
def small_ids_dir(tmp_path) -> str:
    """Write a dataset with user IDs from 1000 (far below the default offset) and a page request from user 1003."""
    rng = random.Random(1)
    playtime = [
        (user, game, None, rng.randrange(5, 500), DAY)
        for user in range(1000, 1060)
        for game in GAMES[:30]
    ]
    return write_tables(
        tmp_path / "data",
        **tables() | {"playtime": playtime, "page_requests": [(1, DAY, "1003")]},
    )


def test_default_trials_on_archived_export_satisfy_invariants(spark, sample_dir):
    trials = {
        row.trial: row
        for row in tuning.export_tune_and_train(spark, sample_dir).collect()
    }
    settings = [(rank, 0.1, 1) for rank in (8, 10, 12, 16, 30, 40, 50)] + [
        (30, 0.1, 10),
        (30, 1, 1),
        (30, 1, 10),
    ]
    settings.append(settings[min(range(10), key=lambda i: trials[i + 1].rmse)])
    assert [row[:6] for row in sorted(trials.values())] == [
        (i, *row, 10, 42) for i, row in enumerate(settings, 1)
    ]
    assert all(
        row.rmse <= 1.05 * row.zero_rmse and row.train_ratio < 0.99
        for row in trials.values()
    )
    for better_fit, worse_fit in [(7, 1), (5, 9), (10, 9)]:
        assert trials[better_fit].train_ratio < trials[worse_fit].train_ratio


def test_cold_start_recommendations_use_library_playtime(spark, sample_dir):
    def fetch_rows(query: str) -> list[tuple]:
        return [tuple(row.values()) for row in run_sql(sample_dir, query).to_pylist()]

    game_vectors = to_vectors(
        Inputs(spark, sample_dir).deployed_model().games, "app_id"
    )
    stats = {
        game: (mean, stddev)
        for game, _, mean, stddev in fetch_rows(inputs_sql.GAME_STATS)
        if stddev and game in game_vectors
    }
    names = dict(fetch_rows(f"SELECT app_id, name FROM ({inputs_sql.AVAILABLE_GAMES})"))
    cold_start_users = fetch_rows(
        f"""
        SELECT user_id, app_ids, payload FROM ({inputs_sql.LIBRARIES}) JOIN library_responses USING (user_id, fetch_id)
        SEMI JOIN ({inputs_sql.REQUESTERS}) USING (user_id) ANTI JOIN ({inputs_sql.USER_VECTORS}) USING (user_id)"""
    )
    expected = []
    for user, owned, payload in sorted(cold_start_users):
        minutes = defaultdict(int)
        for entry in json.loads(payload)["response"]["games"]:
            if entry.get("appid") in stats and isinstance(
                entry.get("playtime_forever"), int
            ):
                minutes[entry["appid"]] = max(
                    minutes[entry["appid"]], entry["playtime_forever"]
                )
        z_scores = [
            (user, game, (n - stats[game][0]) / stats[game][1])
            for game, n in minutes.items()
            if n >= 5
        ]
        if any(z > 0 for _, _, z in z_scores):
            user_vector = solve_users(z_scores, game_vectors)[user]
            top_games = sorted(
                game_vectors, key=lambda game: (-game_vectors[game] @ user_vector, game)
            )[:100]
            candidates = [game for game in top_games if game not in owned][:20]
            for pos, game in enumerate(
                [game for game in candidates if game in names][:10], 1
            ):
                expected.append(
                    (
                        user,
                        pos,
                        game,
                        pytest.approx(game_vectors[game] @ user_vector),
                        names[game],
                        len(z_scores),
                    )
                )
    assert (
        sorted(serving.newcomer_library_shelf(spark, sample_dir).collect())
        == expected
        != []
    )
