"""Tests for reports, using tables small enough to verify by hand. All IDs and payloads are synthetic."""

import hashlib
import itertools
import json
from datetime import datetime
from math import log2, sqrt

import pytest

from playshelf.defaults import RANK, USER_ID_OFFSET
from playshelf.plans import maintenance, quality, trending
from tests.awkward_data import write_tables

DAY = datetime(2024, 3, 20)
LATER = datetime(2024, 3, 21)


def _find_holdout_users(holdout_games: set[int], n: int) -> list[int]:
    """Return the first `n` user IDs whose held-out games among 10, 20 and 30 are exactly `holdout_games`."""

    def get_holdout_games(user: int) -> set[int]:
        return {
            game
            for game in (10, 20, 30)
            if hashlib.md5(f"holdout:42:{user}:{game}".encode()).hexdigest() >= "c"
        }

    return list(
        itertools.islice(
            (
                user
                for user in itertools.count(USER_ID_OFFSET)
                if get_holdout_games(user) == holdout_games
            ),
            n,
        )
    )


ANN, BEN, CAT = _find_holdout_users(set(), 3)
[DAN], [EVE] = _find_holdout_users({10}, 1), _find_holdout_users({10, 20, 30}, 1)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a report job on the test tables and returns its sorted rows.

    Training playtimes are 10, 20 and 30 minutes for game 10, and ten times that for game 20.
    Dan's 40-minute row and all of Eve's rows are held out.
    """
    playtimes = {
        10: {ANN: 10, BEN: 20, CAT: 30, DAN: 40, EVE: 50},
        20: {ANN: 100, BEN: 200, DAN: 300, EVE: 100},
        30: {EVE: 7, ANN: 2},
    }

    def make_library_json(*games: int) -> str:
        return json.dumps({"response": {"games": [{"appid": game} for game in games]}})

    def make_listing_json(game: int) -> str:
        return json.dumps({game: {"success": game != 20, "data": {}}})

    def make_vector(first_component: float) -> list[float]:
        return [first_component] + [0.0] * (RANK - 1)

    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        playtime=[
            (user, game, None, minutes, DAY)
            for game, players in playtimes.items()
            for user, minutes in players.items()
        ],
        playtime_updates=[
            (1, ANN, 10, 999, False, DAY, DAY),
            (2, ANN, 10, 80, False, LATER, LATER),
            (3, BEN, 10, 20, False, DAY, DAY),
            (4, CAT, 10, 500, True, DAY, DAY),
            (5, CAT, 30, 9, False, DAY, DAY),
        ],
        user_factors=[
            (user - USER_ID_OFFSET, make_vector(x))
            for user, x in {BEN: 0, CAT: 1, DAN: 1, EVE: 0.5}.items()
        ],
        game_factors=[
            (game, make_vector(x)) for game, x in {10: 4, 20: 2, 30: 1, 40: 0.5}.items()
        ],
        page_requests=[
            (request_id, DAY, str(user))
            for request_id, user in enumerate([ANN, BEN, DAN])
        ],
        library_responses=[
            (1, DAN, DAY, make_library_json(20, 30)),
            (2, DAN, LATER, "<html>"),
            (3, DAN, LATER, make_library_json(10, 20)),
        ],
        detail_responses=[
            (game, game, DAY, make_listing_json(game)) for game in (10, 20, 30, 40)
        ],
        play_sessions=[
            (1, CAT, 30, DAY, 60, DAY),
            (2, CAT, 10, DAY, 5, DAY),
            (3, DAN, 50, DAY, 30, DAY),
        ],
        chart_responses=[(1, DAY, '{"10":{},"40":{}}')],
    )
    return lambda job, *args: [
        tuple(row) for row in sorted(job(spark, data_dir, *args).collect())
    ]


def _approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in sorted(rows)]


def test_cold_start_report(report):
    assert [
        row[1:] for row in report(quality.cold_start_report) if row[0] == "holdout"
    ] == [
        ("no_deviation", 0, 0),
        ("scored", 1, 0.25),
        ("unseen_game", 1, 0.25),
        ("unseen_user", 2, 0.5),
    ]


def test_threshold_sensitivity(report):
    expected = _approx_rows(
        (1, 11, 11, 5, 3, 3, 11 / 15),
        (50, 5, 5, 4, 2, 1, 5 / 8),
        (1000, 0, 0, 0, 0, 0, None),
    )
    assert report(quality.threshold_sensitivity, [1, 50, 1000]) == expected


def test_scaler_drift(report):
    """Game 10 has mean 30 and variance 250 over all rows, and its latest playtime updates are 80 and 20."""
    assert report(quality.scaler_drift) == _approx_rows(
        (10, 2, 20 / sqrt(250), 0.5), (30, 1, None, None)
    )


def test_chart_agreement(report):
    expected = [
        (10, 3, 1, 2, True),
        (30, 1, None, None, False),
        (40, None, 2, None, False),
        (50, 2, None, None, False),
    ]
    assert report(trending.chart_agreement) == expected


def test_library_changes(report):
    assert report(maintenance.library_changes) == [
        (3, 10, DAN, LATER, "added"),
        (3, 30, DAN, LATER, "removed"),
    ]
