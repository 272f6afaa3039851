"""Tests that an ALS sweep task bounds its memory use by processing users in small chunks."""

import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playshelf.operators import sweeps
from playshelf.operators.least_squares import FitSettings
from playshelf.operators.scoring import GameBlock


@pytest.mark.parametrize(
    ("random_users", "precision"),
    [(True, np.float32), (False, np.float32), (False, np.float64)],
)
def test_task_peak_memory_is_bounded_for_one_million_ratings(random_users, precision):
    settings, n_users = FitSettings(), 10_000
    games = GameBlock(
        np.arange(100), np.random.default_rng(1).normal(size=(100, settings.rank))
    )
    ratings = np.ones((n_users, 5), sweeps._CELL)
    ratings["app_id"] = np.arange(ratings.size).reshape(ratings.shape) % len(games.ids)
    batch = pa.record_batch(
        {"user_id": np.arange(n_users), "cells": [row.tobytes() for row in ratings]}
    )
    tracemalloc.start()
    try:
        output_batches = list(
            sweeps._build_game_equations(
                itertools.repeat(batch, 20), games, settings, random_users, precision
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(map(len, output_batches)) == len(games.ids)
    assert peak_bytes < 30e6
