"""Tests that retraining trial steps prune candidates before sorting and still return complete results."""

import numpy as np
import pytest

from playshelf.operators.metrics import select_holdout_users
from playshelf.operators.scoring import select_top_n_columns
from playshelf.storage.tables import RankedTable


@pytest.mark.parametrize("n_values", [1, 3, 300, 10**9])
@pytest.mark.parametrize(("width", "n"), [(64, 1), (640, 10), (2771, 10)])
def test_top_n_matches_stable_sort_on_wide_rows(width, n, n_values):
    rng = np.random.default_rng(2)
    scores = rng.integers(n_values, size=(200, width)).astype(float)
    scores[rng.random(scores.shape) < np.linspace(0, 1, 200)[:, None]] = -np.inf
    columns, values = select_top_n_columns(scores, n)
    assert np.array_equal(columns, np.argsort(-scores, axis=1, kind="stable")[:, :n])
    assert np.array_equal(values, np.take_along_axis(scores, columns, axis=1))


def test_top_n_prunes_wide_rows_before_argpartition(monkeypatch):
    scores = np.random.default_rng(3).normal(size=(20, 3000))
    sizes = []
    argpartition = np.argpartition
    monkeypatch.setattr(
        np,
        "argpartition",
        lambda arr, k, axis: sizes.append(arr.size) or argpartition(arr, k, axis),
    )
    select_top_n_columns(scores, 10)
    assert sum(sizes) < scores.size / 5


def test_ranked_table_replace_ranks_only_duplicate_keys(spark, folder, monkeypatch):
    original_newest = RankedTable._newest
    candidate_counts = []

    def spy_newest(self, parts):
        candidate_counts.extend(part.count() for part in parts)
        return original_newest(self, parts)

    monkeypatch.setattr(RankedTable, "_newest", spy_newest)
    table = RankedTable(folder, ["key"], ["version"])
    table.replace(
        spark.range(1010).selectExpr("nullif(id % 1000, 0) AS key", "id AS version")
    )
    assert sum(candidate_counts) < 30
    stored_rows = table.read().select("version", "key").collect()
    assert sorted(stored_rows) == [
        (version, version % 1000 or None) for version in range(10, 1010)
    ]


def test_holdout_users_have_positives_in_both_splits_and_distinct_games(spark):
    rows = [
        (1, 10, 1.0, False),
        (1, 10, -1.0, False),
        (1, 11, 0.0, False),
        (1, 12, 2.0, True),
        (1, 12, 1.0, True),
    ]
    rows += [
        (1, 13, -1.0, True),
        (2, 10, 1.0, False),
        (2, 12, 0.0, True),
        (3, 10, -1.0, False),
        (3, 12, 1.0, True),
    ]
    scaled_df = spark.createDataFrame(
        rows, "user_id bigint, app_id bigint, z double, is_test boolean"
    )
    assert select_holdout_users(scaled_df).collect() == [(1, [12], [10, 11])]
