"""Tests for scaling, splitting, sampling, ID assignment and approximate aggregations."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from playshelf.functions.arrow import create_local_df
from playshelf.operators.interactions import prefilter_by_users
from playshelf.operators.numbering import (
    build_user_index,
    extend_user_index,
    assign_sequential_ids,
)
from playshelf.operators.sampling import sample_fixed_size
from playshelf.operators.scaling import GroupScaler, compute_group_stats
from playshelf.operators.splits import mark_holdout, assign_folds
from playshelf.plans import inputs_sql, trending_sql
from playshelf.plans.quality import QUANTILES, approx_playtime_quantiles
from playshelf.plans.trending import approx_two_week_players
from playshelf.sources.tables import read_table
from playshelf.storage.tables import Table
from tests.comparing import run_sql

PLAYTIME_SCHEMA = "app_id bigint, playtime_forever int"
TRAINING_ROWS = [(1, 10), (1, 20), (1, 30), (2, 50), (3, 7), (3, 7)]
HOLDOUT_ROWS = [(1, 40), (1, 5), (1, None), (2, 60), (3, 9), (4, 10)]


def test_scaler_drops_games_with_zero_or_missing_training_stddev(spark):
    train_df = create_local_df(spark, TRAINING_ROWS, PLAYTIME_SCHEMA)
    scaler = GroupScaler().fit(train_df)
    assert sorted(scaler.stats.collect()) == [
        (1, 3, 20, 10),
        (2, 1, 50, None),
        (3, 2, 7, 0),
    ]
    assert sorted(row.z for row in scaler.transform(train_df).collect()) == [-1, 0, 1]
    assert sorted(
        scaler.transform(
            create_local_df(spark, HOLDOUT_ROWS, PLAYTIME_SCHEMA)
        ).collect()
    ) == [(1, 5, -1.5), (1, 40, 2)]


def test_scaler_saves_and_loads_as_ml_pipeline_stage(spark, folder):
    scaler = GroupScaler(["shop"], "price", "score")
    Pipeline(stages=[scaler]).fit(
        create_local_df(spark, TRAINING_ROWS, "shop int, price int")
    ).save((folder / "saved").path)
    scaled_df = PipelineModel.load((folder / "saved").path).transform(
        create_local_df(spark, HOLDOUT_ROWS, "shop int, price int")
    )
    assert sorted(row.score for row in scaled_df.collect()) == [-1.5, 2]


def test_constant_values_have_zero_stddev_across_partitions(spark):
    df = spark.range(0, 4999, numPartitions=7).selectExpr(
        "id % 50 AS app_id", "0.1D * (id % 50) AS playtime_forever"
    )
    assert {row.stddev for row in compute_group_stats(df).collect()} == {0}


def test_splits_have_expected_proportions_and_are_independent(spark):
    df = assign_folds(
        mark_holdout(
            spark.range(48_000).selectExpr("id div 7 AS user_id", "id % 7 AS app_id")
        )
    )
    split_counts = df.groupBy("is_test", "is_val", "fold").count().collect()
    assert len(split_counts) == 12
    for is_test, is_val, _, count in split_counts:
        assert count == pytest.approx(
            1000 * (1 if is_test else 3) * (1 if is_val else 3), rel=0.1
        )


def test_duplicate_rows_are_sampled_independently_regardless_of_partitioning(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 300 ELSE id + 1000 END AS value"
    )
    sample_counts = Counter(row.value for row in sample_fixed_size(df, 3000).collect())
    assert sample_counts.total() == 3000
    assert sample_counts[-1] == pytest.approx(1000, abs=100)
    assert max(sample_counts[value] for value in range(300)) < 30
    assert sample_counts == Counter(
        row.value for row in sample_fixed_size(df.repartition(5), 3000).collect()
    )


def test_sample_returns_all_rows_when_size_exceeds_population(spark):
    population_df = spark.range(9).selectExpr("id div 3 AS value")
    assert sorted(sample_fixed_size(population_df, 10).collect()) == sorted(
        population_df.collect()
    )


def test_prefilter_applies_only_when_users_fit_broadcast_limit(spark):
    df = spark.range(10).toDF("user_id")
    users_df = spark.range(3).toDF("user_id")
    assert [
        prefilter_by_users(df, users_df, max_broadcast).count()
        for max_broadcast in (3, 2)
    ] == [3, 10]


def test_sequential_ids_are_contiguous_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df = assign_sequential_ids(
            spark.range(10_000).selectExpr("(id % 5000) * -7 AS key"),
            "key",
            "no",
            first=10,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row.no for row in sorted(indexed_df.collect())] == list(range(10, 5010))


def test_extend_user_index_preserves_existing_ids_and_is_idempotent(spark, folder):
    index = Table(folder)
    build_user_index(index, create_local_df(spark, zip([50, 30, 50]), "user_id bigint"))
    for _ in range(2):
        extend_user_index(
            index, create_local_df(spark, zip([40, 30, 10]), "user_id bigint")
        )
    assert sorted(index.read().collect()) == [
        (10, 2, True),
        (30, 0, False),
        (40, 3, True),
        (50, 1, False),
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    sorted_playtime_sql = f"""
        SELECT app_id, list_sort(list(playtime_forever)) AS minutes FROM ({inputs_sql.INTERACTIONS}) GROUP BY ALL"""
    playtimes = {
        row["app_id"]: row["minutes"]
        for row in run_sql(data_dir, sorted_playtime_sql).to_pylist()
    }
    estimates = approx_playtime_quantiles(spark, data_dir).collect()
    assert {row.app_id: row.n_rows for row in estimates} == {
        app_id: len(minutes) for app_id, minutes in playtimes.items()
    }
    for row in estimates:
        tolerance = 0.005 * row.n_rows + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(playtimes[row.app_id], row[name]) + 1
            max_rank = bisect_right(playtimes[row.app_id], row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.n_rows
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_approx_two_week_players_is_close_to_exact_count(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sort_keys = [("chart_date", "ascending"), ("app_id", "ascending")]
    estimated = approx_two_week_players(spark, data_dir).toArrow().sort_by(sort_keys)
    exact = run_sql(data_dir, trending_sql.EXACT_WINDOW_PLAYERS).sort_by(sort_keys)
    assert (
        estimated.drop_columns("n_players").to_pydict()
        == exact.drop_columns("n_players").to_pydict()
    )
    exact_counts = exact["n_players"].to_numpy()
    assert (
        np.abs(estimated["n_players"].to_numpy() - exact_counts)
        <= np.maximum(1, 0.05 * exact_counts)
    ).all()
