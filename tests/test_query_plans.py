"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from playshelf.plans import ingest, maintenance, preparation, serving, trending
from playshelf.storage.scratch import stage
from tests.comparing import sum_operator_metric


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain_job(job) -> str:
        job(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_playtime_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(preparation.game_playtime_stats)
    [pushed_filters] = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(playtime_forever,5)" in pushed_filters
        and "LessThanOrEqual(user_id," in pushed_filters
    )
    assert (
        "ReadSchema: struct<user_id:bigint,app_id:bigint,playtime_forever:int>" in plan
    )
    assert "partial_stddev_samp" in plan


def test_trending_chart_pushes_down_two_week_filter(plan_of):
    [pushed_filters] = re.findall(
        "PushedFilters: .*", plan_of(trending.trending_top_100)
    )
    assert "GreaterThanOrEqual(started_at,2024-03-11T00:00)" in pushed_filters
    assert "LessThan(started_at,2024-03-25T00:00)" in pushed_filters


@pytest.mark.parametrize(
    "job",
    [preparation.playtime_zscores, preparation.fold_scaling],
    ids=lambda job: job.__name__,
)
def test_scaling_does_not_shuffle_playtime_rows(spark, sample_dir, monkeypatch, job):
    staged_dfs = []
    for module in ("plans.inputs", "operators.scaling"):
        monkeypatch.setattr(
            f"playshelf.{module}.stage", lambda df: staged_dfs.append(df) or stage(df)
        )
    dfs = [job(spark, sample_dir), *staged_dfs]
    row_counts = [len(df.collect()) for df in dfs]
    n_shuffled = sum(
        sum_operator_metric(df, "Exchange", "shuffleRecordsWritten") for df in dfs
    )
    assert 0 < n_shuffled <= min(row_counts) < row_counts[0] / 2


@pytest.mark.parametrize(
    "job",
    [ingest.response_health, ingest.request_id_parsing],
    ids=lambda job: job.__name__,
)
def test_parsing_uses_no_python_udfs(plan_of, job):
    assert not re.search("Python|Arrow|Pandas", plan_of(job))


def test_library_payload_is_validated_once(plan_of):
    """A single validation hashes the payload twice: once to append the marker and once to check for it."""
    assert plan_of(serving.unowned_shortlist).count("xxhash64(payload") == 2


def test_windows_are_partitioned_by_user_and_minute(plan_of):
    plan = plan_of(maintenance.library_changes)
    partition_specs = re.findall(
        r"windowspecdefinition\((user_id#\d+L, _minute#\d+L)[, ]", plan
    )
    assert len(partition_specs) == plan.count("windowspecdefinition") == 2
