"""Tests for the overlap between two models' candidate lists."""

from playshelf.functions.arrow import create_local_df
from playshelf.operators.metrics import compute_list_overlap

SCHEMA = "user_id bigint, app_ids array<bigint>"


def test_overlap_includes_only_users_with_both_lists(spark):
    lists_df = create_local_df(
        spark, [(1, [10, 20]), (2, [10, 30]), (3, [10]), (4, [])], SCHEMA
    )
    incumbent_df = create_local_df(
        spark, [(1, [20, 30]), (2, [30, 10]), (4, [10]), (5, [10])], SCHEMA
    )
    assert compute_list_overlap(lists_df, incumbent_df).first() == (4, 0.75)


def test_self_comparison_avoids_join(spark, capsys):
    lists_df = create_local_df(spark, [(1, [10, 20]), (2, [])], SCHEMA)
    overlap_df = compute_list_overlap(lists_df, lists_df)
    overlap_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert overlap_df.first() == (2, 1.0)
