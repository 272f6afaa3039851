"""Stored tables reach the same final state regardless of batching, interruptions and replays."""

from datetime import date, datetime

import pytest

from playshelf.operators.readings import CurrentPlaytime
from playshelf.operators.stored_shelves import StoredShelves
from playshelf.plans import (
    inputs_sql,
    maintenance,
    maintenance_sql,
    trending,
    trending_sql,
)
from playshelf.sources.tables import read_table
from playshelf.storage.tables import KeyedTable
from tests.awkward_data import tables, write_tables
from tests.comparing import assert_same_rows, run_sql


def test_interrupted_upsert_resumes_and_replay_is_idempotent(
    spark, awkward_dir, folder, stopped_at_commit
):
    playtime = CurrentPlaytime(folder / "playtime")
    with stopped_at_commit(3):
        maintenance.playtime_upsert(spark, awkward_dir, folder.path, n_batches=2)
    assert playtime.table.current().version == 2 and playtime.read().count() > 0

    merged_df = maintenance.playtime_upsert(
        spark, awkward_dir, folder.path, n_batches=1
    )
    assert_same_rows(
        merged_df.toArrow(), run_sql(awkward_dir, maintenance_sql.CURRENT_PLAYTIME)
    )
    assert playtime.table.current().version == 3
    assert playtime.changes(
        read_table(spark, awkward_dir, "playtime_updates")
    ).isEmpty()


def test_late_arriving_stale_update_does_not_restore_deleted_row(
    spark, tmp_path, folder
):
    def make_update(
        update_id: int, is_removed: bool, read_day: int, arrival_day: int
    ) -> tuple:
        return (
            update_id,
            1,
            10,
            99,
            is_removed,
            datetime(2024, 2, read_day),
            datetime(2024, 2, arrival_day),
        )

    initial_rows = [(1, 10, None, 50, datetime(2024, 1, 1))]
    data_dir = write_tables(
        tmp_path / "data",
        playtime=initial_rows,
        playtime_updates=[make_update(1, True, 5, 5)],
    )
    assert maintenance.playtime_upsert(spark, data_dir, (folder / "out").path).isEmpty()
    write_tables(tmp_path / "data", playtime_updates=[make_update(2, False, 4, 20)])
    assert maintenance.playtime_upsert(spark, data_dir, (folder / "out").path).isEmpty()
    write_tables(tmp_path / "data", playtime_updates=[make_update(3, False, 6, 21)])
    restored_df = maintenance.playtime_upsert(spark, data_dir, (folder / "out").path)
    assert restored_df.collect() == [(1, 10, 99, datetime(2024, 2, 6))]


@pytest.mark.parametrize(
    "commit_no",
    [2, 4, 5],
    ids=["before the first sums", "changes noted", "readings ahead"],
)
def test_stats_count_each_batch_once_after_interruption(
    spark, awkward_dir, folder, stopped_at_commit, commit_no
):
    with stopped_at_commit(commit_no):
        maintenance.game_stats_refresh(spark, awkward_dir, folder.path, n_batches=2)
    stats_df = maintenance.game_stats_refresh(
        spark, awkward_dir, folder.path, n_batches=commit_no - 1
    )
    assert_same_rows(
        stats_df.toArrow(), run_sql(awkward_dir, maintenance_sql.CURRENT_GAME_STATS)
    )
    assert stats_df.where("app_id = 5000").first().stddev_minutes == 0


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (maintenance.playtime_upsert, [(1, 10, 99), (3, 10, 500)]),
        (maintenance.game_stats_refresh, [(10, 2, 299.5)]),
    ],
    ids=["readings", "statistics"],
)
def test_merges_late_batch_with_equal_or_earlier_timestamps(
    spark, tmp_path, stopped_at_commit, job, expected
):
    read_at = datetime(2024, 2, 1)
    arrived_at = datetime(2024, 2, 9)
    output_dir = str(tmp_path / "out")
    initial_rows = [
        (user_id, 10, None, minutes, datetime(2024, 1, 1))
        for user_id, minutes in [(1, 50), (2, 60)]
    ]
    first_batch = [(1, 1, 10, 99, False, read_at, arrived_at)]
    late_batch = [
        (2, 2, 10, None, True, read_at, arrived_at),
        (3, 3, 10, 500, False, read_at, datetime(2024, 2, 2)),
    ]
    data_dir = write_tables(
        tmp_path / "data", playtime=initial_rows, playtime_updates=first_batch
    )
    job(spark, data_dir, output_dir)
    write_tables(tmp_path / "data", playtime_updates=late_batch)
    with stopped_at_commit(2):
        job(spark, data_dir, output_dir)
    assert (
        sorted(row[:3] for row in job(spark, data_dir, output_dir).collect())
        == expected
    )

    files_before = sorted(tmp_path.rglob("*"))
    assert (
        sorted(row[:3] for row in job(spark, data_dir, output_dir).collect())
        == expected
    )
    assert sorted(tmp_path.rglob("*")) == files_before


def test_shelf_refresh_adds_new_users_and_is_idempotent(
    spark, tmp_path, folder, stopped_at_commit, monkeypatch
):
    table_rows, output_dir = tables(), folder / "out"
    data_dir = write_tables(
        tmp_path / "data",
        **table_rows | {"page_requests": table_rows["page_requests"][:60]},
    )
    with stopped_at_commit(6):
        maintenance.shelf_refresh(spark, data_dir, output_dir.path)
    changes_df = maintenance.shelf_refresh(spark, data_dir, output_dir.path)
    assert_same_rows(
        changes_df.toArrow(), run_sql(data_dir, maintenance_sql.SHELF_CHANGES)
    )

    write_tables(tmp_path / "data", page_requests=table_rows["page_requests"])
    changes_df, table = maintenance.shelf_refresh(
        spark, data_dir, output_dir.path
    ), KeyedTable(output_dir / "shelves", ["user_id"])
    assert {row.change for row in changes_df.collect()} == {"added"}
    expected = run_sql(
        data_dir, f"SELECT user_id, pos, app_id FROM ({inputs_sql.PERSONAL_SHELVES})"
    )
    assert_same_rows(table.read().toArrow(), expected)

    files_before = sorted(tmp_path.rglob("*"))
    monkeypatch.setattr(
        StoredShelves, "_shortlisted", lambda *_: pytest.fail("somebody was scored")
    )
    assert_same_rows(
        maintenance.shelf_refresh(spark, data_dir, output_dir.path).toArrow(),
        changes_df.toArrow(),
    )
    assert sorted(tmp_path.rglob("*")) == files_before


def test_catalog_history_resumes_with_different_batch_count(
    spark, awkward_dir, folder, stopped_at_commit
):
    with stopped_at_commit(4):
        maintenance.catalog_history(spark, awkward_dir, folder.path, n_batches=5)
    history_df = maintenance.catalog_history(
        spark, awkward_dir, folder.path, n_batches=1
    )
    assert_same_rows(
        history_df.toArrow(), run_sql(awkward_dir, maintenance_sql.LISTING_VERSIONS)
    )


def test_backfill_rerun_overwrites_only_target_date_partition(
    spark, awkward_dir, tmp_path, folder
):
    output_dir = (folder / "out").path
    day1 = date(2024, 3, 9)
    day2 = date(2024, 3, 10)
    day3 = date(2024, 3, 11)
    trending.daily_trending_backfill(spark, awkward_dir, output_dir, day1, day3)
    empty_sessions_dir = write_tables(tmp_path / "data", play_sessions=[])
    trending.daily_trending_backfill(spark, empty_sessions_dir, output_dir, day2, day2)

    table = KeyedTable(folder / "out" / "charts", ["chart_date"])
    other_dates_sql = f"FROM ({trending_sql.POINT_IN_TIME_CHARTS}) WHERE chart_date IN ('{day1}', '{day3}')"
    assert_same_rows(table.read().toArrow(), run_sql(awkward_dir, other_dates_sql))
    assert f"chart_date={day1}" in (table.folder / table.current().parts[0]).names()
