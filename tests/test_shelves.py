"""Tests for the serving rules, using a single-user model that ranks games 1 to 30 in that order."""

from datetime import datetime, timedelta

import pytest

from playshelf.functions.arrow import create_local_df
from playshelf.operators import shelves
from playshelf.operators.model import FactorModel
from playshelf.operators.stored_shelves import StoredShelves
from playshelf.operators.timeline import played_showings, join_fetch_as_of
from playshelf.plans.serving import pages_for_ids, recommendation_feed
from playshelf.plans.serving_sql import PAGES
from playshelf.storage.tables import Table
from tests.awkward_data import BUSY_USER
from tests.comparing import assert_same_rows, run_sql

KNOWN, UNKNOWN = 1, 2
NOON = datetime(2024, 3, 8, 12)
TICK = timedelta(microseconds=1)


@pytest.fixture
def model(spark):
    users_df = create_local_df(
        spark, [(KNOWN, [1.0])], "user_id bigint, features array<float>"
    )
    return FactorModel(
        users_df,
        spark.range(1, 31).selectExpr("id AS app_id", "array(float(-id)) AS features"),
        rank=1,
    )


@pytest.fixture
def users(spark):
    return create_local_df(spark, zip([KNOWN, UNKNOWN]), "user_id bigint")


def _libraries(spark, owned_ids, fetch_id=1):
    rows = [] if owned_ids is None else [(KNOWN, fetch_id, list(owned_ids))]
    return create_local_df(
        spark, rows, "user_id bigint, fetch_id bigint, app_ids array<bigint>"
    )


def _create_catalog_df(spark, unavailable_ids):
    return create_local_df(
        spark,
        [(app_id, app_id not in unavailable_ids) for app_id in range(1, 50)],
        "app_id bigint, available boolean",
    )


def _create_chart_df(spark, app_ids):
    return create_local_df(spark, enumerate(app_ids, start=1), "pos int, app_id bigint")


@pytest.mark.parametrize(
    ("owned", "withdrawn", "shown"),
    [
        ([1, 2, 3], [5, 6], [4, *range(7, 16)]),
        ([1, 2, 3], range(4, 16), range(16, 24)),
        (range(1, 31), [], []),
        (None, [], range(1, 11)),
    ],
    ids=[
        "spares move up",
        "nothing beyond the shortlist does",
        "owns everything",
        "no library",
    ],
)
def test_personal_shelf(spark, users, model, owned, withdrawn, shown):
    shelf_df = shelves.personal_shelves(
        users, model, _libraries(spark, owned), _create_catalog_df(spark, withdrawn)
    )
    assert sorted(shelf_df.collect()) == [
        (KNOWN, pos, app_id, -app_id) for pos, app_id in enumerate(shown, start=1)
    ]


def test_popular_shelf_is_truncated_before_filtering_and_served_to_all_users(
    spark, users, model
):
    catalog_df = _create_catalog_df(spark, [2])
    personal_df = shelves.personal_shelves(
        users, model, _libraries(spark, range(1, 31)), catalog_df
    )
    pages_df = shelves.build_pages(
        users,
        personal_df,
        shelves.build_popular_shelf(
            _create_chart_df(spark, [3, 2, 1, 4]), catalog_df, size=3
        ),
    )
    slots = [(1, 3), (2, 1)]
    assert sorted(pages_df.collect()) == [
        (user, "popular", *slot, None) for user in (KNOWN, UNKNOWN) for slot in slots
    ]


def test_refilled_shelf_falls_back_to_chart(spark, users, model):
    libraries_df = _libraries(spark, range(1, 29))
    chart_df = _create_chart_df(spark, [30, 1, 29, 40, 41, 42])
    refilled_df = shelves.build_refilled_shelves(
        users, model, libraries_df, _create_catalog_df(spark, [29]), chart_df, size=3
    )
    assert sorted(refilled_df.collect()) == [
        *[(KNOWN, 1, 30, "model"), (KNOWN, 2, 40, "chart"), (KNOWN, 3, 41, "chart")],
        *[
            (UNKNOWN, 1, 30, "chart"),
            (UNKNOWN, 2, 1, "chart"),
            (UNKNOWN, 3, 40, "chart"),
        ],
    ]


def test_refresh_deletes_stale_rows_and_is_idempotent(spark, users, model, folder):
    store = StoredShelves(
        folder,
        model,
        shelves.ShelfLimits(n_candidates=4, shortlist_size=3, shelf_size=2),
    )
    store.build(users, _libraries(spark, []), _create_catalog_df(spark, []))
    updated_inputs = (
        users,
        _libraries(spark, [1], fetch_id=2),
        _create_catalog_df(spark, [3, 4]),
    )
    changes_df = store.refresh(*updated_inputs, "first")
    assert sorted(changes_df.collect()) == [
        (KNOWN, 1, 1, None, "removed"),
        (KNOWN, 2, 2, 1, "moved"),
    ]
    assert store.refresh(*updated_inputs, "second").collect() == []
    assert store.read().collect() == [(KNOWN, 1, 2)]


def test_refresh_with_new_model_rescores_all_users(spark, users, model, folder):
    limits = shelves.ShelfLimits(shelf_size=1)
    inputs = (_libraries(spark, []), _create_catalog_df(spark, []))
    StoredShelves(folder, model, limits, "old").build(users, *inputs)
    new_model = FactorModel(
        model.users.selectExpr(f"{UNKNOWN}L AS user_id", "features"),
        model.games,
        rank=1,
    )
    changes_df = StoredShelves(folder, new_model, limits, "new").refresh(
        users, *inputs, "inputs"
    )
    assert sorted(changes_df.collect()) == [
        (KNOWN, 1, 1, None, "removed"),
        (UNKNOWN, 1, None, 1, "added"),
    ]


def test_feed_quarantines_invalid_requests_and_overwrites_previous_feed(
    spark, awkward_dir, folder
):
    Table(folder / "feed").replace(spark.range(3))
    feed_df = recommendation_feed(spark, awkward_dir, folder.path, shelf_size=1)
    assert Table(folder / "feed").read().where("pos = 1").count() == feed_df.count() > 0
    statuses = {
        row.status for row in Table(folder / "invalid_requests").read().collect()
    }
    assert statuses == {"missing", "malformed", "out_of_range"}


def test_page_for_raw_user_id_matches_feed(spark, awkward_dir):
    page_df = pages_for_ids(
        spark, awkward_dir, [f" {BUSY_USER}", f"+{BUSY_USER}", "no id"]
    )
    assert_same_rows(
        page_df.toArrow(),
        run_sql(awkward_dir, f"FROM ({PAGES}) WHERE user_id = {BUSY_USER}"),
    )


def test_as_of_join_matches_latest_fetch_at_or_before_request_time(spark):
    request_times = [
        NOON - TICK,
        NOON,
        NOON + timedelta(days=1),
        NOON + timedelta(days=9),
    ]
    requests_df = create_local_df(
        spark,
        [(KNOWN, time) for time in request_times],
        "user_id bigint, requested_at timestamp_ntz",
    )
    fetches = [
        (KNOWN, NOON, 8),
        (KNOWN, NOON, 7),
        (KNOWN, NOON + timedelta(days=2), 1),
        (UNKNOWN, NOON, 9),
    ]
    fetches = create_local_df(
        spark, fetches, "user_id bigint, fetched_at timestamp_ntz, fetch_id bigint"
    )
    joined_df = join_fetch_as_of(requests_df, fetches, ["user_id"], "seen").orderBy(
        "requested_at"
    )
    assert [row.seen for row in joined_df.collect()] == [None, 8, 8, 1]


def test_attribution_window_includes_start_and_excludes_end(spark):
    week = timedelta(days=7)
    impressions_df = create_local_df(
        spark,
        [(KNOWN, 10, NOON)],
        "user_id bigint, app_id bigint, requested_at timestamp_ntz",
    )
    minutes_by_start = {
        NOON - TICK: 1,
        NOON: 10,
        NOON + week - TICK: 100,
        NOON + week: 1000,
    }
    schema = (
        "user_id bigint, app_id bigint, started_at timestamp_ntz, minutes_played int"
    )
    sessions_df = create_local_df(
        spark, [(KNOWN, 10, *session) for session in minutes_by_start.items()], schema
    )
    assert played_showings(impressions_df, sessions_df).collect() == [
        (KNOWN, 10, NOON, 2, 110, 1)
    ]
