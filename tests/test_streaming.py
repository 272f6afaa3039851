"""Tests that streaming jobs match batch results across out-of-order rows, multiple micro-batches and restarts."""

import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playshelf.defaults import N_USER_BUCKETS, USER_ID_OFFSET
from playshelf.operators import shelves
from playshelf.operators.timeline import played_showings
from playshelf.plans import extract_sql
from playshelf.plans.inputs import Inputs
from playshelf.plans.serving import recommendation_feed
from playshelf.sources.tables import SCHEMAS, read_table, stream_table
from playshelf.storage.tables import Table, hash_bucket
from playshelf.streaming import (
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    pages,
    pages_sql,
)
from playshelf.streaming.retraining import LiveRecommender, retrain_while_serving
from tests.awkward_data import BUSY_USER, tables, write_tables
from tests.comparing import assert_same_rows, sum_operator_metric, run_sql

# (job, streamed tables, reference SQL, commits per micro-batch)
STREAMS = [
    (pages.stream_recommendation_feed, ["page_requests"], pages_sql.PAGE_RESPONSES, 3),
    (
        pages.stream_recommendation_hits,
        ["page_requests", "play_sessions"],
        pages_sql.HITS,
        4,
    ),
    (loading.stream_session_playtime, ["play_sessions"], loading_sql.SESSION_TOTALS, 1),
    (
        loading.stream_owned_games,
        ["library_responses"],
        loading_sql.CURRENT_LIBRARIES,
        2,
    ),
    (
        monitoring.stream_trending_chart,
        ["play_sessions"],
        monitoring_sql.DAILY_CHARTS,
        2,
    ),
    (
        monitoring.stream_model_error,
        ["playtime_updates"],
        monitoring_sql.DAILY_ERRORS,
        1,
    ),
]


def _remove_last_checkpoint_commit(out: Path) -> None:
    """Simulate a crash between the job's last table commit and Spark's checkpoint commit."""
    for file in (out / "checkpoint" / "commits").glob("*1*"):
        file.unlink()


@pytest.mark.parametrize(
    ("job", "streamed", "statement", "n_commits"),
    STREAMS,
    ids=[s[0].__name__ for s in STREAMS],
)
def test_stream_output_is_exactly_once_across_restarts(
    spark, tmp_path, stopped_at_commit, job, streamed, statement, n_commits
):
    rows, out = tables(), str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path / "data", **rows | {name: rows[name][::2] for name in streamed}
    )
    job(spark, data_dir, out)
    write_tables(
        tmp_path / "data",
        **{name: rows[name][1::2] + rows[name][:40] for name in streamed},
    )
    with stopped_at_commit(n_commits):
        job(spark, data_dir, out)

    expected = run_sql(data_dir, statement)
    assert_same_rows(job(spark, data_dir, out).toArrow(), expected)
    _remove_last_checkpoint_commit(tmp_path / "out")
    assert_same_rows(job(spark, data_dir, out).toArrow(), expected)


def test_returning_user_is_rescored_only_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    requested_at = datetime(2024, 3, 1)
    unknown_user = USER_ID_OFFSET + 987_654
    scored_users = []
    data_dir = write_tables(tmp_path / "data", **tables() | {"page_requests": []})
    out = str(tmp_path / "out")
    personal_shelves = shelves.personal_shelves

    def spy_personal_shelves(users_df, *args):
        scored_users.append(sorted(row.user_id for row in users_df.collect()))
        return personal_shelves(users_df, *args)

    def request_recommendations(request_id: int) -> list[int]:
        requests = [
            (request_id, requested_at, str(BUSY_USER)),
            (-request_id, requested_at, str(unknown_user)),
        ]
        write_tables(tmp_path / "data", page_requests=requests)
        responses = {
            row.request_id: row
            for row in pages.stream_recommendation_feed(spark, data_dir, out).collect()
        }
        assert responses[-request_id].personal == []
        return responses[request_id].personal

    monkeypatch.setattr(shelves, "personal_shelves", spy_personal_shelves)
    purchased_game, *other_games = request_recommendations(1)
    assert request_recommendations(2) == [purchased_game, *other_games]
    assert scored_users == [[BUSY_USER, unknown_user], []]

    library = json.dumps({"response": {"games": [{"appid": purchased_game}]}})
    write_tables(
        tmp_path / "data",
        library_responses=[(10**6, BUSY_USER, datetime(2030, 1, 1), library)],
    )
    assert purchased_game not in request_recommendations(3)


def test_sessions_join_to_requests_from_preceding_week(spark, tmp_path):
    rows = tables()
    out = str(tmp_path / "out")
    cutoff = datetime(2024, 3, 14)
    requests = rows["page_requests"]
    sessions = rows["play_sessions"]
    initial_rows = {
        "page_requests": [request for request in requests if request[1] < cutoff],
        "play_sessions": [session for session in sessions if session[3] < cutoff],
    }
    data_dir = write_tables(tmp_path / "data", **rows | initial_rows)
    pages.stream_recommendation_hits(spark, data_dir, out)
    write_tables(tmp_path / "data", page_requests=requests, play_sessions=sessions)
    hits_df = pages.stream_recommendation_hits(spark, data_dir, out)
    assert_same_rows(hits_df.toArrow(), run_sql(data_dir, pages_sql.HITS))


def test_late_session_scans_only_affected_weeks_and_bucket(
    spark, tmp_path, monkeypatch
):
    rows = tables()
    out = str(tmp_path / "out")
    scanned_row_counts = []
    data_dir = write_tables(tmp_path / "data", **rows)
    hit = min(pages.stream_recommendation_hits(spark, data_dir, out).collect())
    requested_at = next(
        request[1] for request in rows["page_requests"] if request[0] == hit.request_id
    )
    write_tables(
        tmp_path / "data",
        play_sessions=[
            (0, hit.user_id, hit.app_id, requested_at, 9, datetime(2024, 6, 1))
        ],
    )

    def spy_played_showings(impressions_df, sessions_df, **kwargs):
        sessions_df.collect()
        scanned_row_counts.append(
            sum_operator_metric(sessions_df, "Scan parquet", "numOutputRows")
        )
        return played_showings(impressions_df, sessions_df, **kwargs)

    monkeypatch.setattr(pages, "played_showings", spy_played_showings)
    hits_df = pages.stream_recommendation_hits(spark, data_dir, out)
    assert_same_rows(hits_df.toArrow(), run_sql(data_dir, pages_sql.HITS))
    sessions_df = read_table(spark, data_dir, "play_sessions").withColumn(
        "bucket", hash_bucket("user_id", N_USER_BUCKETS)
    )
    bucket_sessions = sessions_df.where(
        sessions_df.bucket == sessions_df.where("session_id = 0").first().bucket
    ).collect()
    window_sessions = [
        session
        for session in bucket_sessions
        if abs(session.started_at - requested_at) < timedelta(weeks=2)
    ]
    assert (
        0
        < sum(scanned_row_counts)
        <= len(window_sessions)
        < len(rows["play_sessions"]) / 2
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (pages.stream_recommendation_feed, pages_sql.PAGE_RESPONSES),
        (pages.stream_recommendation_hits, pages_sql.HITS),
    ],
    ids=["feed", "hits"],
)
def test_hot_user_requests_trigger_aqe_skew_join(spark, tmp_path, job, statement):
    rows, start = tables(), datetime(2024, 2, 1)
    rows["page_requests"] += [
        (1000 + i, start + timedelta(minutes=9 * i), str(BUSY_USER))
        for i in range(8000)
    ]
    data_dir = write_tables(tmp_path / "data", **rows)
    # Scale down Spark's size thresholds to match the small test tables.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    first_id = status_store.executionsList().last().executionId()

    assert_same_rows(job(session, data_dir).toArrow(), run_sql(data_dir, statement))
    executions = (
        status_store.execution(i)
        for i in range(first_id, status_store.executionsList().last().executionId() + 1)
    )
    assert any(
        "skew=true" in execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def test_export_files_load_exactly_once_regardless_of_arrival_time(
    spark, tmp_path, folder, stopped_at_commit
):
    lines = tables()["export_lines"]
    out = folder / "out"
    data_dir = write_tables(
        tmp_path / "data",
        export_lines=[line for line in lines if line[0] == "plain.csv"],
    )
    loading.stream_export_load(spark, data_dir, out.path)
    write_tables(
        tmp_path / "data",
        export_lines=[line for line in lines if line[0] != "plain.csv"],
    )
    with stopped_at_commit(2):
        loading.stream_export_load(spark, data_dir, out.path)

    audit_df = loading.stream_export_load(spark, data_dir, out.path)
    assert_same_rows(audit_df.toArrow(), run_sql(data_dir, loading_sql.FILE_AUDIT))
    assert_same_rows(
        Table(out / "playtime").read().toArrow(),
        run_sql(data_dir, extract_sql.LOADED_ROWS),
    )
    quarantined = run_sql(data_dir, extract_sql.QUARANTINED_LINES).drop_columns(
        "line_no"
    )
    assert_same_rows(Table(out / "quarantine").read().toArrow(), quarantined)


def test_loads_file_with_old_modification_time(spark, tmp_path, folder):
    (tmp_path / "landing").mkdir()
    for name, days_old in (("new.csv", 0), ("old.csv", 400)):
        file = tmp_path / "landing" / name
        file.write_text(f"{USER_ID_OFFSET}\t10\t7\n")
        os.utime(file, (time.time() - days_old * 86_400,) * 2)
        audit_df = loading.stream_export_folder(
            spark, (folder / "landing").path, (folder / "out").path
        )
    assert sorted(audit_df.collect()) == [
        ("new.csv", 0, 1, 0, 7),
        ("old.csv", 0, 1, 0, 7),
    ]


def test_empty_source_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    (tmp_path / "play_sessions.parquet").mkdir()
    original_conf = spark.conf.getAll
    assert loading.stream_session_playtime(spark, str(tmp_path)).isEmpty()
    assert spark.conf.getAll == original_conf


def test_running_request_stream_switches_to_promoted_model(
    spark, sample_dir, tmp_path, folder
):
    rows = {
        name: [
            tuple(row.values())
            for row in pq.read_table(
                os.path.join(sample_dir, f"{name}.parquet")
            ).to_pylist()
        ]
        for name in SCHEMAS
    }
    requests = rows["page_requests"]
    negated_factors = [
        (user_idx, [-value for value in features])
        for user_idx, features in rows["user_factors"]
    ]
    initial_rows = {
        "page_requests": requests[:100],
        "playtime_updates": rows["playtime_updates"][:10],
        "user_factors": negated_factors,
    }
    data_dir = write_tables(tmp_path / "data", **rows | initial_rows)

    recommender = LiveRecommender(
        Inputs(spark, data_dir), folder / "out", retrain_after=100, n_sweeps=1
    )
    serving_query = recommender.start_serving(
        stream_table(spark, data_dir, "page_requests"), "1 second"
    )
    retraining_query = recommender.start_retraining(
        stream_table(spark, data_dir, "playtime_updates"), "1 second"
    )
    try:
        serving_query.processAllAvailable()
        retraining_query.processAllAvailable()
        assert not recommender.trials.exists()
        write_tables(tmp_path / "data", playtime_updates=rows["playtime_updates"])
        retraining_query.processAllAvailable()
        write_tables(tmp_path / "data", page_requests=requests[:200])
        serving_query.processAllAvailable()
    finally:
        serving_query.stop()
        retraining_query.stop()

    [trial] = recommender.trials.read().collect()
    assert (
        trial.winner == "refitted"
        and trial.refitted_recall > trial.extended_recall > trial.incumbent_recall
    )
    initial_ids = {request[0] for request in requests[:100]}
    responses = recommender.answers().collect()
    assert len(responses) == len({response.request_id for response in responses}) > 150
    assert all(
        response.model_version == (1 if response.request_id in initial_ids else 2)
        for response in responses
    )
    feed = (
        recommendation_feed(spark, data_dir, model_dir=recommender.models.folder.path)
        .where("shelf = 'personal'")
        .collect()
    )
    for response in responses:
        if response.model_version == 2:
            assert response.personal == [
                row.app_id for row in sorted(feed) if row.user_id == response.user_id
            ]


def test_challenger_is_not_promoted_without_improvement(spark, tmp_path, folder):
    rows = tables()
    minimal_training_data = {
        "playtime": [],
        "playtime_updates": rows["playtime_updates"][:2],
    }
    data_dir = write_tables(tmp_path / "data", **rows | minimal_training_data)
    responses_df = retrain_while_serving(
        spark, data_dir, (folder / "out").path, retrain_after=1
    )
    assert [
        trial.winner for trial in Table(folder / "out" / "trials").read().collect()
    ] == ["incumbent"]
    assert Table(folder / "out" / "model").current().version == 1
    assert_same_rows(
        responses_df.drop("model_version").toArrow(),
        run_sql(data_dir, pages_sql.PAGE_RESPONSES),
    )
