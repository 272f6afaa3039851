import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from playshelf.functions.arrow import create_local_df
from playshelf.functions.key_filter import split_by_key_filter
from playshelf.operators.model import FactorModel, InvalidModelError
from playshelf.operators.model_store import ModelStore
from playshelf.storage.folders import Folder
from playshelf.storage.runs import fingerprint, resumable_folder
from playshelf.storage.scratch import scratch_scope, get_shared_folder, stage
from playshelf.storage.tables import KeyedTable, RankedTable, Table
from tests.comparing import sum_operator_metric


def _model(spark, users, games=((10, [1.0, 2.0]),)) -> FactorModel:
    return FactorModel(
        create_local_df(spark, users, "user_id bigint, features array<float>"),
        create_local_df(spark, games, "app_id bigint, features array<float>"),
        rank=2,
        id_offset=1000,
    )


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, folder):
    table = Table(folder)
    snapshot_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('broken row'), id) AS id"
            )
        )
    table.append(spark.range(3, 5))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]

    table.replace(spark.range(1), made_by="test")
    assert (table.read().count(), snapshot_df.count(), table.note("made_by")) == (
        1,
        3,
        "test",
    )
    assert len(table.unused_parts()) == len(folder.names("part-*")) - 1


def test_read_raises_when_table_has_no_commits(folder):
    with pytest.raises(FileNotFoundError, match="nothing has been committed"):
        Table(folder).read()


@pytest.mark.parametrize(
    "n_first_keys", [0, 20_000], ids=["folded into the base", "folded into one overlay"]
)
def test_keyed_table_merge_upserts_and_deletes_by_key(spark, folder, n_first_keys):
    rng = random.Random(3)
    table, expected = KeyedTable(folder, ["key"], max_overlays=3), {
        key: [key] for key in range(n_first_keys)
    }
    table.replace(spark.range(n_first_keys).selectExpr("id AS value", "id AS key"))
    for step in range(5):
        upserts = {key: [step] * rng.randint(1, 2) for key in rng.sample(range(12), 4)}
        deleted_keys = rng.sample(range(12), 3)
        rows = [(value, key) for key, values in upserts.items() for value in values]
        deleted_keys_df = create_local_df(spark, zip(deleted_keys), "key bigint")
        table.merge(
            create_local_df(spark, rows, "value bigint, key bigint"),
            clear=deleted_keys_df,
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | upserts
    expected_rows = sorted(
        (value, key) for key, values in expected.items() for value in values
    )
    assert sorted(table.read().collect()) == expected_rows
    assert sorted(table.lookup(spark.range(6).toDF("key")).collect()) == [
        row for row in expected_rows if row[1] < 6
    ]
    assert len(table.current().parts) <= 3


def test_finds_latest_commit_without_directory_listing(folder, monkeypatch):
    writer = Table(folder)
    stale_reader = Table(folder)
    monkeypatch.setattr(
        Folder, "_matching", lambda *_: pytest.fail("a folder was listed")
    )
    for version in range(1, 20):
        writer._commit([], {})
        assert Table(folder).current().version == version
    assert stale_reader.current().version == 19


@pytest.mark.parametrize("n_buckets", [None, 4])
def test_ranked_table_keeps_highest_rank_per_key_regardless_of_merge_order(
    spark, folder, n_buckets
):
    rng, table, merged = (
        random.Random(4),
        RankedTable(folder, ["key"], ["rank"], n_buckets),
        [],
    )
    for _ in range(10):
        rows = [(rng.randrange(100), rng.randrange(20)) for _ in range(6)]
        table.merge(
            create_local_df(spark, rows + merged[:2], "rank bigint, key bigint")
        )
        merged += rows
    expected = sorted(
        (rank, key) for key, rank in {key: rank for rank, key in sorted(merged)}.items()
    )
    assert sorted(table.read().collect()) == expected and len(table.current().parts) < 4
    assert sorted(table.lookup(spark.range(6).toDF("key")).collect()) == [
        row for row in expected if row[1] < 6
    ]


def test_ranked_table_avoids_full_scan_and_shuffle_for_single_key_batch(
    spark, folder, monkeypatch
):
    table = RankedTable(folder, ["key"], ["rank"], 16)
    batch_df = create_local_df(spark, [(7, 1)], "key bigint, rank int")
    table.replace(spark.range(32_000).selectExpr("id AS key", "0 AS rank"))
    with monkeypatch.context() as patch:
        patch.setattr(
            RankedTable,
            "_parts",
            lambda *_: pytest.fail("a merge read the stored rows"),
        )
        table.merge(batch_df)
    result_df = RankedTable(folder, ["key"], ["rank"], n_buckets=5).lookup(batch_df)
    assert result_df.collect() == [(7, 1)]
    assert (
        0
        < sum_operator_metric(result_df, "Scan parquet", "numOutputRows")
        < 32_000 / 10
    )
    assert 0 < sum_operator_metric(result_df, "Exchange", "shuffleRecordsWritten") < 10


@pytest.mark.parametrize(
    ("address_bits", "most_suspects"),
    [(21, 510), (1, 5000)],
    ids=["roomy", "saturated"],
)
def test_key_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, address_bits, most_suspects
):
    monkeypatch.setattr("playshelf.functions.key_filter._ADDRESS_BITS", address_bits)
    candidates, unmatched = (
        df.collect()
        for df in split_by_key_filter(spark.range(5000), spark.range(500), "id")
    )
    assert sorted(row.id for row in candidates + unmatched) == list(range(5000))
    assert all(row.id >= 500 for row in unmatched) and len(candidates) <= most_suspects


def test_publish_replaces_previous_model(spark, folder):
    ModelStore(folder).publish(_model(spark, [(1001, [1.0, 1.0])]))
    ModelStore(folder).publish(_model(spark, [(999, [0.0, 0.5])]))
    loaded = ModelStore(folder).load()
    assert (loaded.rank, loaded.id_offset, loaded.users.collect()) == (
        2,
        1000,
        [(999, [0.0, 0.5])],
    )


@pytest.mark.parametrize(
    "users",
    [
        [(1, [1.0, 1.0])] * 2,
        [(1, [1.0])],
        [(1, [1.0, float("nan")])],
        [(1, [1.0, float("-inf")])],
        [(1, [1.0, None])],
        [(1, None)],
    ],
    ids=["repeated id", "short", "nan", "infinite", "null value", "no vector"],
)
def test_publish_rejects_invalid_model(spark, folder, users):
    store = ModelStore(folder)
    with pytest.raises(InvalidModelError):
        store.publish(_model(spark, users))
    assert not store.exists()


def test_interrupted_publish_keeps_previous_model(spark, folder, stopped_at_commit):
    ModelStore(folder).publish(_model(spark, [(1, [1.0, 1.0])]))
    with stopped_at_commit(1):
        ModelStore(folder).publish(_model(spark, [(2, [1.0, 1.0])]))
    assert ModelStore(folder).load().users.first().user_id == 1


def test_only_interrupted_runs_are_resumed(spark):
    with pytest.raises(KeyboardInterrupt), resumable_folder(
        spark, "job", "inputs", None
    ) as interrupted_folder:
        raise KeyboardInterrupt
    with resumable_folder(spark, "job", "inputs", None) as resumed_folder:
        assert resumed_folder == interrupted_folder
    with resumable_folder(spark, "job", "inputs", None) as new_folder:
        assert new_folder != interrupted_folder


def test_fingerprint_changes_with_inputs_and_settings(spark, tmp_path):
    paths, file = [str(tmp_path)], tmp_path / "rows"
    file.write_text("old")
    before = fingerprint(spark, paths, 1)
    assert before == fingerprint(spark, paths, 1) != fingerprint(spark, paths, 2)
    file.write_text("new")
    assert before != fingerprint(spark, paths, 1)


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = stage(spark.range(2))
    with scratch_scope(spark):
        file = Path(stage(spark.range(2)).inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists() and outer_scope_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_repeated_appends_are_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr("playshelf.storage.tables._FAN_IN", 3)
    table = Table(folder)
    for batch_id in range(10):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id=batch_id
        )
    assert sorted(row.id for row in table.read().collect()) == list(range(10))
    assert (len(table.current().parts), table.note("batch_id")) == (2, 9)
