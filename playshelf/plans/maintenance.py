"""Incremental jobs that apply new playtime updates and API responses to stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import N_USER_BUCKETS, STALE_BEFORE
from playshelf.operators.batching import compute_batch_bounds, split_into_batches
from playshelf.operators.catalog import CatalogHistory
from playshelf.operators.libraries import diff_consecutive_fetches
from playshelf.operators.readings import (
    CurrentPlaytime,
    RunningGameStats,
    merge_in_arrival_order,
)
from playshelf.operators.stored_shelves import StoredShelves
from playshelf.plans.inputs import SHELF_TABLES, Inputs
from playshelf.sources.responses import readable
from playshelf.storage.runs import resumable_folder
from playshelf.storage.scratch import stage

_PLAYTIME_TABLES = ["playtime", "playtime_updates"]


def playtime_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Apply upserts and deletes to the crawl snapshot, keeping the latest row per user and game.

    A rerun with the same `output_dir` merges only unprocessed update files.
    """
    inputs = Inputs(spark, data_dir)
    fingerprint = inputs.fingerprint(_PLAYTIME_TABLES)
    with resumable_folder(spark, "playtime_upsert", fingerprint, output_dir) as out:
        current = CurrentPlaytime(out / "playtime")
        if not current.table.exists():
            current.load_crawl(inputs.table("playtime"))
        for delivery_id, updates in inputs.new_delivery(
            "playtime_updates", out / "merged_files"
        ):
            merge_in_arrival_order(current, delivery_id, updates, n_batches)
    return current.read()


def game_stats_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
    n_buckets: int = N_USER_BUCKETS,
) -> DataFrame:
    """Incrementally refresh per-game statistics as playtime records are inserted, updated and deleted."""
    inputs = Inputs(spark, data_dir)
    fingerprint = inputs.fingerprint(_PLAYTIME_TABLES)
    with resumable_folder(spark, "game_stats_refresh", fingerprint, output_dir) as out:
        stats = RunningGameStats(out, n_buckets=n_buckets)
        if not stats.table.exists():
            stats.load_crawl(inputs.table("playtime"))
        for delivery_id, updates in inputs.new_delivery(
            "playtime_updates", out / "merged_files"
        ):
            merge_in_arrival_order(stats, delivery_id, updates, n_batches)
    return stats.read()


def library_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games added to or removed from each user's library between consecutive readable fetches."""
    return diff_consecutive_fetches(readable(Inputs(spark, data_dir).library_answers()))


def catalog_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Maintain an SCD Type 2 catalog that tracks listing changes such as name, banner and availability.

    Responses are merged in batches by `fetch_id` range, which is not chronological order.
    """
    inputs = Inputs(spark, data_dir)
    fingerprint = inputs.fingerprint(["detail_responses"])
    responses = stage(readable(inputs.detail_answers()))
    fetch_id = F.col("fetch_id")
    with resumable_folder(spark, "catalog_history", fingerprint, output_dir) as out:
        history = CatalogHistory(out)
        for batch in split_into_batches(
            responses, fetch_id, compute_batch_bounds(responses, fetch_id, n_batches)
        ):
            history.merge(batch)
    return history.read()


def shelf_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = STALE_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored personal shelves from the latest requests and responses, and return the changes.

    If `output_dir` has no shelves yet, they are first built as of `built_at`. The job is idempotent:
    a rerun on the same inputs scores no users, writes nothing and returns the same report.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    fingerprint = inputs.fingerprint(SHELF_TABLES, built_at)
    users = inputs.requesters()
    with resumable_folder(spark, "shelf_refresh", fingerprint, output_dir) as out:
        model_id = inputs.fingerprint(["user_factors", "game_factors"])
        shelves = StoredShelves(out, inputs.deployed_model(), model_id=model_id)
        if not shelves.exists():
            shelves.build(
                users,
                inputs.libraries(users, before=built_at),
                inputs.catalog(before=built_at),
            )
        return shelves.refresh(
            users, inputs.libraries(users), inputs.catalog(), fingerprint
        )
