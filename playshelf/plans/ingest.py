"""Ingestion jobs that parse stored API responses and user-entered ids into clean tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import STORE_URL
from playshelf.operators.catalog import build_current_catalog
from playshelf.operators.libraries import get_latest_libraries, explode_owned_games
from playshelf.operators.ranking import latest, explode_with_position
from playshelf.plans.inputs import Inputs
from playshelf.sources.requests import parse_requests
from playshelf.sources.responses import OUTCOMES, readable, select_unreadable
from playshelf.storage.folders import Folder
from playshelf.storage.runs import resolve_output_folder
from playshelf.storage.scratch import stage
from playshelf.storage.tables import Table


def library_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the games each user currently owns, based on their latest readable library response."""
    out = resolve_output_folder(spark, "library_ingest", data_dir, output_dir)
    responses = _quarantine_unreadable(Inputs(spark, data_dir).library_answers(), out)
    return Table(out / "owned_games").replace(
        explode_owned_games(get_latest_libraries(readable(responses)))
    )


def catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_url: str = STORE_URL,
) -> DataFrame:
    """Write one row per game with its availability, name, banner and store URL."""
    out = resolve_output_folder(spark, "catalog_ingest", data_dir, output_dir)
    responses = _quarantine_unreadable(Inputs(spark, data_dir).detail_answers(), out)
    return Table(out / "catalog").replace(build_current_catalog(responses, store_url))


def chart_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every fetched chart as ranked rows, flagging the rows of the latest chart as current."""
    out = resolve_output_folder(spark, "chart_ingest", data_dir, output_dir)
    charts = readable(
        _quarantine_unreadable(Inputs(spark, data_dir).chart_answers(), out)
    )
    latest_fetch_id = (
        latest(charts, [], ["fetched_at", "fetch_id"]).select("fetch_id").scalar()
    )
    entries = explode_with_position(charts, "app_ids", "app_id", keep=["fetch_id"])
    return Table(out / "charts").replace(
        entries.withColumn("is_current", F.col("fetch_id") == latest_fetch_id)
    )


def request_id_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw user id of each page request and return its 64-bit and compact forms."""
    parsed = parse_requests(Inputs(spark, data_dir).table("page_requests"))
    return parsed.select("request_id", "status", "user_id", "user_idx").distinct()


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readable responses and each failure type per external service and day."""
    inputs = Inputs(spark, data_dir)
    responses = {
        "library": inputs.library_answers(),
        "detail": inputs.detail_answers(),
        "chart": inputs.chart_answers(),
    }
    outcomes = (
        parsed.select(
            F.lit(source).alias("source"),
            F.to_date("fetched_at").alias("fetch_date"),
            "outcome",
        )
        for source, parsed in responses.items()
    )
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in OUTCOMES
    )
    return (
        reduce(DataFrame.unionByName, outcomes)
        .groupBy("source", "fetch_date")
        .agg(*counts)
    )


def _quarantine_unreadable(parsed: DataFrame, out: Folder) -> DataFrame:
    """Quarantine unreadable responses and return all responses, staged so payloads are parsed only once."""
    responses = stage(parsed)
    Table(out / "unreadable").replace(select_unreadable(responses))
    return responses
