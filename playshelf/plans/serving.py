"""Batch serving jobs that build candidates, shortlists and complete pages for any number of users.

Pass `model_dir` to serve a saved model instead of the factor tables in the data directory.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import (
    N_CANDIDATES,
    RANK,
    SHELF_SIZE,
    SHORTLIST_SIZE,
    STALE_BEFORE,
)
from playshelf.functions.arrow import create_local_df
from playshelf.functions.times import timestamp_ntz_lit
from playshelf.functions.vectors import is_zero
from playshelf.operators import shelves
from playshelf.operators.approximate import approximate_top_games
from playshelf.operators.catalog import build_details_url
from playshelf.operators.factorization import fold_in_users
from playshelf.operators.interactions import prefilter_by_users, filter_played
from playshelf.operators.least_squares import FitSettings
from playshelf.operators.libraries import get_latest_libraries, extract_library_playtime
from playshelf.operators.model import FactorModel
from playshelf.operators.model_store import ModelStore
from playshelf.operators.replay import replay_pages
from playshelf.operators.scoring import rank_top_games
from playshelf.plans.inputs import Inputs
from playshelf.plans.training import train_and_save
from playshelf.sources.delimited import TsvExport
from playshelf.sources.requests import (
    invalid_requests,
    get_requesting_users,
    get_valid_requests,
)
from playshelf.sources.responses import parse_libraries, readable
from playshelf.storage.runs import resolve_output_folder, resumable_folder
from playshelf.storage.scratch import stage
from playshelf.storage.tables import Table

_PAGE_TABLES = [
    "page_requests",
    "library_responses",
    "detail_responses",
    "chart_responses",
]
_FEED_COLUMNS = [
    "user_id",
    "shelf",
    "pos",
    "grid_row",
    "grid_col",
    "app_id",
    *shelves.DETAIL_COLUMNS,
]


def recommendation_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_candidates: int = N_CANDIDATES,
    shortlist_size: int = SHORTLIST_SIZE,
    shelf_size: int = SHELF_SIZE,
) -> DataFrame:
    """Write a page for each requesting user, with recommended games they don't own and popular games."""
    inputs = Inputs(spark, data_dir, model_dir)
    out = resolve_output_folder(spark, "recommendation_feed", data_dir, output_dir)
    limits = shelves.ShelfLimits(n_candidates, shortlist_size, shelf_size)
    Table(out / "invalid_requests").replace(
        invalid_requests(inputs.table("page_requests"), inputs.id_offset)
    )
    pages = _build_detailed_pages(
        inputs, inputs.requesters(), inputs.deployed_model(), limits
    )
    return Table(out / "feed").replace(
        shelves.with_grid_position(pages).select(*_FEED_COLUMNS)
    )


def pages_for_ids(
    spark: SparkSession,
    data_dir: str,
    typed_ids: Sequence[str],
    model_dir: str | None = None,
) -> DataFrame:
    """Return pages for a small list of raw user IDs, as entered in the request form."""
    inputs = Inputs(spark, data_dir, model_dir)
    users = get_requesting_users(
        create_local_df(spark, zip(typed_ids), "raw_id string"), inputs.id_offset
    )
    pages = _build_detailed_pages(
        inputs, users, inputs.deployed_model(), shelves.DEFAULT_LIMITS
    )
    return (
        shelves.with_grid_position(pages)
        .select(*_FEED_COLUMNS)
        .orderBy("user_id", "shelf", "pos")
    )


def train_and_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rank: int = RANK
) -> DataFrame:
    """Run the end-to-end pipeline: export playtime, train on the export, save the model and build the feed.

    Each stage records its input fingerprint in the commit metadata and is skipped if it is unchanged.
    """
    inputs = Inputs(spark, data_dir)
    export_id = inputs.fingerprint(["playtime"])
    model_id = f"{export_id}-{rank}"
    feed_id = inputs.fingerprint(_PAGE_TABLES, model_id)
    with resumable_folder(spark, "train_and_serve", feed_id, output_dir) as out:
        export = TsvExport(out / "export")
        store = ModelStore(out / "model")
        feed = Table(out / "feed")
        if export.note("made_from") != export_id:
            export.replace(filter_played(inputs.table("playtime")), made_from=export_id)
        if store.note("made_from") != model_id:
            train_and_save(export.read(), out, FitSettings(rank), made_from=model_id)
        if feed.note("made_from") != feed_id:
            pages = _build_detailed_pages(
                inputs, inputs.requesters(), store.load(), shelves.DEFAULT_LIMITS
            )
            feed.replace(
                pages.select("user_id", "shelf", "pos", "app_id", "score", "name"),
                made_from=feed_id,
            )
    return feed.read()


def top_100_for_requests(
    spark: SparkSession,
    data_dir: str,
    n: int = N_CANDIDATES,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the top `n` games by score for each requesting user, including owned games."""
    inputs = Inputs(spark, data_dir, model_dir)
    return shelves.explode_rankings(
        shelves.candidates(inputs.requesters(), inputs.deployed_model(), n)
    )


def top_100_for_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = N_CANDIDATES,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the exact top `n` candidates to a serving lookup table, with one row per user in the model."""
    model = Inputs(spark, data_dir, model_dir).deployed_model(spread=True)
    out = resolve_output_folder(spark, "top_100_for_all_users", data_dir, output_dir)
    return Table(out / "candidates").replace(
        rank_top_games(model.users, model.games, model.rank, n)
    )


def approx_top_100(
    spark: SparkSession,
    data_dir: str,
    n: int = N_CANDIDATES,
    recall: float = 0.98,
    model_dir: str | None = None,
) -> DataFrame:
    """Approximate the top `n` games for each user with a non-zero vector, scoring only part of the catalog."""
    model = Inputs(spark, data_dir, model_dir).deployed_model()
    users = model.users.where(~is_zero("features"))
    return shelves.explode_rankings(
        approximate_top_games(users, model.games, model.rank, n, recall)
    )


def unowned_shortlist(
    spark: SparkSession,
    data_dir: str,
    size: int = SHORTLIST_SIZE,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each requester's top `size` unowned candidates. The default covers a shelf plus fallbacks."""
    inputs = Inputs(spark, data_dir, model_dir)
    users = inputs.requesters()
    candidates = shelves.candidates(
        users, inputs.deployed_model(), libraries=inputs.libraries(users)
    )
    return shelves.explode_shortlists(candidates, size)


def detail_fetch_list(
    spark: SparkSession,
    data_dir: str,
    stale_before: datetime = STALE_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the distinct shortlisted or top chart games whose details are missing or stale."""
    inputs = Inputs(spark, data_dir, model_dir)
    shortlist_games = unowned_shortlist(
        spark, data_dir, model_dir=model_dir
    ).selectExpr("app_id", "false AS on_chart")
    chart_games = (
        inputs.chart()
        .where(F.col("pos") <= SHELF_SIZE)
        .selectExpr("app_id", "true AS on_chart")
    )
    last_fetched = (
        readable(inputs.detail_answers())
        .groupBy("app_id")
        .agg(F.max("fetched_at").alias("last_read_at"))
    )
    return (
        shortlist_games.unionByName(chart_games)
        .groupBy("app_id")
        .agg(
            F.expr("count_if(NOT on_chart) AS n_users"),
            F.expr("bool_or(on_chart) AS on_chart"),
        )
        .join(last_fetched, "app_id", "left")
        .where(
            F.isnull("last_read_at")
            | (F.col("last_read_at") < timestamp_ntz_lit(stale_before))
        )
        .select("*", build_details_url())
    )


def refilled_shelf(
    spark: SparkSession,
    data_dir: str,
    size: int = SHELF_SIZE,
    model_dir: str | None = None,
) -> DataFrame:
    """Fill personal shelves from the full catalog, falling back to the chart for any remaining slots."""
    inputs = Inputs(spark, data_dir, model_dir)
    users = inputs.requesters()
    model = inputs.deployed_model()
    catalog = stage(inputs.catalog())
    return shelves.build_refilled_shelves(
        users, model, inputs.libraries(users), catalog, inputs.chart(), size
    )


def newcomer_library_shelf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write personal shelves for cold-start requesters, based on their library playtime.

    Each user is folded in from their games present in both the model and the playtime statistics,
    counted in `n_games`. Users with no above-average playtime in any of these games get no shelf.
    The model and statistics are not modified.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    model = inputs.deployed_model()
    catalog = stage(inputs.catalog())
    new_users = stage(inputs.requesters().join(model.users, "user_id", "left_anti"))
    responses = parse_libraries(
        prefilter_by_users(inputs.table("library_responses"), new_users),
        with_minutes=True,
    )
    libraries = stage(
        get_latest_libraries(readable(responses)).join(
            new_users, "user_id", "left_semi"
        )
    )

    scaled = inputs.game_scaler().transform(
        filter_played(extract_library_playtime(libraries))
    )
    scaled = stage(scaled.join(model.games, "app_id", "left_semi"))
    eligible_interactions = scaled.join(scaled.where("z > 0"), "user_id", "left_semi")
    users = stage(fold_in_users(eligible_interactions, model, FitSettings(model.rank)))
    fold_in_model = replace(model, users=users.drop("n_rows"))
    personal = shelves.personal_shelves(
        users.select("user_id"), fold_in_model, libraries, catalog
    )
    enriched = (
        shelves.with_details(personal, catalog)
        .join(users, "user_id")
        .withColumn("n_games", F.expr("int(n_rows)"))
    )
    out = resolve_output_folder(spark, "newcomer_library_shelf", data_dir, output_dir)
    return Table(out / "shelves").replace(
        enriched.select("user_id", "pos", "app_id", "score", "name", "n_games")
    )


def recommendation_reasons(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Explain each personal recommendation with the most similar game in the user's library."""
    inputs = Inputs(spark, data_dir, model_dir)
    users = inputs.requesters()
    model = inputs.deployed_model()
    libraries = stage(inputs.libraries(users))
    return shelves.with_reasons(
        shelves.personal_shelves(users, model, libraries, inputs.catalog()),
        model,
        libraries,
    )


def request_replay(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rebuild the page for each logged request using the library, catalog and chart as of the request time."""
    return build_replayed_pages(Inputs(spark, data_dir, model_dir)).select(
        "request_id", "shelf", "pos", "user_id", "app_id"
    )


def build_replayed_pages(inputs: Inputs) -> DataFrame:
    """Return the `request_replay` rows, including the request timestamp."""
    requests = stage(
        get_valid_requests(inputs.table("page_requests"), inputs.id_offset).distinct()
    )
    responses = (
        inputs.library_answers(requests),
        inputs.detail_answers(),
        inputs.chart_answers(),
    )
    return replay_pages(requests, inputs.deployed_model(), *map(readable, responses))


def _build_detailed_pages(
    inputs: Inputs, users: DataFrame, model: FactorModel, limits: shelves.ShelfLimits
) -> DataFrame:
    catalog = stage(inputs.catalog())
    personal = shelves.personal_shelves(
        users, model, inputs.libraries(users), catalog, limits
    )
    popular = shelves.build_popular_shelf(inputs.chart(), catalog, limits.shelf_size)
    return shelves.with_details(shelves.build_pages(users, personal, popular), catalog)
