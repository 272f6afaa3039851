"""Point-in-time reconstruction of the recommendation page for each request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.operators.catalog import build_listing_versions
from playshelf.operators.model import FactorModel
from playshelf.operators.ranking import top_n_per_group, explode_with_position
from playshelf.operators.shelves import DEFAULT_LIMITS, ShelfLimits, shortlists
from playshelf.operators.timeline import join_fetch_as_of
from playshelf.storage.scratch import stage

_REQUEST = ["request_id", "user_id", "requested_at"]


def replay_pages(
    requests_df: DataFrame,
    model: FactorModel,
    libraries_df: DataFrame,
    details_df: DataFrame,
    charts_df: DataFrame,
    limits: ShelfLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return (request_id, user_id, requested_at, shelf, pos, app_id) rows for distinct, valid requests.

    `libraries_df`, `details_df` and `charts_df` hold all parseable responses; each request uses only those
    fetched as of its timestamp. Users are scored once per library snapshot rather than once per request.
    """
    libraries_df = stage(libraries_df)
    charts_df = stage(
        charts_df.withColumn("app_ids", F.slice("app_ids", 1, limits.shelf_size))
    )
    available_versions_df = build_listing_versions(details_df, ["available"]).where(
        "available"
    )
    availability_df = stage(
        available_versions_df.selectExpr("app_id AS offer", "valid_from", "valid_to")
    )

    requests_df = join_fetch_as_of(requests_df, charts_df, [], "chart_id")
    requests_df = stage(
        join_fetch_as_of(stage(requests_df), libraries_df, ["user_id"], "library_id")
    )

    # A struct join key is null-safe, so rows with a null library id still match.
    owner_key = F.struct("user_id", "library_id").alias("owner")
    owned_games_df = libraries_df.selectExpr(
        "user_id", "fetch_id AS library_id", "app_ids AS owned"
    )
    user_libraries_df = (
        requests_df.select("user_id", "library_id")
        .distinct()
        .join(owned_games_df, ["user_id", "library_id"], "left")
    )
    shelves_df = (
        requests_df.select("*", owner_key)
        .join(
            shortlists(user_libraries_df, model, limits).select(owner_key, "shortlist"),
            "owner",
            "left",
        )
        .join(
            charts_df.selectExpr("fetch_id AS chart_id", "app_ids AS leaders"),
            "chart_id",
            "left",
        )
        .selectExpr(
            *_REQUEST,
            "stack(2, 'personal', shortlist, 'popular', leaders) AS (shelf, app_ids)"
        )
    )
    candidates_df = explode_with_position(
        shelves_df, "app_ids", "app_id", keep=[*_REQUEST, "shelf"]
    )
    is_available = F.expr(
        "app_id = offer AND valid_from <= requested_at AND (requested_at < valid_to) IS NOT FALSE"
    )
    return top_n_per_group(
        candidates_df.join(availability_df, is_available, "left_semi"),
        ["request_id", "shelf"],
        ["pos"],
        limits.shelf_size,
    )
