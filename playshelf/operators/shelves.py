"""Serving rules that build a page's personal and popular shelves from scores, libraries, the catalog and the chart."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import N_CANDIDATES, ROW_WIDTH, SHELF_SIZE, SHORTLIST_SIZE
from playshelf.functions.vectors import is_zero
from playshelf.operators.model import FactorModel
from playshelf.operators.ranking import (
    top_n_per_group,
    top_n_overall,
    explode_with_position,
)
from playshelf.operators.scoring import find_nearest_listed_game, rank_top_games

DETAIL_COLUMNS = ["name", "banner_url", "store_url"]
_PAGES_PER_TASK = 200_000


@dataclass(frozen=True)
class ShelfLimits:
    """Size limits for each stage of a personal shelf: top-scoring candidates, unowned shortlist and games shown."""

    n_candidates: int = N_CANDIDATES
    shortlist_size: int = SHORTLIST_SIZE
    shelf_size: int = SHELF_SIZE


DEFAULT_LIMITS = ShelfLimits()


def with_owned_games(users: DataFrame, libraries: DataFrame) -> DataFrame:
    """Add `owned`, the games in the user's library, or null if the user has no library."""
    return users.join(
        libraries.selectExpr("user_id", "app_ids AS owned"), "user_id", "left"
    )


def candidates(
    users: DataFrame,
    model: FactorModel,
    n: int = N_CANDIDATES,
    libraries: DataFrame | None = None,
) -> DataFrame:
    """Add the `app_ids` and `scores` of each user's top `n` games. Users without a vector are dropped.

    If `libraries` is given, also add `owned`. That join runs first to avoid shuffling the large candidate arrays.
    """
    user_vectors = users.join(model.users, "user_id")
    return rank_top_games(
        (
            user_vectors
            if libraries is None
            else with_owned_games(user_vectors, libraries)
        ),
        model.games,
        model.rank,
        n,
    )


def explode_rankings(
    rankings: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Explode the `app_ids` and `scores` arrays into rows of (pos, app_id, score)."""
    exploded = rankings.select(*keys, F.posexplode(F.arrays_zip("app_ids", "scores")))
    return exploded.selectExpr(
        *keys, "pos + 1 AS pos", "col.app_ids AS app_id", "col.scores AS score"
    )


def unowned() -> Column:
    """Return the candidates in `app_ids` that are not in `owned`, preserving their order."""
    return F.expr("if(owned IS NULL, app_ids, array_except(app_ids, owned))")


def shortlists(
    users: DataFrame, model: FactorModel, limits: ShelfLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Replace the `owned` column with `shortlist`, each user's top unowned candidates."""
    shortlist = F.slice(unowned(), 1, limits.shortlist_size)
    rankings = candidates(users, model, limits.n_candidates)
    return rankings.withColumn("shortlist", shortlist).drop(
        "owned", "app_ids", "scores"
    )


def explode_shortlists(rankings: DataFrame, size: int = SHORTLIST_SIZE) -> DataFrame:
    """Explode the top `size` unowned candidates into rows with their original candidate position and score."""
    rows = explode_with_position(
        rankings,
        F.slice(unowned(), 1, size),
        "app_id",
        keep=["user_id", "app_ids", "scores"],
    )
    with_candidate_pos = rows.withColumn(
        "candidate_pos", F.expr("int(array_position(app_ids, app_id))")
    )
    return with_candidate_pos.selectExpr(
        "user_id",
        "pos",
        "candidate_pos",
        "app_id",
        "scores[candidate_pos - 1] AS score",
    )


def filter_available(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop games that are unavailable or missing from the catalog."""
    return rows.join(catalog.where("available"), "app_id", "left_semi").select(
        *rows.columns
    )


def with_details(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter to available games and add their display columns from the catalog."""
    return rows.join(
        catalog.where("available").select("app_id", *DETAIL_COLUMNS), "app_id"
    ).select(*rows.columns, *DETAIL_COLUMNS)


def with_grid_position(rows: DataFrame, row_width: int = ROW_WIDTH) -> DataFrame:
    """Add `grid_row` and `grid_col`, the coordinates of `pos` in a grid with `row_width` columns."""
    return rows.selectExpr(
        "*",
        f"int((pos - 1) div {row_width} + 1) AS grid_row",
        f"(pos - 1) % {row_width} + 1 AS grid_col",
    )


def build_shelves_from_shortlists(
    user_shortlists: DataFrame, catalog: DataFrame, size: int = SHELF_SIZE
) -> DataFrame:
    """Return the first `size` available games in each user's `shortlist` as rows of (user_id, pos, app_id)."""
    rows = explode_with_position(
        user_shortlists, "shortlist", "app_id", keep=["user_id"]
    )
    return top_n_per_group(filter_available(rows, catalog), ["user_id"], ["pos"], size)


def personal_shelves(
    users: DataFrame,
    model: FactorModel,
    libraries: DataFrame,
    catalog: DataFrame,
    limits: ShelfLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return rows of (user_id, pos, app_id, score). Shelves are not refilled, so they may be short or empty."""
    rankings = candidates(users, model, limits.n_candidates, libraries)
    available_games = filter_available(
        explode_shortlists(rankings, limits.shortlist_size).drop("candidate_pos"),
        catalog,
    )
    return top_n_per_group(available_games, ["user_id"], ["pos"], limits.shelf_size)


def build_popular_shelf(
    chart: DataFrame, catalog: DataFrame, size: int = SHELF_SIZE
) -> DataFrame:
    """Return the available games among the chart's top `size` as rows of (pos, chart_pos, app_id)."""
    top_games = chart.where(F.col("pos") <= size).selectExpr(
        "pos AS chart_pos", "app_id"
    )
    return top_n_overall(filter_available(top_games, catalog), ["chart_pos"], size)


def collect_ordered_app_ids() -> Column:
    """Return an aggregate expression that collects `app_id` into an array ordered by `pos`."""
    return F.sort_array(F.collect_list(F.struct("pos", "app_id")))["app_id"]


def build_pages(users: DataFrame, personal: DataFrame, popular: DataFrame) -> DataFrame:
    """Return both shelves per user as rows of (user_id, shelf, pos, app_id, score). 'popular' scores are null."""
    # The IDs alone are so small that, without a repartition, Spark would explode them into shelves in very few tasks.
    n_partitions = max(
        users.sparkSession.sparkContext.defaultParallelism,
        users.count() // _PAGES_PER_TASK,
    )
    repartitioned = users.repartition(n_partitions, "user_id")
    popular_by_user = repartitioned.select(
        "user_id", popular.agg(collect_ordered_app_ids()).scalar().alias("app_ids")
    )
    popular_rows = explode_with_position(
        popular_by_user, "app_ids", "app_id", keep=["user_id"]
    ).withColumn("shelf", F.lit("popular"))
    pages = personal.withColumn("shelf", F.lit("personal")).unionByName(
        popular_rows, allowMissingColumns=True
    )
    return pages.select("user_id", "shelf", "pos", "app_id", "score")


def build_refilled_shelves(
    users: DataFrame,
    model: FactorModel,
    libraries: DataFrame,
    catalog: DataFrame,
    chart: DataFrame,
    size: int = SHELF_SIZE,
) -> DataFrame:
    """Build shelves from the model's top available, unowned games, filling any remaining slots from the chart.

    Returns rows of (user_id, pos, app_id, source). Users with a missing or zero vector fall back to the chart.
    """
    user_vectors = with_owned_games(users, libraries).join(
        model.users.where(~is_zero("features")), "user_id", "left"
    )
    available_games = filter_available(model.games, catalog)
    rankings = rank_top_games(
        user_vectors.withColumn("excluded", F.col("owned")),
        available_games,
        model.rank,
        size,
        exclude="excluded",
    )
    with_chart = rankings.withColumn(
        "charted",
        filter_available(chart, catalog).agg(collect_ordered_app_ids()).scalar(),
    )
    fallback_sql = "array_except(charted, concat(app_ids, coalesce(owned, array())))"
    shelf = F.expr(
        f"if(size(app_ids) = {size}, app_ids, slice(concat(app_ids, {fallback_sql}), 1, {size}))"
    )
    rows = explode_with_position(
        with_chart.withColumn("n_ranked", F.size("app_ids")),
        shelf,
        "app_id",
        keep=["user_id", "n_ranked"],
    )
    return rows.selectExpr(
        "user_id", "pos", "app_id", "if(pos <= n_ranked, 'model', 'chart') AS source"
    )


def with_reasons(
    shelves: DataFrame, model: FactorModel, libraries: DataFrame
) -> DataFrame:
    """Add `because_app_id`, the owned game most similar to the recommended one, and their cosine `similarity`.

    Each owned game is compared only with the few games on its owner's shelf, so the cost is linear in library size.
    """
    nonzero_games = model.games.where(~is_zero("features"))
    shelf_games = shelves.select("user_id", "pos", "app_id").join(model.games, "app_id")
    # Null out `owned` for zero-vector games to skip the comparison without dropping their rows.
    with_owned = with_owned_games(shelf_games, libraries).withColumn(
        "owned", F.when(~is_zero("features"), F.col("owned"))
    )
    return find_nearest_listed_game(
        with_owned, nonzero_games, model.rank, "owned"
    ).selectExpr(
        "user_id",
        "pos",
        "app_id",
        "get(app_ids, 0) AS because_app_id",
        "get(scores, 0) AS similarity",
    )


def compute_serving_funnel(
    users: DataFrame,
    model: FactorModel,
    libraries: DataFrame,
    catalog: DataFrame,
    limits: ShelfLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each user's vector state and the number of games remaining after each serving step."""
    vector_state = (
        F.when(F.col("features").isNull(), "none")
        .when(is_zero("features"), "zero")
        .otherwise("usable")
    )
    user_vectors = (
        with_owned_games(users, libraries)
        .join(model.users, "user_id", "left")
        .withColumn("vector_state", vector_state)
    )
    shortlist_rows = (
        rank_top_games(user_vectors, model.games, model.rank, limits.n_candidates)
        .withColumn("unowned", unowned())
        .selectExpr(
            "user_id",
            "vector_state",
            "coalesce(array_size(owned), 0) AS n_owned",
            "size(app_ids) AS n_candidates",
            "size(unowned) AS n_unowned",
            f"explode_outer(slice(unowned, 1, {limits.shortlist_size})) AS app_id",
        )
    )
    return (
        shortlist_rows.join(catalog.select("app_id", "available"), "app_id", "left")
        .groupBy(*shortlist_rows.drop("app_id").columns)
        .agg(
            F.expr("int(count(app_id)) AS n_shortlisted"),
            F.expr("int(count_if(available)) AS n_available"),
        )
        .withColumn("n_shown", F.least("n_available", F.lit(limits.shelf_size)))
    )
