"""Build the current store catalog and its history from parsed game detail responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playshelf.defaults import DETAILS_URL, STORE_URL
from playshelf.operators.ranking import latest
from playshelf.storage.folders import Folder
from playshelf.storage.tables import KeyedTable

LISTING_COLUMNS = ("available", "name", "banner_url", "store_id")


def build_current_catalog(details: DataFrame, store_url: str = STORE_URL) -> DataFrame:
    """Return one row per requested game from its latest readable response. Games without one are unavailable."""
    flagged_details = details.withColumn("is_readable", F.col("outcome") == "readable")
    latest_details = latest(
        flagged_details, ["app_id"], ["is_readable", "fetched_at", "fetch_id"]
    )
    return latest_details.select(
        "app_id", *LISTING_COLUMNS, _build_url(store_url, "store_id").alias("store_url")
    )


def build_details_url(prefix: str = DETAILS_URL) -> Column:
    """Build the URL for fetching the details of `app_id`."""
    return _build_url(prefix, "app_id").alias("details_url")


def _build_url(prefix: str, id_column: str) -> Column:
    return F.concat(F.lit(prefix), F.col(id_column).cast("string"))


def build_listing_versions(
    responses: DataFrame, tracked_columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 rows from readable responses, with a new version whenever a game's `tracked_columns` change."""
    window = Window.partitionBy("app_id").orderBy("fetched_at", "fetch_id")
    listing = F.struct(*tracked_columns)
    return (
        responses.withColumn(
            "is_change", ~listing.eqNullSafe(F.lag(listing).over(window))
        )
        .where("is_change")
        .select(
            "app_id",
            F.row_number().over(window).alias("version_no"),
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(window).alias("valid_to"),
            *tracked_columns,
        )
    )


class CatalogHistory:
    """Persisted listing versions that support out-of-order responses.

    A late-arriving response can split a version in two, so the responses are stored too, and the
    versions of the games affected by a batch are recomputed from them.
    """

    def __init__(self, folder: Folder):
        self._answers = KeyedTable(folder / "answers", ["fetch_id"])
        self._versions = KeyedTable(folder / "versions", ["app_id"])

    def merge(self, responses: DataFrame) -> None:
        """Upsert readable responses and recompute the affected versions. This is idempotent."""
        self._answers.merge(responses)
        self._versions.merge(
            build_listing_versions(
                self._answers.read().join(responses, "app_id", "left_semi")
            )
        )

    def read(self) -> DataFrame:
        return self._versions.read()
