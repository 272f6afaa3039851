"""Personal shelves materialized as a table and refreshed incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.operators.interactions import USER_GAME_KEY
from playshelf.operators.model import FactorModel
from playshelf.operators.shelves import (
    DEFAULT_LIMITS,
    ShelfLimits,
    build_shelves_from_shortlists,
    shortlists,
)
from playshelf.storage.folders import Folder
from playshelf.storage.scratch import stage
from playshelf.storage.tables import KeyedTable, Table


class StoredShelves:
    """One model's shelves, persisted with the shortlists and available games they were derived from.

    A refresh scores only new users and users with an updated library. When a game's availability
    changes, the shelves of users who have it shortlisted are rebuilt from their stored shortlists.
    If `model_id` differs from the stored one, all users are rescored.
    """

    def __init__(
        self,
        folder: Folder,
        model: FactorModel,
        limits: ShelfLimits = DEFAULT_LIMITS,
        model_id: str = "",
    ):
        self._shelves = KeyedTable(folder / "shelves", ["user_id"])
        self._shortlists = KeyedTable(folder / "shortlists", ["user_id"])
        self._on_offer = Table(folder / "on_offer")
        self._moves = Table(folder / "moves")
        self._model = model
        self._model_id = model_id
        self._limits = limits

    def exists(self) -> bool:
        return self._shelves.exists()

    def read(self) -> DataFrame:
        """Return the stored shelves as rows of (user_id, pos, app_id)."""
        return self._shelves.read()

    def build(self, users: DataFrame, libraries: DataFrame, catalog: DataFrame) -> None:
        self._shortlists.replace(
            self._shortlisted(users.join(libraries, "user_id", "left")),
            model_id=self._model_id,
        )
        available_games = self._on_offer.replace(_on_offer(catalog))
        self._shelves.replace(
            build_shelves_from_shortlists(
                self._shortlists.read(), available_games, self._limits.shelf_size
            )
        )

    def refresh(
        self, users: DataFrame, libraries: DataFrame, catalog: DataFrame, inputs_id: str
    ) -> DataFrame:
        """Update the users' shelves from the current libraries and catalog, and return the shelf diff.

        The diff is committed first, tagged with `inputs_id`, then the shelves, and finally their source tables.
        With this commit order, retrying an interrupted refresh detects the same changes and returns the same diff.
        """
        stored_shortlists = self._shortlists.read()
        available_games = stage(_on_offer(catalog))
        rescored = self._rescored(
            users.join(libraries, "user_id", "left"), stored_shortlists
        )

        availability_changes = (
            available_games.unionByName(self._on_offer.read())
            .groupBy("app_id")
            .count()
            .where("count = 1")
        )
        shortlist_rows = stored_shortlists.selectExpr(
            "user_id", "explode(shortlist) AS app_id"
        )
        affected_rows = shortlist_rows.join(availability_changes, "app_id", "left_semi")
        reused_shortlists = stored_shortlists.join(
            affected_rows, "user_id", "left_semi"
        ).join(rescored, "user_id", "left_anti")
        affected_shortlists = stage(rescored.unionByName(reused_shortlists))

        new_shelves = stage(
            build_shelves_from_shortlists(
                affected_shortlists, available_games, self._limits.shelf_size
            )
        )
        if self._moves.note("inputs_id") != inputs_id:
            self._moves.replace(
                diff_shelves(self._shelves.lookup(affected_shortlists), new_shelves),
                inputs_id=inputs_id,
            )
        if not affected_shortlists.isEmpty():
            self._shelves.merge(new_shelves, clear=affected_shortlists)
            self._shortlists.merge(rescored, model_id=self._model_id)
            self._on_offer.replace(available_games)
        return self._moves.read()

    def _rescored(
        self, libraries: DataFrame, stored_shortlists: DataFrame
    ) -> DataFrame:
        """Recompute missing and stale shortlists. Users absent from a new model get an empty shortlist."""
        scorable_users = libraries.join(self._model.users, "user_id", "left_semi")
        if self._shortlists.note("model_id") != self._model_id:
            dropped_users = stored_shortlists.join(
                self._model.users, "user_id", "left_anti"
            ).withColumn("shortlist", F.array())
            return stage(self._shortlisted(scorable_users).unionByName(dropped_users))
        stored_fetches = stored_shortlists.selectExpr(
            "user_id AS stored_user", "fetch_id AS stored_fetch"
        )
        is_current = F.expr("user_id = stored_user AND fetch_id <=> stored_fetch")
        changed_users = stage(
            scorable_users.join(stored_fetches, is_current, "left_anti")
        )
        return (
            stored_shortlists.limit(0)
            if changed_users.isEmpty()
            else stage(self._shortlisted(changed_users))
        )

    def _shortlisted(self, libraries: DataFrame) -> DataFrame:
        return shortlists(
            libraries.selectExpr("user_id", "fetch_id", "app_ids AS owned"),
            self._model,
            self._limits,
        )


def diff_shelves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the games whose position on a user's shelf changed, labeled 'added', 'removed' or 'moved'."""
    change_type = (
        F.when(F.isnull("old_pos"), "added")
        .when(F.isnull("new_pos"), "removed")
        .otherwise("moved")
    )
    positions = before.withColumnRenamed("pos", "old_pos").join(
        after.withColumnRenamed("pos", "new_pos"), USER_GAME_KEY, "full"
    )
    return positions.where("old_pos IS DISTINCT FROM new_pos").withColumn(
        "change", change_type
    )


def _on_offer(catalog: DataFrame) -> DataFrame:
    return catalog.where("available").select("app_id", "available")
