"""A matrix factorization model that scores a user-game pair by the dot product of their factor vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import RANK, USER_ID_OFFSET
from playshelf.functions.vectors import dot, is_valid_vector
from playshelf.storage.scratch import stage


class InvalidModelError(ValueError):
    """The model's factors failed validation and must not be served."""


@dataclass(frozen=True)
class FactorModel:
    """User factors (user_id, features) and game factors (app_id, features), with vectors of length `rank`."""

    users: DataFrame
    games: DataFrame
    rank: int = RANK
    id_offset: int = USER_ID_OFFSET

    @classmethod
    def from_compact(
        cls,
        users_df: DataFrame,
        games_df: DataFrame,
        rank: int = RANK,
        id_offset: int = USER_ID_OFFSET,
    ) -> FactorModel:
        """Build from factor tables in the storage format, where users are keyed by the compact `user_idx`."""
        user_id = (F.col("user_idx").cast("bigint") + id_offset).alias("user_id")
        return cls(users_df.select(user_id, "features"), games_df, rank, id_offset)

    @classmethod
    def from_mllib(
        cls, model: ALSModel, id_offset: int = USER_ID_OFFSET
    ) -> FactorModel:
        """Build from an MLlib model trained on compact user ids, such as one returned by `ALSModel.load`."""
        users_df = model.userFactors.withColumnRenamed("id", "user_idx")
        games_df = model.itemFactors.selectExpr("bigint(id) AS app_id", "features")
        return cls.from_compact(users_df, games_df, model.rank, id_offset)

    @property
    def vector_type(self) -> str:
        return self.games.schema["features"].dataType.simpleString()

    def cast(self, vector_type: str) -> FactorModel:
        features = F.col("features").cast(vector_type)
        return replace(
            self,
            users=self.users.withColumn("features", features),
            games=self.games.withColumn("features", features),
        )

    def staged(self) -> FactorModel:
        """Return a copy with materialized factors, to avoid recomputing them on every read."""
        return replace(self, users=stage(self.users), games=stage(self.games))

    def extended(
        self, users: DataFrame | None = None, games: DataFrame | None = None
    ) -> FactorModel:
        """Return a copy with the given factors appended, upcast to double so that no value loses precision."""

        def append_factors(
            existing_df: DataFrame, new_df: DataFrame | None
        ) -> DataFrame:
            return (
                existing_df
                if new_df is None
                else existing_df.unionByName(new_df.select(*existing_df.columns))
            )

        upcast = self.cast("array<double>")
        return replace(
            upcast,
            users=append_factors(upcast.users, users),
            games=append_factors(upcast.games, games),
        )

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Rows whose user or game has no factor vector are dropped."""
        return (
            pairs_df.join(self.users.withColumnRenamed("features", "_user"), "user_id")
            .join(self.games.withColumnRenamed("features", "_game"), "app_id")
            .select(
                *pairs_df.columns, dot("_user", "_game", self.rank).alias("prediction")
            )
        )

    def vectors(self) -> DataFrame:
        """Return all factors as rows of (side, id, features), where side is 'user' or 'game'."""
        users_df = self.users.selectExpr("'user' AS side", "user_id AS id", "features")
        return users_df.unionByName(
            self.games.selectExpr("'game' AS side", "app_id AS id", "features")
        )

    def validate(self) -> None:
        """Raise `InvalidModelError` unless ids are unique and non-null and every vector has `rank` finite values."""
        is_valid = F.bool_and(is_valid_vector("features", self.rank)).alias("is_sound")
        checks_df = (
            self.vectors()
            .groupBy("side", "id")
            .agg(F.count("*").alias("n_vectors"), is_valid)
        )
        n_invalid_ids, n_malformed = checks_df.selectExpr(
            "count_if(n_vectors > 1 OR id IS NULL)", "count_if(NOT is_sound)"
        ).first()
        if n_invalid_ids or n_malformed:
            raise InvalidModelError(
                f"{n_invalid_ids} ids are repeated or missing, and {n_malformed} lack {self.rank} finite values"
            )
