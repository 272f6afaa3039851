"""Input views over a data directory, shared by most jobs."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import N_FOLDS, USER_ID_OFFSET
from playshelf.functions.times import timestamp_ntz_lit
from playshelf.operators.catalog import build_current_catalog
from playshelf.operators.charts import get_latest_chart
from playshelf.operators.interactions import interactions, prefilter_by_users
from playshelf.operators.libraries import get_latest_libraries
from playshelf.operators.model import FactorModel
from playshelf.operators.model_store import ModelStore
from playshelf.operators.scaling import (
    GroupScaler,
    GroupScalerModel,
    scale_with_training_stats,
)
from playshelf.operators.shelves import personal_shelves
from playshelf.operators.splits import mark_holdout, build_tuning_shards
from playshelf.sources import export_files
from playshelf.sources.requests import get_requesting_users
from playshelf.sources.responses import (
    parse_charts,
    parse_details,
    parse_libraries,
    readable,
)
from playshelf.sources.tables import SCHEMAS, read_table, stream_table, table_path
from playshelf.storage.deliveries import new_delivery
from playshelf.storage.folders import Folder
from playshelf.storage.runs import fingerprint
from playshelf.storage.scratch import stage

SHELF_TABLES = [
    "page_requests",
    "user_factors",
    "game_factors",
    "library_responses",
    "detail_responses",
]


class Inputs:
    """Parsed and prepared tables of one data directory. `before` is an exclusive cutoff on `fetched_at`.

    A model saved in `model_dir` overrides the factor tables and supplies its own id offset.
    The export files in `export_dir` override the playtime table for training.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        export_dir: str | None = None,
        id_offset: int = USER_ID_OFFSET,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._export_dir = export_dir
        self._parsed_export: DataFrame | None = None
        self._stand_ins = {
            "user_factors": model_dir,
            "game_factors": model_dir,
            "playtime": export_dir,
        }
        self._saved_model = (
            ModelStore(Folder(spark, model_dir)).load() if model_dir else None
        )
        self.id_offset = self._saved_model.id_offset if model_dir else id_offset

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    def new_delivery(
        self, name: str, checkpoint: Folder
    ) -> Iterator[tuple[str, DataFrame]]:
        return new_delivery(table_path(self.data_dir, name), SCHEMAS[name], checkpoint)

    def fingerprint(self, table_names: list[str], *settings) -> str:
        """Return a fingerprint of the given tables' current state and the job's settings."""
        paths = dict.fromkeys(
            self._stand_ins.get(name) or table_path(self.data_dir, name)
            for name in table_names
        )
        return fingerprint(self.spark, list(paths), self.id_offset, *settings)

    def playtime(self) -> DataFrame:
        """Return the training input, with at least `user_id`, `app_id` and `playtime_forever`."""
        if self._export_dir is None:
            return self.table("playtime")
        return export_files.select_valid_rows(self.export_lines())

    def stage_export(self) -> None:
        """Parse and stage the export for later reads. Raw text is kept only for lines that can't be loaded."""
        self._parsed_export = stage(
            self.export_lines().withColumn(
                "line", F.expr("if(verdict = 'good', NULL, line)")
            )
        )

    def export_lines(self) -> DataFrame:
        if self._parsed_export is not None:
            return self._parsed_export
        lines = export_files.read_lines(Folder(self.spark, self._export_dir))
        return export_files.classify_lines(lines, self.id_offset)

    def interactions(self) -> DataFrame:
        return interactions(self.playtime(), id_offset=self.id_offset)

    def game_scaler(self) -> GroupScalerModel:
        """Fit the per-game scaler on all interactions."""
        return GroupScaler().fit(self.interactions())

    def scaled(self) -> DataFrame:
        """Return all interactions with their z-score in `z`."""
        return self.game_scaler().transform(self.interactions())

    def scaled_holdout(self) -> DataFrame:
        """Return interactions with `is_test`, and `z` computed from training set statistics."""
        return scale_with_training_stats(
            mark_holdout(self.interactions()), ~F.col("is_test")
        )

    def shards(self, n_folds: int = N_FOLDS) -> DataFrame:
        """Return the tuning rows with `fold` and `is_val`, staged so the three split hashes are computed once."""
        return stage(build_tuning_shards(self.interactions(), n_folds))

    def scaled_shards(self, n_folds: int = N_FOLDS) -> DataFrame:
        """Return the tuning rows with `z` computed from each shard's own training rows."""
        return scale_with_training_stats(
            self.shards(n_folds), ~F.col("is_val"), ["fold", "app_id"]
        )

    def deployed_model(self, spread: bool = False) -> FactorModel:
        """Return the deployed model. `spread` rebalances user partitions, which is cheap relative to scoring them."""
        model = self._saved_model or FactorModel.from_compact(
            self.table("user_factors"), self.table("game_factors")
        )
        return replace(model, users=model.users.hint("rebalance")) if spread else model

    def requesters(self) -> DataFrame:
        """Return the users with valid requests, staged because serving reads them several times."""
        return stage(get_requesting_users(self.table("page_requests"), self.id_offset))

    def library_answers(
        self, users: DataFrame | None = None, before: datetime | None = None
    ) -> DataFrame:
        """Return parsed library responses, optionally prefiltered to a superset of `users`."""
        responses = _filter_fetched_before(self.table("library_responses"), before)
        return parse_libraries(
            responses if users is None else prefilter_by_users(responses, users)
        )

    def detail_answers(self, before: datetime | None = None) -> DataFrame:
        return parse_details(
            _filter_fetched_before(self.table("detail_responses"), before)
        )

    def chart_answers(self, before: datetime | None = None) -> DataFrame:
        return parse_charts(
            _filter_fetched_before(self.table("chart_responses"), before)
        )

    def libraries(
        self, users: DataFrame | None = None, before: datetime | None = None
    ) -> DataFrame:
        return get_latest_libraries(readable(self.library_answers(users, before)))

    def catalog(self, before: datetime | None = None) -> DataFrame:
        return build_current_catalog(self.detail_answers(before))

    def chart(self, before: datetime | None = None) -> DataFrame:
        return get_latest_chart(readable(self.chart_answers(before)))

    def personal_shelves(self) -> DataFrame:
        """Build the personal shelf of each requesting user with the deployed model."""
        users = self.requesters()
        return personal_shelves(
            users, self.deployed_model(), self.libraries(users), self.catalog()
        )


def _filter_fetched_before(responses: DataFrame, before: datetime | None) -> DataFrame:
    return (
        responses
        if before is None
        else responses.where(F.col("fetched_at") < timestamp_ntz_lit(before))
    )
