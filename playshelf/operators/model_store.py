"""Model persistence: training publishes models here and serving loads them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.operators.model import FactorModel
from playshelf.operators.scaling import GroupScalerModel
from playshelf.storage.folders import Folder
from playshelf.storage.tables import Commit, CommittedFolder


class ModelDraft(NamedTuple):
    part: str
    model: FactorModel


class ModelStore(CommittedFolder):
    """A folder that stores the current model: its factors, rank, id offset and optional scaler."""

    def publish(
        self, model: FactorModel, scaler: GroupScalerModel | None = None, **metadata
    ) -> FactorModel:
        """Save `model`, commit it as the current version, and return the saved copy."""
        draft = self.save_draft(model, scaler)
        self.release(draft, **metadata)
        return draft.model

    def save_draft(
        self, model: FactorModel, scaler: GroupScalerModel | None = None
    ) -> ModelDraft:
        """Write and validate a model without committing it.

        Readers can't see the draft, so an invalid model or an interrupted write leaves the current model intact.
        """
        part = self._new_part()
        folder = self.folder / part
        user_idx = (F.col("user_id") - model.id_offset).alias("user_idx")
        model.users.select(user_idx, "features").write.parquet(
            (folder / "user_factors").path
        )
        model.games.select("app_id", "features").write.parquet(
            (folder / "game_factors").path
        )
        if scaler is not None:
            scaler.save((folder / "scaler").path)
        saved_model = self._open(folder, _model_metadata(model))
        saved_model.validate()
        return ModelDraft(part, saved_model)

    def release(self, draft: ModelDraft, **metadata) -> None:
        """Commit a draft as the current model."""
        self._commit([draft.part], {**metadata, **_model_metadata(draft.model)})

    def load(self, commit: Commit | None = None) -> FactorModel:
        """Load the model at `commit`, defaulting to the current one."""
        commit = commit or self.current()
        return self._open(self.folder / commit.parts[0], commit.notes)

    def load_scaler(self) -> GroupScalerModel:
        return _load_scaler(self.folder / self.current().parts[0] / "scaler")

    @staticmethod
    def _open(folder: Folder, metadata: dict) -> FactorModel:
        def read_factors(name: str, key: str) -> DataFrame:
            schema = f"{key} bigint, features {metadata['vector_type']}"
            return folder.spark.read.schema(schema).parquet((folder / name).path)

        return FactorModel.from_compact(
            read_factors("user_factors", "user_idx"),
            read_factors("game_factors", "app_id"),
            metadata["rank"],
            metadata["id_offset"],
        )


class ScalerStore(CommittedFolder):
    """A folder that stores the current scaler."""

    def publish(self, scaler: GroupScalerModel) -> None:
        part = self._new_part()
        scaler.save((self.folder / part).path)
        self._commit([part], {})

    def load(self) -> GroupScalerModel:
        return _load_scaler(self.folder / self.current().parts[0])


def _model_metadata(model: FactorModel) -> dict:
    return {
        "rank": model.rank,
        "id_offset": model.id_offset,
        "vector_type": model.vector_type,
    }


def _load_scaler(folder: Folder) -> GroupScalerModel:
    return GroupScalerModel.read().session(folder.spark).load(folder.path)
