"""Per-group standardization (z-scores), since typical playtime varies widely between games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.storage.folders import Folder
from playshelf.storage.scratch import stage


def compute_group_stats(
    df: DataFrame,
    keys: Sequence[str] = ("app_id",),
    value_col: str = "playtime_forever",
) -> DataFrame:
    """Compute `n_rows`, `mean` and sample `stddev` per group. `stddev` is null for one row and exactly 0 for constant values."""
    is_constant = (F.count(value_col) > 1) & (F.min(value_col) == F.max(value_col))
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("n_rows"),
        F.avg(value_col).alias("mean"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp(value_col)).alias("stddev"),
    )


def rename_playtime_stats(stats_df: DataFrame) -> DataFrame:
    """Add the unit suffix used in reports to the playtime statistics columns."""
    return stats_df.withColumnsRenamed(
        {"mean": "mean_minutes", "stddev": "stddev_minutes"}
    )


class _GroupScalerParams(HasInputCol, HasOutputCol):
    groupCols = Param(
        Params._dummy(),
        "groupCols",
        "columns that identify a group",
        TypeConverters.toListString,
    )

    def getGroupCols(self) -> list[str]:
        return self.getOrDefault(self.groupCols)

    def _column_params(self) -> dict:
        return {param.name: value for param, value in self.extractParamMap().items()}


class GroupScaler(
    Estimator, _GroupScalerParams, DefaultParamsReadable, DefaultParamsWritable
):
    """A `Pipeline` estimator that, unlike MLlib's `StandardScaler`, fits a mean and standard deviation per group."""

    def __init__(
        self,
        groupCols: Sequence[str] = ("app_id",),
        inputCol: str = "playtime_forever",
        outputCol: str = "z",
    ):
        super().__init__()
        self._set(groupCols=list(groupCols), inputCol=inputCol, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> GroupScalerModel:
        stats_df = stage(
            compute_group_stats(dataset, self.getGroupCols(), self.getInputCol())
        )
        return GroupScalerModel(stats_df, **self._column_params())


class GroupScalerModel(Model, _GroupScalerParams, MLReadable, MLWritable):
    """Fitted per-group statistics, held as a DataFrame. `transform` adds the z-score and drops rows where it is undefined."""

    def __init__(
        self,
        stats_df: DataFrame,
        groupCols: Sequence[str],
        inputCol: str,
        outputCol: str,
    ):
        super().__init__()
        self._set(groupCols=list(groupCols), inputCol=inputCol, outputCol=outputCol)
        self.stats = stats_df

    def attach_stats(self, dataset: DataFrame) -> DataFrame:
        """Add the `mean` and `stddev` of each row's group, or nulls for groups not seen during fitting.

        Uses a join because an equivalent window would cause skew, sending all of a popular game's rows to one task.
        """
        joined_df = dataset.join(self.stats.drop("n_rows"), self.getGroupCols(), "left")
        return joined_df.select(*dataset.columns, "mean", "stddev")

    def score(self, dataset: DataFrame) -> DataFrame:
        """Add the group statistics and the z-score, which is null if the standard deviation is zero or null."""
        z_score = F.try_divide(
            F.col(self.getInputCol()) - F.col("mean"), F.col("stddev")
        )
        return self.attach_stats(dataset).withColumn(self.getOutputCol(), z_score)

    def drop_undefined(self, scored_df: DataFrame) -> DataFrame:
        z_score = F.col(self.getOutputCol())
        return scored_df.where(z_score.isNotNull() & ~F.isnan(z_score))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.drop_undefined(self.score(dataset)).drop("mean", "stddev")

    def write(self) -> MLWriter:
        return _ScalerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ScalerReader()


class _ScalerWriter(MLWriter):
    def __init__(self, scaler: GroupScalerModel):
        super().__init__()
        self._scaler = scaler

    def saveImpl(self, path: str) -> None:
        scaler = self._scaler
        folder = Folder(self._scaler.stats.sparkSession, path)
        scaler.stats.write.parquet((folder / "stats").path)
        metadata = {
            "class": f"{__name__}.{type(scaler).__name__}",
            "uid": scaler.uid,
            "paramMap": scaler._column_params(),
            "schema": scaler.stats.schema.jsonValue(),
        }
        (folder / "metadata").write_json("params.json", metadata)


class _ScalerReader(MLReader):
    def load(self, path: str) -> GroupScalerModel:
        folder = Folder(self.sparkSession, path)
        metadata = (folder / "metadata").read_json("params.json")
        stats_df = folder.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet((folder / "stats").path)
        return GroupScalerModel(stats_df, **metadata["paramMap"])


def scale_with_training_stats(
    df: DataFrame, is_training: Column, keys: Sequence[str] = ("app_id",)
) -> DataFrame:
    """Add `z` to all rows, fitting the statistics on the training rows only to prevent data leakage."""
    return GroupScaler(keys).fit(df.where(is_training)).transform(df)
