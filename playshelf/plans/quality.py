"""Data quality reports on the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.operators import profiling
from playshelf.operators.interactions import USER_GAME_KEY, interactions, filter_played
from playshelf.operators.ranking import latest
from playshelf.plans.inputs import Inputs

THRESHOLDS = (1, 5, 10, 30, 60, 120)
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def playtime_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-game counts of rows kept for training, rows dropped by reason, and duplicates."""
    return profiling.profile_quality_by_game(Inputs(spark, data_dir).table("playtime"))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many test and validation rows are excluded from the error metric, by reason."""
    return profiling.cold_start_outcomes(Inputs(spark, data_dir).interactions())


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Report the size and density of the user-game matrix at each minimum playtime threshold."""
    return profiling.matrix_size_by_threshold(
        Inputs(spark, data_dir).table("playtime"), thresholds
    )


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate playtime quantiles per game to show long tails that the mean and standard deviation miss."""
    return profiling.quantiles_by_game(
        interactions(Inputs(spark, data_dir).table("playtime")), QUANTILES
    )


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift of the latest updates from the crawl statistics; retrain if the mean z-score is far from 0."""
    inputs = Inputs(spark, data_dir)
    updates = latest(
        inputs.table("playtime_updates").drop("arrived_at"),
        USER_GAME_KEY,
        ["retrieved_at", "update_id"],
    )
    scored = inputs.game_scaler().score(filter_played(updates.where("NOT is_removed")))
    return scored.groupBy("app_id").agg(
        F.expr("count(*) AS n_new"),
        F.expr("avg(z) AS mean_z"),
        F.expr("avg(int(z > 0)) AS share_above"),
    )
