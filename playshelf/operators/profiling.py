"""Profiling reports on the playtime table that show which data is included in or excluded from training."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import MIN_MINUTES, N_FOLDS
from playshelf.functions.arrow import create_local_df
from playshelf.operators.interactions import USER_GAME_KEY, ids_fit_model, filter_played
from playshelf.operators.splits import get_evaluation_names, explode_by_evaluation
from playshelf.storage.scratch import stage

_ROW_CLASSES = ("n_null", "n_negative", "n_short", "n_bad_id", "n_kept")
_COMPARED_ROWS_PER_TASK = 500_000


def profile_quality_by_game(
    playtime: DataFrame, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """For each game, count rows by the first quality check they fail, and count users with duplicate rows."""
    minutes = F.col("playtime_forever")
    row_class = (
        F.when(minutes.isNull(), "n_null")
        .when(minutes < 0, "n_negative")
        .when(minutes < min_minutes, "n_short")
        .when(~ids_fit_model(), "n_bad_id")
        .otherwise("n_kept")
    )
    pair_counts_df = (
        playtime.withColumn("row_class", row_class)
        .groupBy(*USER_GAME_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("row_class") == name).alias(name)
                for name in _ROW_CLASSES
            ),
            (F.min(minutes) < F.max(minutes)).alias("has_conflict"),
        )
    )
    return pair_counts_df.groupBy("app_id").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", *_ROW_CLASSES)),
        F.count("*").alias("n_users"),
        F.count_if(F.col("n_rows") > 1).alias("n_repeated_users"),
        F.count_if("has_conflict").alias("n_conflicting_users"),
    )


def reconcile_export(source: DataFrame, export: DataFrame) -> DataFrame:
    """Return the user-game pairs whose row count for any playtime value differs between source and export.

    The inputs are unioned and aggregated rather than joined, so duplicate keys cannot cause a join
    fan-out. Nearly every row forms its own group, so the data is repartitioned first to bound task size.
    """
    dfs_by_side = {"source": source, "export": export}
    tagged_dfs = (
        df.select(*USER_GAME_KEY, "playtime_forever", F.lit(side).alias("side"))
        for side, df in dfs_by_side.items()
    )
    count_exprs = (
        F.count_if(F.col("side") == side).alias(f"n_{side}") for side in dfs_by_side
    )
    combined_df = reduce(DataFrame.union, tagged_dfs)
    default_parallelism = combined_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        default_parallelism, math.ceil(combined_df.count() / _COMPARED_ROWS_PER_TASK)
    )
    value_counts_df = (
        combined_df.repartition(n_partitions, *USER_GAME_KEY)
        .groupBy(*USER_GAME_KEY, "playtime_forever")
        .agg(*count_exprs)
    )
    pair_counts_df = value_counts_df.groupBy(*USER_GAME_KEY).agg(
        F.expr("bool_or(n_source != n_export) AS differs"),
        *(F.sum(f"n_{side}").alias(f"n_{side}") for side in dfs_by_side),
        *(
            F.expr(f"max(if(n_{side} > 0, playtime_forever, NULL)) AS {side}_minutes")
            for side in dfs_by_side
        ),
    )
    status = F.expr(
        "if(n_export = 0, 'not_exported', if(n_source = 0, 'not_in_source', 'changed')) AS status"
    )
    return pair_counts_df.where("differs").select(
        *USER_GAME_KEY,
        status,
        "n_source",
        "n_export",
        "source_minutes",
        "export_minutes",
    )


def matrix_size_by_threshold(
    playtime: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute the exact size and density of the user-game matrix for each minimum playtime threshold.

    A pair or user meets every threshold up to its maximum playtime. Each is therefore aggregated to
    that maximum once, and only the resulting histograms are replicated per threshold.
    """
    played_df = filter_played(playtime, min(thresholds)).withColumnRenamed(
        "playtime_forever", "minutes"
    )
    highest_threshold_met = F.coalesce(
        *(
            F.when(F.col("minutes") >= threshold, threshold)
            for threshold in sorted(thresholds, reverse=True)
        )
    )

    def explode_by_threshold(histogram_df: DataFrame) -> DataFrame:
        return histogram_df.withColumn(
            "min_minutes", F.explode(F.lit(list(thresholds)))
        ).where("min_minutes <= level")

    def count_keys_by_threshold(keys: list[str], output_col: str) -> DataFrame:
        max_minutes_df = played_df.groupBy(*keys).agg(F.max("minutes").alias("minutes"))
        histogram_df = max_minutes_df.groupBy(
            highest_threshold_met.alias("level")
        ).count()
        return (
            explode_by_threshold(histogram_df)
            .groupBy("min_minutes")
            .agg(F.sum("count").alias(output_col))
        )

    game_histogram_df = played_df.groupBy(
        "app_id", highest_threshold_met.alias("level")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("minutes").alias("lowest"),
        F.max("minutes").alias("highest"),
    )
    game_counts_df = (
        explode_by_threshold(game_histogram_df)
        .groupBy("min_minutes", "app_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.min("lowest") < F.max("highest")).alias("varies"),
        )
        .groupBy("min_minutes")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_games"),
            F.count_if("varies").alias("n_scalable_games"),
        )
    )
    count_cols = ["n_rows", "n_pairs", "n_users", "n_games", "n_scalable_games"]
    report_df = create_local_df(
        playtime.sparkSession,
        [(threshold,) for threshold in thresholds],
        "min_minutes int",
    )
    for counts_df in (
        game_counts_df,
        count_keys_by_threshold(USER_GAME_KEY, "n_pairs"),
        count_keys_by_threshold(["user_id"], "n_users"),
    ):
        report_df = report_df.unionByName(counts_df, allowMissingColumns=True)
    return (
        report_df.groupBy("min_minutes")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .withColumn("density", F.expr("try_divide(n_pairs, double(n_users) * n_games)"))
    )


def quantiles_by_game(
    rows: DataFrame, quantiles: Mapping[str, float], accuracy: int = 1000
) -> DataFrame:
    """Approximate the named playtime quantiles per game, using mergeable sketches with a rank error of 1 / `accuracy`."""
    quantile_values = F.percentile_approx(
        "playtime_forever", list(quantiles.values()), accuracy
    ).alias("values")
    quantiles_df = rows.groupBy("app_id").agg(
        F.count("*").alias("n_rows"), quantile_values
    )
    return quantiles_df.select(
        "app_id",
        "n_rows",
        *(F.col("values")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def cold_start_outcomes(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Count each evaluation's test rows by outcome: 'scored', or the reason they cannot be scored."""
    rows = explode_by_evaluation(rows, n_folds)
    has_variance = (F.min("playtime_forever") < F.max("playtime_forever")).alias(
        "varies"
    )
    train_games_df = stage(
        rows.where("NOT is_tested").groupBy("evaluation", "app_id").agg(has_variance)
    )
    user_counts_df = (
        rows.join(train_games_df, ["evaluation", "app_id"], "left")
        .groupBy("evaluation", "user_id")
        .agg(
            F.expr("count_if(is_tested AND varies IS NULL) AS unseen_game"),
            F.expr("count_if(is_tested AND NOT varies) AS no_deviation"),
            F.expr("count_if(is_tested AND varies) AS scalable"),
            F.expr("count_if(NOT is_tested AND varies) > 0 AS is_trained"),
        )
    )
    outcome_exprs = {
        "unseen_game": "unseen_game",
        "no_deviation": "no_deviation",
        "unseen_user": "if(is_trained, 0, scalable)",
        "scored": "if(is_trained, scalable, 0)",
    }
    totals_df = user_counts_df.groupBy("evaluation").agg(
        *(
            F.sum(F.expr(count_expr)).alias(name)
            for name, count_expr in outcome_exprs.items()
        )
    )
    evaluations_df = create_local_df(
        rows.sparkSession,
        [(name,) for name in get_evaluation_names(n_folds)],
        "evaluation string",
    )
    return (
        evaluations_df.join(totals_df, "evaluation", "left")
        .fillna(0)
        .withColumn("n_tested", F.expr(" + ".join(outcome_exprs)))
        .unpivot(["evaluation", "n_tested"], list(outcome_exprs), "outcome", "n_rows")
        .selectExpr(
            "evaluation", "outcome", "n_rows", "try_divide(n_rows, n_tested) AS share"
        )
    )
