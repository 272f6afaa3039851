"""Popularity charts, fetched from the external service or computed from play sessions."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import CHART_DAYS, CHART_SIZE
from playshelf.functions.times import days, timestamp_ntz_lit
from playshelf.operators.ranking import (
    top_n_per_group,
    top_n_overall,
    latest,
    explode_with_position,
)

# 2^13 registers keep the standard error of a distinct count near 1%.
_HLL_LG_CONFIG_K = 13


def get_latest_chart(fetches: DataFrame) -> DataFrame:
    """Return the latest of the readable chart responses as (pos, app_id) rows."""
    return explode_with_position(
        latest(fetches, [], ["fetched_at", "fetch_id"]), "app_ids", "app_id"
    )


def filter_valid_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a non-null `app_id` and positive playtime. Redelivered duplicates are not removed."""
    return sessions.where("app_id IS NOT NULL AND minutes_played > 0")


def deduplicate_valid_sessions(sessions: DataFrame) -> DataFrame:
    """Return valid sessions deduplicated by `session_id`. Supports batch and streaming DataFrames."""
    return filter_valid_sessions(sessions).dropDuplicates(["session_id"])


def chart_as_of(
    sessions: DataFrame,
    as_of: datetime,
    n_days: int = CHART_DAYS,
    size: int = CHART_SIZE,
) -> DataFrame:
    """Return the top games by playtime in the `n_days` before `as_of`: (pos, app_id, total_minutes, n_players)."""
    end = timestamp_ntz_lit(as_of)
    recent_sessions = sessions.where(
        (F.col("started_at") >= end - days(n_days)) & (F.col("started_at") < end)
    )
    totals = (
        deduplicate_valid_sessions(recent_sessions)
        .groupBy("app_id")
        .agg(
            F.sum("minutes_played").alias("total_minutes"),
            F.count_distinct("user_id").alias("n_players"),
        )
    )
    return top_n_overall(totals, [-F.col("total_minutes"), "app_id"], size)


def aggregate_daily_minutes(valid_sessions: DataFrame) -> DataFrame:
    """Aggregate to (day, app_id, minutes). Windows sum these rows to avoid duplicating sessions per window."""
    return valid_sessions.groupBy(F.to_date("started_at").alias("day"), "app_id").agg(
        F.sum("minutes_played").alias("minutes")
    )


def explode_chart_dates(n_days: int = CHART_DAYS) -> Column:
    """Explode `day` into the chart dates whose window includes it."""
    return F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", n_days))).alias(
        "chart_date"
    )


def rank_by_date(chart_minutes: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Sum and rank (chart_date, app_id, minutes) rows into charts of (chart_date, pos, app_id, total_minutes)."""
    totals = chart_minutes.groupBy("chart_date", "app_id").agg(
        F.sum("minutes").alias("total_minutes")
    )
    ranked = top_n_per_group(
        totals, ["chart_date"], [F.desc("total_minutes"), "app_id"], size
    )
    return ranked.select("chart_date", "pos", "app_id", "total_minutes")


def build_point_in_time_charts(
    sessions: DataFrame,
    first_date: date,
    last_date: date,
    n_days: int = CHART_DAYS,
    size: int = CHART_SIZE,
) -> DataFrame:
    """Build a chart for each date in the range, using only the sessions that arrived before that date."""
    sessions_in_range = sessions.where(
        (F.col("started_at") >= timestamp_ntz_lit(first_date) - days(n_days))
        & (F.col("started_at") < timestamp_ntz_lit(last_date))
        & (F.col("arrived_at") < timestamp_ntz_lit(last_date))
    )
    daily_minutes = (
        deduplicate_valid_sessions(sessions_in_range)
        .groupBy(
            F.to_date("started_at").alias("day"),
            F.to_date("arrived_at").alias("arrival_day"),
            "app_id",
        )
        .agg(F.sum("minutes_played").alias("minutes"))
    )
    chart_minutes = daily_minutes.select("*", explode_chart_dates(n_days)).where(
        "chart_date > arrival_day"
    )
    return rank_by_date(
        chart_minutes.where(F.col("chart_date").between(first_date, last_date)), size
    )


def estimate_players_per_window(
    valid_sessions: DataFrame, n_days: int = CHART_DAYS
) -> DataFrame:
    """Return the exact `n_sessions` and approximate `n_players` per chart date and game.

    Each day's players are sketched once with HyperLogLog, and each window unions its daily sketches.
    """
    daily_sketches = valid_sessions.groupBy(
        F.to_date("started_at").alias("day"), "app_id"
    ).agg(
        F.count("*").alias("n_sessions"),
        F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("players"),
    )
    return (
        daily_sketches.select("*", explode_chart_dates(n_days))
        .groupBy("chart_date", "app_id")
        .agg(
            F.sum("n_sessions").alias("n_sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("guess"),
        )
        .selectExpr(
            "chart_date",
            "app_id",
            "n_sessions",
            "greatest(1, least(guess, n_sessions)) AS n_players",
        )
    )
