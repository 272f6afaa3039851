"""Skew-resistant time-series operators: previous-value lookups, as-of joins and follow-up window totals.

A plain window would sort all rows of a high-volume user in one task, and a range join would pair each
of their requests with each of their sessions. These operators use two levels instead: a window within
each one-minute bucket, and a second window over per-minute aggregates, whose row count per key is
bounded by the time range. They scan their input twice, so stage it if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playshelf.defaults import FOLLOW_UP_DAYS
from playshelf.functions.times import days, units_since_epoch
from playshelf.operators.interactions import USER_GAME_KEY
from playshelf.storage.scratch import stage


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the previous non-null `value_col` per key, ordered by `time_col` and `tiebreak_cols`."""
    df, bucket_keys = _bucket_by_minute(df, keys, time_col)
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(time_col, *tiebreak_cols))
    prior_bucket_values = (
        df.groupBy(*bucket_keys)
        .agg(F.max_by(value_col, sort_key).alias("_last"))
        .select(
            *bucket_keys,
            F.last("_last", ignorenulls=True)
            .over(_preceding_rows_window(keys, ["_minute"]))
            .alias("_carried"),
        )
    )
    previous_in_bucket = F.last(value_col, ignorenulls=True).over(
        _preceding_rows_window(bucket_keys, [time_col, *tiebreak_cols])
    )
    previous_value = F.coalesce(previous_in_bucket, "_carried")
    return (
        df.join(prior_bucket_values, bucket_keys)
        .withColumn(output_col, previous_value)
        .drop("_minute", "_carried")
    )


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace `value_cols` with their sums over preceding rows per key, ordered by `time_col` and `tiebreak_cols`."""
    df, bucket_keys = _bucket_by_minute(df, keys, time_col)
    prior_buckets_window = _preceding_rows_window(keys, ["_minute"])
    in_bucket_window = _preceding_rows_window(bucket_keys, [time_col, *tiebreak_cols])
    prior_bucket_sums = (
        df.groupBy(*bucket_keys)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns(
            {name: F.sum(name).over(prior_buckets_window) for name in value_cols}
        )
        .select(*bucket_keys, F.struct(*value_cols).alias("_carried"))
    )
    sums = {
        name: F.zeroifnull(f"_carried.{name}")
        + F.zeroifnull(F.sum(name).over(in_bucket_window))
        for name in value_cols
    }
    return (
        df.join(prior_bucket_sums, bucket_keys)
        .withColumns(sums)
        .drop("_minute", "_carried")
    )


def join_fetch_as_of(
    requests: DataFrame, fetches: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """As-of join: add `output_col`, the ID of the key's latest fetch at or before `requested_at`, or null."""
    request_events = requests.selectExpr(
        "*", "requested_at AS _time", "true AS _is_request"
    )
    fetch_events = fetches.selectExpr(
        *keys, "fetched_at AS _time", "false AS _is_request", "fetch_id AS _fetch_id"
    )
    events = request_events.unionByName(fetch_events, allowMissingColumns=True)
    matched = with_previous_value(
        events, keys, "_time", ["_is_request", "_fetch_id"], "_fetch_id", output_col
    )
    return matched.where("_is_request").select(*requests.columns, output_col)


def played_showings(
    impressions: DataFrame,
    sessions: DataFrame,
    n_days: int = FOLLOW_UP_DAYS,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the impressions where the user played the game within `n_days` after `requested_at`.

    Adds `n_sessions` and `total_minutes` for that window, and `n_earlier_sessions` for all time before it.
    If `among` is given, it must be a staged table, and only its user-game pairs are considered.
    """
    pairs = (
        _find_common_pairs(sessions, impressions)
        if among is None
        else among.select(*USER_GAME_KEY)
    )
    session_starts = (
        sessions.join(pairs, USER_GAME_KEY, "left_semi")
        .groupBy(*USER_GAME_KEY, "started_at")
        .agg(F.count("*").alias("n"), F.sum("minutes_played").alias("minutes"))
    )
    # A session is attributed to requests in the interval (`started_at - n_days`, `started_at`],
    # so add it to a running sum at the start of that interval and subtract it at the end.
    metric_cols = ["n_sessions", "total_minutes", "n_earlier_sessions"]
    delta_events = session_starts.withColumn(
        "opens_at", F.col("started_at") - days(n_days)
    ).selectExpr(
        *USER_GAME_KEY,
        "true AS _is_step",
        f"stack(2, opens_at, n, minutes, 0L, started_at, -n, -minutes, n) AS (_time, {', '.join(metric_cols)})",
    )
    impression_events = impressions.join(pairs, USER_GAME_KEY, "left_semi").selectExpr(
        "*", "false AS _is_step", "requested_at AS _time"
    )
    events = stage(
        impression_events.unionByName(delta_events, allowMissingColumns=True)
    )
    running_totals = with_preceding_sums(
        events, USER_GAME_KEY, "_time", ["_is_step"], metric_cols
    )
    return running_totals.where("NOT _is_step AND n_sessions > 0").select(
        *impressions.columns, *metric_cols
    )


def _find_common_pairs(sessions: DataFrame, impressions: DataFrame) -> DataFrame:
    played_pairs = stage(sessions.select(*USER_GAME_KEY).distinct())
    return stage(
        impressions.select(*USER_GAME_KEY)
        .join(played_pairs, USER_GAME_KEY, "left_semi")
        .distinct()
    )


def _bucket_by_minute(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> tuple[DataFrame, list[str]]:
    return df.withColumn("_minute", units_since_epoch("MINUTE", time_col)), [
        *keys,
        "_minute",
    ]


def _preceding_rows_window(
    keys: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
