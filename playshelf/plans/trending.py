"""Popularity charts computed from play sessions, replacing the external service's chart."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playshelf.defaults import BACKFILL_FIRST_DATE, BACKFILL_LAST_DATE, CHART_AS_OF
from playshelf.functions.arrow import create_local_df
from playshelf.operators import charts, shelves
from playshelf.plans.inputs import Inputs
from playshelf.storage.runs import resolve_output_folder
from playshelf.storage.tables import KeyedTable


def trending_top_100(
    spark: SparkSession, data_dir: str, as_of: datetime = CHART_AS_OF
) -> DataFrame:
    """Return the top games by total playtime in the two weeks before `as_of`."""
    return charts.chart_as_of(Inputs(spark, data_dir).table("play_sessions"), as_of)


def trending_shelf(
    spark: SparkSession, data_dir: str, as_of: datetime = CHART_AS_OF
) -> DataFrame:
    """Build the page's popular shelf from play sessions."""
    catalog = Inputs(spark, data_dir).catalog()
    shelf = shelves.with_grid_position(
        shelves.build_popular_shelf(trending_top_100(spark, data_dir, as_of), catalog)
    )
    return shelves.with_details(
        shelf.select("pos", "chart_pos", "grid_row", "grid_col", "app_id"), catalog
    )


def daily_trending_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = BACKFILL_FIRST_DATE,
    last_date: date = BACKFILL_LAST_DATE,
) -> DataFrame:
    """Backfill point-in-time daily charts for an inclusive date range, leaving other partitions unchanged."""
    out = resolve_output_folder(spark, "daily_trending_backfill", data_dir, output_dir)
    table = KeyedTable(out / "charts", ["chart_date"], partition_by=["chart_date"])
    date_rows = [
        (first_date + timedelta(offset),)
        for offset in range((last_date - first_date).days + 1)
    ]
    dates = create_local_df(spark, date_rows, "chart_date date")
    table.merge(
        charts.build_point_in_time_charts(
            Inputs(spark, data_dir).table("play_sessions"), first_date, last_date
        ),
        dates,
    )
    return table.lookup(dates)


def chart_agreement(
    spark: SparkSession, data_dir: str, as_of: datetime = CHART_AS_OF
) -> DataFrame:
    """Compare the session-based chart with the external chart to validate it before cutover."""
    session_chart = trending_top_100(spark, data_dir, as_of).selectExpr(
        "app_id", "pos AS own_pos"
    )
    external_chart = (
        Inputs(spark, data_dir)
        .chart(before=as_of)
        .selectExpr("app_id", "pos AS outside_pos")
    )
    return session_chart.join(external_chart, "app_id", "full").selectExpr(
        "*",
        "own_pos - outside_pos AS pos_gap",
        "(own_pos <= 10 AND outside_pos <= 10) IS TRUE AS in_both_top_10",
    )


def approx_two_week_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per game and day over a trailing two-week window."""
    return charts.estimate_players_per_window(
        charts.deduplicate_valid_sessions(
            Inputs(spark, data_dir).table("play_sessions")
        )
    )
