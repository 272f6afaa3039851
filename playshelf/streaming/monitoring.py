"""Daily popularity charts and model error metrics, updated as late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import MIN_MINUTES
from playshelf.operators import charts
from playshelf.plans.inputs import Inputs
from playshelf.storage.runs import resumable_folder
from playshelf.storage.tables import KeyedTable, Table
from playshelf.streaming.runner import is_new_batch, run_stream


def stream_trending_chart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily charts over a rolling two-week window of play sessions, including late arrivals.

    The streaming state holds one total per day and game. Only charts whose window covers a changed day are re-ranked.
    """
    inputs = Inputs(spark, data_dir)
    inputs_id = inputs.fingerprint(["play_sessions"])
    with resumable_folder(spark, "stream_trending_chart", inputs_id, output_dir) as out:
        daily = KeyedTable(out / "daily_minutes", ["day", "app_id"])
        ranked = KeyedTable(out / "charts", ["chart_date"])

        def update_charts(batch_df: DataFrame, _: int) -> None:
            daily.merge(batch_df)
            stale_dates = (
                batch_df.select("day").distinct().select(charts.explode_chart_dates())
            )
            minutes = (
                daily.read()
                .select("*", charts.explode_chart_dates())
                .join(stale_dates, "chart_date", "left_semi")
            )
            ranked.merge(charts.rank_by_date(minutes))

        sessions_df = charts.deduplicate_valid_sessions(inputs.stream("play_sessions"))
        run_stream(
            charts.aggregate_daily_minutes(sessions_df), out, update_charts, interval
        )
    return ranked.read()


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Monitor the deployed model's daily RMSE and coverage as playtime updates arrive."""
    inputs = Inputs(spark, data_dir, model_dir)
    inputs_id = inputs.fingerprint(
        ["playtime_updates", "playtime", "user_factors", "game_factors"]
    )
    with resumable_folder(spark, "stream_model_error", inputs_id, output_dir) as out:
        table = Table(out / "daily_error")
        scaler = inputs.game_scaler()
        model = inputs.deployed_model()

        def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
            if not is_new_batch(table, batch_id):
                return
            batch_df = batch_df.withColumn("reading_date", F.to_date("retrieved_at"))
            errors_df = model.predict(scaler.transform(batch_df)).selectExpr(
                "reading_date",
                "1L AS n_scored",
                "pow(prediction - z, 2) AS squared_error",
                "z * z AS squared_z",
            )
            terms_df = batch_df.selectExpr(
                "reading_date", "1L AS n_updates", "0L AS n_scored"
            )
            terms_df = terms_df.unionByName(errors_df, allowMissingColumns=True)
            terms_df = (
                terms_df.unionByName(table.read()) if table.exists() else terms_df
            )
            sums_df = terms_df.groupBy("reading_date").agg(
                *(F.sum(name).alias(name) for name in terms_df.columns[1:])
            )
            table.replace(sums_df, batch_id=batch_id)

        raw_df = inputs.stream("playtime_updates")
        valid_df = raw_df.where(
            f"NOT is_removed AND playtime_forever >= {MIN_MINUTES}"
        ).dropDuplicates(["update_id"])
        run_stream(valid_df, out, update_metrics, interval)
    return table.read().selectExpr(
        "reading_date",
        "n_updates",
        "n_scored",
        "sqrt(try_divide(squared_error, n_scored)) AS rmse",
        "sqrt(try_divide(squared_z, n_scored)) AS zero_rmse",
    )
