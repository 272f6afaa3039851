"""Streaming jobs that keep the training and serving inputs up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import MIN_MINUTES
from playshelf.operators.charts import deduplicate_valid_sessions
from playshelf.operators.interactions import USER_GAME_KEY
from playshelf.operators.libraries import FETCH_ORDER
from playshelf.plans.inputs import Inputs
from playshelf.sources import export_files
from playshelf.sources.responses import parse_libraries, readable, select_unreadable
from playshelf.storage.folders import Folder
from playshelf.storage.runs import resolve_output_folder, resumable_folder
from playshelf.storage.tables import KeyedTable, RankedTable, Table
from playshelf.streaming.runner import append_once, run_stream


def stream_export_folder(
    spark: SparkSession,
    files_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each export file exactly once as it arrives in `files_dir`, and return one audit row per file."""
    out = resolve_output_folder(spark, "stream_export_folder", files_dir, output_dir)
    audit_table = Table(out / "audit")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            Table(out / "playtime"), export_files.select_valid_rows(batch_df), batch_id
        )
        append_once(
            Table(out / "quarantine"),
            export_files.select_quarantined_lines(batch_df),
            batch_id,
        )
        append_once(audit_table, export_files.build_file_audit(batch_df), batch_id)

    lines_df = export_files.classify_lines(
        export_files.stream_lines(Folder(spark, files_dir))
    )
    run_stream(
        lines_df.withColumn("line", F.expr("if(verdict = 'good', NULL, line)")),
        out,
        write_batch,
        interval,
    )
    # Re-aggregate per file, since the chunks of a large file may span several micro-batches.
    audit_df = audit_table.read()
    return audit_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in audit_df.columns[1:])
    )


def stream_export_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived export to a landing folder, ingest it as a stream, and return one audit row per file."""
    inputs = Inputs(spark, data_dir)
    inputs_id = inputs.fingerprint(["export_lines"])
    with resumable_folder(spark, "stream_export_load", inputs_id, output_dir) as out:
        export_files.land_files(inputs.table("export_lines"), out / "landing")
        return stream_export_folder(spark, (out / "landing").path, out.path)


def stream_session_playtime(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    min_minutes: int = MIN_MINUTES,
) -> DataFrame:
    """Aggregate play sessions into the user-game playtime table to provide up-to-date training input."""
    inputs = Inputs(spark, data_dir)
    inputs_id = inputs.fingerprint(["play_sessions"], min_minutes)
    totals_df = (
        deduplicate_valid_sessions(inputs.stream("play_sessions"))
        .groupBy(*USER_GAME_KEY)
        .agg(
            F.sum("minutes_played").alias("total_minutes"),
            F.count("*").alias("n_sessions"),
            F.max("started_at").alias("last_started_at"),
        )
    )
    with resumable_folder(
        spark, "stream_session_playtime", inputs_id, output_dir
    ) as out:
        table = KeyedTable(out / "playtime", USER_GAME_KEY)
        # Totals never decrease, so a user-game pair that reaches the threshold never needs to be deleted.
        played_df = totals_df.where(F.col("total_minutes") >= min_minutes)
        run_stream(played_df, out, lambda batch_df, _: table.merge(batch_df), interval)
    return table.read()


def stream_owned_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest library for each user. An out-of-order response never overwrites a newer one."""
    inputs = Inputs(spark, data_dir)
    inputs_id = inputs.fingerprint(["library_responses"])
    with resumable_folder(spark, "stream_owned_games", inputs_id, output_dir) as out:
        libraries_table = RankedTable(out / "libraries", ["user_id"], FETCH_ORDER)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_once(
                Table(out / "unreadable"), select_unreadable(batch_df), batch_id
            )
            libraries_table.merge(readable(batch_df))

        run_stream(
            parse_libraries(inputs.stream("library_responses")),
            out,
            upsert_batch,
            interval,
        )
    return libraries_table.read().select("user_id", "fetch_id", "app_ids")
