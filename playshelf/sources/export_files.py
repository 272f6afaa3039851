"""Ingestion of unvalidated playtime exports, parsed line by line so that a malformed line cannot fail the load."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import USER_ID_OFFSET
from playshelf.functions.columns import evaluate_once
from playshelf.functions.ids import fits_int32
from playshelf.sources.tables import FILE_STREAM_OPTIONS
from playshelf.storage.folders import Folder

# Export columns, and the null markers written by common database tools.
FIELDS = ("user_id", "app_id", "playtime_forever")
MISSING_VALUES = ("", "NULL", "\\N")

_THREE_INTEGERS = r"\A *-?[0-9]+ *\t *-?[0-9]+ *\t *-?[0-9]+ *\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_MIN_LINES_PER_CHUNK = 100_000
_MAX_LINES_PER_CHUNK = 4_000_000


def restore_files(
    archive_df: DataFrame, folder: Folder, lines_per_piece: int | None = None
) -> None:
    """Write archived lines (file_name, line_no, line) back to text files, preserving line order.

    Each file is written to `file_name=<name>/piece=0/`. Large files are split across additional
    `piece` partitions so that they can be written in parallel.
    """
    if lines_per_piece is None:
        lines_per_core = (
            archive_df.count() // folder.spark.sparkContext.defaultParallelism
        )
        lines_per_piece = min(
            max(lines_per_core, _MIN_LINES_PER_CHUNK), _MAX_LINES_PER_CHUNK
        )
    # Text readers strip a byte order mark (BOM) at the start of a file, so prepend another to preserve the line.
    needs_bom = F.col("line").startswith(_BYTE_ORDER_MARK) & (
        F.col("line_no") - 1 == F.col("piece") * lines_per_piece
    )
    (
        archive_df.withColumn("piece", F.expr(f"(line_no - 1) div {lines_per_piece}"))
        .withColumn(
            "line", F.concat(F.when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), "line")
        )
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .select("file_name", "piece", "line")
        .write.partitionBy("file_name", "piece")
        .text(folder.path, lineSep="\n")
    )


def land_files(archive_df: DataFrame, landing_folder: Folder) -> None:
    """Restore the archived files that are missing from the landing folder. Each file is moved in atomically."""
    staging_folder = (
        Folder(landing_folder.spark, f"{landing_folder.path}-incoming")
        / uuid.uuid4().hex
    )
    restore_files(archive_df, staging_folder)
    landing_folder.file_system.mkdirs(landing_folder.hadoop_path)
    for name in sorted(
        {*staging_folder.names("file_name=*")} - {*landing_folder.names()}
    ):
        (staging_folder / name).move_to(landing_folder / name)
    staging_folder.file_system.delete(staging_folder.hadoop_path, True)


def read_lines(folder: Folder) -> DataFrame:
    """Read (file_name, line) rows from a folder of plain export files or `restore_files` output."""
    return _load_lines(folder, folder.spark.read)


def stream_lines(folder: Folder) -> DataFrame:
    """Stream the same rows as `read_lines`, processing each file once as it arrives."""
    return _load_lines(folder, folder.spark.readStream.options(**FILE_STREAM_OPTIONS))


def _load_lines(folder: Folder, reader) -> DataFrame:
    reader = reader.format("text").option("lineSep", "\n")
    if folder.last_name("file_name=*"):
        restored_df = reader.schema(
            "value string, file_name string, piece bigint"
        ).load(folder.path)
        return restored_df.selectExpr("file_name", "value AS line")
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return reader.load(folder.path).selectExpr(
        f"{file_name_expr} AS file_name", "value AS line"
    )


def classify_lines(lines_df: DataFrame, id_offset: int = USER_ID_OFFSET) -> DataFrame:
    """Validate each line, adding a `verdict` and typed columns that are populated only for 'good' lines.

    Empty lines and headers are 'skipped'. Any other verdict names the first check that failed:
    'field_count', 'missing_value', 'not_integer' or 'out_of_range'.
    """
    text = F.col("_text")
    fields = [F.trim(F.get("_fields", index)) for index in range(len(FIELDS))]
    user_id = fields[0].try_cast("bigint")
    app_id = fields[1].try_cast("int")
    minutes = fields[2].try_cast("int")
    in_range = fits_int32(user_id, id_offset) & app_id.isNotNull() & minutes.isNotNull()
    verdict = (
        F.when(
            text.rlike(_THREE_INTEGERS),
            F.when(in_range, "good").otherwise("out_of_range"),
        )
        .when(text.isin("", "\t".join(FIELDS)), "skipped")
        .when(F.size("_fields") != len(FIELDS), "field_count")
        .when(
            F.arrays_overlap(F.array(*fields), F.lit(list(MISSING_VALUES))),
            "missing_value",
        )
        .otherwise("not_integer")
    )
    typed_cols = {
        "user_id": user_id,
        "user_idx": (user_id - id_offset).cast("int"),
        "app_id": app_id.cast("bigint"),
        "playtime_forever": minutes,
    }
    return (
        lines_df.withColumn(
            "_text",
            F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"),
        )
        .withColumn("_fields", F.split(text, "\t"))
        .withColumn("verdict", evaluate_once(verdict))
        .withColumns(
            {
                name: F.when(F.col("verdict") == "good", value)
                for name, value in typed_cols.items()
            }
        )
        .drop("_text", "_fields")
    )


def select_valid_rows(classified_df: DataFrame) -> DataFrame:
    return classified_df.where("verdict = 'good'").select(
        "user_id", "user_idx", "app_id", "playtime_forever"
    )


def select_quarantined_lines(classified_df: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their rejection reason and, where available, file name and line number."""
    id_cols = [
        name for name in ("file_name", "line_no") if name in classified_df.columns
    ]
    return classified_df.where("verdict NOT IN ('good', 'skipped')").selectExpr(
        *id_cols, "verdict AS reason", "line"
    )


def build_file_audit(classified_df: DataFrame) -> DataFrame:
    """Return the skipped, loaded and quarantined line counts and the total minutes loaded for each file."""
    return classified_df.groupBy("file_name").agg(
        F.expr("count_if(verdict = 'skipped')").alias("n_skipped"),
        F.expr("count_if(verdict = 'good')").alias("n_good"),
        F.expr("count_if(verdict NOT IN ('good', 'skipped'))").alias("n_quarantined"),
        F.expr("sum(if(verdict = 'good', playtime_forever, 0))").alias("total_minutes"),
    )
