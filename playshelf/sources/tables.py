"""Input table schemas and readers. Each table is a Parquet file or folder at `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "playtime": "user_id bigint, app_id bigint, playtime_2weeks int, playtime_forever int, retrieved_at timestamp_ntz",
    "export_lines": "file_name string, line_no bigint, line string",
    "playtime_updates": (
        "update_id bigint, user_id bigint, app_id bigint, playtime_forever int, is_removed boolean, "
        "retrieved_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "play_sessions": (
        "session_id bigint, user_id bigint, app_id bigint, started_at timestamp_ntz, minutes_played int, "
        "arrived_at timestamp_ntz"
    ),
    "page_requests": "request_id bigint, requested_at timestamp_ntz, raw_id string",
    "library_responses": "fetch_id bigint, user_id bigint, fetched_at timestamp_ntz, payload string",
    "detail_responses": "fetch_id bigint, app_id bigint, fetched_at timestamp_ntz, payload string",
    "chart_responses": "fetch_id bigint, fetched_at timestamp_ntz, payload string",
    "user_factors": "user_idx bigint, features array<float>",
    "game_factors": "app_id bigint, features array<float>",
}

FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of this size, each committed separately.
    "maxBytesPerTrigger": 256 * 2**30,
    # By default, Spark ignores late-arriving files with a modification time over a week older than the newest file's.
    "maxFileAge": "36500d",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream that picks up new files in its folder."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # The file stream source rejects a literal path to a single file, but accepts a glob matching a file or folder.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
