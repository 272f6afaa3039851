"""Parsing and validation of page requests, whose user ID is free-text input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import USER_ID_OFFSET
from playshelf.functions.columns import evaluate_once
from playshelf.functions.ids import compact_id


def parse_requests(
    requests_df: DataFrame, id_offset: int = USER_ID_OFFSET
) -> DataFrame:
    """Add `status` ('missing', 'malformed', 'out_of_range' or 'valid'), `user_id` and `user_idx`.

    Both IDs are null unless the request is valid.
    """
    trimmed_id = F.col("_typed")
    is_integer = trimmed_id.rlike(r"\A[+-]?[0-9]+\z")
    status = (
        F.when(F.col("user_idx").isNotNull(), "valid")
        .when(trimmed_id.isNull() | (trimmed_id == ""), "missing")
        .when(is_integer, "out_of_range")
        .otherwise("malformed")
    )
    return (
        requests_df.withColumn("_typed", F.btrim("raw_id", F.lit(" \t\r\n")))
        .withColumn(
            "_number", evaluate_once(F.when(is_integer, trimmed_id.try_cast("bigint")))
        )
        .withColumn("user_idx", compact_id(F.col("_number"), id_offset))
        .withColumns(
            {"status": status, "user_id": F.col("user_idx").cast("bigint") + id_offset}
        )
        .drop("_typed", "_number")
    )


def get_valid_requests(
    requests_df: DataFrame, id_offset: int = USER_ID_OFFSET
) -> DataFrame:
    """Return the requests (request_id, user_id, requested_at) with a valid user ID, without deduplicating."""
    valid_df = parse_requests(requests_df, id_offset).where("user_id IS NOT NULL")
    return valid_df.select("request_id", "user_id", "requested_at")


def invalid_requests(
    requests_df: DataFrame, id_offset: int = USER_ID_OFFSET
) -> DataFrame:
    """Return the requests without a valid user ID, along with their validation status."""
    invalid_df = parse_requests(requests_df, id_offset).where("user_id IS NULL")
    return invalid_df.select("request_id", "requested_at", "raw_id", "status")


def get_requesting_users(
    requests_df: DataFrame, id_offset: int = USER_ID_OFFSET
) -> DataFrame:
    """Return the distinct valid `user_id` values, deduplicated after normalizing the raw IDs."""
    return parse_requests(requests_df, id_offset).select("user_id").dropna().distinct()
