"""Parsers for stored responses from the three external APIs: user libraries, catalog details and charts.

Each parser replaces `payload` with its parsed fields and an `outcome`: 'no_body', 'not_json', 'no_data'
for valid JSON without the expected content (e.g. a private profile or an error object), or 'readable'.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.columns import evaluate_once
from playshelf.functions.strict_json import (
    STRICT_JSON_OPTIONS,
    is_valid_json,
    mask_escaped_quotes,
)

OUTCOMES = ("no_body", "not_json", "readable", "no_data")

_RAW_LIBRARY_SCHEMA = "response struct<games: array<string>>"
_DETAILS_SCHEMA = "success boolean, data struct<name: string, header_image: string, store_appid: bigint>"


def parse_libraries(responses_df: DataFrame, with_minutes: bool = False) -> DataFrame:
    """Parse library responses into `app_ids`, the distinct game IDs in ascending order.

    `with_minutes` also adds `entries`, an array of (appid, playtime_forever) with non-integer values set to null.
    """
    entry_schema = (
        "struct<appid: bigint, playtime_forever: bigint>"
        if with_minutes
        else "struct<appid: bigint>"
    )
    schema = f"response struct<games: array<{entry_schema}>>, mismatch string"
    parsed_json = F.from_json(
        "document", schema, {"columnNameOfCorruptRecord": "mismatch"}
    )
    # A type mismatch in one entry would null the whole array, so fall back to parsing each entry separately.
    raw_entries = F.from_json(mask_escaped_quotes("document"), _RAW_LIBRARY_SCHEMA)[
        "response"
    ]["games"]
    fallback_entries = F.transform(
        raw_entries, lambda entry: F.from_json(entry, entry_schema, STRICT_JSON_OPTIONS)
    )
    entries = F.when(
        F.isnull("typed.mismatch"), F.col("typed.response.games")
    ).otherwise(fallback_entries)
    app_ids = F.sort_array(F.array_except("entries.appid", F.array(F.lit(None)))).alias(
        "app_ids"
    )
    parsed = (
        _with_document(responses_df)
        .withColumn("typed", evaluate_once(parsed_json))
        .withColumn("entries", evaluate_once(entries))
        .select(
            "fetch_id",
            "user_id",
            "fetched_at",
            _classify_outcome(F.isnotnull("entries")),
            app_ids,
            "entries",
        )
    )
    return parsed if with_minutes else parsed.drop("entries")


def parse_details(responses_df: DataFrame) -> DataFrame:
    """Parse catalog responses into `available` and, for available games, `name`, `banner_url` and `store_id`."""

    def parse_app_entry(document: Column) -> Column:
        entry_json = F.try_element_at(
            F.from_json(document, "map<string, string>"), F.col("app_id").cast("string")
        )
        return F.from_json(entry_json, _DETAILS_SCHEMA, STRICT_JSON_OPTIONS)

    is_object = parse_app_entry(mask_escaped_quotes("document"))["success"].isNotNull()
    data = F.when(F.col("answer.success"), F.col("answer.data"))
    return (
        _with_document(responses_df)
        .withColumn(
            "answer",
            evaluate_once(F.when(is_object, parse_app_entry(F.col("document")))),
        )
        .select(
            "fetch_id",
            "app_id",
            "fetched_at",
            _classify_outcome(F.isnotnull("answer.success")),
            data.isNotNull().alias("available"),
            data["name"].alias("name"),
            data["header_image"].alias("banner_url"),
            data["store_appid"].alias("store_id"),
        )
    )


def parse_charts(responses_df: DataFrame) -> DataFrame:
    """Parse chart responses into ranked `app_ids`: the distinct numeric JSON keys in document order."""
    numeric_keys = F.filter(
        F.json_object_keys("document"), lambda key: key.rlike(r"\A[0-9]{1,18}\z")
    )
    return (
        _with_document(responses_df)
        .withColumn(
            "app_ids",
            evaluate_once(F.array_distinct(numeric_keys.cast("array<bigint>"))),
        )
        .select(
            "fetch_id",
            "fetched_at",
            _classify_outcome(F.size("app_ids") > 0),
            "app_ids",
        )
    )


def readable(parsed: DataFrame) -> DataFrame:
    return parsed.where("outcome = 'readable'").drop("outcome")


def select_unreadable(parsed: DataFrame) -> DataFrame:
    """Return the fetches that produced no usable data, with the reason in `outcome`."""
    return parsed.where("outcome != 'readable'").select(
        "fetch_id", "fetched_at", "outcome"
    )


def _with_document(responses_df: DataFrame) -> DataFrame:
    """Add `document`, which holds the payload if it is valid JSON and null otherwise."""
    return responses_df.withColumn(
        "document", evaluate_once(F.when(is_valid_json("payload"), F.col("payload")))
    )


def _classify_outcome(has_content: Column) -> Column:
    return (
        F.when(has_content, "readable")
        .when(F.isnotnull("document"), "no_data")
        .when(F.octet_length("payload") > 0, "not_json")
        .otherwise("no_body")
        .alias("outcome")
    )
